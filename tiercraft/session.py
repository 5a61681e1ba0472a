"""Session settings the jobs rely on.

Jobs keep intermediate and output tables under shared storage.  The shared
folder is the one the cluster names in ``spark.checkpoint.dir``; it is read
from the session and never invented here, so a job never falls back to a
machine-local folder on a cluster.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    Also makes sure ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    root = configured or current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage"
            )
        # A single-machine session has no shared storage to name; it gets a
        # fresh scratch folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiercraft-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tiercraft/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh workspace and read back.

    It is computed once, and the planner knows its real size: a small table then
    joins by broadcast, without a shuffle of the other side.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Loading gold snapshots into keyed serving tables.

Each serving table is a versioned table: a load reads the current version,
merges the staged gold snapshot into it by key and writes the result as a
new version, which becomes current only once committed.  A load stopped at
any point leaves every table at either its old or its new version, and
rerunning the load ends exactly as one clean load (the merge is idempotent).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercraft.contracts import GOLD, gold_contract
from tiercraft.operators import upsert
from tiercraft.operators.compare import same_value
from tiercraft.plans.concurrent import run_all
from tiercraft.plans.gold import read_gold
from tiercraft.sources.snapshots import SnapshotNotFound, SnapshotStore

SERVING = "serving"
#: Stands before the loaded run date in the name of a serving table's version.
LOAD_MARK = "-load-"
#: Ends the name of a version that took back later loads.
RESTORE_MARK = "-restored"


@dataclass
class LoadResult:
    serving_table: str
    staged_rows: int
    inserted_rows: int
    updated_rows: int
    total_rows: int
    null_key_rows: int


LOAD_SCHEMA = T.StructType([
    T.StructField("serving_table", T.StringType()),
    T.StructField("staged_rows", T.LongType()),
    T.StructField("inserted_rows", T.LongType()),
    T.StructField("updated_rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
])
LOAD_AUDIT_SCHEMA = T.StructType([*LOAD_SCHEMA.fields, T.StructField("null_key_rows", T.LongType())])


def current_serving(store: SnapshotStore, table: str) -> DataFrame | None:
    return store.read_current(SERVING, table, gold_contract(table).schema)


def serving_or_empty(spark: SparkSession, store: SnapshotStore, table: str) -> DataFrame:
    """The current serving table, or an empty one of the gold schema before the first load."""
    cur = current_serving(store, table)
    return spark.createDataFrame([], gold_contract(table).schema) if cur is None else cur


def upsert_table(
    spark: SparkSession,
    store: SnapshotStore,
    table: str,
    staging: DataFrame,
    null_safe: bool = True,
    run_date: dt.date | None = None,
) -> LoadResult:
    """Merge ``staging`` into serving table ``table`` as a new version.

    The counts come from the job that writes the version.  ``run_date`` is kept
    in the version's name, for :func:`table_history`.
    """
    key = gold_contract(table).key
    stats = upsert.staging_stats(staging, key)
    if stats["max_repeats"] > 1:
        raise upsert.RepeatedStagingKey(f"{table}: staging repeats a key; serving table left unchanged")
    pairs = upsert.paired_rows(serving_or_empty(spark, store, table), staging, key, null_safe)
    counts = Observation(f"load_{table}_{uuid.uuid4().hex}")
    counted = pairs.observe(
        counts,
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("updated"),
        F.count(F.lit(1)).alias("total"),
    )
    label = "" if run_date is None else f"{LOAD_MARK}{run_date.isoformat()}"
    store.write_version(upsert.merged_rows(counted), SERVING, table, label)
    staged, updated = stats["staged_rows"], int(counts.get["updated"])
    return LoadResult(table, staged, staged - updated, updated, int(counts.get["total"]), stats["null_key_rows"])


def load_gold(
    spark: SparkSession, store: SnapshotStore, run_date: dt.date, null_safe: bool = True
) -> list[LoadResult]:
    """Upsert the four gold snapshots of ``run_date`` into their serving tables.

    The counts of the load, rows with a null key part included, are stored as
    ``audit/serving_loads`` of that date.
    """
    results = run_all([
        (lambda g=g: upsert_table(spark, store, g.name, read_gold(store, g.name, run_date), null_safe, run_date))
        for g in GOLD
    ])
    loads = spark.createDataFrame([astuple(r) for r in results], LOAD_AUDIT_SCHEMA)
    store.write(loads.coalesce(1), "audit", "serving_loads", run_date)
    return results


def read_loads(store: SnapshotStore, run_date: dt.date) -> DataFrame:
    """Stored counts of the last load of ``run_date``, one row per serving table."""
    return store.read("audit", "serving_loads", run_date, LOAD_AUDIT_SCHEMA)


def loaded_versions(store: SnapshotStore, table: str) -> list[str]:
    """Folder names of a serving table's stored versions, oldest first."""
    return [v for v in store.committed_versions(store.table_path(SERVING, table)) if LOAD_MARK in v]


def _loaded_date(version: str) -> dt.date:
    return dt.date.fromisoformat(version.split(LOAD_MARK)[1].removesuffix(RESTORE_MARK))


def table_history(spark: SparkSession, store: SnapshotStore, table: str) -> DataFrame:
    """Every stored version of a serving table, the date it loaded and what that load changed.

    Versions count from the oldest one still stored.  A restored version has the
    date of the load that it brought back.
    """
    contract = gold_contract(table)
    folder = store.table_path(SERVING, table)
    names = loaded_versions(store, table)
    versions = spark.createDataFrame(
        [(table, i, v, _loaded_date(v)) for i, v in enumerate(names, start=1)],
        "serving_table string, version bigint, folder string, load_run_date date",
    )
    if not names:
        return versions.select("serving_table", "version", "load_run_date",
                               *[F.lit(0).cast("bigint").alias(c) for c in ("total_rows", "inserted_rows", "changed_rows")])
    others = [f for f in contract.schema.fields if f.name not in contract.key]
    rows = None
    for i, v in enumerate(names, start=1):
        part = spark.read.schema(contract.schema).parquet(f"{folder}/{v}").withColumn("version", F.lit(i).cast("bigint"))
        rows = part if rows is None else rows.unionByName(part)
    # A key may be missing from the version right before, if a restore removed it.
    before = F.lag(F.struct("version", *[f.name for f in others])).over(Window.partitionBy(*contract.key).orderBy("version"))
    before = F.when(before["version"] == F.col("version") - 1, before)
    same = F.lit(True)
    for f in others:
        same = same & same_value(F.col(f.name), F.col("before")[f.name], isinstance(f.dataType, T.DoubleType))
    counts = rows.withColumn("before", before).groupBy("version").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("before").isNull()).alias("inserted_rows"),
        F.count_if(F.col("before").isNotNull() & ~same).alias("changed_rows"),
    )
    return versions.join(counts, "version", "left").na.fill(0).select(
        "serving_table", "version", "load_run_date", "total_rows", "inserted_rows", "changed_rows")


def restore_tables(spark: SparkSession, store: SnapshotStore, run_date: dt.date) -> DataFrame:
    """Bring every serving table back to its content after the latest load of ``run_date``.

    The old content becomes a new version, so all versions in between stay readable.
    Fails before it changes anything if some table has no version of that load.  A
    rerun after a stop ends with the same content.
    """
    sources = {}
    for g in GOLD:
        names = loaded_versions(store, g.name)
        loads = [i for i, v in enumerate(names) if v.endswith(f"{LOAD_MARK}{run_date.isoformat()}")]
        if not loads:
            raise SnapshotNotFound(f"no stored version of serving table {g.name!r} from a load of {run_date.isoformat()}")
        sources[g.name] = loads[-1], names
    rows = run_all([(lambda t=t, at=at, names=names: _restore_table(spark, store, t, at, names))
                    for t, (at, names) in sources.items()])
    return spark.createDataFrame(rows, "serving_table string, restored_version bigint, current_version bigint, "
                                 "removed_rows bigint, reverted_rows bigint, total_rows bigint")


def _restore_table(spark: SparkSession, store: SnapshotStore, table: str, at: int, names: list[str]) -> tuple:
    contract = gold_contract(table)
    good = spark.read.schema(contract.schema).parquet(f"{store.table_path(SERVING, table)}/{names[at]}")
    old, new = F.col("old"), F.col("new")
    same = [same_value(old[f.name], new[f.name], isinstance(f.dataType, T.DoubleType))
            for f in contract.schema.fields if f.name not in contract.key]
    changes = upsert.paired_rows(current_serving(store, table), good, contract.key).agg(
        F.count_if(new.isNull()).alias("removed"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~reduce(Column.__and__, same)).alias("reverted"),
        F.count(new).alias("total"),
    ).first()
    store.write_version(good, SERVING, table, f"{LOAD_MARK}{_loaded_date(names[at]).isoformat()}{RESTORE_MARK}")
    return table, at + 1, len(names) + 1, changes.removed, changes.reverted, changes.total


def serving_sizes(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    rows = []
    for g in GOLD:
        cur = current_serving(store, g.name)
        rows.append((g.name, 0 if cur is None else cur.count()))
    return spark.createDataFrame(rows, "serving_table string, total_rows bigint")


def as_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.serving_table, r.staged_rows, r.inserted_rows, r.updated_rows, r.total_rows) for r in results],
        LOAD_SCHEMA,
    )

"""Deleting stored versions that reruns and later loads replaced."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.contracts import GOLD, silver_contract
from tiercraft.plans.refresh import DATASETS
from tiercraft.plans.serving import SERVING
from tiercraft.sources.snapshots import SnapshotStore


def remove_superseded(store: SnapshotStore, keep: int = 1) -> DataFrame:
    """Keep the ``keep`` newest versions of every silver, gold and serving table.

    Versions of silver and gold tables count separately for each run date, so
    every date keeps its current snapshot.  Returns ``layer, table_name, run_date,
    versions, rows``: the versions left and the rows of the current one.
    """
    dated = [("silver", d, silver_contract(d).schema) for d in DATASETS]
    dated += [("gold", g.name, g.schema) for g in GOLD]
    current = []
    for layer, table, schema in dated:
        for d in store.run_dates(layer, table):
            folder = store.date_path(layer, table, d)
            store.remove_superseded(folder, keep)
            left = len(store.committed_versions(folder))
            current.append(_rows(store.read(layer, table, d, schema), layer, table, d, left))
    for g in GOLD:
        folder = store.table_path(SERVING, g.name)
        store.remove_superseded(folder, keep)
        left = len(store.committed_versions(folder))
        if left:
            current.append(_rows(store.read_current(SERVING, g.name, g.schema), SERVING, g.name, None, left))
    return reduce(DataFrame.unionByName, current)


def _rows(current: DataFrame, layer: str, name: str, run_date: dt.date | None, versions: int) -> DataFrame:
    return current.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(run_date).cast("date").alias("run_date"),
        F.lit(versions).cast("bigint").alias("versions"), "rows")

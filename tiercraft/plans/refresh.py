"""Refreshing a run date: silver then gold, from its landings.

``refresh_run_date`` rebuilds the three silver snapshots of a date and then
its gold snapshots.  Every write goes to a new snapshot version, so a rerun
replaces that date only and other dates stay untouched.

``resume_run_date`` finishes a refresh that stopped part-way.  A step is
redone when its outputs are missing, older than the outputs they derive
from, or have a newer version that never committed (a write that stopped
midway); such versions stay invisible and are superseded.
Since each step is a pure function of its inputs, the end state equals one
uninterrupted refresh.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tiercraft.contracts import GOLD
from tiercraft.plans import gold, silver
from tiercraft.plans.concurrent import run_all
from tiercraft.sources.landings import dataset_run_dates
from tiercraft.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

DATASETS = ("complaints", "stations", "vehicles")


@dataclass
class TableWritten:
    layer: str
    table_name: str
    rows: int


RESULT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def refresh_silver(spark, store, landing_dir, run_date, datasets=DATASETS) -> list[TableWritten]:
    """Ingest the given datasets of one run date, submitted together."""
    audits = run_all([
        (lambda d=d: silver.ingest(spark, store, landing_dir, d, run_date)) for d in datasets
    ])
    return [TableWritten("silver", a.dataset, a.silver_rows) for a in audits]


def refresh_gold(spark, store, run_date, tables=None) -> list[TableWritten]:
    return [TableWritten("gold", s.gold_table, s.rows) for s in gold.build_gold(spark, store, run_date, tables)]


def refresh_run_date(
    spark: SparkSession,
    store: SnapshotStore,
    landing_dir: str,
    run_date: dt.date,
    layers: tuple[str, ...] = ("silver", "gold"),
) -> list[TableWritten]:
    """Rebuild silver then gold for one run date; each layer can run alone."""
    out: list[TableWritten] = []
    if "silver" in layers:
        out += refresh_silver(spark, store, landing_dir, run_date)
    if "gold" in layers:
        out += refresh_gold(spark, store, run_date)
    return out


def _version(path: str | None) -> str:
    return path.rsplit("/", 1)[-1] if path else ""


def incomplete_steps(store: SnapshotStore, run_date: dt.date) -> dict[str, list[str]]:
    """Which silver datasets and whether gold must be redone for ``run_date``."""
    redo_silver = []
    newest_silver = ""
    for d in DATASETS:
        snap = store.current_version("silver", d, run_date)
        audit = store.current_version("audit", f"silver_{d}", run_date)
        interrupted = store.incomplete_versions("silver", d, run_date) or store.incomplete_versions(
            "audit", f"silver_{d}", run_date
        )
        if snap is None or audit is None or _version(audit) < _version(snap) or interrupted:
            redo_silver.append(d)
        else:
            newest_silver = max(newest_silver, _version(snap))
    redo_gold = bool(redo_silver)
    if not redo_gold:
        sizes = store.current_version("audit", "gold_sizes", run_date)
        for g in GOLD:
            snap = store.current_version("gold", g.name, run_date)
            if snap is None or _version(snap) < newest_silver or store.incomplete_versions("gold", g.name, run_date):
                redo_gold = True
        if sizes is None or any(
            _version(sizes) < _version(store.current_version("gold", g.name, run_date))
            for g in GOLD
        ):
            redo_gold = True
    return {"silver": redo_silver, "gold": ["all"] if redo_gold else []}


def resume_run_date(
    spark: SparkSession, store: SnapshotStore, landing_dir: str, run_date: dt.date
) -> list[TableWritten]:
    """Finish an interrupted refresh of ``run_date``; returns every table's rows."""
    todo = incomplete_steps(store, run_date)
    if todo["silver"]:
        refresh_silver(spark, store, landing_dir, run_date, tuple(todo["silver"]))
    if todo["gold"]:
        refresh_gold(spark, store, run_date)
    return stored_sizes(store, run_date)


def stored_sizes(store: SnapshotStore, run_date: dt.date) -> list[TableWritten]:
    """Row counts of the stored silver and gold tables of a date, from audits."""
    out = []
    for d in DATASETS:
        row = silver.read_audit(store, d, run_date).first()
        out.append(TableWritten("silver", d, int(row.silver_rows)))
    for r in gold.read_sizes(store, run_date).collect():
        out.append(TableWritten("gold", r.gold_table, int(r.rows)))
    return out


def backfill(
    spark: SparkSession, store: SnapshotStore, landing_dir: str
) -> list[tuple[dt.date, TableWritten | Exception]]:
    """Refresh every landed run date, oldest first.

    A date missing one of the three datasets fails alone and the other dates
    still run.  Each error is logged and returned, after the tables that its date
    did write.
    """
    per_dataset = dataset_run_dates(spark, landing_dir)
    all_dates = sorted(set().union(*per_dataset.values()))
    out: list = []
    for d in all_dates:
        missing = [ds for ds in DATASETS if d not in per_dataset[ds]]
        if missing:
            steps = [LookupError(f"run date {d} has no landing for {missing}")]
        else:
            steps = run_all([
                (lambda ds=ds: _attempt(lambda: refresh_silver(spark, store, landing_dir, d, (ds,)))) for ds in DATASETS
            ])
            if not any(isinstance(s, Exception) for s in steps):
                steps.append(_attempt(lambda: refresh_gold(spark, store, d)))
        failed = [s for s in steps if isinstance(s, Exception)]
        for error in failed:
            log.error("run date %s failed: %s", d, error)
        out += [(d, t) for s in steps if s not in failed for t in s] + [(d, e) for e in failed]
    return out


def _attempt(step: Callable[[], list[TableWritten]]) -> list[TableWritten] | Exception:
    """The tables a step wrote, or its error, so that one failing date doesn't stop the others."""
    try:
        return step()
    except Exception as error:
        return error


def as_frame(spark: SparkSession, tables: list[TableWritten]) -> DataFrame:
    return spark.createDataFrame([(t.layer, t.table_name, t.rows) for t in tables], RESULT_SCHEMA)

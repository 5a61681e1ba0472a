"""Stream jobs over the landing tables, each run until it has read all that has landed.

Outputs, stream state and checkpoints lie in a workspace of the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercraft.plans import serving
from tiercraft.session import new_workspace
from tiercraft.sources.landings import LANDING_TABLES, landing_path, latest_run_date
from tiercraft.sources.snapshots import SnapshotStore
from tiercraft.streaming import derived_streams as derived
from tiercraft.streaming import silver_stream


def _source(spark: SparkSession, landing_dir: str, table: str) -> str:
    """Where a landing table's files arrive.

    A table in folders by date is read from its top, which gives the dates.
    Any other is a pattern, so that it may be one file or a folder.
    """
    path = landing_path(landing_dir, table)
    return path if SnapshotStore(spark, landing_dir).subdirs(path) else f"{path}*"


def _run_silver(spark: SparkSession, landing_dir: str, dataset: str, work: str, hooks=()) -> str:
    """Streams one dataset's landing table into silver; returns the output folder."""
    source, out = _source(spark, landing_dir, LANDING_TABLES[dataset]), f"{work}/{dataset}"
    silver_stream.start_silver_stream(
        spark, source, dataset, out, f"{work}/checkpoints/{dataset}", hooks
    ).awaitTermination()
    return out


def _silver_job(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    out = _run_silver(spark, landing_dir, dataset, new_workspace(spark, f"stream-{dataset}"))
    return silver_stream.read_stream_silver(spark, out, dataset, latest_run_date(spark, landing_dir))


def stream_complaint_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver complaints of the latest date, built by the keep-first stream."""
    return _silver_job(spark, landing_dir, "complaints")


def stream_station_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver stations of the latest date, built from pages as they arrive."""
    return _silver_job(spark, landing_dir, "stations")


def stream_vehicle_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver vehicles of the latest date, built from files as they arrive."""
    return _silver_job(spark, landing_dir, "vehicles")


def stream_complaint_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaint totals of the latest date, kept current as its files arrive."""
    work = new_workspace(spark, "stream-counts")
    hook = derived.complaint_counts_hook(f"{work}/counts")
    _run_silver(spark, landing_dir, "complaints", work, (hook,))
    return derived.read_complaint_counts(spark, f"{work}/counts", latest_run_date(spark, landing_dir))


def stream_serving_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Serving vehicle_trends, upserted for each date that is complete in both streams."""
    work = new_workspace(spark, "stream-serving")
    store = SnapshotStore(spark, f"{work}/warehouse")
    outs = [_run_silver(spark, landing_dir, dataset, work) for dataset in ("complaints", "vehicles")]
    derived.upsert_completed_trends(spark, store, *outs, drained=True)
    return serving.current_serving(store, "vehicle_trends")


def stream_landing_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing catalogue maintained from the log and object streams."""
    work, objects = new_workspace(spark, "stream-catalog"), list(LANDING_TABLES.values())
    sources = {t: _source(spark, landing_dir, t) for t in ["landing_log", *objects]}
    for query in derived.start_catalog_streams(spark, sources, f"{work}/out", f"{work}/checkpoints"):
        query.awaitTermination()
    return derived.read_streamed_catalog(spark, f"{work}/out", objects)

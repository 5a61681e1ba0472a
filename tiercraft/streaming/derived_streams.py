"""Tables kept current from the silver streams: gold counts, serving upserts
and the landing catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercraft.contracts import COMPLAINTS_BY_MAKE_MODEL_YEAR, VEHICLE_TRENDS
from tiercraft.operators import aggregates as A
from tiercraft.plans import serving
from tiercraft.sources import catalog as cat
from tiercraft.sources.landings import LANDING_SCHEMAS
from tiercraft.sources.snapshots import SnapshotStore
from tiercraft.streaming.silver_stream import BatchOutput, read_landing_stream, read_stream_silver

COUNT_COLUMNS = ["complaint_count", "crash_count", "fire_count", "injured_sum", "deaths_sum"]


# ------------------------------------------------------------ complaint counts
def complaint_counts_hook(out_dir: str):
    """Batch hook adding the new first complaints of a batch to running totals.

    Each batch stores the partial totals of the complaints it kept; as a
    record counts only when it is the first of its number so far, later
    records never change the totals.
    """

    def hook(spark: SparkSession, dataset: str, run_date: dt.date, new_rows: DataFrame, batch_id: int) -> None:
        partial = A.complaints_by_make_model_year(new_rows)
        BatchOutput(spark, out_dir).write(partial, run_date, batch_id)

    return hook


def read_complaint_counts(spark: SparkSession, out_dir: str, run_date: dt.date) -> DataFrame:
    """Current totals per model year, make and model for one run date."""
    schema = COMPLAINTS_BY_MAKE_MODEL_YEAR.schema
    partials = BatchOutput(spark, out_dir).read(run_date, schema)
    if partials is None:
        return spark.createDataFrame([], schema)
    return partials.groupBy(*A.MODEL_KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


# ------------------------------------------------------------ serving upsert
UPSERTED = T.StructType([T.StructField("run_date", T.DateType())])


def seen_dates(spark: SparkSession, out_dir: str) -> list[dt.date]:
    out = BatchOutput(spark, out_dir)
    dates = []
    for d in out.store.subdirs(out.store.root):
        if d.startswith("run_date="):
            dates.append(dt.date.fromisoformat(d.split("=", 1)[1]))
    return sorted(dates)


def upsert_completed_trends(
    spark: SparkSession,
    store: SnapshotStore,
    complaints_out: str,
    vehicles_out: str,
    drained: bool,
) -> list[dt.date]:
    """Upsert vehicle_trends of every run date complete in both streams.

    A date is complete in a stream once a later date has arrived there, or
    when the stream is drained.  Dates are upserted oldest first, each once;
    replaying one changes nothing because the upsert is idempotent.
    """
    c_dates, v_dates = seen_dates(spark, complaints_out), seen_dates(spark, vehicles_out)
    if not c_dates or not v_dates:
        return []
    both = sorted(set(c_dates) & set(v_dates))
    horizon = None if drained else min(max(c_dates), max(v_dates))
    done = {r.run_date for r in (store.read_current("audit", "streamed_upserts", UPSERTED) or spark.createDataFrame([], UPSERTED)).collect()}
    upserted = []
    for d in both:
        if (horizon is not None and d >= horizon) or d in done:
            continue
        trends = A.vehicle_trends(
            A.complaint_counts_by_model(read_stream_silver(spark, complaints_out, "complaints", d)),
            A.fuel_economy_by_model(read_stream_silver(spark, vehicles_out, "vehicles", d)),
        )
        serving.upsert_table(spark, store, "vehicle_trends", trends.select(*VEHICLE_TRENDS.columns))
        done.add(d)
        store.write_version(spark.createDataFrame([(x,) for x in sorted(done)], UPSERTED).coalesce(1),
                            "audit", "streamed_upserts")
        upserted.append(d)
    return upserted


# ------------------------------------------------------------ landing catalogue
def log_sink(out_dir: str):
    """``foreachBatch`` storing landing-log records with secrets removed first."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean = batch.withColumn("params", cat.strip_secrets(F.col("params")))
        BatchOutput(spark, out_dir).write(clean, dt.date(1970, 1, 1), batch_id)

    return handle


def objects_sink(table: str, out_dir: str):
    """``foreachBatch`` storing the landed objects (path, dataset, date, size) of a batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        objs = cat.objects_of(batch, table)
        BatchOutput(spark, f"{out_dir}/{table}").write(objs, dt.date(1970, 1, 1), batch_id)

    return handle


OBJECT_SCHEMA = "object_path string, dataset string, run_date date, actual_bytes bigint"


def start_catalog_streams(
    spark: SparkSession,
    source_dirs: dict[str, str],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Start one stream per landing table and one for the landing log."""
    queries = []
    for table, src in source_dirs.items():
        stream = read_landing_stream(spark, src, table, max_files_per_trigger)
        sink = log_sink(f"{out_dir}/landing_log") if table == "landing_log" else objects_sink(table, f"{out_dir}/objects")
        q = (
            stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{checkpoint_dir}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    return queries


def read_streamed_catalog(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    """The catalogue over everything the streams stored so far."""
    epoch = dt.date(1970, 1, 1)
    objects = None
    for t in tables:
        o = BatchOutput(spark, f"{out_dir}/objects/{t}").read(epoch, OBJECT_SCHEMA)
        if o is not None:
            objects = o if objects is None else objects.unionByName(o)
    if objects is None:
        objects = spark.createDataFrame([], OBJECT_SCHEMA)
    log = BatchOutput(spark, f"{out_dir}/landing_log").read(epoch, LANDING_SCHEMAS["landing_log"])
    if log is None:
        log = spark.createDataFrame([], LANDING_SCHEMAS["landing_log"])
    return cat.join_catalog(objects, cat.latest_log(log))

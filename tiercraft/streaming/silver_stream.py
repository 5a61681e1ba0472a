"""Silver tables maintained continuously as landed objects arrive.

Landed objects (complaint files, station pages, vehicle files) arrive as
Parquet files in a landing folder.  One object may be spread over several of
these files, so a batch takes all that have landed since the last one: it then
holds whole objects, in whatever files they lie.  A file-source stream hands
them to a ``foreachBatch`` sink that keeps the first row of each key per run
date across the whole stream:

1. the batch's rows are cleaned and typed exactly as the batch ingest does;
2. keep-first runs within the batch (a two-phase aggregate);
3. keys already kept by earlier batches of the same run date are removed
   with a null-safe anti join against the stored output;
4. the new first rows are written to ``run_date=<d>/batch=<id>/v=<version>``.

The state is the output itself.  Readers take one committed version per
batch, so a batch replayed after a restart adds a version of identical
content instead of rows, and reads only earlier batches as its state: a
restart from the checkpoint neither loses nor repeats rows.  Every
``GATHER_AFTER`` batches the keys kept so far are gathered in one table, so a
batch opens few folders however many came before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiercraft.contracts import TableContract, silver_contract
from tiercraft.operators.joins import null_safe_join
from tiercraft.plans import silver
from tiercraft.sources.landings import LANDING_SCHEMAS, LANDING_TABLES
from tiercraft.sources.snapshots import SnapshotStore, version_name

#: Batches whose keys are read from their own output before they are gathered.
GATHER_AFTER = 32

#: Files far older than the newest one are read too: copies may keep their old times.
MAX_FILE_AGE = "36500d"

BatchHook = Callable[[SparkSession, str, dt.date, DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed objects of one landing table as a stream.

    ``max_files_per_trigger`` splits what has landed into batches, oldest file
    first.  It is only for landings that have each object whole in one file.
    """
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def typed_batch(batch: DataFrame, dataset: str) -> DataFrame:
    """Cleaned, typed rows of a batch of landed objects, with source order."""
    if dataset == "complaints":
        return silver.type_complaints(silver.complaint_tokens(batch))
    if dataset == "stations":
        return silver.station_rows(batch)
    return silver.vehicle_rows(batch)


class BatchOutput:
    """Per run date, one committed output version per micro-batch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.store = SnapshotStore(spark, out_dir)
        self.spark = spark

    def folder(self, run_date: dt.date) -> str:
        return f"{self.store.root.rstrip('/')}/run_date={run_date.isoformat()}"

    def write(self, df: DataFrame, run_date: dt.date, batch_id: int) -> str:
        path = f"{self.folder(run_date)}/batch={batch_id:012d}/{version_name()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def paths(self, run_date: dt.date, from_batch: int = 0, before_batch: int | None = None) -> list[str]:
        base = self.folder(run_date)
        out = []
        for b in self.store.subdirs(base):
            if not b.startswith("batch="):
                continue
            number = int(b.split("=", 1)[1])
            if number < from_batch or (before_batch is not None and number >= before_batch):
                continue
            committed = self.store.committed_versions(f"{base}/{b}")
            if committed:
                out.append(f"{base}/{b}/{committed[-1]}")
        return out

    def read(self, run_date: dt.date, schema) -> DataFrame | None:
        paths = self.paths(run_date)
        if not paths:
            return None
        return self.spark.read.schema(schema).parquet(*paths)

    def keys_before(self, run_date: dt.date, contract: TableContract, batch_id: int) -> DataFrame | None:
        """Keys kept by the batches before ``batch_id``, all of which are complete."""
        base, start, gathered = f"{self.folder(run_date)}/keys", 0, []
        for name in reversed(self.store.subdirs(base)):
            number, committed = int(name.split("=", 1)[1]), self.store.committed_versions(f"{base}/{name}")
            if number <= batch_id and committed:
                start, gathered = number, [f"{base}/{name}/{committed[-1]}"]
                break
        later = self.paths(run_date, start, batch_id)
        if not gathered and not later:
            return None
        reader = self.spark.read.schema(StructType([contract.schema[c] for c in contract.key]))
        keys = reader.parquet(*gathered, *later)
        if len(later) <= GATHER_AFTER:
            return keys
        path = f"{base}/before={batch_id:012d}/{version_name()}"
        keys.write.parquet(path)
        return reader.parquet(path)


def new_first_rows(
    spark: SparkSession, batch: DataFrame, dataset: str, out_dir: str, run_date: dt.date, batch_id: int
) -> DataFrame:
    """First rows of keys not kept by an earlier batch of the same run date."""
    contract = silver_contract(dataset)
    typed = typed_batch(batch.where(F.col("run_date") == F.lit(run_date)), dataset)
    first = silver.deduplicate(typed, dataset).select(*contract.columns)
    seen = BatchOutput(spark, out_dir).keys_before(run_date, contract, batch_id)
    if seen is None:
        return first
    return null_safe_join(first, seen, contract.key, "left_anti")


def keep_first_sink(
    dataset: str, out_dir: str, hooks: tuple[BatchHook, ...] = ()
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping the first row per key and run date."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = sorted(r.run_date for r in batch.select("run_date").distinct().collect())
        output = BatchOutput(spark, out_dir)
        for d in dates:
            rows = new_first_rows(spark, batch, dataset, out_dir, d, batch_id)
            path = output.write(rows, d, batch_id)
            written = spark.read.schema(silver_contract(dataset).schema).parquet(path)
            for hook in hooks:
                hook(spark, dataset, d, written, batch_id)

    return handle


def start_silver_stream(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    out_dir: str,
    checkpoint_dir: str,
    hooks: tuple[BatchHook, ...] = (),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the keep-first stream of one dataset's landings."""
    stream = read_landing_stream(spark, source_dir, LANDING_TABLES[dataset], max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(keep_first_sink(dataset, out_dir, hooks)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_silver(spark: SparkSession, out_dir: str, dataset: str, run_date: dt.date) -> DataFrame:
    """The silver table a stream has built so far for one run date."""
    contract = silver_contract(dataset)
    df = BatchOutput(spark, out_dir).read(run_date, contract.schema)
    return df if df is not None else spark.createDataFrame([], contract.schema)

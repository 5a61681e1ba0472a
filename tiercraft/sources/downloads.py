"""Landing downloaded files as the tables that the jobs read.

A table of downloads holds the files as received: ZIP archives of the complaint
flat file, CSV files (plain or zipped) and JSON pages.  ``read_records`` opens each
file inside a task and streams its lines, so neither the driver nor a task holds a
whole archive's text.  ``land`` appends the records to the landing tables.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.sources.catalog import page_path
from tiercraft.sources.landings import LANDING_LOG, LANDING_SCHEMAS, landing_path
from tiercraft.sources.snapshots import SnapshotStore

DOWNLOADS_SCHEMA = (
    "object_path string, dataset string, run_date date, url string, downloaded_at timestamp, content binary")
RECORDS_SCHEMA = "object_path string, dataset string, run_date date, line_no bigint, text string"
COMPLAINT_MEMBER = "CMPL_FLAT.txt"
_BATCH_BYTES = 8 << 20
#: What opening or reading a damaged download raises.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, LookupError, UnicodeDecodeError,
               NotImplementedError, RuntimeError)


def _member(content: bytes, name_pattern: str) -> io.BufferedIOBase:
    """The first member of an archive whose whole name matches; none is a LookupError."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member in archive.infolist():
        if re.fullmatch(name_pattern, member.filename, re.DOTALL):
            return archive.open(member)
    raise LookupError(name_pattern)


def _texts(path: str, dataset: str, content: bytes) -> Iterator[str]:
    """The lines of a complaint file without their ends, or the whole text of any other download."""
    if dataset == "complaints":
        for line in _member(content, re.escape(COMPLAINT_MEMBER)):
            if line.endswith(b"\n"):
                line = line[:-1].removesuffix(b"\r")
            yield line.decode("utf-8")
    elif path.endswith(".zip"):
        yield _member(content, r".*\.[cC][sS][vV]").read().decode("utf-8")
    else:
        yield content.decode("utf-8")


def _readable(path: str, dataset: str, content: bytes) -> bool:
    """Whether the download can be read to its end, checksum included."""
    try:
        for _ in _texts(path, dataset, content):
            pass
    except _UNREADABLE:
        return False
    return True


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            path, dataset, content = row["object_path"], row["dataset"], row["content"]
            # A first pass finds damage anywhere in the file, before any row is given out.
            if content is None or not _readable(path, dataset, content):
                yield path, dataset, row["run_date"], None, None
                continue
            for n, text in enumerate(_texts(path, dataset, content), start=1):
                yield path, dataset, row["run_date"], n, text


def _record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("object_path", pa.string()), ("dataset", pa.string()), ("run_date", pa.date32()),
                        ("line_no", pa.int64()), ("text", pa.string())])
    rows, size = [], 0
    for row in _records(batches):
        rows.append(row)
        size += 200 + len(row[4] or "")
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_records(downloads: DataFrame) -> DataFrame:
    """One row per record: ``object_path, dataset, run_date, line_no, text``.

    Complaint files give their lines, blank ones included.  CSV files and pages
    give one row each.  A download that can't be read whole (cut-short archive,
    missing member, invalid UTF-8) gives one row without line number and text.
    """
    return downloads.select("object_path", "dataset", "run_date", "content").mapInArrow(_record_batches, RECORDS_SCHEMA)


def land(spark: SparkSession, landing_dir: str, downloads: DataFrame, records: DataFrame) -> None:
    """Append ``records`` (of :func:`read_records`) and the downloads' metadata to the landing tables.

    Records already in a table are left out.  So landing a download again adds nothing
    twice, and after a stop halfway it adds what is still missing.  A station page gets the digits of its file
    name as page number.
    """
    read = records.where(F.col("line_no").isNotNull())
    name = F.element_at(F.split("object_path", "/"), -1)
    page_id = F.regexp_replace(name, r"\D", "").cast("bigint")

    def of(dataset: str) -> DataFrame:
        return read.where(F.col("dataset") == dataset)

    _append(spark, landing_dir, "complaint_lines", ["src_file", "line_no"], of("complaints").select(
        F.col("object_path").alias("src_file"), "line_no", "run_date", F.col("text").alias("line")))
    _append(spark, landing_dir, "vehicle_files", ["file_name"], of("vehicles").select(
        F.col("object_path").alias("file_name"), "run_date", F.col("text").alias("body")))
    _append(spark, landing_dir, "station_pages", ["page_id", "run_date"], of("stations").join(
        downloads.select("object_path", F.col("downloaded_at").alias("fetched_at")), "object_path",
    ).select(page_id.alias("page_id"), "run_date", "fetched_at", F.col("text").alias("body")))
    _append(spark, landing_dir, LANDING_LOG, ["object_path"], downloads.select(
        F.when(F.col("dataset") == "stations", page_path(F.col("run_date"), page_id)).otherwise(F.col("object_path"))
        .alias("object_path"),
        "dataset", "run_date", "url", "downloaded_at",
        F.lit(None).cast("map<string,string>").alias("params"), F.lit(200).alias("status_code"),
        F.octet_length("content").cast("bigint").alias("bytes_written")))


def _append(spark: SparkSession, landing_dir: str, table: str, key: list[str], rows: DataFrame) -> None:
    path = landing_path(landing_dir, table)
    if SnapshotStore(spark, landing_dir).subdirs(path):
        landed = spark.read.schema(LANDING_SCHEMAS[table]).parquet(path).select(*key).distinct()
        rows = rows.join(landed, key, "left_anti")
    rows.write.mode("append").partitionBy("run_date").parquet(path)

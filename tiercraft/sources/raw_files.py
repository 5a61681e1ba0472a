"""Landing raw downloads: ZIP archives, text, CSV and JSON files.

The data publishers ship a ZIP of the tab-separated complaint file, a ZIP
holding the fuel-economy CSV, and JSON pages from the station API.  These
readers turn such files into the landing tables the rest of the library
reads, so everything downstream stays the same:

* ``complaint_lines``: one row per physical line of a text member, numbered
  from 1, with its path as ``src_file``;
* ``vehicle_files``: one row per CSV member, its whole text as ``body``;
* ``station_pages``: one row per JSON file, its text as ``body``.

Files are listed with Spark's ``binaryFile`` source (paths and sizes only)
and decoded inside tasks with ``mapInArrow``: each archive is opened where
it is read and its members are streamed in bounded batches, so no file
content passes through the driver.  An archive is decoded by one task, so
parallelism comes from the number of files; a repartition after numbering
spreads the lines for the work that follows.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BATCH_LINES = 50_000

LINES_SCHEMA = "src_file string, line_no bigint, run_date date, line string"
FILES_SCHEMA = "file_name string, run_date date, body string"


def _open_members(path: str, data: bytes, suffixes: tuple[str, ...]) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """The file itself, or each member of a ZIP archive ending in ``suffixes``."""
    if zipfile.is_zipfile(io.BytesIO(data)):
        z = zipfile.ZipFile(io.BytesIO(data))
        for name in z.namelist():
            if name.lower().endswith(suffixes):
                yield f"{path}!{name}", z.open(name)
    else:
        yield path, io.BytesIO(data)


def _lines_batches(batches: Iterator[pa.RecordBatch], run_date: dt.date) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for member, stream in _open_members(path, content, (".txt", ".tsv")):
                text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
                buf: list[str] = []
                start = 1
                for n, raw in enumerate(text, start=1):
                    buf.append(raw.rstrip("\r\n"))
                    if len(buf) >= _BATCH_LINES:
                        yield _lines_batch(member, start, buf, run_date)
                        start, buf = n + 1, []
                if buf:
                    yield _lines_batch(member, start, buf, run_date)


def _lines_batch(member: str, start: int, lines: list[str], run_date: dt.date) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([member] * n), pa.array(range(start, start + n), pa.int64()),
         pa.array([run_date] * n, pa.date32()), pa.array(lines)],
        names=["src_file", "line_no", "run_date", "line"],
    )


def complaint_lines_from_files(
    spark: SparkSession, path: str, run_date: dt.date, partitions: int | None = None
) -> DataFrame:
    """Landing rows of every complaint text file (plain or zipped) under ``path``."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    lines = files.mapInArrow(lambda it: _lines_batches(it, run_date), LINES_SCHEMA)
    return lines.repartition(partitions) if partitions else lines


def _member_batches(batches: Iterator[pa.RecordBatch], run_date: dt.date, suffixes: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The first member of each archive ending in ``suffixes``; none is an error."""
    for batch in batches:
        names, bodies = [], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            member = next(_open_members(path, content, suffixes), None)
            if member is None:
                raise ValueError(f"{path}: no member ending in {suffixes}")
            names.append(member[0])
            bodies.append(member[1].read().decode("utf-8"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([run_date] * len(names), pa.date32()), pa.array(bodies, pa.string())],
            names=["file_name", "run_date", "body"],
        )


def vehicle_files_from_files(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Landing rows of every CSV file (plain, or the first ``.csv`` member of a ZIP)."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda it: _member_batches(it, run_date, (".csv",)), FILES_SCHEMA)


def station_pages_from_files(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """Landing rows of every JSON page file, numbered in path order.

    Page numbers are ranked over the file paths alone (one short row per
    file), then joined to the file contents.
    """
    files = spark.read.format("binaryFile").load(path)
    ids = files.select(
        "path", F.row_number().over(Window.orderBy("path")).cast("bigint").alias("page_id")
    )
    return files.join(ids, "path").select(
        "page_id",
        F.lit(run_date).alias("run_date"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body"),
    )

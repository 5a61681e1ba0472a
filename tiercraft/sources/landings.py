"""Access to the raw landing tables.

Landings are kept as Parquet tables, one per source, each row tagged with the
``run_date`` of the landing it belongs to:

* ``complaint_lines``: one row per physical line of a complaint flat file;
* ``station_pages``: one row per page returned by the station API;
* ``vehicle_files``: one row per fuel-economy CSV file;
* ``landing_log``: one metadata record per downloaded object.

Filters on ``run_date`` are pushed down to the Parquet scan (and prune
partitions when a landing table is partitioned by ``run_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = {
    "complaints": "complaint_lines",
    "stations": "station_pages",
    "vehicles": "vehicle_files",
}
LANDING_LOG = "landing_log"


def landing_path(landing_dir: str, table: str) -> str:
    return f"{landing_dir.rstrip('/')}/{table}.parquet"


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Read one landing table, optionally for a single run date.

    The landing schemas are fixed, so they are given to the reader rather
    than inferred from file footers.
    """
    df = spark.read.schema(LANDING_SCHEMAS[table]).parquet(landing_path(landing_dir, table))
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(as_date(run_date)))
    return df


def read_dataset_landing(
    spark: SparkSession, landing_dir: str, dataset: str, run_date=None
) -> DataFrame:
    """Read the landing of a silver dataset (complaints, stations, vehicles)."""
    return read_landing(spark, landing_dir, LANDING_TABLES[dataset], run_date)


def as_date(value: dt.date | str) -> dt.date:
    """Validate an ISO run date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def landed_run_dates(spark: SparkSession, landing_dir: str) -> list[dt.date]:
    """Every run date present in any of the three dataset landings, oldest first.

    The distinct dates are computed by Spark; only the short list of dates
    reaches the driver.
    """
    dates = None
    for table in LANDING_TABLES.values():
        d = read_landing(spark, landing_dir, table).select("run_date")
        dates = d if dates is None else dates.union(d)
    row = dates.agg(F.array_sort(F.collect_set("run_date")).alias("dates")).first()
    return list(row.dates)


def dataset_run_dates(spark: SparkSession, landing_dir: str) -> dict[str, set[dt.date]]:
    """Run dates present per dataset landing."""
    tagged = None
    for dataset, table in LANDING_TABLES.items():
        d = read_landing(spark, landing_dir, table).select(F.lit(dataset).alias("dataset"), "run_date")
        tagged = d if tagged is None else tagged.union(d)
    rows = tagged.groupBy("dataset").agg(F.collect_set("run_date").alias("dates")).collect()
    out: dict[str, set[dt.date]] = {d: set() for d in LANDING_TABLES}
    for r in rows:
        out[r.dataset] = set(r.dates)
    return out


def latest_run_date(spark: SparkSession, landing_dir: str) -> dt.date:
    dates = landed_run_dates(spark, landing_dir)
    if not dates:
        raise ValueError(f"no landings found under {landing_dir}")
    return dates[-1]


def two_latest_run_dates(spark: SparkSession, landing_dir: str) -> tuple[dt.date, dt.date]:
    """The previous and the latest landed run dates."""
    dates = landed_run_dates(spark, landing_dir)
    if len(dates) < 2:
        raise ValueError(f"need two landed run dates under {landing_dir}, found {dates}")
    return dates[-2], dates[-1]


# Schemas of the landing tables, for readers that cannot infer them (streams).
LANDING_SCHEMAS = {
    "complaint_lines": "src_file string, line_no bigint, run_date date, line string",
    "station_pages": "page_id bigint, run_date date, fetched_at timestamp, body string",
    "vehicle_files": "file_name string, run_date date, body string",
    "landing_log": (
        "object_path string, dataset string, run_date date, url string, "
        "downloaded_at timestamp, params map<string,string>, status_code int, bytes_written bigint"
    ),
}

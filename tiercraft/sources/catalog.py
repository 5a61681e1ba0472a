"""Catalogue of landed raw objects and their download metadata.

Landed objects are derived from the landing tables themselves: each complaint
file, each vehicle file and each station page (named
``stations/run_date=<date>/page_<page_id>.json``).  Their metadata comes from
``landing_log``, where an object may have no record, or several (a
re-download); the latest ``downloaded_at`` wins.  Request parameters lose
their ``api_key`` entry in the first projection over the log, so the secret
never reaches a shuffle, a stored table or a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.sources.landings import LANDING_LOG, read_landing

SECRET_PARAMS = ("api_key",)


def page_path(run_date: Column, page_id: Column) -> Column:
    return F.concat(
        F.lit("stations/run_date="), F.date_format(run_date, "yyyy-MM-dd"),
        F.lit("/page_"), page_id.cast("string"), F.lit(".json"),
    )


def objects_of(landing: DataFrame, table: str) -> DataFrame:
    """``object_path, dataset, run_date, actual_bytes`` of the objects in a landing table.

    A complaint file's size is the UTF-8 length of its lines plus one line
    end each; a page or vehicle file's size is the UTF-8 length of its body.
    """
    if table == "complaint_lines":
        return landing.groupBy(F.col("src_file").alias("object_path"), "run_date").agg(
            F.sum(F.octet_length("line") + 1).cast("bigint").alias("actual_bytes")
        ).select("object_path", F.lit("complaints").alias("dataset"), "run_date", "actual_bytes")
    if table == "station_pages":
        return landing.select(
            page_path(F.col("run_date"), F.col("page_id")).alias("object_path"),
            F.lit("stations").alias("dataset"),
            "run_date",
            F.octet_length("body").cast("bigint").alias("actual_bytes"),
        )
    return landing.select(
        F.col("file_name").alias("object_path"),
        F.lit("vehicles").alias("dataset"),
        "run_date",
        F.octet_length("body").cast("bigint").alias("actual_bytes"),
    )


def landed_objects(spark: SparkSession, landing_dir: str, run_date=None) -> DataFrame:
    """Every landed object of the three dataset landings (see :func:`objects_of`)."""
    out = None
    for table in ("complaint_lines", "station_pages", "vehicle_files"):
        o = objects_of(read_landing(spark, landing_dir, table, run_date), table)
        out = o if out is None else out.unionByName(o)
    return out


def strip_secrets(params: Column) -> Column:
    """The parameter map without secret entries; null stays null."""
    return F.map_filter(params, lambda k, v: ~k.isin(*SECRET_PARAMS))


def log_records(spark: SparkSession, landing_dir: str, run_date=None) -> DataFrame:
    """Landing-log records with secrets removed from their parameters."""
    log = read_landing(spark, landing_dir, LANDING_LOG, run_date)
    return log.withColumn("params", strip_secrets(F.col("params")))


def latest_log(log: DataFrame) -> DataFrame:
    """Per object path, the record with the latest ``downloaded_at``, and the record count."""
    rec = F.struct("url", "downloaded_at", "params", "status_code", "bytes_written")
    order = F.struct("downloaded_at", "bytes_written", "status_code", "url")
    return log.groupBy("object_path").agg(
        F.max_by(rec, order).alias("log"),
        F.count(F.lit(1)).alias("log_records"),
        F.min("bytes_written").alias("min_bytes"),
        F.max("bytes_written").alias("max_bytes"),
    )


def catalog_landings(spark: SparkSession, landing_dir: str, run_date=None) -> DataFrame:
    """One row per landed object with its provenance (``has_log`` false if none)."""
    objects = landed_objects(spark, landing_dir, run_date)
    # Log records match by object path whatever run date they carry.
    logs = latest_log(log_records(spark, landing_dir))
    return join_catalog(objects, logs)


def join_catalog(objects: DataFrame, logs: DataFrame) -> DataFrame:
    """Landed objects with their latest log record (from :func:`latest_log`)."""
    j = objects.join(logs, "object_path", "left")
    return j.select(
        "object_path", "dataset", "run_date",
        F.col("log.url").alias("url"),
        F.col("log.downloaded_at").alias("downloaded_at"),
        F.col("log.params").alias("params"),
        F.col("log.status_code").alias("status_code"),
        F.col("log.bytes_written").alias("bytes_written"),
        F.col("log_records").isNotNull().alias("has_log"),
    )


def landing_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Objects whose metadata record is missing, repeated or of the wrong size."""
    objects = landed_objects(spark, landing_dir).select(
        "object_path", F.lit(True).alias("landed"), "actual_bytes"
    )
    logs = latest_log(log_records(spark, landing_dir))
    j = objects.join(logs, "object_path", "full")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    n_logs = F.coalesce(F.col("log_records"), F.lit(0)).cast("bigint")
    size_ok = (
        landed
        & (n_logs > 0)
        & F.coalesce(
            (F.col("min_bytes") == F.col("actual_bytes")) & (F.col("max_bytes") == F.col("actual_bytes")),
            F.lit(False),
        )
    )
    out = j.select(
        "object_path",
        landed.alias("landed"),
        n_logs.alias("log_records"),
        F.col("actual_bytes"),
        size_ok.alias("size_ok"),
    )
    return out.where(~F.col("landed") | (F.col("log_records") != 1) | ~F.col("size_ok"))


# Equivalent SQL (DuckDB dialect) over the landing tables registered as views
# under their own names: objects whose metadata is missing, repeated or of
# the wrong size.
LANDING_INTEGRITY_SQL = """
WITH objects AS (
    SELECT src_file AS object_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS actual_bytes
    FROM complaint_lines GROUP BY src_file
    UNION ALL
    SELECT 'stations/run_date=' || strftime(run_date, '%Y-%m-%d') || '/page_' || CAST(page_id AS VARCHAR) || '.json',
           CAST(strlen(body) AS BIGINT)
    FROM station_pages
    UNION ALL
    SELECT file_name, CAST(strlen(body) AS BIGINT) FROM vehicle_files
),
logs AS (
    SELECT object_path, count(*) AS log_records, min(bytes_written) AS lo, max(bytes_written) AS hi
    FROM landing_log GROUP BY object_path
),
joined AS (
    SELECT coalesce(o.object_path, l.object_path) AS object_path,
           o.object_path IS NOT NULL AS landed,
           CAST(coalesce(l.log_records, 0) AS BIGINT) AS log_records,
           o.actual_bytes,
           coalesce(o.object_path IS NOT NULL AND l.log_records > 0
                    AND l.lo = o.actual_bytes AND l.hi = o.actual_bytes, false) AS size_ok
    FROM objects o FULL OUTER JOIN logs l ON o.object_path = l.object_path
)
SELECT * FROM joined WHERE NOT landed OR log_records <> 1 OR NOT size_ok
"""

# Equivalent SQL (DuckDB dialect): every landed object with its latest log
# record, parameters without the api_key entry.
CATALOG_LANDINGS_SQL = """
WITH objects AS (
    SELECT DISTINCT src_file AS object_path, 'complaints' AS dataset, run_date FROM complaint_lines
    UNION ALL
    SELECT 'stations/run_date=' || strftime(run_date, '%Y-%m-%d') || '/page_' || CAST(page_id AS VARCHAR) || '.json',
           'stations', run_date
    FROM station_pages
    UNION ALL
    SELECT file_name, 'vehicles', run_date FROM vehicle_files
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY object_path
        ORDER BY downloaded_at DESC, bytes_written DESC, status_code DESC, url DESC) AS rn
    FROM landing_log
)
SELECT o.object_path, o.dataset, o.run_date, r.url, r.downloaded_at,
       map_from_entries(list_filter(map_entries(r.params), lambda e: e.key <> 'api_key')) AS params,
       r.status_code, r.bytes_written, r.object_path IS NOT NULL AS has_log
FROM objects o LEFT JOIN ranked r ON r.object_path = o.object_path AND r.rn = 1
"""

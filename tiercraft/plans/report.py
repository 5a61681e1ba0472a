"""Run report: one JSON document per run date.

The report is assembled only from what the runs stored: the landing
catalogue of the date, the silver audits (row counts and null rates) and
the gold table sizes.  Asking for a report recomputes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.contracts import GOLD
from tiercraft.plans.gold import read_sizes
from tiercraft.plans.silver import read_audit
from tiercraft.sources.snapshots import SnapshotNotFound, SnapshotStore

DATASET_ORDER = ("complaints", "stations", "vehicles")
#: How each source was read, for readers of the saved report.
SOURCE_NOTES = {
    "complaints": "tab-separated records; records wider than the file's first one or with broken quotes are skipped",
    "stations": "pages of the station API; failed attempts hold no stations",
    "vehicles": "CSV files, columns matched by name",
}
# Timestamps are saved with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CATALOG_LAYER, CATALOG_TABLE = "catalog", "landings"
REPORT_TABLE = ("reports", "run_report")


def save_catalog(store: SnapshotStore, catalog: DataFrame, run_date: dt.date) -> str:
    """Store the landing catalogue of one run date."""
    rows = catalog.where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    return store.write(rows, CATALOG_LAYER, CATALOG_TABLE, run_date)


CATALOG_SCHEMA = (
    "object_path string, dataset string, url string, downloaded_at timestamp, "
    "params map<string,string>, status_code int, bytes_written bigint, has_log boolean"
)


def read_catalog(store: SnapshotStore, run_date: dt.date) -> DataFrame:
    return store.read(CATALOG_LAYER, CATALOG_TABLE, run_date, CATALOG_SCHEMA)


def _top_rates(rates: Column, k: int = 8) -> Column:
    """The ``k`` highest rates as rounded percentages; ties keep column order."""
    ordered = F.array_sort(
        rates,
        lambda a, b: F.when(a["null_rate"] > b["null_rate"], -1)
        .when(a["null_rate"] < b["null_rate"], 1)
        .otherwise(a["ordinal"] - b["ordinal"]),
    )
    return F.transform(
        F.slice(ordered, 1, k),
        lambda e: F.struct(e["column"].alias("column"), F.round(e["null_rate"] * 100, 4).alias("null_pct")),
    )


def _in_order(entries: Column, name: str, order: tuple[str, ...]) -> Column:
    """Entries (structs with a ``name`` field) sorted by their place in ``order``."""
    ranks = F.array(*[F.lit(x) for x in order])
    keyed = F.transform(entries, lambda e: F.struct(F.array_position(ranks, e[name]).alias("k"), e.alias("e")))
    return F.transform(F.sort_array(keyed), lambda x: x["e"])


def report_frame(spark: SparkSession, store: SnapshotStore, run_date: dt.date) -> DataFrame:
    """The full report row of a run date, output locations included.

    The catalogue, the silver audits and the gold sizes are tagged and
    unioned, then folded into one row by a single aggregate.
    """
    extract = F.struct("object_path", "dataset", "url", "downloaded_at", "status_code", "bytes_written")
    parts = [read_catalog(store, run_date).select(extract.alias("extract"))]
    for d in DATASET_ORDER:
        a = read_audit(store, d, run_date)
        parts.append(a.select(F.struct(
            "dataset", "silver_rows", "duplicates_removed", "dropped_missing_core",
            _top_rates(F.col("null_rates")).alias("top_null_rates_pct"), "output",
            F.lit(SOURCE_NOTES[d]).alias("note"),
        ).alias("silver")))
    parts.append(read_sizes(store, run_date).select(F.struct("gold_table", "rows", "output").alias("gold")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p, allowMissingColumns=True)
    folded = tagged.agg(
        F.sort_array(F.collect_list("extract")).alias("extract"),
        F.collect_list("silver").alias("silver"),
        F.collect_list("gold").alias("gold"),
    )
    return folded.select(
        F.lit(run_date.isoformat()).alias("run_date"),
        F.current_timestamp().alias("generated_at_utc"),
        "extract",
        _in_order(F.col("silver"), "dataset", DATASET_ORDER).alias("silver"),
        _in_order(F.col("gold"), "gold_table", tuple(g.name for g in GOLD)).alias("gold"),
    )


def public_columns(report: DataFrame) -> DataFrame:
    """The report row without storage locations."""
    return report.select(
        "run_date", "generated_at_utc", "extract",
        F.transform("silver", lambda s: F.struct(
            s["dataset"].alias("dataset"), s["silver_rows"].alias("silver_rows"),
            s["duplicates_removed"].alias("duplicates_removed"),
            s["dropped_missing_core"].alias("dropped_missing_core"),
            s["top_null_rates_pct"].alias("top_null_rates_pct"),
        )).alias("silver"),
        F.transform("gold", lambda g: F.struct(
            g["gold_table"].alias("gold_table"), g["rows"].alias("rows")
        )).alias("gold"),
    )


def write_run_report(spark: SparkSession, store: SnapshotStore, run_date: dt.date) -> str:
    """Save the report of ``run_date`` as one JSON document; returns its folder.

    The document replaces the one that an earlier run with ``store`` wrote.
    """
    path = store.write_json(report_frame(spark, store, run_date).coalesce(1), *REPORT_TABLE, run_date,
                            ignoreNullFields=False, timestampFormat=TIMESTAMP_FORMAT)
    store.remove_superseded(store.date_path(*REPORT_TABLE, run_date))
    return path


def current_report(spark: SparkSession, store: SnapshotStore, run_date: dt.date) -> DataFrame:
    """The newest saved report of ``run_date`` (public columns)."""
    path = store.current_version(*REPORT_TABLE, run_date)
    if path is None:
        raise SnapshotNotFound(f"no report for run date {run_date.isoformat()}")
    return read_run_report(spark, path)


REPORT_SCHEMA = (
    "run_date string, generated_at_utc timestamp, "
    "extract array<struct<object_path:string,dataset:string,url:string,downloaded_at:timestamp,"
    "status_code:int,bytes_written:bigint>>, "
    "silver array<struct<dataset:string,silver_rows:bigint,duplicates_removed:bigint,"
    "dropped_missing_core:bigint,top_null_rates_pct:array<struct<column:string,null_pct:double>>,"
    "output:string,note:string>>, "
    "gold array<struct<gold_table:string,rows:bigint,output:string>>"
)


def read_run_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report back (public columns)."""
    return public_columns(
        spark.read.schema(REPORT_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    )

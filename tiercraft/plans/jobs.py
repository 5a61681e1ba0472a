"""Runnable jobs over a landing folder.

Each job takes a Spark session and the folder holding the landing tables
(``complaint_lines``, ``station_pages``, ``vehicle_files``, ``landing_log``)
and returns a DataFrame.  Jobs that process one run date take an optional
``run_date``, by default the latest landed date; jobs that compare two dates
take the two latest.  Jobs that
store tables write into a fresh workspace under the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.contracts import COMPLAINTS, GOLD, STATIONS, VEHICLES
from tiercraft.functions import cleaning as C
from tiercraft.functions.naming import alias_name, snake_name
from tiercraft.operators import aggregates as A
from tiercraft.operators import approx, compare, quality
from tiercraft.operators.dedup import VALID_ROWS, keep_first
from tiercraft.plans import gold, refresh, report, retention, serving, silver
from tiercraft.plans.concurrent import run_all
from tiercraft.session import new_workspace
from tiercraft.sources import catalog as cat
from tiercraft.sources import complaint_file, station_pages, vehicle_csv
from tiercraft.sources.landings import (
    landed_run_dates,
    latest_run_date,
    read_landing,
    two_latest_run_dates,
)
from tiercraft.sources.snapshots import SnapshotStore


def _store(spark: SparkSession, job: str) -> SnapshotStore:
    return SnapshotStore(spark, new_workspace(spark, job))


def _run_date(spark: SparkSession, landing_dir: str, run_date: dt.date | None) -> dt.date:
    """The requested run date, or the latest landed one."""
    return run_date if run_date is not None else latest_run_date(spark, landing_dir)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _lines(spark, landing_dir, run_date=None) -> DataFrame:
    return read_landing(spark, landing_dir, "complaint_lines", run_date)


def _complaint_tokens(spark, landing_dir, run_date=None) -> DataFrame:
    return silver.complaint_tokens(_lines(spark, landing_dir, run_date))


# ------------------------------------------------------------- scanning
def scan_complaint_records(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint lines of the latest landing split into field lists."""
    d = _run_date(spark, landing_dir, run_date)
    return complaint_file.scan_records(_lines(spark, landing_dir, d))


def scan_station_records(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """One row per station element of every page of the latest landing."""
    d = _run_date(spark, landing_dir, run_date)
    pages = read_landing(spark, landing_dir, "station_pages", d)
    return station_pages.scan_elements(pages).select("page_id", "pos", "station")


def scan_vehicle_csv(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """One row per vehicle CSV record of the latest landing: header name to text."""
    d = _run_date(spark, landing_dir, run_date)
    files = read_landing(spark, landing_dir, "vehicle_files", d)
    return vehicle_csv.record_values(vehicle_csv.scan_records(files)).select("file_name", "rec_no", "vals")


def project_complaint_fields(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Kept complaint records named into the twelve silver columns, as raw text; short records read null."""
    d = _run_date(spark, landing_dir, run_date)
    return silver.complaint_fields(_lines(spark, landing_dir, d))


def malformed_record_counts(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Per landed complaint file, lines kept, padded or skipped by reason."""
    return complaint_file.malformed_counts(_lines(spark, landing_dir))


# ------------------------------------------------------------- cleaning
def null_token_fields(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint fields with the null-like tokens turned into null, before any other cleaning."""
    d = _run_date(spark, landing_dir, run_date)
    return _complaint_tokens(spark, landing_dir, d)


def clean_text_fields(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint make, model, state and component trimmed, with 'nan' and 'None' read as null."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d)
    return t.select(
        "src_file", "line_no",
        *[C.clean_text(c).alias(c) for c in ("make", "model", "state", "component")],
    )


def uppercase_match_keys(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint make, model and state upper-cased after cleaning, so sources group and join alike."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d)
    return t.select(
        "src_file", "line_no",
        *[C.upper_key(C.clean_text(c)).alias(c) for c in ("make", "model", "state")],
    )


def coerce_integer_fields(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint model year and counts as 64-bit integers; anything not a whole number is null."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d)
    return t.select(
        "src_file", "line_no",
        *[C.to_int64(c).alias(c) for c in ("model_year", "number_of_injured", "number_of_deaths")],
    )


def normalize_complaint_flags(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Crash and fire flags as 1 or 0, other whole numbers passed through."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d)
    return t.select("src_file", "line_no", C.to_flag("crash").alias("crash"), C.to_flag("fire").alias("fire"))


def parse_received_dates(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint received dates parsed from YYYYMMDD; invalid dates are null."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d)
    return t.select("src_file", "line_no", C.compact_date("received_date").alias("received_date"))


def coerce_measure_fields(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Vehicle economy and CO2 measures as doubles; junk and NaN are null."""
    d = _run_date(spark, landing_dir, run_date)
    texts = silver.vehicle_texts(read_landing(spark, landing_dir, "vehicle_files", d))
    return texts.select(
        "file_name", "rec_no",
        *[C.to_double(c).alias(c) for c in ("city08", "highway08", "comb08", "co2tailpipegpm")],
    )


def project_contract_columns(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Vehicle records reduced to the contract columns, as text, with null tokens applied."""
    d = _run_date(spark, landing_dir, run_date)
    return silver.vehicle_texts(read_landing(spark, landing_dir, "vehicle_files", d))


# ------------------------------------------------------------- naming
def normalize_column_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every raw vehicle header and flattened station key with its clean name.

    Two names of one file or page that get the same clean name stop the job.
    """
    files = read_landing(spark, landing_dir, "vehicle_files")
    headers = files.select(F.lit("vehicles").alias("dataset"), F.col("file_name").alias("part"),
                           F.explode(vehicle_csv.header_fields(F.col("body"))).alias("raw_name"))
    pages = read_landing(spark, landing_dir, "station_pages")
    keys = station_pages.flatten_elements(spark, station_pages.scan_elements(pages))
    keys = keys.select(F.lit("stations").alias("dataset"), F.col("page_id").cast("string").alias("part"),
                       F.col("name").alias("raw_name"))
    names = headers.unionByName(keys).withColumn("clean_name", snake_name(F.col("raw_name")))
    return clean_names(names)


def clean_names(names: DataFrame) -> DataFrame:
    """Distinct ``dataset, raw_name, clean_name``; raises if a ``part`` has one clean name for two raw ones."""
    by_part = names.groupBy("dataset", "part", "clean_name").agg(F.collect_set("raw_name").alias("raw_names"))
    clash = F.concat(F.lit("one column name for "), F.array_join("raw_names", ", "), F.lit(" in "), F.col("part"))
    checked = F.when(F.size("raw_names") > 1, F.raise_error(clash)).otherwise(F.col("raw_names"))
    return by_part.select("dataset", F.explode(checked).alias("raw_name"), "clean_name").distinct()


def rename_column_aliases(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every normalised source column name with the silver column it feeds."""
    names = normalize_column_names(spark, landing_dir)
    silver_name = F.when(
        F.col("dataset") == "vehicles", alias_name("vehicles", F.col("clean_name"))
    ).otherwise(alias_name("stations", F.col("clean_name")))
    return names.withColumn("silver_name", silver_name)


def flatten_station_json(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Station elements flattened to one row per leaf key, values as JSON text."""
    d = _run_date(spark, landing_dir, run_date)
    pages = read_landing(spark, landing_dir, "station_pages", d)
    return station_pages.flatten_elements(spark, station_pages.scan_elements(pages))


# ------------------------------------------------------------- filters
def drop_missing_core(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Station elements that have an id and both coordinates."""
    d = _run_date(spark, landing_dir, run_date)
    rows = silver.station_rows(read_landing(spark, landing_dir, "station_pages", d))
    return rows.na.drop(how="any", subset=list(STATIONS.core)).select(
        "page_id", "pos", "id", "latitude", "longitude"
    )


SCOPE_STATUS = "E"
SCOPE_ACCESS = "public"
SCOPE_FUELS = ("ELEC", "E85", "CNG", "LNG", "LPG", "HY", "BD")


def in_scope(stations: DataFrame) -> DataFrame:
    """Open, public stations of the seven requested fuel types (case-sensitive)."""
    return stations.where(
        (F.col("status_code") == SCOPE_STATUS)
        & (F.col("access_code") == SCOPE_ACCESS)
        & F.col("fuel_type_code").isin(*SCOPE_FUELS)
    )


def filter_station_scope(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver stations within the requested scope: open, public, one of seven fuels."""
    d = _run_date(spark, landing_dir, run_date)
    return in_scope(silver.silver_frame(spark, landing_dir, "stations", d))


def scoped_station_counts(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Stations per state and fuel type within the requested scope."""
    d = _run_date(spark, landing_dir, run_date)
    scoped = in_scope(silver.silver_frame(spark, landing_dir, "stations", d))
    return scoped.groupBy("state", "fuel_type_code").agg(F.count(F.lit(1)).alias("station_count"))


# ------------------------------------------------------------- dedup
def dedup_keep_first(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The first raw record of each complaint number in file order."""
    d = _run_date(spark, landing_dir, run_date)
    t = _complaint_tokens(spark, landing_dir, d).select("odi_number", "src_file", "line_no")
    return keep_first(t, ["odi_number"], ["src_file", "line_no"])


def duplicate_key_count(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rows keep-first removes, per dataset (rows entering dedup minus silver rows)."""
    d = _run_date(spark, landing_dir, run_date)
    out = None
    for ds in refresh.DATASETS:
        typed = silver.typed_rows(spark, landing_dir, ds, d)
        deduped = silver.deduplicate(typed, ds)
        agg = deduped.agg(
            (F.coalesce(F.sum(VALID_ROWS), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows")
        ).select(F.lit(ds).alias("dataset"), "duplicate_rows")
        out = agg if out is None else out.unionByName(agg)
    return out


# ------------------------------------------------------------- silver
def _ingest(spark: SparkSession, landing_dir: str, dataset: str, run_date: dt.date | None = None) -> DataFrame:
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, f"ingest_{dataset}")
    silver.ingest(spark, store, landing_dir, dataset, d)
    return silver.read_silver(store, dataset, d)


def ingest_complaints_silver(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Build and store the silver complaint table of a landing; returns it as stored."""
    return _ingest(spark, landing_dir, "complaints", run_date)


def ingest_stations_silver(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Build and store the silver station table of a landing; returns it as stored."""
    return _ingest(spark, landing_dir, "stations", run_date)


def ingest_vehicles_silver(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Build and store the silver vehicle table of a landing; returns it as stored."""
    return _ingest(spark, landing_dir, "vehicles", run_date)


def require_contract_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per dataset and landing, the contract columns no record supplies (empty when complete)."""
    out = None
    for ds in refresh.DATASETS:
        m = silver.missing_columns_by_date(spark, landing_dir, ds)
        out = m if out is None else out.unionByName(m)
    return out


def silver_null_rates(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Null fraction of every silver column, per dataset."""
    d = _run_date(spark, landing_dir, run_date)
    out = None
    for ds in refresh.DATASETS:
        r = quality.null_rates(silver.silver_frame(spark, landing_dir, ds, d), ds)
        out = r if out is None else out.unionByName(r)
    return out.select("dataset", "column", F.col("ordinal").cast("int"), "null_rate")


def top_null_rates(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The eight highest silver null rates per dataset, as rounded percentages."""
    return quality.top_null_rates(silver_null_rates(spark, landing_dir, run_date))


def silver_row_audit(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Per dataset: parsed rows split into silver, duplicate and dropped rows."""
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, "silver_row_audit")
    refresh.refresh_silver(spark, store, landing_dir, d)
    out = None
    for ds in refresh.DATASETS:
        a = silver.read_audit(store, ds, d).select(
            "dataset", "parsed_rows", "silver_rows", "duplicates_removed", "dropped_missing_core"
        )
        out = a if out is None else out.unionByName(a)
    return out


# ------------------------------------------------------------- gold
def _gold_job(spark: SparkSession, landing_dir: str, table: str, datasets: tuple[str, ...],
              run_date: dt.date | None = None) -> DataFrame:
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, table)
    refresh.refresh_silver(spark, store, landing_dir, d, datasets)
    gold.build_gold(spark, store, d, (table,))
    return gold.read_gold(store, table, d)


def complaints_by_make_model_year(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint, crash, fire, injury and death totals per model; stored as a gold snapshot."""
    return _gold_job(spark, landing_dir, "complaints_by_make_model_year", ("complaints",), run_date)


def stations_by_state_fuel(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Stations per state and fuel type code; stored as a gold snapshot."""
    return _gold_job(spark, landing_dir, "stations_by_state_fuel", ("stations",), run_date)


def fuel_economy_by_make_year(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Mean economy and CO2 per vehicle year and make; stored as a gold snapshot."""
    return _gold_job(spark, landing_dir, "fuel_economy_by_make_year", ("vehicles",), run_date)


def vehicle_trends(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaints per model with the model's mean economy and CO2; stored as a gold snapshot."""
    return _gold_job(spark, landing_dir, "vehicle_trends", ("complaints", "vehicles"), run_date)


def fuel_economy_by_model(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Mean combined economy and CO2 per model year, make and model (the vehicle side of trends)."""
    d = _run_date(spark, landing_dir, run_date)
    return A.fuel_economy_by_model(silver.silver_frame(spark, landing_dir, "vehicles", d))


def complaint_counts_by_model(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaints per model year, make and model (the complaint side of trends)."""
    d = _run_date(spark, landing_dir, run_date)
    return A.complaint_counts_by_model(silver.silver_frame(spark, landing_dir, "complaints", d))


def build_gold_layer(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Silver for the latest date, then the four gold tables and their sizes."""
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, "build_gold_layer")
    refresh.refresh_silver(spark, store, landing_dir, d)
    gold.build_gold(spark, store, d)
    return gold.read_sizes(store, d).select("gold_table", "rows")


def gold_table_sizes(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Row count of each stored gold table of one date."""
    return build_gold_layer(spark, landing_dir, run_date)


def gold_key_violations(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Gold key values that repeat or have a null part, which a keyed table would reject."""
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, "gold_key_violations")
    refresh.refresh_run_date(spark, store, landing_dir, d)
    out = None
    for g in GOLD:
        v = quality.key_violations(gold.read_gold(store, g.name, d), g.name, g.key)
        out = v if out is None else out.unionByName(v)
    return out


# ------------------------------------------------------------- refresh
def refresh_run_date(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Rebuild silver then gold for one date; returns the rows of every table written."""
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, "refresh_run_date")
    return refresh.as_frame(spark, refresh.refresh_run_date(spark, store, landing_dir, d))


def backfill_run_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh every landed run date, oldest first; returns the tables written.  Failures are logged."""
    store = _store(spark, "backfill_run_dates")
    results = refresh.backfill(spark, store, landing_dir)
    rows = [(d, t.layer, t.table_name, t.rows) for d, t in results if isinstance(t, refresh.TableWritten)]
    return spark.createDataFrame(rows, "run_date date, layer string, table_name string, rows bigint")


def _trends_for(spark: SparkSession, store: SnapshotStore, landing_dir: str, d: dt.date) -> None:
    """Silver complaints and vehicles, then vehicle_trends, for one run date."""
    refresh.refresh_silver(spark, store, landing_dir, d, ("complaints", "vehicles"))
    gold.build_gold(spark, store, d, ("vehicle_trends",))


def trends_across_run_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """vehicle_trends of every landed date, read together with their run dates."""
    store = _store(spark, "trends_across_run_dates")
    run_all([(lambda d=d: _trends_for(spark, store, landing_dir, d)) for d in landed_run_dates(spark, landing_dir)])
    return store.read_all("gold", "vehicle_trends", gold.gold_contract("vehicle_trends").schema)


def reconcile_complaint_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaint totals per run date from raw records through silver to gold."""
    store = _store(spark, "reconcile_complaint_counts")
    dates = sorted({r.run_date for r in _lines(spark, landing_dir).select("run_date").distinct().collect()})
    def build(d: dt.date) -> None:
        refresh.refresh_silver(spark, store, landing_dir, d, ("complaints", "vehicles"))
        gold.build_gold(spark, store, d, ("complaints_by_make_model_year", "vehicle_trends"))

    run_all([(lambda d=d: build(d)) for d in dates])
    # Each source contributes (run_date, metric, value) rows; one grouped
    # aggregate then lays the metrics of a date side by side.
    def values(frame: DataFrame, **metrics) -> DataFrame:
        pairs = [F.struct(F.lit(n).alias("metric"), v.cast("bigint").alias("value")) for n, v in metrics.items()]
        return frame.select("run_date", F.explode(F.array(*pairs)).alias("m")).select("run_date", "m.*")

    def stored(table: str) -> DataFrame:
        return store.read_all("gold", table, gold.gold_contract(table).schema)

    one, total = F.lit(1), F.col("complaint_count")
    metrics = (
        values(store.read_all("audit", "silver_complaints", silver.AUDIT_SCHEMA), kept_records=F.col("parsed_rows"))
        .union(values(store.read_all("silver", "complaints", COMPLAINTS.schema),
                      silver_keys=F.col("odi_number").isNotNull()))
        .union(values(stored("complaints_by_make_model_year"), gold_total=total, gold_groups=one))
        .union(values(stored("vehicle_trends"), trends_total=total, trends_groups=one))
    )
    names = ["kept_records", "silver_keys", "gold_total", "trends_total", "gold_groups", "trends_groups"]
    out = metrics.groupBy("run_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == n, F.col("value"))), F.lit(0)).cast("bigint").alias(n)
        for n in names
    ])
    consistent = (
        (F.col("silver_keys") == F.col("gold_total"))
        & (F.col("gold_total") == F.col("trends_total"))
        & (F.col("gold_groups") == F.col("trends_groups"))
    )
    return out.select(
        "run_date", "kept_records", "silver_keys", "gold_total", "trends_total",
        "gold_groups", "trends_groups", consistent.alias("consistent"),
    )


# ------------------------------------------------------------- comparisons
def snapshot_diff_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaint numbers added, removed or changed between the two latest silver snapshots."""
    old, new = two_latest_run_dates(spark, landing_dir)
    store = _store(spark, "snapshot_diff_complaints")
    run_all([(lambda d=d: silver.ingest(spark, store, landing_dir, "complaints", d)) for d in (old, new)])
    return compare.snapshot_changes(
        silver.read_silver(store, "complaints", old),
        silver.read_silver(store, "complaints", new),
        ["odi_number"],
    )


def trend_changes_between_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """vehicle_trends groups that appeared, vanished or changed between the two latest dates."""
    old, new = two_latest_run_dates(spark, landing_dir)
    store = _store(spark, "trend_changes_between_runs")
    run_all([(lambda d=d: _trends_for(spark, store, landing_dir, d)) for d in (old, new)])
    return compare.trend_changes(
        gold.read_gold(store, "vehicle_trends", old), gold.read_gold(store, "vehicle_trends", new)
    )


# ------------------------------------------------------------- snapshots
def complaint_late_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per make, complaints new in the latest landing although received before the one before it.

    They are missing from every earlier landing, so counts by received date
    taken then were too low.
    """
    earlier, later = two_latest_run_dates(spark, landing_dir)
    before = [d for d in landed_run_dates(spark, landing_dir) if d <= earlier]
    known = None
    for d in before:
        numbers = silver.silver_frame(spark, landing_dir, "complaints", d).select("odi_number")
        known = numbers if known is None else known.union(numbers)
    new = silver.silver_frame(spark, landing_dir, "complaints", later).select("odi_number", "make", "received_date")
    late = new.where(F.col("odi_number").isNotNull() & (F.col("received_date") < F.lit(earlier)))
    return late.join(known, "odi_number", "left_anti").groupBy("make").agg(
        F.count("*").alias("late_complaints"),
        F.min("received_date").alias("first_received"),
        F.max("received_date").alias("last_received"),
    )


#: Drive types that vehicle models end in and complaint models leave out.
DRIVE_SUFFIXES = ("AWD", "FWD", "RWD", "2WD", "4WD")


def trends_unmatched_models(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaint models without economy figures that a vehicle model matches but for its drive suffix."""
    key = ["model_year", "make", "model"]
    complaints = complaint_counts_by_model(spark, landing_dir, run_date).na.drop(subset=key)
    vehicles = fuel_economy_by_model(spark, landing_dir, run_date).select(*key)
    suffix = rf" (?:{'|'.join(DRIVE_SUFFIXES)})$"
    bare = vehicles.where(F.col("model").rlike(suffix)).select(
        "model_year", "make", F.regexp_replace("model", suffix, "").alias("model"), F.col("model").alias("vehicle_model"))
    candidates = bare.groupBy(*key).agg(F.array_sort(F.collect_set("vehicle_model")).alias("vehicle_models"))
    return complaints.join(vehicles, key, "left_anti").join(candidates, key).select(*key, "complaint_count", "vehicle_models")


def write_dated_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store silver vehicles for the previous date, the latest, then the latest again."""
    old, new = two_latest_run_dates(spark, landing_dir)
    store = _store(spark, "write_dated_snapshot")
    for d in (old, new, new):
        store.write(silver.silver_frame(spark, landing_dir, "vehicles", d), "tables", "vehicles", d)
    return store.read_all("tables", "vehicles", VEHICLES.schema)


def read_dated_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store silver stations for two dates and read back the latest."""
    old, new = two_latest_run_dates(spark, landing_dir)
    store = _store(spark, "read_dated_snapshot")
    for d in (old, new):
        store.write(silver.silver_frame(spark, landing_dir, "stations", d), "tables", "stations", d)
    return store.read("tables", "stations", new, STATIONS.schema)


# ------------------------------------------------------------- serving
def merge_upsert_trends(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Upsert the latest vehicle_trends into a serving table holding the previous one."""
    old, new = two_latest_run_dates(spark, landing_dir)
    store = _store(spark, "merge_upsert_trends")
    run_all([(lambda d=d: _trends_for(spark, store, landing_dir, d)) for d in (old, new)])
    for d in (old, new):
        serving.upsert_table(spark, store, "vehicle_trends", gold.read_gold(store, "vehicle_trends", d))
    return serving.current_serving(store, "vehicle_trends")


def _load_two_dates(spark: SparkSession, landing_dir: str, store: SnapshotStore):
    old, new = two_latest_run_dates(spark, landing_dir)
    run_all([(lambda d=d: refresh.refresh_run_date(spark, store, landing_dir, d)) for d in (old, new)])
    serving.load_gold(spark, store, old)
    return old, new


def load_gold_serving(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the previous date's gold, then the latest's; report the second load."""
    store = _store(spark, "load_gold_serving")
    old, new = _load_two_dates(spark, landing_dir, store)
    return serving.as_frame(spark, serving.load_gold(spark, store, new))


def serving_table_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the two latest dates, then list every version of each serving table and what its load changed."""
    store = _store(spark, "serving_table_history")
    old, new = _load_two_dates(spark, landing_dir, store)
    serving.load_gold(spark, store, new)
    return _union(serving.table_history(spark, store, g.name) for g in GOLD)


def restore_serving_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the two latest dates, then take the second load back from every serving table."""
    store = _store(spark, "restore_serving_tables")
    old, new = _load_two_dates(spark, landing_dir, store)
    serving.load_gold(spark, store, new)
    return serving.restore_tables(spark, store, old)


def remove_superseded_versions(spark: SparkSession, landing_dir: str, keep: int = 1) -> DataFrame:
    """Refresh and load two dates, the latest refreshed twice, then delete the versions that were replaced.

    Returns per table, and run date for silver and gold, how many versions remain
    and the rows of the current one.
    """
    store = _store(spark, "remove_superseded_versions")
    old, new = two_latest_run_dates(spark, landing_dir)
    run_all([(lambda d=d: refresh.refresh_run_date(spark, store, landing_dir, d)) for d in (old, new)])
    refresh.refresh_run_date(spark, store, landing_dir, new)
    for d in (old, new):
        serving.load_gold(spark, store, d)
    return retention.remove_superseded(store, keep)


# ------------------------------------------------------------- catalogue and report
def catalog_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalogue every landed object; stored per run date with the landing."""
    store = _store(spark, "catalog_landings")
    catalog = cat.catalog_landings(spark, landing_dir)
    # Computed once, then stored per date.
    whole = store.write_version(catalog, report.CATALOG_LAYER, "all_dates")
    catalog = spark.read.schema(catalog.schema).parquet(whole)
    run_all([(lambda d=d: report.save_catalog(store, catalog, d)) for d in landed_run_dates(spark, landing_dir)])
    return store.read_all(report.CATALOG_LAYER, report.CATALOG_TABLE, report.CATALOG_SCHEMA).select(
        "object_path", "dataset", "run_date", "url", "downloaded_at", "params",
        "status_code", "bytes_written", "has_log",
    )


def landing_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed objects whose metadata record is missing, repeated or of the wrong size."""
    return cat.landing_integrity(spark, landing_dir)


STEPS = ("catalog", "silver", "gold", "load", "report")


def daily(spark: SparkSession, store: SnapshotStore, landing_dir: str, run_date: dt.date,
          steps: tuple[str, ...] = STEPS) -> str | None:
    """The scheduled run for one date; selected steps always run in the order of ``STEPS``."""
    chosen = [s for s in STEPS if s in set(steps)]
    path = None
    for s in chosen:
        if s == "catalog":
            report.save_catalog(store, cat.catalog_landings(spark, landing_dir, run_date), run_date)
        elif s == "silver":
            refresh.refresh_silver(spark, store, landing_dir, run_date)
        elif s == "gold":
            refresh.refresh_gold(spark, store, run_date)
        elif s == "load":
            serving.load_gold(spark, store, run_date)
        elif s == "report":
            path = report.write_run_report(spark, store, run_date)
    return path


def write_run_report(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Catalogue, silver, gold and the saved run report of one date; returns the report row."""
    d = _run_date(spark, landing_dir, run_date)
    store = _store(spark, "write_run_report")
    path = daily(spark, store, landing_dir, d, ("catalog", "silver", "gold", "report"))
    return report.read_run_report(spark, path)


def daily_run(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None,
              steps: tuple[str, ...] = STEPS) -> DataFrame:
    """Daily run of one date after the landed date before it, if any, was loaded.

    Returns the report row, or no row when ``steps`` leaves the report out.
    """
    store = _store(spark, "daily_run")
    d = _run_date(spark, landing_dir, run_date)
    for earlier in [x for x in landed_run_dates(spark, landing_dir) if x < d][-1:]:
        daily(spark, store, landing_dir, earlier)
    if daily(spark, store, landing_dir, d, steps) is None:
        return report.public_columns(spark.createDataFrame([], report.REPORT_SCHEMA))
    return report.current_report(spark, store, d)


# ------------------------------------------------------------- estimates
def approx_distinct_complaints_by_make(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct complaint numbers per make over every landing."""
    t = _complaint_tokens(spark, landing_dir)
    return approx.distinct_per_group(
        t.select(C.upper_key(C.clean_text("make")).alias("make"), "odi_number"),
        "make", "odi_number", "distinct_complaints",
    )


def approx_mpg_quantiles_by_make(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Exact count and estimated median and 90th percentile of combined economy per make."""
    d = _run_date(spark, landing_dir, run_date)
    v = silver.silver_frame(spark, landing_dir, "vehicles", d).where(F.col("comb08").isNotNull())
    return approx.quantiles_per_group(v, "make", "comb08", {"p50": 0.5, "p90": 0.9})

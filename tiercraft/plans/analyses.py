"""Analyses of the cleaned landings, and the records that cleaning rejects.

Like the jobs in ``jobs.py``, each takes a Spark session and the landing folder,
and works on the latest landed date unless told another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.contracts import STATIONS, VEHICLES, TableContract
from tiercraft.functions import cleaning
from tiercraft.operators import frequent_sets, series
from tiercraft.operators.distinctive import distinctive_words
from tiercraft.operators.history import unbroken_runs
from tiercraft.operators.nearest import nearest_in_group
from tiercraft.plans import refresh, silver
from tiercraft.plans.jobs import filter_station_scope
from tiercraft.session import new_workspace, store_table
from tiercraft.sources import complaint_file, station_pages, vehicle_csv
from tiercraft.sources import downloads as downloaded
from tiercraft.sources.catalog import page_path
from tiercraft.sources.landings import dataset_run_dates, latest_run_date, read_dataset_landing
from tiercraft.sources.snapshots import SnapshotStore


def complaint_components(spark: SparkSession, landing_dir: str, day: dt.date) -> DataFrame:
    """``odi_number, make, model, model_year, received_date, component``: a row for each component of a complaint.

    A complaint has one record per component.  Its make, model, year and date come
    from the first record, its components from all of them.
    """
    records = silver.complaint_tokens(read_dataset_landing(spark, landing_dir, "complaints", day))
    typed = silver.type_complaints(records).where(F.col("odi_number").isNotNull())
    # Components sit in structs because collect_set leaves out plain nulls.
    complaints = typed.groupBy("odi_number").agg(
        F.min_by(F.struct("make", "model", "model_year", "received_date"), F.struct("src_file", "line_no")).alias("first"),
        F.collect_set(F.struct("component")).alias("components"),
    )
    return complaints.select("odi_number", "first.*", F.inline("components"))


def component_complaints(spark: SparkSession, landing_dir: str, day: dt.date) -> DataFrame:
    """The dated rows of :func:`complaint_components`."""
    return complaint_components(spark, landing_dir, day).where(F.col("received_date").isNotNull())


def component_complaint_trends(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Complaints per make, model, component and month, with the monthly average of the year before."""
    complaints = component_complaints(spark, landing_dir, run_date or latest_run_date(spark, landing_dir))
    monthly = complaints.withColumn("month", F.trunc("received_date", "month")).groupBy("make", "model", "component", "month").agg(F.count(F.lit(1)).alias("complaints"))
    month_number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("make", "model", "component").orderBy(month_number).rangeBetween(-12, -1)
    average = F.coalesce(F.sum("complaints").over(year_before), F.lit(0)) / F.lit(12.0)
    return monthly.select("make", "model", "component", "month", "complaints", average.alias("prior_year_avg"))


def complaint_bursts(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None, gap_days: int = 30) -> DataFrame:
    """Runs of two or more complaints about one component of a model, each at most ``gap_days`` after the one before."""
    complaints = component_complaints(spark, landing_dir, run_date or latest_run_date(spark, landing_dir))
    group = ["make", "model", "component"]
    runs = series.runs_without_gap(complaints, group, "received_date", gap_days).where("rows > 1")
    return runs.select(*group, F.col("first").alias("first_received"), F.col("last").alias("last_received"),
                       F.col("rows").alias("complaints"))


def complaint_shift_month(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Per make and model, the month from which its monthly complaints ran at a different level.

    The series starts with the first complaint and ends before the month of the run date.
    """
    day = run_date or latest_run_date(spark, landing_dir)
    end = day.replace(day=1)
    complaints = silver.silver_frame(spark, landing_dir, "complaints", day).where(F.col("received_date") < F.lit(end))
    complete = complaints.na.drop(subset=["odi_number", "make", "model", "received_date"])
    return series.level_shift(complete, ["make", "model"], "received_date", end).withColumnRenamed("month", "shift_month")


def component_sets(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None, least: int = 3) -> DataFrame:
    """Sets of components that at least ``least`` complaints report together, and more than chance explains."""
    day = run_date or latest_run_date(spark, landing_dir)
    records = silver.complaint_tokens(read_dataset_landing(spark, landing_dir, "complaints", day))
    reported = records.select("odi_number", cleaning.clean_text("component").alias("component")).na.drop()
    sets = frequent_sets.sets_above_chance(store_table(reported.distinct(), "reported-components"), "odi_number", "component", least)
    return sets.select(F.col("items").alias("components"), F.col("baskets").alias("complaints"), "expected")


def distinctive_complaint_words(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Per make, the twenty words that set its complaint summaries apart from those of other makes."""
    day = run_date or latest_run_date(spark, landing_dir)
    store = SnapshotStore(spark, new_workspace(spark, "distinctive_complaint_words"))
    silver.ingest(spark, store, landing_dir, "complaints", day)
    words = distinctive_words(silver.read_silver(store, "complaints", day).select("make", "summary"), "make", "summary")
    return words.withColumnRenamed("rows", "complaints")


def nearest_same_fuel_station(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Per open public station, the distance in km to the nearest other one with the same fuel.

    Stations with impossible coordinates are left out.
    """
    stations = filter_station_scope(spark, landing_dir, run_date)
    placed = stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    # Adding zero turns -0.0 into 0.0, so that equal coordinates also join.
    points = placed.select("id", "fuel_type_code", "state", *[(F.col(c) + 0.0).alias(c) for c in ("latitude", "longitude")])
    return nearest_in_group(spark, points, "fuel_type_code").select("id", "fuel_type_code", "state", "nearest_km")


def station_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every state a station was in across all landings, with the dates between which it held.

    The history is built from the stored snapshot of each date and stored itself, so
    landing a date again replaces that date's part and changes nothing else.
    """
    store = SnapshotStore(spark, new_workspace(spark, "station_history"))
    dates = sorted(dataset_run_dates(spark, landing_dir)["stations"])
    for d in dates:
        refresh.refresh_silver(spark, store, landing_dir, d, ("stations",))
    history = unbroken_runs(store.read_all("silver", "stations", STATIONS.schema), "id", dates)
    store.write_version(history, "history", "stations")
    return store.read_current("history", "stations", history.schema)


def _missing_core(typed: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that lack a core column, with the names of those they lack."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in contract.core]), lambda c: c.isNotNull())
    return typed.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)


def quarantined(spark: SparkSession, landing_dir: str, run_date: dt.date) -> DataFrame:
    """Records of one landing that never reach deduplication, with place, reason and raw content."""
    lines = complaint_file.classify_lines(read_dataset_landing(spark, landing_dir, "complaints", run_date))
    complaints = lines.where(F.col("status").isin("too_wide", "bad_quote")).select(
        F.lit("complaints").alias("dataset"), F.col("src_file").alias("object_path"), F.col("line_no").alias("position"),
        F.col("status").alias("reason"), F.lit(None).cast("array<string>").alias("missing_columns"),
        F.col("line").alias("content"))

    elements = station_pages.scan_elements(read_dataset_landing(spark, landing_dir, "stations", run_date))
    rejected = _missing_core(silver.type_stations(silver.station_texts(elements)), STATIONS)
    stations = rejected.select("page_id", "pos", "missing_columns").join(elements, ["page_id", "pos"]).select(
        F.lit("stations").alias("dataset"), page_path(F.col("run_date"), F.col("page_id")).alias("object_path"),
        F.col("pos").cast("bigint").alias("position"), F.lit("missing_core").alias("reason"), "missing_columns",
        F.col("station").alias("content"))

    files = read_dataset_landing(spark, landing_dir, "vehicles", run_date)
    values = vehicle_csv.record_values(vehicle_csv.scan_records(files))
    rejected = _missing_core(silver.vehicle_rows(files), VEHICLES)
    vehicles = rejected.select("file_name", "rec_no", "missing_columns").join(values, ["file_name", "rec_no"]).select(
        F.lit("vehicles").alias("dataset"), F.col("file_name").alias("object_path"), F.col("rec_no").alias("position"),
        F.lit("missing_core").alias("reason"), "missing_columns",
        F.to_json("vals", {"ignoreNullFields": "false"}).alias("content"))
    return complaints.unionByName(stations).unionByName(vehicles)


def quarantine_rejected_records(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Store every record that cleaning rejects, with its raw content; returns place and reason."""
    day = run_date or latest_run_date(spark, landing_dir)
    store = SnapshotStore(spark, new_workspace(spark, "quarantine"))
    records = quarantined(spark, landing_dir, day)
    store.write(records, "quarantine", "records", day)
    return store.read("quarantine", "records", day, records.schema).drop("content")


def land_raw_downloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the downloads of ``raw_downloads`` in fresh landing tables; returns their records.

    Records without text are downloads that could not be read.
    """
    workspace = new_workspace(spark, "land_raw_downloads")
    downloads = spark.read.schema(downloaded.DOWNLOADS_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/raw_downloads.parquet")
    store = SnapshotStore(spark, workspace)
    store.write_version(downloaded.read_records(downloads), "downloads", "records")
    records = store.read_current("downloads", "records", downloaded.RECORDS_SCHEMA)
    downloaded.land(spark, f"{workspace}/landings", downloads, records)
    return records

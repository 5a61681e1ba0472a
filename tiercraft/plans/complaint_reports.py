"""Reports over complaint numbers: drill-down totals, incidents reported twice, and a search in summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.contracts import COMPLAINT_FIELD_POSITIONS
from tiercraft.functions import cleaning
from tiercraft.operators import word_index
from tiercraft.operators.approx import distinct_by_level, distinct_sketches
from tiercraft.plans import silver
from tiercraft.plans.analyses import complaint_components
from tiercraft.session import new_workspace
from tiercraft.sources import complaint_file
from tiercraft.sources.landings import dataset_run_dates, latest_run_date, read_dataset_landing
from tiercraft.sources.snapshots import SnapshotStore

#: From the widest group to the narrowest.
ROLLUP_LEVELS = ("make", "model", "model_year", "component")

#: Places of the fields that tell one incident from another.
INCIDENT_FIELDS = {"partial_vin": 14, "failure_date": 7, "city": 12, "state": 13}

SEARCH_PHRASES = ("smoke under hood", "rolled away", "steering wheel locked")


def add_to_rollup(spark: SparkSession, store: SnapshotStore, landing_dir: str, run_date: dt.date) -> None:
    """Store what one landing adds to the rollup; other landings are not read."""
    parts = complaint_components(spark, landing_dir, run_date)
    store.write(distinct_sketches(parts, ROLLUP_LEVELS, "odi_number"), "rollup", "complaints", run_date)


def read_rollup(store: SnapshotStore) -> DataFrame:
    """Distinct complaints at every level, per stored landing and, with a null ``run_date``, over all of them."""
    return distinct_by_level(store.read_all("rollup", "complaints"), "run_date", ROLLUP_LEVELS, "complaints")


def complaint_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct complaints from all makes down to single components, per landing and over all landings."""
    store = SnapshotStore(spark, new_workspace(spark, "complaint_rollup"))
    for day in sorted(dataset_run_dates(spark, landing_dir)["complaints"]):
        add_to_rollup(spark, store, landing_dir, day)
    return read_rollup(store)


def repeated_incidents(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Incidents reported under several complaint numbers: same partial VIN, failure date, city and state.

    A complaint that lacks one of the four is never listed.
    """
    day = run_date or latest_run_date(spark, landing_dir)
    records = complaint_file.scan_records(read_dataset_landing(spark, landing_dir, "complaints", day))
    fields = {name: cleaning.null_tokens(F.get("fields", F.lit(at))) for name, at in INCIDENT_FIELDS.items()}
    typed = {name: cleaning.compact_date(c) if name == "failure_date" else cleaning.upper_key(cleaning.clean_text(c))
             for name, c in fields.items()}
    number = cleaning.null_tokens(F.get("fields", F.lit(COMPLAINT_FIELD_POSITIONS["odi_number"])))
    reports = records.select("src_file", "line_no", number.alias("odi_number"), F.struct(*[c.alias(n) for n, c in typed.items()]).alias("incident"))
    first = reports.where(F.col("odi_number").isNotNull()).groupBy("odi_number").agg(
        F.min_by("incident", F.struct("src_file", "line_no")).alias("incident"))
    whole = first.select("odi_number", "incident.*").na.drop().where("partial_vin != '' AND city != '' AND state != ''")
    incidents = whole.groupBy(*INCIDENT_FIELDS).agg(F.array_sort(F.collect_list("odi_number")).alias("odi_numbers"))
    return incidents.where(F.size("odi_numbers") > 1)


def complaint_search(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None,
                     phrases: tuple[str, ...] = SEARCH_PHRASES, top: int = 20) -> DataFrame:
    """Index the complaint summaries of a landing, then list the best matches of each phrase."""
    day = run_date or latest_run_date(spark, landing_dir)
    store = SnapshotStore(spark, new_workspace(spark, "complaint_search"))
    complaints = silver.silver_frame(spark, landing_dir, "complaints", day)
    word_index.build_index(store, complaints, "odi_number", "summary", day)
    return word_index.search(spark, store, list(phrases), day, top).withColumnRenamed("key", "odi_number")

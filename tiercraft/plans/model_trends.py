"""vehicle_trends for complaint models that no vehicle model equals, or not in their own year.

Like the jobs in ``jobs.py``, each takes a Spark session and the landing folder,
and works on the latest landed date unless told another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.operators import aggregates as A
from tiercraft.operators.joins import null_safe_join
from tiercraft.operators.similar_names import similar_names
from tiercraft.plans import jobs, silver
from tiercraft.session import store_table
from tiercraft.sources.landings import latest_run_date

#: Most typing errors in a name, and characters of the name for each of them.
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5


def short_model(model: Column) -> Column:
    """A model name without its drive suffix, white space, hyphens, commas and full stops."""
    bare = F.regexp_replace(model, rf" (?:{'|'.join(jobs.DRIVE_SUFFIXES)})$", "")
    return F.regexp_replace(bare, r"(?U)[\s\x1c-\x1f,.\-]+", "")


def match_models(complaints: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Complaint groups with the vehicle models whose names come closest, and the means over their vehicles.

    ``complaints`` has one row per model year, make and model, ``vehicles`` one per
    vehicle.  An equal name matches alone.  Otherwise names are shortened, must have
    the same digits in the same order, and may differ by one edit for each
    CHARACTERS_PER_EDIT characters, MOST_EDITS at most.  Of these, the closest match.
    """
    key = list(A.MODEL_KEY)
    measures = vehicles.groupBy(F.col("year").alias("model_year"), "make", "model").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in ("comb08", "co2tailpipegpm") for f in (F.sum, F.count)])

    def shortened(rows: DataFrame) -> DataFrame:
        short = rows.select(*key, short_model(F.col("model")).alias("short"))
        return short.withColumn("digits", F.regexp_replace("short", "[^0-9]", ""))

    # Stored, since each is read several times below.
    models = store_table(measures, "vehicle-models")
    asked = complaints.select(*key).na.drop()
    equal = asked.join(models.select(*key), key).select(*key, F.col("model").alias("vehicle_model"), F.lit(0).cast("bigint").alias("edits"))
    open_ = shortened(asked.join(models, key, "left_anti"))
    known = shortened(models)
    group = ["model_year", "make", "digits"]
    allowed = F.least(F.floor(F.char_length("short") / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS))
    pairs = similar_names(open_, known, group, "short", allowed, MOST_EDITS)
    close = open_.join(pairs.withColumnRenamed("left_name", "short"), [*group, "short"]).join(
        known.select(*group, F.col("short").alias("right_name"), F.col("model").alias("vehicle_model")), [*group, "right_name"])
    least = F.min("edits").over(Window.partitionBy(*key))
    closest = close.withColumn("least", least).where(F.col("edits") == F.col("least"))
    matches = equal.unionByName(closest.select(*equal.columns))

    def mean(column: str) -> Column:
        return F.sum(f"sum_{column}") / F.nullif(F.sum(f"count_{column}"), F.lit(0))

    figures = matches.join(models.withColumnRenamed("model", "vehicle_model"), ["model_year", "make", "vehicle_model"]).groupBy(*key).agg(
        F.array_sort(F.collect_set("vehicle_model")).alias("matched_models"), F.min("edits").alias("edits"),
        mean("comb08").alias("avg_comb_mpg"), mean("co2tailpipegpm").alias("avg_co2_gpm"))
    return null_safe_join(complaints, figures, key, "left")


def trends_fuzzy_models(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """vehicle_trends with figures also for models whose names have typing errors, other punctuation or a drive suffix."""
    day = run_date or latest_run_date(spark, landing_dir)
    complaints = store_table(jobs.complaint_counts_by_model(spark, landing_dir, day), "complaint-models")
    return match_models(complaints, silver.silver_frame(spark, landing_dir, "vehicles", day))


def nearest_earlier_year(complaints: DataFrame, figures: DataFrame) -> DataFrame:
    """Complaint groups with the figures of the newest model year up to their own that has any.

    Both sides are laid in one order by year, and each complaint group looks back to
    the last figures before it.  So no years are joined by range.
    """
    known = figures.where("avg_comb_mpg IS NOT NULL OR avg_co2_gpm IS NOT NULL").na.drop(subset=list(A.MODEL_KEY))
    row = F.struct(F.col("model_year").alias("figures_year"), "avg_comb_mpg", "avg_co2_gpm")
    line = known.select(*A.MODEL_KEY, row.alias("figures"), F.lit(None).cast("bigint").alias("complaint_count"), F.lit(0).alias("turn"))
    asked = complaints.select(*A.MODEL_KEY, F.lit(None).cast(line.schema["figures"].dataType).alias("figures"), "complaint_count",
                              F.lit(1).alias("turn"))
    back = Window.partitionBy("make", "model").orderBy(F.col("model_year").asc_nulls_first(), "turn")
    found = line.unionByName(asked).withColumn("figures", F.last("figures", ignorenulls=True).over(back))
    return found.where("turn = 1").select(*A.MODEL_KEY, "complaint_count", "figures.*")


def trends_nearest_year(spark: SparkSession, landing_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """vehicle_trends in which models without figures for their year take those of the nearest earlier one."""
    day = run_date or latest_run_date(spark, landing_dir)
    return nearest_earlier_year(jobs.complaint_counts_by_model(spark, landing_dir, day), jobs.fuel_economy_by_model(spark, landing_dir, day))

"""Gold aggregates and the vehicle-trends join.

Every aggregate groups with ``groupBy``, which keeps null key parts as their
own groups and runs as a partial (map-side) plus final aggregate, so hot keys
are pre-reduced before the shuffle.  Sums of all-null groups are 0, not null;
means of all-null groups are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.operators.joins import null_safe_join

MODEL_KEY = ("model_year", "make", "model")


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def complaints_by_make_model_year(complaints: DataFrame) -> DataFrame:
    """Complaint, crash, fire, injury and death totals per model year, make, model."""
    return complaints.groupBy(*MODEL_KEY).agg(
        F.count("odi_number").alias("complaint_count"),
        _sum0("crash").alias("crash_count"),
        _sum0("fire").alias("fire_count"),
        _sum0("number_of_injured").alias("injured_sum"),
        _sum0("number_of_deaths").alias("deaths_sum"),
    )


def complaint_counts_by_model(complaints: DataFrame) -> DataFrame:
    """Complaint count per model year, make and model (complaint side of trends)."""
    return complaints.groupBy(*MODEL_KEY).agg(F.count("odi_number").alias("complaint_count"))


def stations_by_state_fuel(stations: DataFrame) -> DataFrame:
    """Stations per state and fuel type code; codes keep their case."""
    return stations.groupBy("state", "fuel_type_code").agg(
        F.count("id").alias("station_count")
    )


def fuel_economy_by_make_year(vehicles: DataFrame) -> DataFrame:
    """Mean city, highway, combined economy and CO2 per vehicle year and make."""
    return vehicles.groupBy("year", "make").agg(
        F.avg("city08").alias("avg_city_mpg"),
        F.avg("highway08").alias("avg_highway_mpg"),
        F.avg("comb08").alias("avg_comb_mpg"),
        F.avg("co2tailpipegpm").alias("avg_co2_gpm"),
        F.count("id").alias("vehicle_count"),
    )


def fuel_economy_by_model(vehicles: DataFrame) -> DataFrame:
    """Mean combined economy and CO2 per model year (the vehicle year), make, model."""
    return vehicles.groupBy(F.col("year").alias("model_year"), "make", "model").agg(
        F.avg("comb08").alias("avg_comb_mpg"),
        F.avg("co2tailpipegpm").alias("avg_co2_gpm"),
    )


def vehicle_trends(complaint_counts: DataFrame, fuel_by_model: DataFrame) -> DataFrame:
    """Every complaint group with the averages of the same vehicle model, if any.

    A left join on exact, null-safe key equality of two aggregates: one row
    per complaint group, so the row count equals the complaint side's.
    """
    joined = null_safe_join(
        complaint_counts.select(*MODEL_KEY, "complaint_count"),
        fuel_by_model.select(*MODEL_KEY, "avg_comb_mpg", "avg_co2_gpm"),
        MODEL_KEY,
        "left",
    )
    return joined.select(*MODEL_KEY, "complaint_count", "avg_comb_mpg", "avg_co2_gpm")

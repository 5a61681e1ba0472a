"""Gold tables brought to a new run date from what changed in silver, instead of being rebuilt.

Silver rows that only the earlier date has count as minus one, those that only
the later date has as plus one; a changed row is both.  Totals take the sums of
these rows.  Averages can't be taken apart that way, so the groups that a changed
row touches are averaged anew.  All other groups are carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.contracts import GOLD, TableContract, gold_contract
from tiercraft.operators import aggregates as A
from tiercraft.operators.compare import paired, same_value
from tiercraft.operators.joins import null_safe_join
from tiercraft.plans import gold, refresh
from tiercraft.plans.concurrent import run_all
from tiercraft.plans.silver import read_silver
from tiercraft.session import new_workspace, store_table
from tiercraft.sources.landings import two_latest_run_dates
from tiercraft.sources.snapshots import SnapshotStore


def signed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one side has, with ``sign`` -1 for ``old`` and 1 for ``new``; nulls equal nulls.

    Equal rows of both sides cancel out in one grouped sum, most of them before the shuffle of the other side.
    """
    both = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("sign").alias("sign")).where("sign != 0")


def updated_totals(table: DataFrame, changes: DataFrame, totals: dict[str, str], rows_without_key: DataFrame) -> DataFrame:
    """``table`` with the signed sums of ``changes`` added; groups without a silver row left are gone.

    ``totals`` has an expression for each total; the first counts rows with a key.
    ``rows_without_key`` are the silver rows that it misses.
    """
    key = [c for c in table.columns if c not in totals]
    sums = [F.coalesce(F.sum(F.col("sign") * F.expr(e)), F.lit(0)).cast("bigint").alias(c) for c, e in totals.items()]
    others = rows_without_key.select(*key, *[F.lit(0).cast("bigint").alias(c) for c in totals], F.lit(True).alias("remains"))
    parts = table.unionByName(changes.groupBy(*key).agg(*sums)).withColumn("remains", F.lit(False)).unionByName(others)
    summed = parts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in totals], F.max("remains").alias("remains"))
    return summed.where((F.col(next(iter(totals))) > 0) | F.col("remains")).select(*table.columns)


def row_changes(old: DataFrame, new: DataFrame, contract: TableContract) -> DataFrame:
    """How many keys were inserted, deleted and changed between two versions of a gold table, and its rows."""
    sides = paired(old, new, contract.key)
    others = [f for f in contract.schema if f.name not in contract.key]
    differs = F.lit(False)
    for f in others:
        differs |= ~same_value(F.col("old")[f.name], F.col("new")[f.name], measure=f.dataType.typeName() == "double")
    return sides.agg(
        F.count_if(F.col("old").isNull()).alias("inserted_rows"), F.count_if(F.col("new").isNull()).alias("deleted_rows"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & differs).alias("changed_rows"),
        F.count("new").alias("rows"),
    ).select(F.lit(contract.name).alias("gold_table"), "*")


def update_gold(spark: SparkSession, store: SnapshotStore, earlier: dt.date, later: dt.date) -> DataFrame:
    """Store the gold tables of ``later``, made from those of ``earlier`` and the silver tables of both.

    Returns per table how many rows were inserted, deleted and changed.  A missing
    snapshot is an error, raised before anything is written.
    """
    before = {g.name: gold.read_gold(store, g.name, earlier) for g in GOLD}
    old, new = ({d: read_silver(store, d, day) for d in refresh.DATASETS} for day in (earlier, later))
    flags = ["crash", "fire", "number_of_injured", "number_of_deaths"]
    vehicle = ["id", "year", "make", "model", "city08", "highway08", "comb08", "co2tailpipegpm"]
    columns = {"complaints": ["odi_number", *A.MODEL_KEY, *flags], "stations": ["id", "state", "fuel_type_code"], "vehicles": vehicle}
    changes = dict(zip(columns, run_all([
        (lambda d=d, c=c: store_table(signed_rows(old[d].select(*c), new[d].select(*c)), f"changed-{d}")) for d, c in columns.items()])))

    complaints = updated_totals(
        before["complaints_by_make_model_year"], changes["complaints"],
        {"complaint_count": "int(odi_number IS NOT NULL)", "crash_count": "crash", "fire_count": "fire",
         "injured_sum": "number_of_injured", "deaths_sum": "number_of_deaths"},
        new["complaints"].where("odi_number IS NULL"))
    stations = updated_totals(before["stations_by_state_fuel"], changes["stations"], {"station_count": "1"}, new["stations"].limit(0))

    def anew(keys: DataFrame, names: list[str]) -> DataFrame:
        """The later vehicles of the groups in ``keys``."""
        return null_safe_join(new["vehicles"], keys.toDF(*names), names, "left_semi")

    makes = changes["vehicles"].select("year", "make").distinct()
    economy = null_safe_join(before["fuel_economy_by_make_year"], makes, ["year", "make"], "left_anti").unionByName(
        A.fuel_economy_by_make_year(anew(makes, ["year", "make"])))
    sizes = run_all([(lambda t=t, df=df: gold.write_counted(store, df, t, later)) for t, df in (
        ("complaints_by_make_model_year", complaints), ("stations_by_state_fuel", stations), ("fuel_economy_by_make_year", economy))])

    # Trends keep their averages, but for models with a changed vehicle and for those without complaints before.
    counts = gold.read_gold(store, "complaints_by_make_model_year", later).select(*A.MODEL_KEY, "complaint_count")
    trends = before["vehicle_trends"]
    touched = changes["vehicles"].select(F.col("year").alias("model_year"), "make", "model").union(
        null_safe_join(counts, trends.select(*A.MODEL_KEY), A.MODEL_KEY, "left_anti").select(*A.MODEL_KEY)).distinct()
    touched = store_table(touched, "changed-models")
    averages = null_safe_join(trends, touched, A.MODEL_KEY, "left_anti").drop("complaint_count").unionByName(
        A.fuel_economy_by_model(anew(touched, ["year", "make", "model"])))
    sizes.append(gold.write_counted(store, A.vehicle_trends(counts, averages), "vehicle_trends", later))
    gold.save_sizes(spark, store, sizes, later)
    parts = [row_changes(before[g.name], gold.read_gold(store, g.name, later), gold_contract(g.name)) for g in GOLD]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def gold_from_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the date before the latest, then bring its gold tables to the latest from what changed in silver."""
    store = SnapshotStore(spark, new_workspace(spark, "gold_from_changes"))
    earlier, later = two_latest_run_dates(spark, landing_dir)
    run_all([lambda: refresh.refresh_run_date(spark, store, landing_dir, earlier),
             lambda: refresh.refresh_silver(spark, store, landing_dir, later)])
    return update_gold(spark, store, earlier, later)

"""Gold layer: the four gold tables of one run date, from stored silver.

The gold job reads the three silver snapshots of a run date (a missing one
is an error, raised before anything is written), writes each gold table as
a snapshot of that date and stores their row counts.  The trends join reads
the complaint side back from the stored complaint aggregate instead of
grouping the silver complaints a second time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercraft.contracts import GOLD, gold_contract
from tiercraft.operators import aggregates as A
from tiercraft.plans.concurrent import run_all
from tiercraft.plans.silver import read_silver
from tiercraft.sources.snapshots import SnapshotStore


@dataclass
class GoldSize:
    gold_table: str
    rows: int
    output: str


SIZES_SCHEMA = T.StructType([
    T.StructField("gold_table", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("output", T.StringType()),
])


def write_counted(store: SnapshotStore, df: DataFrame, table: str, run_date: dt.date) -> GoldSize:
    obs = Observation(f"gold_{table}_{run_date.isoformat()}_{uuid.uuid4().hex}")
    contract = gold_contract(table)
    out = df.select(*contract.columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    path = store.write(out, "gold", table, run_date)
    return GoldSize(table, int(obs.get["rows"]), path)


def gold_frames(complaints: DataFrame, stations: DataFrame, vehicles: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables as lazy frames over silver frames."""
    return {
        "complaints_by_make_model_year": A.complaints_by_make_model_year(complaints),
        "stations_by_state_fuel": A.stations_by_state_fuel(stations),
        "fuel_economy_by_make_year": A.fuel_economy_by_make_year(vehicles),
        "vehicle_trends": A.vehicle_trends(
            A.complaint_counts_by_model(complaints), A.fuel_economy_by_model(vehicles)
        ),
    }


def build_gold(
    spark: SparkSession,
    store: SnapshotStore,
    run_date: dt.date,
    tables: tuple[str, ...] | None = None,
) -> list[GoldSize]:
    """Write the gold snapshots of ``run_date`` and store their sizes.

    ``tables`` limits the build to some gold tables (all four by default);
    only the silver snapshots those tables need are read.
    """
    wanted = tuple(c.name for c in GOLD) if tables is None else tables
    needs = set()
    for t in wanted:
        needs |= {
            "complaints_by_make_model_year": {"complaints"},
            "stations_by_state_fuel": {"stations"},
            "fuel_economy_by_make_year": {"vehicles"},
            "vehicle_trends": {"complaints", "vehicles"},
        }[t]
    silver = {d: read_silver(store, d, run_date) for d in ("complaints", "stations", "vehicles") if d in needs}

    first: dict[str, DataFrame] = {}
    if "complaints_by_make_model_year" in wanted or "vehicle_trends" in wanted:
        first["complaints_by_make_model_year"] = A.complaints_by_make_model_year(silver["complaints"])
    if "stations_by_state_fuel" in wanted:
        first["stations_by_state_fuel"] = A.stations_by_state_fuel(silver["stations"])
    if "fuel_economy_by_make_year" in wanted:
        first["fuel_economy_by_make_year"] = A.fuel_economy_by_make_year(silver["vehicles"])
    # The first three tables are independent and written together.
    written = run_all([
        (lambda t=t, df=df: write_counted(store, df, t, run_date)) for t, df in first.items()
    ])
    sizes = [s for s in written if s.gold_table in wanted]
    if "vehicle_trends" in wanted:
        counts = read_gold(store, "complaints_by_make_model_year", run_date).select(
            *A.MODEL_KEY, "complaint_count"
        )
        trends = A.vehicle_trends(counts, A.fuel_economy_by_model(silver["vehicles"]))
        sizes.append(write_counted(store, trends, "vehicle_trends", run_date))
    save_sizes(spark, store, sizes, run_date)
    return sizes


def save_sizes(spark: SparkSession, store: SnapshotStore, sizes: list[GoldSize], run_date: dt.date) -> None:
    rows = [(s.gold_table, s.rows, s.output) for s in sizes]
    df = spark.createDataFrame(rows, SIZES_SCHEMA)
    store.write(df.coalesce(1), "audit", "gold_sizes", run_date)


def read_sizes(store: SnapshotStore, run_date: dt.date) -> DataFrame:
    return store.read("audit", "gold_sizes", run_date, SIZES_SCHEMA)


def read_gold(store: SnapshotStore, table: str, run_date: dt.date) -> DataFrame:
    return store.read("gold", table, run_date, gold_contract(table).schema)

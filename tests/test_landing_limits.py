"""Readers keep their results whole on large files and stop on broken ones."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS
from tiercraft.contracts import STATIONS
from tiercraft.functions import cleaning as C
from tiercraft.plans import jobs, silver
from tiercraft.sources import station_pages, vehicle_csv
from tiercraft.sources.landings import LANDING_SCHEMAS
from tiercraft.sources.snapshots import SnapshotStore


def test_one_file_of_many_vehicles(spark):
    # Made-up file of 50,000 records.
    lines = ["id,make,model"] + [f'{i},ACME,"X, {i}"' for i in range(50_000)]
    df = spark.createDataFrame([("f", LATEST, "\n".join(lines))], "file_name string, run_date date, body string")
    got = vehicle_csv.contract_values(vehicle_csv.scan_records(df))
    row = got.agg(F.count("*").alias("n"), F.countDistinct(F.col("fields")["model"]).alias("models")).first()
    assert (row.n, row.models) == (50_000, 50_000)


def test_flattens_more_than_a_million_keys(spark):
    keys = ",".join(f'"k{i}":{i}' for i in range(17))
    elements = spark.range(60_000).select(
        F.col("id").alias("page_id"), F.lit(0).alias("pos"), F.lit('{"a":{"b":{"c":1}},"e":{},' + keys + "}").alias("station"))
    flat = station_pages.flatten_elements(spark, elements)
    assert flat.count() == 60_000 * 18
    assert flat.where("page_id = 7 AND name LIKE 'a%'").collect()[0][2:] == ("a.b.c", "1")


def test_flattens_keys_that_are_objects_in_some_records_only(spark):
    # Made-up elements.
    rows = [(1, 0, '{"id":1,"a":{"b":1}}'), (1, 1, '{"id":2,"a":5}'), (1, 2, '{"id":3,"a":{"c":{"d":"x"},"e":[{"f":1}]}}')]
    elements = spark.createDataFrame(rows, "page_id long, pos int, station string")
    flat = {(r.pos, r.name): r.value for r in station_pages.flatten_elements(spark, elements).collect()}
    assert flat == {(0, "id"): "1", (0, "a.b"): "1", (1, "id"): "2", (1, "a"): "5",
                    (2, "id"): "3", (2, "a.c.d"): '"x"', (2, "a.e"): '[{"f":1}]'}


def test_pages_without_a_contract_column_store_no_stations(spark, tmp_path):
    # Made-up page whose stations lack a zip.
    keys = [c for c in STATIONS.columns if c != "zip"]
    body = '{"fuel_stations": [{' + ", ".join(f'"{k}": 1' for k in keys) + "}]}"
    spark.createDataFrame([(1, LATEST, None, body)], LANDING_SCHEMAS["station_pages"]).write.parquet(f"{tmp_path}/station_pages.parquet")
    store = SnapshotStore(spark, f"{tmp_path}/store")
    with pytest.raises(ValueError, match=r"silver_stations: missing required columns: \['zip'\]"):
        silver.ingest(spark, store, str(tmp_path), "stations", LATEST)
    assert store.subdirs(store.root) == []


def test_cut_short_page_stops_the_job(spark):
    # Made-up page whose end is missing.
    df = spark.createDataFrame([(1, LATEST, '{"fuel_stations": [{"id": 1}, {"id"')], "page_id long, run_date date, body string")
    with pytest.raises(Exception, match="(?i)malformed|unexpected end"):
        station_pages.scan_elements(df).collect()


def test_absent_complaint_landing_stores_nothing(spark, data_root, scratch):
    store, never = SnapshotStore(spark, scratch), dt.date(2020, 1, 1)
    with pytest.raises(ValueError, match="no complaint file"):
        silver.ingest(spark, store, f"{data_root}/sf0.01", "complaints", never)
    assert store.subdirs(scratch) == []


def test_zero_with_a_large_exponent(spark):
    df = spark.createDataFrame([("0e50",), ("-0.0",), ("0.5e1",), (".",)], "t string")
    assert [r[0] for r in df.select(C.to_int64("t")).collect()] == [0, 0, 5, None]


def test_two_names_with_one_clean_name_stop_the_job(spark):
    # Made-up header with two spellings of one name.
    df = spark.createDataFrame([("vehicles", "f", "a b", "a_b"), ("vehicles", "f", "a-b", "a_b")],
                               "dataset string, part string, raw_name string, clean_name string")
    assert jobs.clean_names(df.limit(1)).count() == 1
    with pytest.raises(PySparkException, match="one column name"):
        jobs.clean_names(df).collect()


def test_clean_names_of_all_landed_columns(spark, landing):
    for r in jobs.normalize_column_names(spark, landing).collect():
        assert r.clean_name == B.column_name(r.raw_name)


def test_late_arrivals(spark, landing):
    old = {r["odi_number"] for r in B.silver_complaints(landing, PREVIOUS)[0]}
    want = {}
    for r in B.silver_complaints(landing, LATEST)[0]:
        if r["odi_number"] not in old | {None} and r["received_date"] and r["received_date"] < PREVIOUS:
            want.setdefault(r["make"], []).append(r["received_date"])
    got = {r.make: tuple(r)[1:] for r in jobs.complaint_late_arrivals(spark, landing).collect()}
    assert got == {m: (len(d), min(d), max(d)) for m, d in want.items()}


def test_unmatched_models(spark, landing):
    def groups(rows, year):
        return [(r[year], r["make"], r["model"]) for r in rows]

    vehicles = set(groups(B.silver_vehicles(landing, LATEST)[0], "year"))
    counts = {}
    for key in groups(B.silver_complaints(landing, LATEST)[0], "model_year"):
        counts[key] = counts.get(key, 0) + 1
    want = {}
    for key, n in counts.items():
        if None not in key and key not in vehicles:
            found = sorted(f"{key[2]} {s}" for s in ("2WD", "4WD", "AWD", "FWD", "RWD") if (*key[:2], f"{key[2]} {s}") in vehicles)
            if found:
                want[key] = (n, found)
    got = {tuple(r)[:3]: (r.complaint_count, r.vehicle_models) for r in jobs.trends_unmatched_models(spark, landing).collect()}
    assert got == want

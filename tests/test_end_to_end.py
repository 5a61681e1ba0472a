"""A small landing, made up for the test, through silver, gold, serving and report."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import as_rows
from tiercraft.plans import gold, refresh, report, serving, silver
from tiercraft.sources.catalog import catalog_landings
from tiercraft.sources.snapshots import SnapshotStore

D = dt.date(2026, 3, 3)


def complaint(odi, make, model, year, crash, fire, injured, deaths, width=20):
    fields = [f"r{odi}", odi, "Maker", make, model, year, crash, "20200101", fire, injured, deaths,
              "ENGINE", "Town", "TX", "VIN", "20200105", "20200106", "100", "1", "Text"]
    fields += ["x"] * (width - len(fields))
    return "\t".join(fields[:width])


LINES = [
    complaint("100", "acme", "roadster", "2020", "Y", "N", "1", "0"),
    complaint("100", "acme", "roadster", "2020", "N", "Y", "9", "9"),
    complaint("101", "Acme", "Roadster", "2020.0", "no", "yes", "2", "1"),
    "\t".join(["r102", "102", "Maker", "bolt", "van", "2021"]),
    complaint("103", "bolt", "van", "2021", "Y", "Y", "5", "5", width=21),
    complaint("", "NA", "", "abc", "Y", "N", "3", "0"),
    complaint("", "bolt", "van", "2021", "Y", "Y", "4", "4"),
    "",
]

STATIONS = [
    {"id": 1, "state": "tx", "fuel_type_code": "ELEC", "latitude": None, "longitude": -97.0},
    {"id": 1, "state": " ca ", "fuel_type_code": "ELEC", "latitude": 34.0, "longitude": -118.0},
    {"id": "1", "state": "ny", "fuel_type_code": "CNG", "latitude": 40.7, "longitude": -74.0},
    {"id": 2, "state": "CA", "fuel_type_code": "elec", "latitude": "37.5", "longitude": -122.0},
    {"ID": 3, "State": None, "Fuel Type Code": "E85", "Latitude": 41.0, "Longitude": -87.0},
]

VEHICLES = (
    "id,year,make,model,fuelType1,city08,highway08,comb08,co2TailpipeGpm\n"
    "1,2020,Acme,Roadster,Gas,20,30,24,370\n"
    "2,2020,acme,roadster,Gas,30,40,34,junk\n"
    "2,2020,acme,roadster,Gas,99,99,99,99\n"
    "3,2020,Acme,Wagon,Gas,10,20,14,630\n"
    "4,2021,Bolt,,Gas,15,20,17,520\n"
)


def station(s):
    base = {"station_name": "S", "city": "C", "zip": "00001", "status_code": "E", "access_code": "public"}
    if "ID" in s:
        base = {"Station Name": "S", "City": "C", "ZIP": "00001", "Status Code": "E", "Access Code": "public"}
    return {**base, **s}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    src = "complaints/run_date=2026-03-03/flat.txt"
    pq.write_table(pa.table({
        "src_file": [src] * len(LINES),
        "line_no": list(range(1, len(LINES) + 1)),
        "run_date": [D] * len(LINES),
        "line": LINES,
    }), f"{folder}/complaint_lines.parquet")
    body = json.dumps({"fuel_stations": [station(s) for s in STATIONS]})
    pq.write_table(pa.table({
        "page_id": [7, 8],
        "run_date": [D, D],
        "fetched_at": [dt.datetime(2026, 3, 3, 5, tzinfo=dt.timezone.utc)] * 2,
        "body": [body, json.dumps({"errors": ["rate limited"]})],
    }), f"{folder}/station_pages.parquet")
    pq.write_table(pa.table({
        "file_name": ["vehicles/run_date=2026-03-03/v.csv"], "run_date": [D], "body": [VEHICLES],
    }), f"{folder}/vehicle_files.parquet")
    # Made-up download records; the api_key value is not a real credential.
    params = pa.array([[("api_key", "not-a-real-key"), ("status", "E")], None],
                      type=pa.map_(pa.string(), pa.string()))
    pq.write_table(pa.table({
        "object_path": ["stations/run_date=2026-03-03/page_7.json", src],
        "dataset": ["stations", "complaints"],
        "run_date": [D, D],
        "url": ["https://api.example/stations", "https://files.example/flat.zip"],
        "downloaded_at": [dt.datetime(2026, 3, 3, 5, tzinfo=dt.timezone.utc)] * 2,
        "params": params,
        "status_code": pa.array([200, 200], pa.int32()),
        "bytes_written": [len(body.encode()), 10],
    }), f"{folder}/landing_log.parquet")
    return folder


@pytest.fixture(scope="module")
def store(spark, landing, tmp_path_factory):
    s = SnapshotStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    report.save_catalog(s, catalog_landings(spark, landing, D), D)
    refresh.refresh_run_date(spark, s, landing, D)
    return s


def test_audit(spark, store):
    got = {d: tuple(silver.read_audit(store, d, D).select(
        "silver_rows", "duplicates_removed", "dropped_missing_core").first()) for d in refresh.DATASETS}
    assert got == {"complaints": (4, 2, 0), "stations": (3, 1, 1), "vehicles": (3, 1, 1)}


def test_gold(spark, store):
    def g(table):
        return as_rows(gold.read_gold(store, table, D))

    assert g("complaints_by_make_model_year") == sorted([
        (2020, "ACME", "ROADSTER", 2, 1, 1, 3, 1),
        (2021, "BOLT", "VAN", 1, 0, 0, 0, 0),
        (None, None, None, 0, 1, 0, 3, 0),
    ], key=repr)
    assert g("stations_by_state_fuel") == sorted([("CA", "ELEC", 1), ("CA", "elec", 1), (None, "E85", 1)], key=repr)
    assert g("fuel_economy_by_make_year") == [(2020, "ACME", 20.0, 30.0, 24.0, 500.0, 3)]
    assert g("vehicle_trends") == sorted([
        (2020, "ACME", "ROADSTER", 2, 29.0, 370.0),
        (2021, "BOLT", "VAN", 1, None, None),
        (None, None, None, 0, None, None),
    ], key=repr)


def test_silver_stations_keep_first_valid(spark, store):
    rows = {r.id: r for r in silver.read_silver(store, "stations", D).collect()}
    assert rows[1].state == "CA" and rows[1].latitude == 34.0
    assert rows[2].latitude == 37.5 and rows[2].fuel_type_code == "elec"
    assert rows[3].state is None and rows[3].zip == "00001"


def test_load_and_report(spark, store):
    loads = {r.serving_table: r for r in serving.load_gold(spark, store, D)}
    assert loads["vehicle_trends"].null_key_rows == 1
    path = report.write_run_report(spark, store, D)
    row = report.read_run_report(spark, path).first()
    assert row.run_date == "2026-03-03"
    assert [s.dataset for s in row.silver] == ["complaints", "stations", "vehicles"]
    assert [g.gold_table for g in row.gold] == [
        "complaints_by_make_model_year", "stations_by_state_fuel", "fuel_economy_by_make_year", "vehicle_trends"]
    assert [e.object_path for e in row.extract] == sorted(e.object_path for e in row.extract)
    assert len(row.silver[0].top_null_rates_pct) == 8
    saved = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".json")][0]).read()
    assert "not-a-real-key" not in saved
    assert '"output"' in saved and '"note"' in saved
    assert {r.serving_table: r.null_key_rows for r in serving.read_loads(store, D).collect()} == {
        name: r.null_key_rows for name, r in loads.items()}
    again = report.write_run_report(spark, store, D)
    assert os.listdir(os.path.dirname(again)) == [os.path.basename(again)]
    assert report.current_report(spark, store, D).first().run_date == "2026-03-03"


def test_resume_redoes_an_interrupted_rewrite(spark, landing, tmp_path):
    s = SnapshotStore(spark, str(tmp_path / "warehouse"))
    first = {(t.layer, t.table_name): t.rows for t in refresh.refresh_run_date(spark, s, landing, D)}
    assert refresh.incomplete_steps(s, D) == {"silver": [], "gold": []}
    # A rerun of the station ingest that stopped before its commit marker.
    path = s.write(silver.silver_frame(spark, landing, "stations", D).limit(1), "silver", "stations", D)
    os.remove(path.removeprefix("file:") + "/_SUCCESS")
    assert silver.read_silver(s, "stations", D).count() == 3
    assert refresh.incomplete_steps(s, D) == {"silver": ["stations"], "gold": ["all"]}
    resumed = {(t.layer, t.table_name): t.rows for t in refresh.resume_run_date(spark, s, landing, D)}
    assert resumed == first
    assert refresh.incomplete_steps(s, D) == {"silver": [], "gold": []}


def test_daily_runs_selected_steps_in_order(spark, landing, tmp_path):
    from tiercraft.plans import jobs

    s = SnapshotStore(spark, str(tmp_path / "warehouse"))
    assert jobs.daily(spark, s, landing, D, ("gold", "no-such-step", "silver")) is None
    assert s.has("silver", "complaints", D) and s.has("gold", "vehicle_trends", D)
    assert not s.has("catalog", "landings", D)
    assert serving.current_serving(s, "vehicle_trends") is None


def test_backfill_fails_only_the_incomplete_date(spark, landing, tmp_path):
    folder = tmp_path / "two_dates"
    folder.mkdir()
    earlier = dt.date(2026, 2, 3)
    lines = pq.read_table(f"{landing}/complaint_lines.parquet").to_pylist()
    extra = [dict(r, run_date=earlier, src_file=r["src_file"].replace("2026-03-03", "2026-02-03")) for r in lines]
    pq.write_table(pa.Table.from_pylist(lines + extra, pq.read_schema(f"{landing}/complaint_lines.parquet")),
                   f"{folder}/complaint_lines.parquet")
    for t in ("station_pages", "vehicle_files", "landing_log"):
        pq.write_table(pq.read_table(f"{landing}/{t}.parquet"), f"{folder}/{t}.parquet")
    s = SnapshotStore(spark, str(tmp_path / "warehouse"))
    results = refresh.backfill(spark, s, str(folder))
    assert [d for d, _ in results][0] == earlier
    failed = [r for d, r in results if d == earlier]
    assert len(failed) == 1 and isinstance(failed[0], LookupError)
    done = {r.table_name for d, r in results if d == D}
    assert done == {"complaints", "stations", "vehicles", "complaints_by_make_model_year",
                    "stations_by_state_fuel", "fuel_economy_by_make_year", "vehicle_trends"}

"""Station pages and vehicle files against the plain-Python oracle."""

import json

import pytest

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS, as_expected, as_rows
from tiercraft.plans import silver
from tiercraft.sources import station_pages, vehicle_csv
from tiercraft.sources.landings import read_landing


def pages(spark, landing, d=None):
    return read_landing(spark, landing, "station_pages", d)


def files(spark, landing, d=None):
    return read_landing(spark, landing, "vehicle_files", d)


def test_scan_elements(spark, landing):
    got = station_pages.scan_elements(pages(spark, landing, LATEST)).collect()
    parsed = sorted((r.page_id, r.pos, json.dumps(json.loads(r.station), sort_keys=True)) for r in got)
    want = sorted((p, i, json.dumps(e, sort_keys=True)) for p, i, e in B.elements(landing, LATEST))
    assert parsed == want


def test_flatten(spark, landing):
    got = station_pages.flatten_elements(spark, station_pages.scan_elements(pages(spark, landing, LATEST)))
    rows = sorted(
        (r.page_id, r.pos, r.name, None if r.value is None else json.loads(r.value))
        for r in got.collect()
    )
    want = sorted(
        (p, i, name, v)
        for p, i, e in B.elements(landing, LATEST)
        for name, v in B.flatten(e)
    )
    assert [r[:3] for r in rows] == [w[:3] for w in want]
    assert [json.dumps(r[3]) for r in rows] == [json.dumps(w[3]) for w in want]


def test_flatten_nested_and_text_values(spark):
    # A made-up page with nested objects, arrays, nulls and number-like text.
    body = json.dumps({"fuel_stations": [
        {"id": 123, "zip": "0123", "n": {"k": {"z": [1, 2]}, "q": None}, "arr": [1, {"a": 2}], "e": {}},
    ]})
    df = spark.createDataFrame([(1, LATEST, body), (2, LATEST, '{"errors": ["boom"]}')],
                               "page_id long, run_date date, body string")
    got = {r.name: r.value for r in station_pages.flatten_elements(spark, station_pages.scan_elements(df)).collect()}
    assert got == {"id": "123", "zip": '"0123"', "n.k.z": "[1,2]", "n.q": None, "arr": '[1,{"a":2}]'}


@pytest.mark.parametrize("d", [LATEST, PREVIOUS])
def test_silver_stations(spark, landing, d):
    got = silver.silver_frame(spark, landing, "stations", d)
    want, parsed, entering, dropped = B.silver_stations(landing, d)
    assert as_rows(got, B.STATION_COLS) == as_expected(want, B.STATION_COLS)


def test_station_rows(spark, landing):
    got = silver.station_rows(pages(spark, landing, LATEST))
    cols = ["page_id", "pos"] + B.STATION_COLS
    assert as_rows(got, cols) == as_expected(B.station_rows(landing, LATEST), cols)


def test_vehicle_records(spark, landing):
    got = vehicle_csv.record_values(vehicle_csv.scan_records(files(spark, landing, LATEST)))
    rows = sorted((r.file_name, r.rec_no, tuple(sorted(r.vals.items()))) for r in got.collect())
    want = sorted((r["file_name"], r["rec_no"], tuple(sorted(r["vals"].items())))
                  for r in B.vehicle_records(landing, LATEST))
    assert rows == want


def test_vehicle_texts_and_measures(spark, landing):
    cols = ["file_name", "rec_no"] + B.VEHICLE_COLS
    texts = silver.vehicle_texts(files(spark, landing, LATEST))
    assert as_rows(texts, cols) == as_expected(B.vehicle_texts(landing, LATEST), cols)


@pytest.mark.parametrize("d", [LATEST, PREVIOUS])
def test_silver_vehicles(spark, landing, d):
    got = silver.silver_frame(spark, landing, "vehicles", d)
    want, parsed, entering, dropped = B.silver_vehicles(landing, d)
    assert as_rows(got, B.VEHICLE_COLS) == as_expected(want, B.VEHICLE_COLS)


def test_csv_quoting_and_short_records(spark):
    # A made-up CSV file: CRLF line ends, quoted commas and quotes, a blank line
    # and a record shorter than its header.
    body = 'id,Fuel Type1, make ,model\r\n1,Gas,"Acme, Inc","say ""hi"""\r\n\r\n2,Diesel\n3,,x,"multi\nline"\n'
    df = spark.createDataFrame([("v/a.csv", LATEST, body)], "file_name string, run_date date, body string")
    recs = vehicle_csv.record_values(vehicle_csv.scan_records(df)).orderBy("rec_no").collect()
    assert [r.rec_no for r in recs] == [1, 2, 3]
    assert recs[0].vals == {"id": "1", "Fuel Type1": "Gas", " make ": "Acme, Inc", "model": 'say "hi"'}
    assert recs[1].vals == {"id": "2", "Fuel Type1": "Diesel", " make ": None, "model": None}
    assert recs[2].vals == {"id": "3", "Fuel Type1": "", " make ": "x", "model": "multi\nline"}
    texts = silver.vehicle_texts(df).orderBy("rec_no").collect()
    assert [t.fuel_type1 for t in texts] == ["Gas", "Diesel", None]
    assert [t.make for t in texts] == ["Acme, Inc", None, "x"]
    assert texts[0].city08 is None


def test_wider_record_stops_the_job(spark):
    df = spark.createDataFrame([("v/b.csv", LATEST, "a,b\n1,2,3\n")], "file_name string, run_date date, body string")
    with pytest.raises(Exception, match="wider than its header"):
        vehicle_csv.scan_records(df).collect()


def test_missing_contract_column_stops_ingest(spark, scratch):
    from tiercraft.sources.snapshots import SnapshotStore

    # Made-up landing whose vehicle file lacks the comb08 column.
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/landing"
    import os

    os.makedirs(folder)
    body = "id,year,make,model,fuelType1,city08,highway08,co2TailpipeGpm\n1,2020,A,B,Gas,1,2,3\n"
    pq.write_table(pa.table({"file_name": ["v/x.csv"], "run_date": [LATEST], "body": [body]}),
                   f"{folder}/vehicle_files.parquet")
    store = SnapshotStore(spark, f"{scratch}/wh")
    with pytest.raises(ValueError, match=r"\[SCHEMA\] silver_vehicles: missing required columns: \['comb08'\]"):
        silver.ingest(spark, store, folder, "vehicles", LATEST)
    assert not store.has("silver", "vehicles", LATEST)


def test_csv_splitter_agrees_with_csv_module(spark):
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    field = st.text(alphabet='ab,"\n ', max_size=6)
    files: list[str] = []

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.lists(field, min_size=3, max_size=3), min_size=1, max_size=5),
           st.sampled_from(["\n", "\r\n"]))
    def collect(rows, end):
        out = io.StringIO()
        w = csv.writer(out, lineterminator=end)
        w.writerow(["c1", "c 2", "c3"])
        w.writerows(rows)
        files.append(out.getvalue())

    collect()
    df = spark.createDataFrame([(f"v/{i}.csv", LATEST, body) for i, body in enumerate(files)],
                               "file_name string, run_date date, body string")
    got = {}
    for r in vehicle_csv.record_values(vehicle_csv.scan_records(df)).collect():
        got.setdefault(r.file_name, []).append((r.rec_no, r.vals))
    for i, body in enumerate(files):
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, rows = recs[0], recs[1:]
        want = [(n, dict(zip(header, row))) for n, row in enumerate(rows, start=1)]
        assert sorted(got.get(f"v/{i}.csv", []), key=lambda x: x[0]) == want, repr(body)

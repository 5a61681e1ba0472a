"""Landing downloads, and the history and removal of stored versions.  All files and rows are made up for the tests."""

import datetime as dt
import io
import zipfile

from tests.conftest import LATEST, PREVIOUS, as_rows
from tiercraft.plans import serving
from tiercraft.sources import downloads
from tiercraft.sources.landings import read_landing
from tiercraft.sources.snapshots import SnapshotStore

DAY = dt.date(2026, 4, 3)


def archive(*members, method=zipfile.ZIP_DEFLATED):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", method) as z:
        for name, content in members:
            z.writestr(name, content)
    return data.getvalue()


LINES = archive(("notes.txt", "x"), ("CMPL_FLAT.txt", "a\tb\r\n\n é\r c \nlast\r".encode()))


def damaged(method):
    """An archive with wrong bytes in the middle of its data."""
    data = bytearray(archive(("CMPL_FLAT.txt", bytes(range(256)) * 40), method=method))
    data[70:90] = b"x" * 20
    return bytes(data)


FILES = [
    ("d/bzip2.zip", "complaints", damaged(zipfile.ZIP_BZIP2)),
    ("d/lzma.zip", "complaints", damaged(zipfile.ZIP_LZMA)),
    ("d/whole.zip", "complaints", LINES),
    ("d/cut.zip", "complaints", LINES[:-30]),
    ("d/none.zip", "complaints", archive(("other.txt", "x"))),
    ("d/bad.zip", "complaints", archive(("CMPL_FLAT.txt", b"good\n\xff\n"))),
    ("d/empty.zip", "complaints", archive(("CMPL_FLAT.txt", ""))),
    ("d/v.csv.zip", "vehicles", archive(("read.txt", "x"), ("One.CSV", "id\r\n1\r\n"), ("two.csv", "id\n2\n"))),
    ("d/v.csv", "vehicles", b"id\n3\n"),
    ("d/page_07.json", "stations", b'{"fuel_stations": []}\n'),
]
NO_TEXT = (None, None)


def test_landing_downloads_twice_adds_nothing(spark, scratch):
    now = dt.datetime(2026, 4, 3, 5)
    frame = spark.createDataFrame([(p, d, DAY, "https://files.example/x", now, bytearray(c)) for p, d, c in FILES],
                                  downloads.DOWNLOADS_SCHEMA)
    records = downloads.read_records(frame)
    got = {}
    for r in records.collect():
        got.setdefault(r.object_path, []).append((r.line_no, r.text))
    assert got == {
        "d/whole.zip": [(1, "a\tb"), (2, ""), (3, " é\r c "), (4, "last\r")],
        "d/bzip2.zip": [NO_TEXT], "d/lzma.zip": [NO_TEXT], "d/cut.zip": [NO_TEXT], "d/none.zip": [NO_TEXT], "d/bad.zip": [NO_TEXT],
        "d/v.csv.zip": [(1, "id\r\n1\r\n")], "d/v.csv": [(1, "id\n3\n")],
        "d/page_07.json": [(1, '{"fuel_stations": []}\n')],
    }
    tables = {"complaint_lines": 4, "vehicle_files": 2, "station_pages": 1, "landing_log": len(FILES)}
    # A landing that stopped halfway left two lines of a file.
    downloads.land(spark, scratch, frame.limit(0), records.where("line_no <= 2 AND object_path = 'd/whole.zip'"))
    for _ in range(2):
        downloads.land(spark, scratch, frame, records)
        assert {t: read_landing(spark, scratch, t, DAY).count() for t in tables} == tables
    page = read_landing(spark, scratch, "station_pages").first()
    assert (page.page_id, page.run_date, page.fetched_at) == (7, DAY, now)
    sizes = {r.object_path: r.bytes_written for r in read_landing(spark, scratch, "landing_log").collect()}
    assert sizes["d/v.csv"] == 5 and sizes["stations/run_date=2026-04-03/page_7.json"] == 22


ECONOMY = "year bigint, make string, avg_city_mpg double, avg_highway_mpg double, avg_comb_mpg double, avg_co2_gpm double, vehicle_count bigint"


def test_table_history_and_removal(spark, scratch):
    store, table = SnapshotStore(spark, scratch), "fuel_economy_by_make_year"

    def rows(*makes):
        return spark.createDataFrame([(2020, m, x, 1.0, 1.0, None, 1) for m, x in makes], ECONOMY)

    loads = [rows(("A", 0.3), (None, 2.0)), rows(("A", 0.1 + 0.2), (None, 3.0), ("B", 1.0)), rows(("B", None))]
    for run_date, staged in zip((PREVIOUS, LATEST, LATEST), loads):
        serving.upsert_table(spark, store, table, staged, run_date=run_date)
    history = [(table, 1, PREVIOUS, 2, 2, 0), (table, 2, LATEST, 3, 1, 1), (table, 3, LATEST, 3, 0, 1)]
    assert as_rows(serving.table_history(spark, store, table)) == history

    folder = store.table_path(serving.SERVING, table)
    current = as_rows(serving.current_serving(store, table))
    # Another store object deletes nothing that it didn't write.
    assert SnapshotStore(spark, scratch).remove_superseded(folder) == []
    assert len(store.remove_superseded(folder, keep=2)) == 1
    assert len(store.remove_superseded(folder)) == 1
    assert store.remove_superseded(folder) == []
    assert as_rows(serving.current_serving(store, table)) == current
    assert len(store.subdirs(folder)) == 1


def test_history_of_a_table_never_loaded(spark, scratch):
    assert serving.table_history(spark, SnapshotStore(spark, scratch), "vehicle_trends").collect() == []

"""Streams over landed objects end as the batch ingest does, across a restart."""

import os
import pathlib

import pyarrow.parquet as pq
import pytest

from tests.conftest import LATEST, PREVIOUS, as_rows
from tiercraft.contracts import silver_contract
from tiercraft.plans import jobs, serving, silver
from tiercraft.sources.catalog import catalog_landings
from tiercraft.sources.snapshots import SnapshotStore
from tiercraft.streaming import derived_streams as DS
from tiercraft.streaming import jobs as streams
from tiercraft.streaming import silver_stream as SS
from tiercraft.operators import aggregates as A

OBJECTS = {
    "complaints": ("complaint_lines", "src_file", ["run_date", "src_file"]),
    "stations": ("station_pages", "page_id", ["page_id"]),
    "vehicles": ("vehicle_files", "file_name", ["run_date", "file_name"]),
}


def feed(landing, dataset, folder, start, stop):
    """Write objects start..stop of a landing as separate files, oldest first."""
    table, key, order = OBJECTS[dataset]
    t = pq.read_table(f"{landing}/{table}.parquet")
    rows = t.to_pylist()
    keys = sorted({tuple(r[c] for c in order) + (r[key],) for r in rows})
    for i, k in enumerate(keys[start:stop], start=start):
        part = t.filter([r[key] == k[-1] for r in rows])
        path = f"{folder}/obj_{i:05d}.parquet"
        pq.write_table(part, path)
        # The first file, read before the restart, is a month newer than those that follow.
        seconds = 1_700_000_000 + (10 * i or 30 * 86_400)
        os.utime(path, (seconds, seconds))
    return len(keys)


@pytest.mark.parametrize("dataset", ["complaints", "stations", "vehicles"])
def test_stream_with_restart_equals_batch(spark, landing, dataset, tmp_path, monkeypatch):
    monkeypatch.setattr(SS, "GATHER_AFTER", 1)
    src, out, ck = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck")
    src.mkdir()
    n = feed(landing, dataset, src, 0, 1)
    SS.start_silver_stream(spark, f"{src}/*.parquet", dataset, out, ck, max_files_per_trigger=1).awaitTermination()
    feed(landing, dataset, src, 1, n)
    SS.start_silver_stream(spark, f"{src}/*.parquet", dataset, out, ck, max_files_per_trigger=1).awaitTermination()
    cols = silver_contract(dataset).columns
    got = SS.read_stream_silver(spark, out, dataset, LATEST)
    want = silver.silver_frame(spark, landing, dataset, LATEST)
    assert as_rows(got, cols) == as_rows(want, cols)


def test_keys_of_earlier_batches_are_gathered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SS, "GATHER_AFTER", 2)
    contract, output = silver_contract("complaints"), SS.BatchOutput(spark, str(tmp_path))
    key = contract.key[0]

    def keys(batch):
        found = output.keys_before(LATEST, contract, batch)
        return found and sorted(int(r[0]) for r in found.collect())

    assert keys(0) is None
    for batch in range(8):
        row = {c: None for c in contract.columns} | {key: str(batch)}
        output.write(spark.createDataFrame([tuple(row.values())], contract.schema), LATEST, batch)
        assert keys(batch + 1) == list(range(batch + 1))
    gathered = sorted(p.name for p in tmp_path.glob("run_date=*/keys/*"))
    assert gathered == ["before=000000000003", "before=000000000006"]
    assert keys(4) == [0, 1, 2, 3]  # a batch that runs again after a restart
    assert output.read(LATEST, contract.schema).count() == 8


def test_streamed_counts_equal_gold(spark, landing, tmp_path):
    src, out, ck, counts = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "c")
    src.mkdir()
    feed(landing, "complaints", src, 0, 99)
    hook = DS.complaint_counts_hook(counts)
    SS.start_silver_stream(spark, f"{src}/*.parquet", "complaints", out, ck, (hook,), max_files_per_trigger=1).awaitTermination()
    got = DS.read_complaint_counts(spark, counts, LATEST)
    want = A.complaints_by_make_model_year(silver.silver_frame(spark, landing, "complaints", LATEST))
    assert as_rows(got, want.columns) == as_rows(want, want.columns)


def test_streamed_serving_table_survives_a_restart(spark, landing, tmp_path):
    """Replaying a date's upsert, as after a stop before it was noted, changes nothing."""
    outs = {}
    for dataset in ("complaints", "vehicles"):
        src, outs[dataset] = tmp_path / dataset, str(tmp_path / f"out-{dataset}")
        src.mkdir()
        n = feed(landing, dataset, src, 0, 1)
        SS.start_silver_stream(spark, f"{src}/*.parquet", dataset, outs[dataset], f"{src}-ck", max_files_per_trigger=1).awaitTermination()
        feed(landing, dataset, src, 1, n)
        SS.start_silver_stream(spark, f"{src}/*.parquet", dataset, outs[dataset], f"{src}-ck", max_files_per_trigger=1).awaitTermination()
    store = SnapshotStore(spark, str(tmp_path / "warehouse"))
    assert DS.upsert_completed_trends(spark, store, *outs.values(), drained=False) == [PREVIOUS]
    assert DS.upsert_completed_trends(spark, store, *outs.values(), drained=True) == [LATEST]
    want = as_rows(jobs.merge_upsert_trends(spark, landing))
    assert as_rows(serving.current_serving(store, "vehicle_trends")) == want
    store.write_version(spark.createDataFrame([(PREVIOUS,)], DS.UPSERTED), "audit", "streamed_upserts")
    assert DS.upsert_completed_trends(spark, store, *outs.values(), drained=True) == [LATEST]
    assert as_rows(serving.current_serving(store, "vehicle_trends")) == want


def test_streamed_catalogue_with_restart_keeps_no_key(spark, landing, tmp_path):
    sources, out, ck = {}, str(tmp_path / "out"), str(tmp_path / "ck")
    tables = [table for table, _, _ in OBJECTS.values()]
    log = pq.read_table(f"{landing}/landing_log.parquet")
    for part in (0, 1):
        for dataset, (table, _, _) in OBJECTS.items():
            src = tmp_path / table
            src.mkdir(exist_ok=True)
            sources[table] = f"{src}/*.parquet"
            feed(landing, dataset, src, *((0, 1) if part == 0 else (1, 10_000)))
        src = tmp_path / "landing_log"
        src.mkdir(exist_ok=True)
        sources["landing_log"] = f"{src}/*.parquet"
        half = log.num_rows // 2
        pq.write_table(log.slice(0, half) if part == 0 else log.slice(half), f"{src}/part_{part}.parquet")
        for q in DS.start_catalog_streams(spark, sources, out, ck, max_files_per_trigger=1):
            q.awaitTermination()
    want = catalog_landings(spark, landing)
    assert as_rows(DS.read_streamed_catalog(spark, out, tables), want.columns) == as_rows(want)
    stored = [p for folder in (out, ck) for p in pathlib.Path(folder).rglob("*") if p.is_file()]
    texts = [str(pq.ParquetFile(p).read().to_pylist()) if p.suffix == ".parquet" else p.read_bytes().decode("latin-1") for p in stored]
    assert texts and not any("api_key" in t for t in texts)


@pytest.mark.parametrize("by_date", [False, True])
def test_streams_do_not_depend_on_the_files_of_a_landing(spark, data_root, tmp_path, by_date):
    """A source file split over several Parquet files, its end the oldest of them and starting with a short record."""
    for table in ("station_pages", "vehicle_files", "landing_log"):
        os.symlink(f"{data_root}/sf0.001/{table}.parquet", tmp_path / f"{table}.parquet")
    lines = pq.read_table(f"{data_root}/sf0.001/complaint_lines.parquet").sort_by([("src_file", "ascending"), ("line_no", "ascending")])
    short = next(i for i, x in enumerate(lines["line"].to_pylist()) if i > 9 and 5 < x.count("\t") < 20 and '"' not in x)
    for i, part in enumerate((lines.slice(short), lines.slice(0, short))):
        for day in (PREVIOUS, LATEST):
            folder = tmp_path / "complaint_lines.parquet" / (f"run_date={day}" if by_date else "")
            folder.mkdir(parents=True, exist_ok=True)
            rows = part.filter([d == day for d in part["run_date"].to_pylist()])
            path = folder / f"part-{i}-{day}.parquet"
            pq.write_table(rows.drop_columns("run_date") if by_date else rows, path)
            os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    for stream, batch in ((streams.stream_complaint_landings, jobs.ingest_complaints_silver),
                          (streams.stream_complaint_counts, jobs.complaints_by_make_model_year),
                          (streams.stream_serving_upsert, jobs.merge_upsert_trends),
                          (streams.stream_landing_catalog, catalog_landings)):
        want = batch(spark, str(tmp_path))
        assert as_rows(stream(spark, str(tmp_path)), want.columns) == as_rows(want), stream.__name__

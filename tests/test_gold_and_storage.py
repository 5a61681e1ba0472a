"""Gold tables, snapshots, upserts and audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS, as_expected, as_rows
from tiercraft.contracts import GOLD
from tiercraft.operators import quality, upsert
from tiercraft.plans import gold, refresh, serving, silver
from tiercraft.sources.snapshots import SnapshotNotFound, SnapshotStore


@pytest.fixture(scope="module")
def refreshed(spark, landing):
    import tempfile

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="tiercraft-gold-"))
    written = refresh.refresh_run_date(spark, store, landing, LATEST)
    return store, written


def oracle_silver(landing, d=LATEST):
    return (
        B.silver_complaints(landing, d),
        B.silver_stations(landing, d),
        B.silver_vehicles(landing, d),
    )


def test_gold_tables_match_oracle(spark, landing, refreshed):
    store, _ = refreshed
    (c, *_), (s, *_), (v, *_) = oracle_silver(landing)
    expected = {
        "complaints_by_make_model_year": B.complaints_by_make_model_year(c),
        "stations_by_state_fuel": B.stations_by_state_fuel(s),
        "fuel_economy_by_make_year": B.fuel_economy_by_make_year(v),
        "vehicle_trends": B.vehicle_trends(c, v),
    }
    for g in GOLD:
        got = gold.read_gold(store, g.name, LATEST)
        assert as_rows(got, g.columns) == as_expected(expected[g.name], g.columns), g.name


def test_laws(spark, landing, refreshed):
    store, written = refreshed
    sizes = {t.table_name: t.rows for t in written if t.layer == "gold"}
    assert sizes["vehicle_trends"] == sizes["complaints_by_make_model_year"]
    total = gold.read_gold(store, "complaints_by_make_model_year", LATEST).agg(F.sum("complaint_count")).first()[0]
    keys = silver.read_silver(store, "complaints", LATEST).where(F.col("odi_number").isNotNull()).count()
    assert total == keys


def test_audit_matches_oracle(spark, landing, refreshed):
    store, _ = refreshed
    for dataset, (rows, parsed, entering, dropped) in zip(refresh.DATASETS, oracle_silver(landing)):
        a = silver.read_audit(store, dataset, LATEST).first()
        assert (a.parsed_rows, a.silver_rows, a.duplicates_removed, a.dropped_missing_core) == (
            parsed, len(rows), entering - len(rows), dropped
        )
        assert a.parsed_rows == a.silver_rows + a.duplicates_removed + a.dropped_missing_core
        cols = [r["column"] for r in a.null_rates]
        want = B.null_rates(rows, cols)
        for r in a.null_rates:
            assert r["null_rate"] == pytest.approx(want[r["column"]])


def test_null_rates_operator_and_top_ranks(spark):
    df = spark.createDataFrame([(None, None, "x", 1), ("a", None, None, 2), ("b", "", None, None)],
                               "a string, b string, c string, d int")
    rates = quality.null_rates(df, "t")
    got = {r.column: r.null_rate for r in rates.collect()}
    assert got == pytest.approx({"a": 1 / 3, "b": 2 / 3, "c": 2 / 3, "d": 1 / 3})
    top = quality.top_null_rates(rates, 3).orderBy("rank").collect()
    assert [r.column for r in top] == ["b", "c", "a"]
    assert top[0].null_pct == pytest.approx(66.6667)
    empty = quality.null_rates(spark.createDataFrame([], "a string"), "e").collect()
    assert [r.null_rate for r in empty] == [0.0]


def test_key_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c")], "y bigint, m string")
    got = sorted(((tuple(r.key_values), r.row_count, r.has_null)
                  for r in quality.key_violations(df, "t", ["y", "m"]).collect()), key=repr)
    assert got == sorted([((None, "b"), 1, True), (("1", "a"), 2, False)], key=repr)


def test_snapshot_store_replaces_one_date(spark, scratch):
    store = SnapshotStore(spark, scratch)
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string")
    store.write(a, "tables", "t", PREVIOUS)
    store.write(a.limit(1), "tables", "t", LATEST)
    store.write(a.where("id = 2"), "tables", "t", LATEST)
    assert as_rows(store.read("tables", "t", LATEST)) == [(2, "y")]
    assert len(store.read("tables", "t", PREVIOUS).collect()) == 2
    store.write(a.limit(0), "tables", "t", LATEST)
    assert store.read("tables", "t", LATEST).count() == 0
    assert store.read("tables", "t", LATEST).columns == ["id", "v"]
    everything = store.read_all("tables", "t")
    assert as_rows(everything, ["run_date", "id"]) == [(PREVIOUS, 1), (PREVIOUS, 2)]
    with pytest.raises(SnapshotNotFound, match="2026-01-01"):
        store.read("tables", "t", dt.date(2026, 1, 1))


def test_uncommitted_version_is_invisible(spark, scratch):
    import os

    store = SnapshotStore(spark, scratch)
    a = spark.createDataFrame([(1,)], "id bigint")
    store.write(a, "tables", "t", LATEST)
    path = store.write(spark.createDataFrame([(2,), (3,)], "id bigint"), "tables", "t", LATEST)
    # Simulate a write that stopped before its commit marker.
    os.remove(path.replace("file:", "") + "/_SUCCESS")
    assert as_rows(store.read("tables", "t", LATEST)) == [(1,)]
    assert store.incomplete_versions("tables", "t", LATEST) == [path]


def test_upsert_example(spark):
    schema = "state string, fuel_type_code string, station_count bigint"
    target = spark.createDataFrame([("CA", "ELEC", 9), ("TX", "CNG", 4), (None, "E85", 7)], schema)
    staging = spark.createDataFrame([("CA", "ELEC", 1), ("CA", "elec", 1), (None, "E85", 1)], schema)
    key = ["state", "fuel_type_code"]
    merged = upsert.merge(target, staging, key)
    assert as_rows(merged) == as_rows(staging.unionByName(target.where("state = 'TX'")))
    assert as_rows(upsert.merge(merged, staging, key)) == as_rows(merged)
    literal = upsert.merge(target, staging, key, null_safe=False)
    assert as_rows(literal) == as_rows(staging.unionByName(target.where("state = 'TX' or state is null")))
    with pytest.raises(upsert.RepeatedStagingKey):
        upsert.check_unique_keys(staging.unionByName(staging.limit(1)), key, "t")


def test_serving_load_is_repeatable(spark, landing, refreshed):
    store, _ = refreshed
    first = {r.serving_table: r for r in serving.load_gold(spark, store, LATEST)}
    again = {r.serving_table: r for r in serving.load_gold(spark, store, LATEST)}
    for g in GOLD:
        assert first[g.name].inserted_rows == first[g.name].staged_rows
        assert again[g.name].inserted_rows == 0
        assert again[g.name].updated_rows == again[g.name].staged_rows
        assert again[g.name].total_rows == first[g.name].total_rows
    trends = serving.current_serving(store, "vehicle_trends")
    assert as_rows(trends) == as_rows(gold.read_gold(store, "vehicle_trends", LATEST))


def test_missing_silver_snapshot_fails_gold(spark, scratch):
    store = SnapshotStore(spark, scratch)
    with pytest.raises(SnapshotNotFound):
        gold.build_gold(spark, store, LATEST)


def test_duplicate_rows_counts_null_keys_as_one(spark):
    from tiercraft.operators.dedup import duplicate_rows

    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), (None,), ("b",)], "k string")
    assert duplicate_rows(df, ["k"]).first().duplicate_rows == 3
    assert duplicate_rows(df.limit(0), ["k"]).first().duplicate_rows == 0


def test_concurrent_dates_keep_their_own_audits(spark, data_root, scratch):
    from tiercraft.plans.concurrent import run_all

    landing = f"{data_root}/sf0.01"
    store = SnapshotStore(spark, scratch)
    dates = [PREVIOUS, LATEST]
    run_all([(lambda d=d: refresh.refresh_run_date(spark, store, landing, d)) for d in dates])
    for d in dates:
        for t in refresh.stored_sizes(store, d):
            read = silver.read_silver if t.layer == "silver" else gold.read_gold
            assert read(store, t.table_name, d).count() == t.rows, (d, t)
        rows, parsed, entering, dropped = B.silver_complaints(landing, d)
        a = silver.read_audit(store, "complaints", d).first()
        assert (a.parsed_rows, a.silver_rows) == (parsed, len(rows))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    landing = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            c = silver.silver_frame(spark, landing, "complaints", LATEST)
            v = silver.silver_frame(spark, landing, "vehicles", LATEST)
            results.append((as_rows(c), as_rows(gold.gold_frames(c, silver.silver_frame(
                spark, landing, "stations", LATEST), v)["vehicle_trends"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_duplicate_key_count_job(spark, landing):
    from tiercraft.plans import jobs

    got = {r.dataset: r.duplicate_rows for r in jobs.duplicate_key_count(spark, landing).collect()}
    want = {}
    for dataset, (rows, parsed, entering, dropped) in zip(refresh.DATASETS, oracle_silver(landing)):
        want[dataset] = entering - len(rows)
    assert got == want

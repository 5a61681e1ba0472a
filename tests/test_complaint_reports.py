"""Complaint totals by level, repeated incidents, search and restored tables against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
import regex

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS, as_rows
from tiercraft.contracts import GOLD
from tiercraft.operators import word_index
from tiercraft.operators.approx import distinct_by_level, distinct_sketches
from tiercraft.plans import complaint_reports as R
from tiercraft.plans import serving
from tiercraft.sources.snapshots import SnapshotNotFound, SnapshotStore


def complaints_with_components(landing, day):
    records = [dict(B.type_complaint(t), at=(t["src_file"], t["line_no"])) for t in B.complaint_tokens(landing, day)]
    by_number = defaultdict(list)
    for r in sorted(records, key=lambda r: r["at"]):
        if r["odi_number"] is not None:
            by_number[r["odi_number"]].append(r)
    return {n: (rs[0], {r["component"] for r in rs}) for n, rs in by_number.items()}


def test_rollup_counts_every_level(spark, landing):
    want = defaultdict(set)
    for day in {r["run_date"] for r in B.rows(landing, "complaint_lines")}:
        for number, (first, parts) in complaints_with_components(landing, day).items():
            for part in parts:
                group = (first["make"], first["model"], first["model_year"], part)
                for level in range(5):
                    for d in (day, None):
                        want[d, level, *group[:level], *[None] * (4 - level)].add(number)
    rows = R.complaint_rollup(spark, landing).collect()
    got = {tuple(r)[:-1]: r.complaints for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, numbers in want.items():
        assert got[key] == pytest.approx(len(numbers), rel=0.05), key


def test_rollup_merges_parts_without_counting_twice(spark):
    rows = [("a", None, str(i)) for i in range(900)] + [("a", "x", str(i)) for i in range(800, 1000)]
    df = spark.createDataFrame(rows, "g string, h string, v string")
    stored = distinct_sketches(df, ["g", "h"], "v")
    both = stored.selectExpr("1 AS part", "*").union(stored.selectExpr("2 AS part", "*"))
    got = {(r.part, r.level, r.h): r.n for r in distinct_by_level(both, "part", ["g", "h"], "n").collect()}
    for part in (1, 2, None):
        assert got[part, 0, None] == pytest.approx(1000, rel=0.05)
        assert got[part, 2, "x"] == pytest.approx(200, rel=0.05)
    assert len(got) == 12


def test_repeated_incidents(spark, landing):
    first = {}
    for r in sorted(B.scan_records(landing, LATEST), key=lambda r: (r["src_file"], r["line_no"])):
        f = [B.null_token(v) for v in r["fields"]] + [None] * 20
        number = f[B.POSITIONS["odi_number"]]
        if number is not None:
            first.setdefault(number, (B.upper(B.clean_text(f[14])), B.compact_date(f[7]),
                                      B.upper(B.clean_text(f[12])), B.upper(B.clean_text(f[13]))))
    same = defaultdict(list)
    for number, incident in first.items():
        if all(v not in (None, "") for v in incident):
            same[incident].append(number)
    got = {tuple(r)[:4]: r.odi_numbers for r in R.repeated_incidents(spark, landing).collect()}
    assert got == {k: sorted(v) for k, v in same.items() if len(v) > 1}


def ranked(texts, phrase, top):
    split = {k: [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", t or "")] for k, t in texts if k is not None}
    split = {k: ws for k, ws in split.items() if ws}
    mean = sum(map(len, split.values())) / max(len(split), 1)
    scores = Counter()
    for word in {w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", phrase)}:
        n = sum(word in ws for ws in split.values())
        for k, ws in split.items():
            if f := ws.count(word):
                idf = math.log(1 + (len(split) - n + 0.5) / (n + 0.5))
                scores[k] += idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(ws) / mean))
    best = sorted((-round(s, 6), k) for k, s in scores.items())[:top]
    return [(phrase, i, k, pytest.approx(-s, abs=2e-6)) for i, (s, k) in enumerate(best, 1)]


def test_search_ranks_like_plain_python(spark, scratch):
    texts = [("1", "Smoke, SMOKE under the hood"), ("2", "smoke"), ("3", "smoke"), ("4", None), ("5", "..."), (None, "smoke"),
             ("6", "Ärger under the hood 12"), ("7", "rolled " * 50 + "away"), ("8", "a_b away")]
    store = SnapshotStore(spark, scratch)
    word_index.build_index(store, spark.createDataFrame(texts, "k string, t string"), "k", "t", LATEST)
    phrases = ["smoke under hood smoke", "ÄRGER 12", "rolled away", "nothing", ""]
    got = word_index.search(spark, store, phrases, LATEST, 3).orderBy("phrase", "rank").collect()
    assert [tuple(r) for r in got] == [row for p in sorted(phrases) for row in ranked(texts, p, 3)]


def test_search_in_no_texts(spark, scratch):
    store = SnapshotStore(spark, scratch)
    word_index.build_index(store, spark.createDataFrame([], "k string, t string"), "k", "t", LATEST)
    assert word_index.search(spark, store, ["smoke"], LATEST, 3).collect() == []


def test_complaint_search(spark, landing):
    texts = [(r["odi_number"], r["summary"]) for r in B.silver_complaints(landing, LATEST)[0]]
    got = R.complaint_search(spark, landing).orderBy("phrase", "rank").collect()
    assert [tuple(r) for r in got] == [row for p in sorted(R.SEARCH_PHRASES) for row in ranked(texts, p, 20)]


def test_restore_takes_back_later_loads(spark, scratch):
    store, table = SnapshotStore(spark, scratch), "vehicle_trends"
    schema = serving.gold_contract(table).schema

    def load(day, *rows):
        for g in GOLD:
            staged = spark.createDataFrame(list(rows) if g.name == table else [], serving.gold_contract(g.name).schema)
            serving.upsert_table(spark, store, g.name, staged, run_date=day)

    good = [(2020, "A", "X", 5, 20.0, 400.0), (None, "A", "Y", 5, None, 1.0)]
    load(PREVIOUS, *good)
    load(LATEST, (2020, "A", "X", 5, 99.0, 400.0), (2021, "B", "Z", 1, 1.0, 1.0))
    for version, removed, reverted in ((3, 1, 1), (4, 0, 0)):
        changes = {r.serving_table: tuple(r)[1:] for r in serving.restore_tables(spark, store, PREVIOUS).collect()}
        assert changes[table] == (1, version, removed, reverted, 2)
        assert as_rows(serving.current_serving(store, table)) == as_rows(spark.createDataFrame(good, schema))
    load(LATEST, (2021, "B", "Z", 1, 1.0, 1.0))
    history = serving.table_history(spark, store, table).orderBy("version").collect()
    assert [tuple(r)[2:] for r in history] == [(PREVIOUS, 2, 2, 0), (LATEST, 3, 1, 1), (PREVIOUS, 2, 0, 1), (PREVIOUS, 2, 0, 0), (LATEST, 3, 1, 0)]
    with pytest.raises(SnapshotNotFound):
        serving.restore_tables(spark, store, dt.date(2020, 1, 1))
    assert len(serving.loaded_versions(store, table)) == 5

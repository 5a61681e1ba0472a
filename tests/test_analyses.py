"""The analyses against plain Python, on small made-up rows and on the test landings."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests import bruteforce as B
from tests.conftest import LATEST, as_rows
from tiercraft.operators import frequent_sets, series
from tiercraft.operators.distinctive import distinctive_words
from tiercraft.operators.history import unbroken_runs
from tiercraft.operators.nearest import nearest_in_group
from tiercraft.plans import analyses, jobs


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_matches_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, "A", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    rows += [(100 + i, "B", 40 + rng.gauss(0, 0.01), -100 + rng.gauss(0, 0.01)) for i in range(60)]
    rows += [(200, "C", 10.0, 179.9999), (201, "C", 10.0, -179.9999), (202, "C", 89.9999, 0.0), (203, "C", 89.9999, 180.0)]
    rows += [(300, "D", 5.0, 5.0), (301, "D", 5.0, 5.0), (302, "D", 5.0, 5.001), (400, "E", 1.0, 1.0)]
    rows += [(500, "F", 0.0, 0.0), (501, "F", 0.0, 180.0)]
    points = spark.createDataFrame(rows, "id bigint, fuel string, latitude double, longitude double")
    got = {r.id: r.nearest_km for r in nearest_in_group(spark, points, "fuel").collect()}
    assert len(got) == len(rows)
    for i, fuel, lat, lon in rows:
        others = [km((lat, lon), (b, c)) for j, f, b, c in rows if f == fuel and j != i]
        assert got[i] == (pytest.approx(min(others), rel=1e-9, abs=1e-6) if others else None), i


def test_nearest_of_no_points(spark):
    none = spark.createDataFrame([], "id bigint, fuel string, latitude double, longitude double")
    assert nearest_in_group(spark, none, "fuel").collect() == []


def test_unbroken_runs(spark):
    days = [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    states = {1: ["a", "a", "b", "b"], 2: ["a", None, "a", "a"], 3: [(None,), (None,), "x", None]}
    rows = [(k, d, None if v == (None,) else v) for k, vs in states.items() for d, v in zip(days, vs) if v is not None]
    got = unbroken_runs(spark.createDataFrame(rows, "id bigint, run_date date, zip string"), "id", days)
    assert got.columns == ["id", "valid_from", "valid_to", "zip"]
    assert set(map(tuple, got.collect())) == {
        (1, days[0], days[2], "a"), (1, days[2], None, "b"),
        (2, days[0], days[1], "a"), (2, days[2], None, "a"),
        (3, days[0], days[2], None), (3, days[2], days[3], "x"),
    }


def test_station_history_gives_back_each_landing(spark, landing):
    history = analyses.station_history(spark, landing).cache()
    for d in (dt.date(2026, 2, 3), LATEST):
        then = history.where(f"valid_from <= '{d}' AND (valid_to IS NULL OR valid_to > '{d}')")
        assert as_rows(then.drop("valid_from", "valid_to")) == as_rows(jobs.ingest_stations_silver(spark, landing, d))


def test_distinctive_words(spark):
    rng = random.Random(5)
    words = ["brake", "ENGINE", "light", "door", "Ärger", "car", "it's", "fuel2pump"]
    rows = [(rng.choice(["M", "N", "O", None]), " ".join(rng.choices(words, k=rng.randint(0, 4)))) for _ in range(150)]
    rows += [("M", None), ("M", "brake brake")]
    got = {(r.make, r.word): (r.rows, r.score) for r in distinctive_words(
        spark.createDataFrame(rows, "make string, summary string"), "make", "summary", top=3).collect()}
    texts = [(m, set(re.findall(r"[^\W\d_]{4,}", s.lower()))) for m, s in rows if m and s is not None]
    n, want = len(texts), {}
    for make in "MNO":
        scored = []
        for word in set().union(*[w for _, w in texts]):
            cells = Counter((m == make, word in w) for m, w in texts)
            rows_of = {a: sum(v for (x, _), v in cells.items() if x == a) for a in (True, False)}
            rows_with = {b: sum(v for (_, y), v in cells.items() if y == b) for b in (True, False)}
            if cells[True, True] * n > rows_with[True] * rows_of[True]:
                score = 2 * sum(v * math.log(v * n / (rows_of[a] * rows_with[b])) for (a, b), v in cells.items() if v)
                scored.append((-score, word, cells[True, True]))
        want |= {(make, w): (c, pytest.approx(-s)) for s, w, c in sorted(scored)[:3]}
    assert got == want


def test_component_trends(spark, landing):
    silver = {r.odi_number: r for r in jobs.ingest_complaints_silver(spark, landing).collect()}
    parts = jobs.clean_text_fields(spark, landing).join(
        jobs.null_token_fields(spark, landing).select("src_file", "line_no", "odi_number"), ["src_file", "line_no"])
    counts, seen = defaultdict(int), set()
    for r in parts.select("odi_number", "component").collect():
        first = silver.get(r.odi_number)
        if r.odi_number is None or first.received_date is None or r in seen:
            continue
        seen.add(r)
        counts[first.make, first.model, r.component, first.received_date.replace(day=1)] += 1
    by_part = defaultdict(list)
    for (make, model, part, month), n in counts.items():
        by_part[make, model, part].append((month.year * 12 + month.month, n))
    want = []
    for (make, model, part, month), n in counts.items():
        at = month.year * 12 + month.month
        before = sum(c for m, c in by_part[make, model, part] if at - 12 <= m < at)
        want.append((make, model, part, month, n, round(before / 12, 9)))
    assert as_rows(analyses.component_complaint_trends(spark, landing)) == sorted(want, key=repr)


def test_quarantine_holds_all_that_the_audits_count(spark, landing):
    rows = analyses.quarantined(spark, landing, LATEST).collect()
    assert all(r.content for r in rows)
    got = Counter((r.dataset, r.reason) for r in rows)
    for a in jobs.silver_row_audit(spark, landing).collect():
        assert got[a.dataset, "missing_core"] == a.dropped_missing_core
    files = [r for r in jobs.malformed_record_counts(spark, landing).collect() if r.run_date == LATEST]
    assert got["complaints", "too_wide"] == sum(r.too_wide for r in files)
    assert got["complaints", "bad_quote"] == sum(r.bad_quote for r in files)


def test_runs_without_gap(spark):
    rng, first = random.Random(4), dt.date(1995, 10, 20)
    rows = [(g, first + dt.timedelta(rng.randrange(2500))) for g in ("a", None, "b") for _ in range(150)]
    rows += [("c", first), ("c", first + dt.timedelta(7)), ("d", first), ("d", first + dt.timedelta(8)), ("e", None)]
    want = []
    for g in {g for g, _ in rows}:
        run = []
        for d in [*sorted(d for x, d in rows if x == g and d), None]:
            if run and (d is None or (d - run[-1]).days > 7):
                want.append((g, run[0], run[-1], len(run)))
                run = []
            run.append(d)
    got = series.runs_without_gap(spark.createDataFrame(rows, "g string, d date"), ["g"], "d", 7)
    assert as_rows(got) == sorted(want, key=repr)
    assert ("c", first, first + dt.timedelta(7), 2) in want and ("d", first, first, 1) in want


def best_cut(counts):
    """Cut, both levels and strength, trying every cut with exact fractions."""
    def spread(part):
        return sum(Fraction(x) ** 2 for x in part) - Fraction(sum(part)) ** 2 / len(part)

    if len(counts) < 2 or not spread(counts):
        return None
    least, k = min((spread(counts[:k]) + spread(counts[k:]), k) for k in range(1, len(counts)))
    return k, sum(counts[:k]) / k, sum(counts[k:]) / (len(counts) - k), float(1 - least / spread(counts))


def test_level_shift_matches_every_cut(spark):
    rng = random.Random(5)
    series_of = {"flat": [2, 2, 2], "one": [3], "tie": [1, 2, 1], "mirror": [5, 0, 0, 0, 5], "step": [1] * 20 + [4] * 9}
    series_of |= {f"r{i}": [rng.choice((1, 2, 3))] + [rng.choice((0, 0, 1, 5)) for _ in range(rng.randrange(1, 40))] for i in range(60)}
    end, rows, want = dt.date(2024, 3, 1), [], []
    for g, counts in series_of.items():
        at = [2024 * 12 + 2 - len(counts) + i for i in range(len(counts))]
        months = [dt.date(m // 12, m % 12 + 1, 1) for m in at]
        rows += [(g, m + dt.timedelta(rng.randrange(28))) for m, n in zip(months, counts) for _ in range(n)]
        if cut := best_cut(counts):
            want.append((g, months[cut[0]], *[round(x, 9) for x in cut[1:]]))
    got = as_rows(series.level_shift(spark.createDataFrame(rows, "g string, d date"), ["g"], "d", end))
    assert got == sorted(want, key=repr)


def test_sets_above_chance_match_all_subsets(spark):
    rng = random.Random(6)
    baskets = [{x for x in "abcdefg" if rng.random() < p} for p in (0.1, 0.2, 0.7) for _ in range(60)] + [set("uvwxyz")] * 3
    baskets = [b for b in baskets if b]
    share = {x: sum(x in b for b in baskets) / len(baskets) for x in "abcdefguvwxyz"}
    want = []
    for size in range(2, 8):
        for items in itertools.combinations(sorted(share), size):
            n, expected = sum(b.issuperset(items) for b in baskets), len(baskets) * math.prod(share[x] for x in items)
            if n >= 3 and n > expected + 1e-9:
                want.append((items, n, round(expected, 9)))
    rows = spark.createDataFrame([(i, x) for i, b in enumerate(baskets) for x in b], "b int, x string")
    assert as_rows(frequent_sets.sets_above_chance(rows, "b", "x", 3)) == sorted(want, key=repr)
    assert (tuple("uvwxyz"), 3, round(len(baskets) * (3 / len(baskets)) ** 6, 9)) in want
    assert frequent_sets.sets_above_chance(rows.limit(0), "b", "x", 3).isEmpty()


def complaint_components(landing):
    """Per complaint number, its first record and the components of all its records."""
    found = {}
    for t in B.complaint_tokens(landing, LATEST):
        if t["odi_number"] is not None:
            found.setdefault(t["odi_number"], (B.type_complaint(t), set()))[1].add(B.clean_text(t["component"]))
    return found


def test_complaint_bursts(spark, landing):
    dates = defaultdict(list)
    for first, components in complaint_components(landing).values():
        for c in components:
            if first["received_date"]:
                dates[first["make"], first["model"], c].append(first["received_date"])
    want = []
    for group, days in dates.items():
        run = []
        for d in [*sorted(days), dt.date.max]:
            if run and (d - run[-1]).days > 30:
                want += [(*group, run[0], run[-1], len(run))] * (len(run) > 1)
                run = []
            run.append(d)
    assert want and as_rows(analyses.complaint_bursts(spark, landing, LATEST)) == sorted(want, key=repr)


def test_component_sets(spark, landing):
    baskets = [{c for c in components if c is not None} for _, components in complaint_components(landing).values()]
    baskets = [b for b in baskets if b]
    own = Counter(c for b in baskets for c in b)
    sets = Counter(s for b in baskets for size in range(2, len(b) + 1) for s in itertools.combinations(sorted(b), size))
    want = {s: (n, len(baskets) * math.prod(own[c] / len(baskets) for c in s)) for s, n in sets.items() if n >= 3}
    got = {tuple(r.components): (r.complaints, r.expected) for r in analyses.component_sets(spark, landing, LATEST).collect()}
    assert got == {s: (n, pytest.approx(e)) for s, (n, e) in want.items() if n > e}


def test_complaint_shift_month(spark, landing):
    months = defaultdict(Counter)
    for c in B.silver_complaints(landing, LATEST)[0]:
        if None not in (c["odi_number"], c["make"], c["model"], c["received_date"]) and c["received_date"] < dt.date(2026, 3, 1):
            months[c["make"], c["model"]][c["received_date"].year * 12 + c["received_date"].month - 1] += 1
    want = []
    for group, counts in months.items():
        if cut := best_cut([counts[m] for m in range(min(counts), 2026 * 12 + 2)]):
            month = min(counts) + cut[0]
            want.append((*group, dt.date(month // 12, month % 12 + 1, 1), *[round(x, 9) for x in cut[1:]]))
    assert want and as_rows(analyses.complaint_shift_month(spark, landing, LATEST)) == sorted(want, key=repr)

"""Station scope, keep-first positions and sketches against plain Python."""

import math
from collections import Counter, defaultdict

from tests import bruteforce as B
from tests.conftest import LATEST, as_expected, as_rows
from tiercraft.plans import jobs

FUELS = {"ELEC", "E85", "CNG", "LNG", "LPG", "HY", "BD"}


def scoped(landing):
    rows, *_ = B.silver_stations(landing, LATEST)
    return [r for r in rows if r["status_code"] == "E" and r["access_code"] == "public" and r["fuel_type_code"] in FUELS]


def test_filter_station_scope(spark, landing):
    got = jobs.filter_station_scope(spark, landing)
    assert as_rows(got, B.STATION_COLS) == as_expected(scoped(landing), B.STATION_COLS)


def test_scoped_station_counts(spark, landing):
    counts = Counter((r["state"], r["fuel_type_code"]) for r in scoped(landing))
    want = [{"state": s, "fuel_type_code": f, "station_count": n} for (s, f), n in counts.items()]
    cols = ["state", "fuel_type_code", "station_count"]
    assert as_rows(jobs.scoped_station_counts(spark, landing), cols) == as_expected(want, cols)


def test_dedup_keep_first(spark, landing):
    first = {}
    for t in sorted(B.complaint_tokens(landing, LATEST), key=lambda r: (r["src_file"], r["line_no"])):
        first.setdefault(t["odi_number"], t)
    want = [{"odi_number": k, "src_file": t["src_file"], "line_no": t["line_no"]} for k, t in first.items()]
    cols = ["odi_number", "src_file", "line_no"]
    assert as_rows(jobs.dedup_keep_first(spark, landing), cols) == as_expected(want, cols)


def test_approx_distinct_within_five_percent(spark, landing):
    exact = defaultdict(set)
    dates = sorted({r["run_date"] for r in B.rows(landing, "complaint_lines")})
    for d in dates:
        for t in B.complaint_tokens(landing, d):
            make = B.upper(B.clean_text(t["make"]))
            exact.setdefault(make, set())
            if t["odi_number"] is not None:
                exact[make].add(t["odi_number"])
    got = {r.make: r.distinct_complaints for r in jobs.approx_distinct_complaints_by_make(spark, landing).collect()}
    assert set(got) == set(exact)
    for make, ids in exact.items():
        assert abs(got[make] - len(ids)) <= 0.05 * len(ids), make


def test_approx_quantiles_within_rank_error(spark, landing):
    rows, *_ = B.silver_vehicles(landing, LATEST)
    by_make = defaultdict(list)
    for r in rows:
        if r["comb08"] is not None:
            by_make[r["make"]].append(r["comb08"])
    got = {r.make: r for r in jobs.approx_mpg_quantiles_by_make(spark, landing).collect()}
    assert set(got) == set(by_make)
    for make, values in by_make.items():
        values.sort()
        n = len(values)
        assert got[make].n == n
        for q, est in ((0.5, got[make].p50), (0.9, got[make].p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            near_rank = any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
            near_value = math.isclose(est, values[target - 1], rel_tol=0.05)
            assert near_rank or near_value, (make, q, est)

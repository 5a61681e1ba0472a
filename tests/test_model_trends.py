"""Trends of similar names and earlier years, and gold tables from changes, against plain Python."""

import datetime as dt

import pytest

from tests import bruteforce as B
from tests.conftest import LATEST, PREVIOUS, as_rows
from tiercraft.contracts import GOLD
from tiercraft.plans import gold, incremental, model_trends, refresh
from tiercraft.sources.snapshots import SnapshotNotFound, SnapshotStore

KEY = ("model_year", "make", "model")


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def short(model):
    for suffix in (" AWD", " FWD", " RWD", " 2WD", " 4WD"):
        if model.endswith(suffix):
            model = model[:-4]
            break
    return "".join(c for c in model if not c.isspace() and c not in "-,.")


def digits(text):
    return [c for c in text if c in "0123456789"]


def closest(model, candidates):
    """Matched names and edits, comparing every pair."""
    if model in candidates:
        return [model], 0
    name = short(model)
    found = {c: edit_distance(name, short(c)) for c in candidates if digits(short(c)) == digits(name)}
    found = {c: n for c, n in found.items() if n <= min(2, len(name) // 5)}
    least = min(found.values(), default=None)
    return (sorted(c for c, n in found.items() if n == least), least) if found else (None, None)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def in_order(rows):
    """Rows as ``as_rows`` gives them."""
    return sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows], key=repr)


def expected_matches(complaints, vehicles):
    out = []
    for year, make, model, count in complaints:
        same = {v["model"] for v in vehicles if (v["year"], v["make"]) == (year, make)}
        names, edits = (None, None) if None in (year, make, model) else closest(model, same)
        chosen = [v for v in vehicles if (v["year"], v["make"]) == (year, make) and v["model"] in (names or ())]
        out.append((year, make, model, count, names and tuple(names), edits,
                    mean([v["comb08"] for v in chosen]), mean([v["co2tailpipegpm"] for v in chosen])))
    return out


# Made-up model names.
COMPLAINTS = ["CIVIC", "CIVC", "ACCORD TOURING", "ACORD TUORING", "F-150", "F 250", "RAV4", "RAV 4 XLE AWD", "TOURING ACCORD", "", "X",
              "A1BCDEFGHIJKLMN", "1ABCDEFGHIJKLMN", "LONG NAME WITH ERRORS AT ITS VERY ENDE", "ÉLAN VITAL", None]
VEHICLES = ["CIVIC", "CIVIC AWD", "ACCORD TOURING 2WD", "F150 4WD", "F150", "F150.", "RAV4 XLE", "ACCORD TOURNG", "-", "Y", "AB1CDEFGHIJKLMN",
            "LONG NAME WITH ERRORS AT ITS VERY END", "ELAN VITAL", "ÉLANVITAL FWD AWD"]


def test_similar_names_match_as_all_pairs_do(spark):
    complaints = [(2020, "M", m, i) for i, m in enumerate(COMPLAINTS)] + [(None, "M", "CIVIC", 50), (2021, "M", "CIVIC", 51)]
    vehicles = [dict(year=2020, make="M", model=m, comb08=float(i) if i % 3 else None, co2tailpipegpm=2.0 * i)
                for i, m in enumerate(VEHICLES + VEHICLES[3:5])]
    got = model_trends.match_models(
        spark.createDataFrame(complaints, "model_year bigint, make string, model string, complaint_count bigint"),
        spark.createDataFrame([tuple(v.values()) for v in vehicles], "year bigint, make string, model string, comb08 double, co2tailpipegpm double"))
    want = expected_matches(complaints, vehicles)
    assert as_rows(got) == in_order(want)
    assert {r[5] for r in want} == {None, 0, 1, 2}


def test_trends_with_similar_names(spark, landing):
    vehicles = B.silver_vehicles(landing, LATEST)[0]
    trends = B.vehicle_trends(B.silver_complaints(landing, LATEST)[0], vehicles)
    want = expected_matches([tuple(t[c] for c in (*KEY, "complaint_count")) for t in trends], vehicles)
    assert as_rows(model_trends.trends_fuzzy_models(spark, landing, LATEST)) == in_order(want)
    assert any(r[4] and r[4] != (r[2],) for r in want)


def test_trends_of_the_nearest_earlier_year(spark, landing):
    figures = B.fuel_economy_by_model(B.silver_vehicles(landing, LATEST)[0])
    want = []
    for t in B.vehicle_trends(B.silver_complaints(landing, LATEST)[0], B.silver_vehicles(landing, LATEST)[0]):
        known = [f for f in figures if (f["make"], f["model"]) == (t["make"], t["model"]) and None not in (t["model_year"], t["make"], t["model"])
                 and f["model_year"] <= t["model_year"] and (f["avg_comb_mpg"], f["avg_co2_gpm"]) != (None, None)]
        best = max(known, key=lambda f: f["model_year"], default={})
        want.append((*[t[c] for c in KEY], t["complaint_count"], best.get("model_year"), best.get("avg_comb_mpg"), best.get("avg_co2_gpm")))
    got = as_rows(model_trends.trends_nearest_year(spark, landing, LATEST))
    assert got == in_order(want)
    assert any(r[4] is not None and r[4] < r[0] for r in got)


@pytest.mark.parametrize("earlier, later", [(PREVIOUS, LATEST), (LATEST, PREVIOUS)])
def test_gold_from_changes_equals_a_rebuild(spark, landing, scratch, earlier, later):
    updated, rebuilt = (SnapshotStore(spark, f"{scratch}/{name}") for name in ("updated", "rebuilt"))
    refresh.refresh_run_date(spark, updated, landing, earlier)
    with pytest.raises(SnapshotNotFound):
        incremental.update_gold(spark, updated, earlier, later)
    refresh.refresh_silver(spark, updated, landing, later)
    refresh.refresh_run_date(spark, rebuilt, landing, later)
    before = {g.name: as_rows(gold.read_gold(updated, g.name, earlier)) for g in GOLD}
    first = as_rows(incremental.update_gold(spark, updated, earlier, later))
    assert as_rows(incremental.update_gold(spark, updated, earlier, later)) == first
    for g in GOLD:
        was, now = before[g.name], as_rows(gold.read_gold(updated, g.name, later))
        assert now == as_rows(gold.read_gold(rebuilt, g.name, later)), g.name
        assert as_rows(gold.read_gold(updated, g.name, earlier)) == was
        old, new = ({r[: len(g.key)]: r for r in rows} for rows in (was, now))
        changed = sum(old[k] != new[k] for k in old.keys() & new.keys())
        counts = (g.name, len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed, len(new))
        assert counts in first and max(counts[1:4]) > 0


def test_totals_drop_groups_without_rows(spark):
    # Made-up groups: one loses its last complaint, one keeps only a row without a number, one is new.
    old = [("1", "a", 1), ("2", "b", 1), (None, "c", 2), ("4", "d", None)]
    new = [("2", "b", 2), (None, "b2", 5), ("4", "d", None), ("5", "e", 7)]
    old, new = (spark.createDataFrame(rows, "id string, g string, x bigint") for rows in (old, new))
    table = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 0, 2), ("d", 1, 0)], "g string, n bigint, x_sum bigint")
    changes = incremental.signed_rows(old, new)
    got = incremental.updated_totals(table, changes, {"n": "int(id IS NOT NULL)", "x_sum": "x"}, new.where("id IS NULL"))
    assert as_rows(got) == [("b", 1, 2), ("b2", 0, 5), ("d", 1, 0), ("e", 1, 7)]

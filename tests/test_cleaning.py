"""Cleaning rules on hand-picked values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from tiercraft.functions import cleaning as C
from tiercraft.functions.naming import snake_name


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_null_tokens(spark):
    got = apply(spark, C.null_tokens, ["", "NA", "N/A", "null", "None", " NA ", "none", "NAN", "#N/A N/A", None])
    assert got == [None, None, None, None, None, " NA ", "none", "NAN", None, None]


def test_clean_text(spark):
    values = [" a ", "\ta\n", " a", " nan ", "None", "NAN", "  ", None, " x　", "\x1cy\x1f"]
    assert apply(spark, C.clean_text, values) == ["a", "a", "a", None, None, "NAN", "", None, "x", "y"]


def test_upper_key(spark):
    got = apply(spark, lambda c: C.upper_key(C.clean_text(c)), ["ford", "none", "f-150", None, "straße"])
    assert got == ["FORD", "NONE", "F-150", None, "STRASSE"]


def test_to_int64(spark):
    values = ["12", " 12 ", "12.0", "1e3", "+5", "007", "abc", "1,000", None, "12.5", "inf",
              "99999999999999999999", "-1", "9007199254740993", "20l9", ""]
    expected = [12, 12, 12, 1000, 5, 7, None, None, None, None, None, None, -1, 9007199254740993, None, None]
    assert apply(spark, C.to_int64, values) == expected


def test_to_double(spark):
    values = ["1.5", " -2 ", ".5", "1e2", "NaN", "1d", "abc", None, " 22 ", "-1", "Infinity", ""]
    got = apply(spark, C.to_double, values)
    assert got == [1.5, -2.0, 0.5, 100.0, None, None, None, None, 22.0, -1.0, float("inf"), None]


def test_to_flag(spark):
    values = ["Y", " yes ", "1", "n", "No", "0", "2", "TRUE", "nan", None]
    assert apply(spark, C.to_flag, values) == [1, 1, 1, 0, 0, 0, 2, None, None, None]


def test_compact_date(spark):
    import datetime as dt

    values = ["20240229", "20230229", "00000000", "2024-01-01", None, "99991231", "2024011", " 20240101"]
    expected = [dt.date(2024, 2, 29), None, None, None, None, dt.date(9999, 12, 31), None, None]
    assert apply(spark, C.compact_date, values) == expected


@pytest.mark.parametrize("raw,clean", [
    (" Fuel Type1 ", "fuel_type1"), ("fuelType1", "fueltype1"), ("a-b/c", "a_b_c"),
    ("geo.Lat", "geo.lat"), ("federal_agency.id", "federal_agency.id"),
])
def test_snake_name(spark, raw, clean):
    assert apply(spark, snake_name, [raw]) == [clean]


def test_to_int64_agrees_with_exact_decimals(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tests import bruteforce as B

    digits = st.text("0123456789", min_size=0, max_size=22)
    literal = st.builds(
        lambda sign, i, dot, f, e: f"{sign}{i}{dot}{f}{e}",
        st.sampled_from(["", "+", "-"]), digits, st.sampled_from(["", "."]), digits,
        st.one_of(st.just(""), st.integers(-25, 25).map(lambda x: f"e{x}")),
    )
    seen: list[str] = []

    @settings(max_examples=300, deadline=None)
    @given(literal)
    def collect(v):
        seen.append(v)

    collect()
    values = seen + ["1.0000000000000000001", "1200e-2", "1201e-2", "0.000e30", "9223372036854775807.0",
                     "92233720368547758070e-1", "1e18", "1e19", "-9223372036854775808"]
    got = apply(spark, C.to_int64, values)
    assert got == [B.to_int(v) for v in values]

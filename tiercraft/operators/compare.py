"""Comparing two snapshots of a keyed table.

Both snapshots are tagged and grouped by key in one aggregate rather than
joined: ``groupBy`` matches null keys with each other, needs no join-side
choice, and every group holds at most one row per side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_value(a: Column, b: Column, measure: bool = False) -> Column:
    """Whether two values are equal, null being equal to null.

    Measures may differ by a billionth: averages do when their rows are summed in
    another order.
    """
    same = a.eqNullSafe(b)
    if measure:
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        same = same | F.coalesce(close, F.lit(False))
    return same


def paired(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the old and the new row as structs (``old``, ``new``); null if absent."""
    others = [c for c in old.columns if c not in key]
    tagged = old.select(*key, F.struct(*others).alias("v"), F.lit(1).alias("side")).unionByName(
        new.select(*key, F.struct(*others).alias("v"), F.lit(2).alias("side"))
    )
    return tagged.groupBy(*key).agg(
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("old"),
        F.max(F.when(F.col("side") == 2, F.col("v"))).alias("new"),
    )


def snapshot_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed (any other column differs, null equal to null).

    Rows are compared by a SHA-256 of their other columns, so long texts are not shuffled.
    """
    def hashed(side: DataFrame) -> DataFrame:
        others = F.struct(*[c for c in side.columns if c not in key])
        return side.select(*key, F.sha2(F.to_json(others, {"ignoreNullFields": "false"}), 256).alias("hash"))

    p = paired(hashed(old), hashed(new), key)
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return p.select(*key, change.alias("change")).where(F.col("change").isNotNull())


def trend_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How vehicle_trends groups moved between two snapshots."""
    key = ["model_year", "make", "model"]
    p = paired(old, new, key)
    o, n = F.col("old"), F.col("new")
    differs = (
        o.isNull() | n.isNull()
        | ~o["complaint_count"].eqNullSafe(n["complaint_count"])
        | ~same_value(o["avg_comb_mpg"], n["avg_comb_mpg"], measure=True)
        | ~same_value(o["avg_co2_gpm"], n["avg_co2_gpm"], measure=True)
    )
    return p.where(differs).select(
        *key,
        o["complaint_count"].alias("old_count"),
        n["complaint_count"].alias("new_count"),
        (F.coalesce(n["complaint_count"], F.lit(0)) - F.coalesce(o["complaint_count"], F.lit(0)))
        .cast("bigint").alias("count_delta"),
        o["avg_comb_mpg"].alias("old_avg_comb_mpg"),
        n["avg_comb_mpg"].alias("new_avg_comb_mpg"),
    )

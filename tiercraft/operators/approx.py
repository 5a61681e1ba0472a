"""Approximate per-group statistics with bounded memory per group.

Both sketches merge partial results across tasks, so a group holding a
large share of the rows is summarised where it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Mergeable distinct counts have 2**14 registers: a relative standard error of 0.8%.
SKETCH_BITS = 14


def distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``group`` (nulls a group)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("double").alias(out)
    )


def quantiles_per_group(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact count ``n`` and estimated percentiles of ``value`` per ``group``."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], QUANTILE_ACCURACY)
    agg = df.groupBy(group).agg(F.count(value).alias("n"), q.alias("q"))
    return agg.select(group, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_sketches(rows: DataFrame, levels: Sequence[str], value: str) -> DataFrame:
    """A mergeable sketch of the distinct values of every narrowest group."""
    return rows.groupBy(*levels).agg(F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"))


def distinct_by_level(sketches: DataFrame, part: str, levels: Sequence[str], out: str) -> DataFrame:
    """Estimated distinct values at every level, per ``part`` and over all parts together.

    ``level`` 0 is everything, 1 the groups of the first column, and so on.  A
    value that several groups or parts hold counts once where they are merged.
    """
    depths = [list(levels[:n]) for n in range(len(levels) + 1)]
    sets = [[F.col(c) for c in columns] for d in depths for columns in ([part, *d], d)]
    level = F.lit(len(levels)) - sum((F.grouping(c).cast("bigint") for c in levels), F.lit(0))
    merged = sketches.groupingSets(sets, part, *levels).agg(
        level.cast("bigint").alias("level"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(out))
    return merged.select(part, "level", *levels, out)

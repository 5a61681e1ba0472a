"""Runs and level shifts in dated rows of many groups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs_without_gap(rows: DataFrame, group: Sequence[str], day: str, gap_days: int) -> DataFrame:
    """The longest runs of rows of a group in which no two neighbours lie more than ``gap_days`` apart.

    Columns: ``group``, ``first`` and ``last`` day, ``rows``.  Null in a group column is a
    group of its own, rows without a day are left out.  Days are counted first, so a
    group that holds much of the table is small before it is shuffled.
    """
    daily = rows.where(F.col(day).isNotNull()).groupBy(*group, F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # Half a day more: a gap of just so many days still joins, one of a day more does not.
    session = F.session_window(F.col("day").cast("timestamp_ntz"), f"{gap_days * 24 + 12} hours")
    runs = daily.groupBy(*group, session).agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("n").alias("rows"))
    return runs.select(*group, "first", "last", "rows")


def level_shift(rows: DataFrame, group: Sequence[str], day: str, end: dt.date) -> DataFrame:
    """The month that best cuts each group's monthly row counts into two levels.

    The series of a group runs from its first month to the one before ``end``; months
    without rows count 0.  Columns: ``group``, ``month`` (first of the second part),
    ``avg_before``, ``avg_after``, and ``strength``: the share of the squared differences
    from the mean that the cut explains.  Equally good cuts go to the earliest month.
    Groups of one month, or of equal counts, have no row.
    """
    number = F.year(day).cast("long") * 12 + F.month(day) - 1
    monthly = rows.groupBy(*group, number.alias("at")).agg(F.count(F.lit(1)).cast("decimal(12)").alias("x"))
    own, so_far = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("at")
    last = end.year * 12 + end.month - 1
    # n months with s rows; a of them stand in the k months before a cut.  A sum of
    # squared differences is least at a month with rows or right behind one: in
    # between, a stays and only k grows.
    months = monthly.select(
        *group, "at", "x", F.min("at").over(own).alias("start"), F.sum("x").over(own).alias("s"),
        F.sum(F.col("x") * F.col("x")).over(own).alias("squares"), F.sum("x").over(so_far).alias("up_to"))
    months = months.withColumn("k", F.col("at") - F.col("start")).withColumn("n", F.lit(last) - F.col("start"))
    cuts = months.withColumn("a", F.expr("up_to - x")).unionByName(months.withColumn("k", F.col("k") + 1).withColumn("a", F.col("up_to")))
    cuts = cuts.select(*group, "start", "s", "squares", "n", "k", "a").where("k > 0 AND k < n")
    # What a cut explains is d^2 / parts.  To compare such fractions exactly, their whole
    # part comes first, then the rest in n^4-ths: rests that differ do so by more than that.
    cuts = cuts.withColumn("d", F.expr("cast(a * n - s * k AS decimal(18))")).withColumn("parts", F.expr("cast(k * (n - k) AS decimal(12))"))
    cuts = cuts.withColumn("rest", F.expr("(d * d) % parts")).withColumn("spread", F.expr("cast(n * squares - s * s AS double)"))
    gain = [F.expr("(d * d - rest) / parts"), F.expr("(cast(rest AS decimal(12)) * cast(n * n * n * n AS decimal(19))) div parts")]
    best = cuts.where("spread > 0").groupBy(*group).agg(
        F.min_by(F.struct("*"), F.struct(*[(-g).alias(f"gain_{i}") for i, g in enumerate(gain)], "k")).alias("c"))
    c = F.col("c")
    month = F.expr("make_date(int((c.start + c.k) div 12), int((c.start + c.k) % 12) + 1, 1)")
    explained = c["d"].cast("double") * c["d"].cast("double") / c["parts"].cast("double")
    return best.select(*group, month.alias("month"), (c["a"].cast("double") / c["k"]).alias("avg_before"),
                       ((c["s"] - c["a"]).cast("double") / (c["n"] - c["k"])).alias("avg_after"),
                       (explained / c["spread"]).alias("strength"))

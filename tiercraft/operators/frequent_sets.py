"""Items that stand together in many baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercraft.session import store_table


def sets_above_chance(rows: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """Sets of two or more items that at least ``least`` baskets hold, and more than chance explains.

    ``rows`` has each item of a basket once, without nulls.  Columns: ``items`` in
    ascending order, ``baskets`` that hold them all, and ``expected``: how many would if
    items fell into baskets independently.

    Sets grow item by item.  A set can only be frequent if the set without its last
    item is, so each round extends only the frequent sets of the one before, and
    only by items that follow in the same basket.
    """
    counts = store_table(rows.groupBy(item).agg(F.count(F.lit(1)).alias("own")).where(F.col("own") >= least), "frequent-items")
    total = rows.select(F.count_distinct(basket)).first()[0]
    kept = rows.join(counts, item)
    baskets = kept.groupBy(F.col(basket).alias("basket")).agg(F.array_sort(F.collect_set(F.struct(F.col(item).alias("item"), "own"))).alias("rest"))
    # Each row is a set within one basket, with the items that may follow it.
    grown = baskets.select("basket", F.array().cast("array<string>").alias("items"), F.lit(float(total)).alias("expected"), "rest")
    found = []
    while True:
        longer = grown.select("basket", "items", "expected", "rest", F.posexplode("rest").alias("at", "next")).select(
            "basket", F.array_append("items", F.col("next.item")).alias("items"),
            (F.col("expected") * F.col("next.own") / total).alias("expected"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
        longer = store_table(longer, "item-sets")
        frequent = store_table(longer.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"), F.max("expected").alias("expected"))
                               .where(F.col("baskets") >= least), "frequent-sets")
        found.append(frequent)
        if frequent.isEmpty():
            break
        grown = longer.where(F.size("rest") > 0).join(frequent.select("items"), "items", "left_semi")
    return reduce(DataFrame.unionByName, found).where((F.size("items") > 1) & (F.col("baskets") > F.col("expected")))

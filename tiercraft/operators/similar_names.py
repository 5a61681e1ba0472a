"""Joins names that differ by a few typing errors.

Two names within ``k`` edits of each other can be made equal by deleting at most
``k`` characters from each.  So both sides are indexed by what such deletions
leave, joined where that is equal, and only then compared.  No set of names is
compared whole with another.  Deletions in the first characters suffice: equal
remainders of the two prefixes always exist, too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters at the start of a name that are indexed; bounds the entries of a name.
INDEXED_PREFIX = 12


def _one_deleted(names: Column) -> Column:
    """Every name of an array with each of its characters deleted in turn."""
    return F.flatten(F.transform(names, lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(n), F.lit(1))),
        lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n))))))


def remainders(name: Column, edits: Column, most: int) -> Column:
    """What deleting up to ``edits`` characters (``most`` at most) leaves of the start of ``name``."""
    level = F.array(F.substring(name, 1, INDEXED_PREFIX))
    out = level
    for k in range(1, most + 1):
        level = F.array_distinct(_one_deleted(level))
        out = F.when(edits >= k, F.array_union(out, level)).otherwise(out)
    return out


def similar_names(left: DataFrame, right: DataFrame, group: Sequence[str], name: str, edits: Column, most: int) -> DataFrame:
    """Pairs of distinct names of one ``group`` that few edits make equal: ``group``, ``left_name``, ``right_name``, ``edits``.

    ``edits`` is what a name of ``left`` allows, and never more than ``most``.  Rows
    with a null in ``group`` or ``name`` have no partner.
    """
    a = left.select(*group, F.col(name).alias("left_name"), edits.alias("allowed")).distinct()
    b = right.select(*group, F.col(name).alias("right_name")).distinct()
    a = a.withColumn("rest", F.explode(remainders(F.col("left_name"), F.col("allowed"), most)))
    b = b.withColumn("rest", F.explode(remainders(F.col("right_name"), F.lit(most), most)))
    pairs = a.join(b, [*group, "rest"]).select(*group, "left_name", "right_name", "allowed").distinct()
    found = pairs.withColumn("edits", F.levenshtein("left_name", "right_name").cast("bigint"))
    return found.where(F.col("edits") <= F.col("allowed")).drop("allowed")

"""Keyed upsert into a versioned table.

Matched keys take every non-key value from staging (nulls included); new
keys are inserted; target rows whose key is not staged stay as they are.
Nothing is deleted.  The merge is one full join by key, which also tells new
keys from matched ones.  Keys match null-safely by default, so repeating a
load changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RepeatedStagingKey(ValueError):
    """Staging holds a key more than once; the merge would be ambiguous."""


def repeated_keys(staging: DataFrame, key: Sequence[str]) -> DataFrame:
    return staging.groupBy(*key).count().where(F.col("count") > 1)


def check_unique_keys(staging: DataFrame, key: Sequence[str], table: str) -> None:
    """Stop the merge when a staged key occurs twice."""
    dup = repeated_keys(staging, key).limit(5).collect()
    if dup:
        shown = [tuple(r[k] for k in key) for r in dup]
        raise RepeatedStagingKey(f"{table}: staging repeats keys {shown}")


def staging_stats(staging: DataFrame, key: Sequence[str]) -> dict[str, int]:
    """Staged rows, rows with a null key part, and the most repeats of one key.

    One aggregate over the staged rows (null keys group together, as they
    match in the merge).
    """
    has_null = None
    for k in key:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    per_key = staging.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max(has_null).alias("null_key"))
    row = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("staged_rows"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.max("n"), F.lit(0)).alias("max_repeats"),
    ).first()
    return {k: int(row[k]) for k in ("staged_rows", "null_key_rows", "max_repeats")}


def paired_rows(target: DataFrame, staging: DataFrame, key: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Target and staged row of every key side by side, as structs ``old`` and ``new`` (null if absent)."""
    cols = [F.col(c) for c in target.columns]
    old = target.select(F.struct(*cols).alias("old"))
    new = staging.select(F.struct(*cols).alias("new"))
    match = None
    for k in key:
        a, b = F.col("old")[k], F.col("new")[k]
        same = a.eqNullSafe(b) if null_safe else a == b
        match = same if match is None else match & same
    return old.join(new, match, "full")


def merged_rows(pairs: DataFrame) -> DataFrame:
    """The merged table of :func:`paired_rows`: the staged row where there is one, else the target's."""
    return pairs.select(F.coalesce("new", "old").alias("row")).select("row.*")


def merge(target: DataFrame, staging: DataFrame, key: Sequence[str], null_safe: bool = True) -> DataFrame:
    """The merged table: unmatched target rows plus every staged row."""
    return merged_rows(paired_rows(target, staging, key, null_safe))

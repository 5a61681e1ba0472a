"""Keep-first deduplication and duplicate counting.

Keep-first is a grouped aggregate rather than a window: per key it takes
``min_by(row, order)`` and counts the rows it saw.  The aggregate runs in two
phases, so each task sends at most one row per key across the shuffle and a
key holding a large share of all rows (the null key, say) is reduced before
it reaches a single task.  The counts travel with the surviving row, which
lets audits be read in the final stage, exactly, without a second pass.

Null keys form one group, as ``groupBy`` makes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "__rows"
VALID_ROWS = "__valid_rows"


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    valid: Column | None = None,
    drop_invalid_keys: bool = True,
) -> DataFrame:
    """First row per key in ``order``, with ``__rows`` and ``__valid_rows``.

    When ``valid`` is given, invalid rows are counted but only chosen when a
    key has no valid row; such keys are dropped unless ``drop_invalid_keys``
    is false (then callers filter on ``__valid_rows > 0`` themselves, after
    counting).  This equals dropping invalid rows first and deduplicating
    the rest, while counting both in one shuffle.
    """
    cols = [c for c in df.columns]
    is_valid = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    ranked = df.select(
        *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(key)],
        F.struct(*cols).alias("__row"),
        F.struct((~is_valid).alias("__invalid"), *[F.col(c) for c in order]).alias("__order"),
        is_valid.alias("__valid"),
    )
    agg = ranked.groupBy(*[f"__k_{i}" for i in range(len(key))]).agg(
        F.min_by("__row", "__order").alias("__row"),
        F.count(F.lit(1)).alias(ROWS),
        F.count_if("__valid").cast("bigint").alias(VALID_ROWS),
    )
    if drop_invalid_keys:
        agg = agg.where(F.col(VALID_ROWS) > 0)
    return agg.select("__row.*", ROWS, VALID_ROWS)


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], valid: Column | None = None
) -> DataFrame:
    """One row per key value: the first valid one in ``order`` (ascending)."""
    return first_per_key(df, key, order, valid).drop(ROWS, VALID_ROWS)


def duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row with the number of rows keep-first removes: sum of (count - 1).

    Null keys form one key.  Empty input gives 0.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )

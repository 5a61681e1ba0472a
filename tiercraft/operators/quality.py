"""Data-quality operators: null rates, top null rates and key violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_rates(df: DataFrame, dataset: str) -> DataFrame:
    """``dataset, column, ordinal, null_rate`` for every column of ``df``.

    One aggregate pass; an empty table gives 0.0 for every column.  An empty
    string is not null.
    """
    cols = df.columns
    agg = df.agg(*[
        F.coalesce(F.avg(F.col(c).isNull().cast("double")), F.lit(0.0)).alias(f"r{i}")
        for i, c in enumerate(cols)
    ])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("ordinal"), F.col(f"r{i}").alias("null_rate"))
        for i, c in enumerate(cols)
    ])
    return agg.select(F.explode(entries).alias("e")).select(
        F.lit(dataset).alias("dataset"), "e.column", "e.ordinal", "e.null_rate"
    )


def top_null_rates(rates: DataFrame, k: int = 8) -> DataFrame:
    """Per dataset, the ``k`` highest null rates as percentages (4 places).

    Ties keep column order; ranking uses the unrounded rate.  The input has
    one row per dataset and column, so the window is small by construction.
    """
    w = Window.partitionBy("dataset").orderBy(F.desc("null_rate"), F.asc("ordinal"))
    return (
        rates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "dataset",
            F.col("rank").cast("int").alias("rank"),
            "column",
            F.round(F.col("null_rate") * 100, 4).alias("null_pct"),
        )
    )


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a null part.

    ``gold_table, key_values, row_count, has_null``; key parts are rendered
    as text in key order (null stays null).
    """
    has_null = None
    for k in key:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.where((F.col("row_count") > 1) | has_null).select(
        F.lit(table).alias("gold_table"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
        F.col("row_count"),
        has_null.alias("has_null"),
    )

"""Words that set the texts of one group apart from those of all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words have at least four letters; anything else separates them.
WORD = r"\p{L}{4,}"


def distinctive_words(texts: DataFrame, group: str, text: str, top: int = 20) -> DataFrame:
    """``group, word, rows, score``: per group the ``top`` words by log-likelihood ratio.

    A text has a word or not, however often it repeats.  Only words in a larger
    share of the group's texts than of all texts qualify.  Ties go by word.
    """
    texts = texts.where(F.col(group).isNotNull() & F.col(text).isNotNull())
    sizes = texts.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows"))
    all_rows = F.lit(texts.count())
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))
    counts = texts.select(group, F.explode(words).alias("word")).groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("rows"))
    # Few rows a word are left by now: one for each group that uses it.
    counts = counts.withColumn("word_rows", F.sum("rows").over(Window.partitionBy("word"))).join(sizes, group)
    both, with_word, in_group = F.col("rows"), F.col("word_rows"), F.col("group_rows")
    exact = "decimal(19,0)"
    typical = both.cast(exact) * all_rows.cast(exact) > with_word.cast(exact) * in_group.cast(exact)

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / all_rows
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    score = 2 * (
        cell(both, in_group, with_word)
        + cell(in_group - both, in_group, all_rows - with_word)
        + cell(with_word - both, all_rows - in_group, with_word)
        + cell(all_rows - in_group - with_word + both, all_rows - in_group, all_rows - with_word)
    )
    best = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    scored = counts.where(typical).select(group, "word", "rows", score.alias("score"))
    return scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).drop("place")

"""An inverted index of short texts, and ranked search in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.sources.snapshots import SnapshotStore

LAYER = "word_index"
#: How fast repeats of a word stop adding to a score, and how much long texts are held back (BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Maximal runs of letters and decimal digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")), F.lower)


def build_index(store: SnapshotStore, texts: DataFrame, key: str, text: str, run_date: dt.date) -> None:
    """Store the index of ``texts``, whose keys are unique; rows without a key or a word are left out.

    ``postings`` has ``word, key, times, length``, ordered by word, so that a search
    reads little more than the rows of its own words.  A frequent word spans many
    files, because its rows are also dealt by key.  ``sizes`` holds the number of
    texts and of their words.
    """
    found = texts.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    found = found.select("key", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
    postings = found.groupBy("word", "key", "length").agg(F.count(F.lit(1)).alias("times"))
    store.write(postings.repartitionByRange("word", "key").sortWithinPartitions("word", "key"), LAYER, "postings", run_date)
    # Each text counts once, by the first of its words in the index.
    lengths = store.read(LAYER, "postings", run_date).groupBy("key").agg(F.first("length").alias("length"))
    store.write(lengths.agg(F.count(F.lit(1)).alias("texts"), F.sum("length").alias("words")), LAYER, "sizes", run_date)


def search(spark: SparkSession, store: SnapshotStore, phrases: list[str], run_date: dt.date, top: int) -> DataFrame:
    """``phrase, rank, key, score``: the ``top`` best texts for each phrase, from the stored index alone.

    Ties go to the smaller key.  Texts without any word of the phrase are never listed.
    """
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").distinct()
    asked = asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
    # As literals the words reach the scan; a join would read the whole index.
    words = sorted({r.word for r in asked.collect()})
    postings = store.read(LAYER, "postings", run_date).where(F.col("word").isin(words))
    size = store.read(LAYER, "sizes", run_date).first()
    texts, mean = size.texts, (size.words or 0) / max(size.texts, 1)
    rows_with = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held)
    scores = postings.join(asked.join(rows_with, "word"), "word").groupBy("phrase", "key").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "key")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("phrase", F.col("rank").cast("bigint").alias("rank"), "key", "score")

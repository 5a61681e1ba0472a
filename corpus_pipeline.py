"""Turns a table of documents into packed training sequences.

Each stage gets the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import decontamination, language_id, packing, quality_rules, simhash_dedup
from tiercraft.llm.shared_tables import save
from tiercraft.llm.word_tokens import tokenizer_path

#: A document stays if one language has at least this share of its letters.
LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language: those without letters, or without a main language, go."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    found = language_id.with_language(whole, language_id.train(docs), ["doc"])
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LANGUAGE_SHARE)).select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.drop_rejected(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids with their places in training sequences."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("near-duplicates", keep_one_copy),
    ("decontamination", keep_clean),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs

"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.kept_columns import keep_columns
from tiercraft.llm.word_tokens import tokenizer_path, word_tokens

#: Documents with more tokens are marked.
LIMIT = 2048


def with_token_counts(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_bytes`` and ``n_tokens`` of the whole text; null counts as empty.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    rows, kept = keep_columns(docs, keep, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for part in ta.slabs(batches):
            texts = pc.fill_null(part.column("text").cast(pa.large_binary()), b"").to_pylist()
            yield kept.batch(part, {
                "n_bytes": pa.array(list(map(len, texts)), pa.int64()),
                "n_tokens": pa.array([len(ids) // 4 for ids in tokens.encode(texts)], pa.int64()),
            })

    return kept.restore(rows.mapInArrow(count, kept.schema("n_bytes long, n_tokens long")))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the length of a training sequence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = with_token_counts(docs, tokenizer_path("word_bpe_49k.json"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)

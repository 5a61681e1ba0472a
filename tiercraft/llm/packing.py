"""Packs tokenized documents into training sequences of a fixed length.

How a piece packs depends on its length alone, and there are no more lengths
than a sequence has tokens.  So the plan is made on the number of pieces of
each length: it lists patterns of lengths and how often each is used.  Pieces
then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.shared_tables import save
from tiercraft.llm.word_tokens import tokenizer_path, word_tokens

CAPACITY = 2048
#: Ends every document.
END_ID = 0


class Plan(NamedTuple):
    """Runs of pieces of one length that go to the same place of a pattern."""

    length: np.ndarray
    rank: np.ndarray  # rank of the run's first piece among its length
    uses: np.ndarray  # pieces of the run in each sequence
    offset: np.ndarray  # of the first of them in the sequence
    sequence: np.ndarray  # the run's first sequence


def fill(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length go into the next sequence.  ``counts`` is by length.

    The longest pieces that fit go in first.  Then the shortest of them gives
    way to the two unpacked pieces that fill the gap it leaves best, if they
    fill it better.
    """
    left, used, gap = counts.copy(), {}, capacity
    while gap:
        fits = np.flatnonzero(left[1 : gap + 1]) + 1
        if not len(fits):
            break
        size = int(fits[-1])
        n = min(int(left[size]), gap // size)
        used[size], gap = n, gap - n * size
        left[size] -= n
    shortest = min(used)
    room = gap + shortest
    sizes = np.flatnonzero(left[1 : room + 1]) + 1
    if gap and len(sizes):
        other = np.searchsorted(sizes, room - sizes, "right") - 1
        lone = (other >= 0) & (sizes[other] == sizes) & (left[sizes] < 2)
        other -= lone
        total = np.where(other >= 0, sizes + sizes[other], 0)
        best = int(total.argmax())
        if total[best] > shortest:
            used[shortest] -= 1
            for size in (int(sizes[best]), int(sizes[other[best]])):
                used[size] = used.get(size, 0) + 1
    return {size: n for size, n in used.items() if n}


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Places for ``counts[n]`` pieces of each length n; a pattern is repeated while pieces last."""
    left, taken, sequence, runs = counts.copy(), np.zeros_like(counts), 0, []
    while left.any():
        used = fill(left, capacity)
        times = min(int(left[size]) // n for size, n in used.items())
        offset = 0
        for size, n in used.items():
            runs.append((size, taken[size], n, offset, sequence))
            offset += n * size
            taken[size] += n * times
            left[size] -= n * times
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its token ids and END_ID.  Only documents longer than
    ``capacity`` are cut.  ``task`` and ``rank`` number the pieces of each
    length within the task that made them.  ``with_ids`` adds the ids
    themselves, as little-endian 32-bit integers.
    """
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for part in ta.slabs(batches):
            texts = pc.fill_null(part.column("text").cast(pa.large_binary()), b"").to_pylist()
            ids = [x + end for x in tokens.encode(texts)]
            pieces = [x[i : i + width] for x in ids for i in range(0, len(x), width)]
            counts = np.array([-(-len(x) // width) for x in ids], np.int64)
            row = np.repeat(np.arange(len(ids)), counts)
            number = np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)
            length = np.array(list(map(len, pieces)), np.int64) // 4
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = {
                "key": part.column("key").take(pa.array(row)), "piece": pa.array(number, pa.int32()),
                "start": pa.array(number * capacity), "length": pa.array(length),
                "ids_crc32": pa.array(list(map(zlib.crc32, pieces)), pa.int64()),
                "task": pa.array(np.full(len(row), task), pa.int32()), "rank": pa.array(rank),
            } | ({"ids": pa.array(pieces, pa.binary())} if with_ids else {})
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return chosen.mapInArrow(cut, schema + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         with_ids: bool = False) -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and ``offset`` there.

    Every document has a piece: a null or empty text is END_ID alone.  Repeated
    rows are packed as often as they stand there.
    """
    pieces = save(token_pieces(docs, tokenizer, key, text, capacity, with_ids), "token-pieces")
    by_task = save(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = plan(counts, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"])
    columns = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    ranked = ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    first = np.searchsorted(places.length, np.arange(capacity + 2))
    order = places.length << 44 | places.rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.maximum(np.searchsorted(order, length << 44 | rank, "right") - 1, first[length])
            later = rank - places.rank[run]
            uses = places.uses[run]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(places.sequence[run] + later // uses), pa.array(places.offset[run] + later % uses * length)],
                names=[*columns, "sequence_id", "offset"])

    kinds = {f.name: f.dataType.simpleString() for f in ranked.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns) + ", sequence_id long, offset long"
    return ranked.mapInArrow(place, schema).withColumnRenamed("key", key)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_path("word_bpe_49k.json"))

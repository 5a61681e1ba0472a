"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two fingerprints that differ in at most
``MAX_DISTANCE`` (4) bits are cut into three segments; one of the segments then
differs in at most one bit.  So each fingerprint is filed under every segment
with one bit masked, 64 keys in all, and any two that should be linked meet
under a common key.  There they are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.components import connected_components
from tiercraft.llm.kept_columns import keep_columns
from tiercraft.llm.shared_tables import save

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Keys with more fingerprints than about this many are compared in several tasks.
BLOCK_ROWS = 1 << 16

_SEGMENTS = [(0, 21), (21, 42), (42, 64)]
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[min(width, len(words)) - 1 :].tolist()
    starts = (ends - sizes)[: len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BITS_AT_ONCE):
        some = hashes[i : i + _BITS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits``, the fingerprint of the whole text as a signed long; null text has none set."""
    rows, kept = keep_columns(docs, [key], text)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            texts = pc.fill_null(part.column("text").cast(pa.large_binary()), b"")
            bits = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, part.num_rows)
            yield kept.batch(part, {"bits": pa.array(bits.view(np.int64))})

    return kept.restore(rows.mapInArrow(fingerprints, kept.schema("bits long")))


def _group_links(bits: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of fingerprints that links hold together: one of them, and the others.

    A fingerprint leaves the pool when something links to it, so a dense group
    costs little more than one look at each of its members.
    """
    pool = bits
    while len(pool) > 1:
        root, pool = pool[0], pool[1:]
        reached, found = [root], []
        while reached and len(pool):
            near = np.bitwise_count(pool ^ reached.pop()) <= most
            if near.any():
                found.append(pool[near])
                reached.extend(pool[near])
                pool = pool[~near]
        if found:
            yield root, np.concatenate(found)


def _links(bit: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``bit``, a run number; runs are whole."""
    first = np.flatnonzero(np.diff(bit, prepend=bit[0] - 1))
    sizes = np.diff(first, append=len(bit))
    a, b = [], []
    for size in (2, 3):  # most shared keys hold two or three; they are compared all at once
        for i in range(size):
            for j in range(i + 1, size):
                x, y = bits[first[sizes == size] + i], bits[first[sizes == size] + j]
                near = np.bitwise_count(x ^ y) <= most
                a.append(x[near])
                b.append(y[near])
    for start, size in zip(first[sizes > 3], sizes[sizes > 3]):
        for root, others in _group_links(bits[start : start + size], most):
            a.append(np.full(len(others), root))
            b.append(others)
    return np.concatenate(a), np.concatenate(b)


def find_links(distinct: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most`` bits of each other.

    ``distinct`` has each fingerprint once, as ``bits``.  ``most`` may be up to 5.
    A chain of links joins any two fingerprints that close; not every such pair
    is listed.
    """
    if not 0 <= most <= 5:
        raise ValueError("three segments find fingerprints that differ in 0 to 5 bits")
    masked = [
        F.struct(F.lit(bit).alias("bit"), F.col("bits").bitwiseAND(_signed(_mask(low, high) & ~(1 << bit))).alias("rest"))
        for low, high in _SEGMENTS for bit in range(low, high)
    ]
    # A key is crowded only if one of the two values of its segment is, and
    # there are few segment values, so these are counted instead of all keys.
    segments = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("bits").bitwiseAND(_signed(_mask(low, high))).alias("value"))
                         for i, (low, high) in enumerate(_SEGMENTS)])
    crowded = distinct.select(F.inline(segments)).groupBy("segment", "value").count().where(F.col("count") > BLOCK_ROWS // 2)
    under = F.inline(F.filter(F.array(*[
        F.struct(F.lit(i).alias("own"), F.lit(bit).alias("bit"), F.col("value").bitwiseAND(_signed(~(1 << bit))).alias("rest"))
        for i, (low, high) in enumerate(_SEGMENTS) for bit in range(low, high)
    ]), lambda x: x["own"] == F.col("segment")))
    blocks = save(
        crowded.select("count", under).groupBy("bit", "rest")
        .agg(F.ceil(2 * F.sum("count") / BLOCK_ROWS).cast("int").alias("blocks")), "crowded-keys")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))))
    filed = distinct.select("bits", F.inline(F.array(*masked)))
    if not blocks.isEmpty():
        filed = filed.join(blocks, ["bit", "rest"], "left").select("bits", "bit", "rest", F.inline(pairs))
    keys = [c for c in filed.columns if c != "bits"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in [*keys, "bits"]])
            held.append(rows)
            # The last key may go on in the next batch; wait until another one begins.
            if (rows[:-1, 0] == rows[:-1, -1]).all():
                continue
            rows = np.concatenate(held, axis=1)
            last = np.flatnonzero((rows[:-1] != rows[:-1, -1:]).any(0))[-1] + 1
            yield found(rows[:, :last])
            held = [rows[:, last:]]
        if held:
            yield found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> pa.RecordBatch:
        run = np.concatenate([[0], np.cumsum((np.diff(rows[:-1]) != 0).any(0))])
        a, b = _links(run, rows[-1].view(np.uint64), most)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return filed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def _mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def _signed(bits: int):
    bits &= (1 << 64) - 1
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    most: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``bits``, ``root`` and ``component`` for every row.

    Near copies of near copies form one group.  ``root`` is a fingerprint that
    names the group, ``component`` the smallest key in it; null keys count only
    if there are no others.  Rows without words share the fingerprint 0.
    """
    rows = save(with_fingerprint(docs, key, text, width), "fingerprints")
    distinct = save(rows.groupBy("bits").agg(F.min(key).alias("least")), "distinct-fingerprints")
    roots = connected_components(find_links(distinct.select("bits"), most)).withColumnRenamed("node", "bits")
    named = save(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")), "grouped-fingerprints")
    components = named.groupBy("root").agg(F.min("least").alias("component"))
    return rows.join(named.join(components, "root").select("bits", "root", "component"), "bits").select(
        key, "bits", "root", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                         most: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies: one with the smallest key.

    Repeated rows are copies too, so one of them stays at most.
    """
    found = near_duplicates(docs, key, text, width, most)
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("id"), "bits")
    chosen = save(found.groupBy("root").agg(F.min(order).alias("first")).select("first.id", "first.bits"), "first-copies")
    rows = with_fingerprint(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), "doc", "text", width)
    rows = rows.select("doc", "bits", F.col(f"doc.{key}").alias("id"))
    same = (rows.bits == chosen.bits) & rows.id.eqNullSafe(chosen.id)
    return rows.join(chosen, same, "left_semi").dropDuplicates(["bits", "id"]).select("doc.*")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )

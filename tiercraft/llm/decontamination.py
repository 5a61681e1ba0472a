"""Passages of benchmark items inside documents.

Items are cut into windows of ``WINDOW`` words.  A document holds a window only
if it holds the rarest shingle of that window, so the join of documents and
windows runs on that one shingle.  The shingle's place must leave room for the
window, and the words around it are then compared with the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.shared_tables import save

WINDOW = 10
#: Words in a shingle; windows with fewer words are found by single words.
SHINGLE = 3
#: Slots of the filter that tells which shingles are worth a look.
_FILTER_BITS = 22

_WORD = ta.byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _hashed(column: pa.Array) -> tuple[ta.Words, np.ndarray]:
    data, offsets = ta.flat(column)
    words = ta.find_words(data, offsets, _WORD)
    return words, ta.hash_spans(ta.LOWER[data], words.starts, words.ends)


def _shingles(words: ta.Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of each shingle that lies within one text."""
    text_of = words.text_of()
    last = max(0, len(hashes) - width + 1)
    whole = np.flatnonzero(text_of[:last] == text_of[len(text_of) - last :])
    return whole, ta.hash_windows(hashes, width)[whole] + np.uint64(width)


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``item``, the hashed ``words`` of each window, and its ``shingles``: ``hash`` and ``place``."""
    chosen = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            names = part.column("item").to_pylist()
            words, hashes = _hashed(part.column("text"))
            rows = []
            for name, low, high in zip(names, words.first[:-1], words.first[1:]):
                for start in range(low, max(high - window, low) + (high > low)):
                    own = hashes[start : min(start + window, high)]
                    width = SHINGLE if len(own) >= SHINGLE else 1
                    grams = (ta.hash_windows(own, width) + np.uint64(width)).view(np.int64)
                    rows.append({"item": name, "words": own.view(np.int64),
                                 "shingles": [{"hash": h, "place": i} for i, h in enumerate(grams.tolist())]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"item": pa.string(), "words": pa.list_(pa.int64()),
                        "shingles": pa.list_(pa.struct({"hash": pa.int64(), "place": pa.int32()}))})
    return chosen.mapInArrow(cut, "item string, words array<long>, shingles array<struct<hash:long,place:int>>")


def _slots(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size with the slot of every hash set."""
    slot = F.shiftrightunsigned("hash", 64 - _FILTER_BITS).cast("int").alias("slot")
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    wanted[hashes.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    return wanted


def _wanted(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return wanted[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]


def shingle_counts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """How often each of the ``hashes`` stands in all documents; those that never do are left out."""
    wanted = _slots(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            words, own = _hashed(part.column("text"))
            grams = np.concatenate([_shingles(words, own, width)[1] for width in (1, SHINGLE)])
            found, times = np.unique(grams[_wanted(grams, wanted)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["hash", "times"])

    counted = docs.mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    return counted.join(hashes.distinct(), "hash", "left_semi")


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """For every document: ``n_words``, ``n_hit`` words inside benchmark windows, and the ``items`` they come from.

    ``digest`` is the hash of the text, which tells documents with one key apart.

    Words are runs of ASCII letters, digits and non-ASCII characters, without
    regard to the case of A-Z.  An item with fewer than ``window`` words is one
    window.  Null and empty texts have no words.  Repeated rows each get the
    full result.
    """
    chosen = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), F.col(text).alias("text"))
    windows = save(item_windows(items, item, item_text, window), "item-windows")
    exploded = windows.select("item", "words", F.inline("shingles"))
    counts = save(shingle_counts(chosen.select("text"), exploded.select("hash")), "shingle-counts")
    # A shingle that no document has rules its windows out.
    counted = exploded.join(counts, "hash", "left").groupBy("item", "words").agg(
        F.min_by(F.struct("hash", "place"), F.struct(F.coalesce("times", F.lit(0)), "place")).alias("rarest"),
        F.min(F.coalesce("times", F.lit(0))).alias("times"))
    prefixes = save(counted.where("times > 0").select("item", "words", "rarest.*"), "rarest-shingles")
    wanted = _slots(prefixes.select("hash"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            words, own = _hashed(part.column("text"))
            text_of = words.text_of()
            grams = [_shingles(words, own, width) for width in (1, SHINGLE)]
            at, gram = (np.concatenate(x) for x in zip(*grams))
            hit = _wanted(gram, wanted)
            at, gram = at[hit], gram[hit]
            order = np.argsort(text_of[at], kind="stable")
            at, gram = at[order], gram[order]
            low = np.maximum(words.first[text_of[at]], at - window)
            high = np.minimum(words.first[text_of[at] + 1], at + window)
            size = high - low
            around = np.repeat(low - (size.cumsum() - size), size) + np.arange(size.sum())
            near = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], size.cumsum()]), pa.int32()),
                                            pa.array(own[around].view(np.int64)))
            looked = pa.StructArray.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(low - words.first[text_of[at]]), pa.array(at - low), near],
                names=["hash", "low", "ahead", "near"])
            bounds = np.searchsorted(text_of[at], np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("digest"), pa.array(words.per_text()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), looked)],
                names=["key", "digest", "n_words", "looks"])

    kind = docs.schema[key].dataType.simpleString()
    seen = save(chosen.mapInArrow(look, f"key {kind}, digest long, n_words long, "
                                  "looks array<struct<hash:long,low:long,ahead:long,near:array<long>>>"), "shingle-looks")
    # ``near`` starts at word ``low`` of the document; the shingle stands ``ahead`` words on.
    hits = (
        seen.select("key", "digest", F.inline("looks")).join(prefixes, "hash")
        .where((F.col("ahead") >= F.col("place"))
               & (F.col("ahead") - F.col("place") + F.size("words") <= F.size("near")))
        .where(F.slice("near", (F.col("ahead") - F.col("place") + 1).cast("int"), F.size("words")) == F.col("words"))
        .select("key", "digest", "item", (F.col("low") + F.col("ahead") - F.col("place")).alias("start"),
                F.size("words").alias("size"))
    )
    hits = save(hits, "passages")
    place = Window.partitionBy("key", "digest").orderBy("start")
    stop = F.col("start") + F.col("size")
    before = F.coalesce(F.max(stop).over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words_hit = (
        hits.select("key", "digest", "start", "size").distinct()
        .withColumn("own", F.greatest(F.lit(0), stop - F.greatest("start", before)))
        .groupBy("key", "digest").agg(F.sum("own").alias("n_hit")))
    items_hit = hits.groupBy("key", "digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = words_hit.join(items_hit, [words_hit.key.eqNullSafe(items_hit.key), words_hit.digest == items_hit.digest]).select(
        words_hit.key.alias("hit_key"), words_hit.digest.alias("hit_digest"), "n_hit", "items")
    same = F.col("key").eqNullSafe(F.col("hit_key")) & (F.col("digest") == F.col("hit_digest"))
    return seen.select("key", "digest", "n_words").join(found, same, "left").select(
        F.col("key").alias(key), "digest", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    found = find_passages(docs, items, key, text).where("n_hit > 0")
    hit = save(found.select(F.col(key).alias("hit_key"), F.col("digest").alias("hit_digest")).distinct(), "contaminated")
    same = docs[key].eqNullSafe(hit.hit_key) & (F.xxhash64(docs[text]) == hit.hit_digest)
    return docs.join(hit, same, "left_anti")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(docs, items).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

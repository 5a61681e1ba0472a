"""Language of documents, and of the spans within them.

Each word gets a score per language from its letter triples and its whole
form.  Scripts narrow the languages a word can have.  A Viterbi pass then
labels the words of a text, paying a penalty for each switch of language, so
that a lone odd word does not break a span but a passage in another language
does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.kept_columns import keep_columns
from tiercraft.llm.sampling import bounded, id_remainder

#: About this many labelled documents at most train the word scores.
MAX_TRAINING_TEXTS = 40_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
_SLOTS = 1 << 18
#: Text taken at once: to label words, and to count them.  Both need many times as much memory.
_BATCH_BYTES, _COUNTED_BYTES = 3 << 20, 1 << 20

_LETTERS = ta.byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))

# Bit of the script group that a character's first UTF-8 byte points to: Latin
# with marks, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai, other scripts of
# the same range, kana, Han, Hangul.
_SCRIPT = np.zeros(256, np.uint16)
for _bit, (_low, _high) in enumerate(
    [(0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD4), (0xD6, 0xD7), (0xD8, 0xDF), (0xE0, 0xE0), (0xE1, 0xE1),
     (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
):
    _SCRIPT[_low : _high + 1] = 1 << _bit


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slot x language: log probabilities, centred over languages
    scripts: np.ndarray  # language: bits of the scripts it is written in


def _spaced(column: pa.Array) -> pa.Array:
    """Each text with a space behind it, so that no letter triple spans two texts."""
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    return pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""), nothing, space)


def _word_slots(column: pa.Array) -> tuple[ta.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, the slot of the triple that ends at each byte, of each word, and script bits."""
    data, offsets = ta.flat(_spaced(column))
    words = ta.find_words(data, offsets, _LETTERS)
    text = np.where(_LETTERS[data], ta.LOWER[data], 32).astype(np.uint32)
    before = np.concatenate([np.full(2, 32, np.uint32), text])
    triple = (before[:-2] << 16 | before[1:-1] << 8 | text) * np.uint32(0x9E3779B1)
    whole = ta.hash_spans(text.astype(np.uint8), words.starts, words.ends)
    bits = np.bitwise_or.reduceat(_SCRIPT[data], words.starts) if len(words.starts) else np.zeros(0, np.uint16)
    return words, triple >> 14, (whole >> np.uint64(46)).astype(np.int64), bits


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          max_texts: int = MAX_TRAINING_TEXTS) -> Model:
    """Word scores from documents with a known language.

    About ``max_texts`` documents at most are drawn, by a hash of the key.
    Their counts are summed by Spark; the driver gets one row for each slot.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("lang"))
    sample = bounded(known.where("text is not null and lang is not null"), "key", max_texts)
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(languages)
        sums, scripts = np.zeros(_SLOTS * n, np.int64), np.zeros(16 * n, np.int64)
        for part in ta.slabs(batches, limit=_COUNTED_BYTES):
            words, triples, whole, bits = _word_slots(part.column("text"))
            spoken = pc.index_in(part.column("lang"), pa.array(languages)).to_numpy().astype(np.int64)
            word_lang = spoken[words.text_of()]
            sums += np.bincount(whole * n + word_lang, minlength=len(sums))
            # The triples of a word end at its second byte up to the space behind it.
            size = words.ends - words.starts
            at = np.repeat(words.ends - size.cumsum(), size) + np.arange(size.sum()) + 1
            sums += np.bincount(triples[at] * n + np.repeat(word_lang, size), minlength=len(sums))
            for bit in range(16):
                scripts[bit * n : (bit + 1) * n] += np.bincount(word_lang[(bits >> bit) & 1 == 1], minlength=n)
        cell = np.concatenate([np.flatnonzero(sums), len(sums) + np.flatnonzero(scripts)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(np.concatenate([sums, scripts])[cell])], names=["cell", "times"]
        )

    counted = sample.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    table = counted.toArrow()
    n = len(languages)
    sums = np.zeros((_SLOTS + 16) * n)
    sums[table["cell"].to_numpy()] = table["times"].to_numpy()
    sums = sums.reshape(_SLOTS + 16, n)
    weights = np.log((sums[:_SLOTS] + 0.1) / (sums[:_SLOTS].sum(0) + 0.1 * _SLOTS))
    weights -= weights.mean(1, keepdims=True) if n else 0
    seen = sums[_SLOTS:] > 0.001 * sums[:_SLOTS].sum(0)
    scripts = (seen * (1 << np.arange(16))[:, None]).sum(0)
    return Model(languages, weights.astype(np.float32), scripts)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word: Viterbi over all texts side by side.

    ``first`` has the index of each text's first word, and the number of words.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes)
    start, sizes = first[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    best = np.zeros((len(order), scores.shape[1]))
    came = np.empty(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for step, n in enumerate(alive):
        at, before = start[:n] + step, best[:n]
        top = before.argmax(1)
        switch = before[np.arange(n), top, None] - penalty
        came[at] = np.where(before >= switch, own, top[:, None])
        best[:n] = np.maximum(before, switch) + scores[at]
    label, now = np.empty(len(scores), np.uint8), best.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = start[:n] + step
        label[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return label


def _label(column: pa.Array, model: Model) -> tuple[ta.Words, np.ndarray]:
    words, triples, whole, bits = _word_slots(column)
    scores = np.empty((len(words.starts), len(model.languages)), np.float32)
    # From a word's second byte to the space behind it; one more slot ends the last word.
    triples, bounds = np.append(triples, 0), np.stack([words.starts + 1, words.ends + 1], 1).ravel()
    for i, weights in enumerate(model.weights.T):
        at = np.ascontiguousarray(weights)[triples]
        scores[:, i] = np.add.reduceat(at, bounds)[::2] + weights[whole]
    fits = (bits[:, None] & ~model.scripts) == 0
    scores[~fits & fits.any(1, keepdims=True)] -= 50
    return words, label_words(scores, words.first)


def with_language(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of them.
    ``spans`` lists runs of words of one language: ``lang``, ``n_words``.
    A text that is null or has no letter gets ``und`` and score 0.
    """
    rows, kept = keep_columns(docs, keep, text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.languages)
        for part in ta.slabs(batches, limit=_BATCH_BYTES):
            words, label = _label(part.column("text"), model)
            text_of, texts = words.text_of(), part.num_rows
            letters = np.bincount(text_of * count + label, words.ends - words.starts, texts * count)
            letters = letters.reshape(texts, count)
            total = letters.sum(1)
            top = letters.argmax(1) if count else np.zeros(texts, np.int64)
            data, offsets = ta.flat(part.column("text"))
            plain = ta.count_by_text(_LETTERS[data] & (data < 128), offsets)
            lettered = plain > 0
            for i in np.flatnonzero(~lettered & (total > 0)):
                lettered[i] = any(map(str.isalpha, part.column("text")[int(i)].as_py()))
            lettered &= count > 0
            turns = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(text_of, prepend=-1)) if len(label) else label
            span_first = np.searchsorted(text_of[turns], np.arange(texts + 1))
            names_of = pa.array([*model.languages, UNKNOWN])
            spans = pa.StructArray.from_arrays(
                [names_of.take(pa.array(label[turns].astype(np.int64))),
                 pa.array(np.diff(turns, append=len(label)), pa.int64())], names=["lang", "n_words"])
            yield kept.batch(part, {
                "lang_pred": names_of.take(pa.array(np.where(lettered, top, count))),
                "score": pa.array(np.where(lettered, letters.max(1, initial=0) / np.maximum(total, 1), 0.0)),
                "spans": pa.ListArray.from_arrays(pa.array(span_first, pa.int32()), spans),
            })

    schema = kept.schema("lang_pred string, score double, spans array<struct<lang:string,n_words:bigint>>")
    return kept.restore(rows.mapInArrow(predict, schema))


def held_out(key: Column) -> Column:
    """The documents that never train the model: a fifth, by their id."""
    return F.coalesce(id_remainder(key, 5) == 0, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the known languages of four fifths."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans"
    )

"""Log probabilities of texts from a hashed maximum-entropy model.

The probability of a word is that of its class, given the words before it,
times that of its group within the class, given the same words, times that of
the word within its group.  Classes are sets of word endings, and a class deals
its words into groups by hash.  The first two factors are softmaxes.  They start
from the shares that classes and groups have in the training texts, and learn
weights for hashed features: the word before, the pair of endings before, and
the words two and three places back.  The last factor, and the plain word model
beside it, use exact counts of all training words.

Counts of frequent words travel with the scoring tasks in a table of fixed
size.  The occurrences of all other words are joined with the full counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.sampling import id_remainder
from tiercraft.llm.shared_tables import save

#: Passes over the training texts; each text is in one of them.
ROUNDS = 2
_CLASS_BITS = 5
_CLASSES = 1 << _CLASS_BITS
#: Rows of weights for the features of classes, and for those of groups.
_CLASS_ROW_BITS, _GROUP_ROW_BITS = 15, 16
#: Scores beyond this are cut, so that their exponentials stay finite.
_SCORE_LIMIT = 60
_STEP_TOKENS = 4096
_RATE = 0.15
#: A task learns from about this many tokens in a round.  The changes it sends, up to 13 MB, are hardly fewer for few tokens.
_TASK_TOKENS = 2 << 20
_BLOCK = 64
#: Slots for frequent words, and how many of these words there are at most.
_TABLE_BITS = 21
_FREQUENT = 1 << 20
_BATCH_BYTES = 8 << 20

#: The end of a text, in a class of its own.
END = np.uint64(0)


class Tokens(NamedTuple):
    """All words of some texts, each text closed by END."""

    word: np.ndarray  # class in the upper bits, then a hash, whose upper bits are the group
    first: np.ndarray  # index of each text's first token
    place: np.ndarray  # of a token in its text


class Counts(NamedTuple):
    """Exact totals of the training words: all of them, and those of each class (row) and group (column)."""

    tokens: int
    distinct: int
    group_tokens: np.ndarray
    group_distinct: np.ndarray

    def first_scores(self) -> np.ndarray:
        """Scores before any learning: a row for the groups of each class, then one for the classes."""
        share = np.vstack([self.group_tokens + 1, self.group_tokens.sum(1) + 1])
        return np.log(share / share.max(1, keepdims=True)).astype(np.float32)


class Factor(NamedTuple):
    """One softmax over all tokens."""

    rows: np.ndarray  # of weights, one for each feature and token
    start: np.ndarray  # row of the first scores
    outcome: np.ndarray

    def part(self, at: slice) -> Factor:
        return Factor(self.rows[:, at], self.start[at], self.outcome[at])


def read_tokens(column: pa.Array) -> Tokens:
    """Words between white space with A-Z in lower case, and an END for each text."""
    data, offsets = ta.flat(column)
    data = ta.LOWER[data]
    words, texts = ta.find_words(data, offsets), len(column)
    hashes = ta.hash_spans(data, words.starts, words.ends)
    last = data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.uint64)
    group = 1 + ta.mix(last << np.uint64(8) | before) % np.uint64(_CLASSES - 1)
    out = np.full(len(hashes) + texts, END)
    out[np.arange(len(hashes)) + words.text_of()] = group << np.uint64(64 - _CLASS_BITS) | hashes >> np.uint64(_CLASS_BITS)
    first = words.first + np.arange(texts + 1)
    return Tokens(out, first, np.arange(len(out)) - np.repeat(first[:-1], np.diff(first)))


def word_class(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - _CLASS_BITS)).astype(np.int64)


def word_group(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - 2 * _CLASS_BITS)).astype(np.int64) % _CLASSES


def _rows(keys: list[np.ndarray], bits: int) -> np.ndarray:
    shift = np.uint64(64 - bits)
    return np.stack([ta.mix(k + np.uint64((i + 1) << 56)) >> shift for i, k in enumerate(keys)]).astype(np.int64)


def _factors(tokens: Tokens) -> list[Factor]:
    """The softmax over classes and the one over the groups of each token's class."""
    def back(n: int) -> np.ndarray:
        return np.where(tokens.place >= n, np.concatenate([np.full(n, END), tokens.word[:-n]])[: len(tokens.word)], END)

    one, two, three = back(1), back(2), back(3)
    endings = (word_class(one) * _CLASSES + word_class(two)).astype(np.uint64)
    own = word_class(tokens.word)
    within = [ta.mix(word) + own.astype(np.uint64) for word in (one, two)]
    return [
        Factor(_rows([one, endings, two, three], _CLASS_ROW_BITS), np.full(len(own), _CLASSES), own),
        Factor(_rows(within, _GROUP_ROW_BITS) + (1 << _CLASS_ROW_BITS), own, word_group(tokens.word)),
    ]


def _scores(weights: np.ndarray, first: np.ndarray, factor: Factor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of every outcome for each token, their exponentials, and the sums of these."""
    scores = first.take(factor.start, 0)
    for row in factor.rows:
        scores += weights.take(row, 0)
    np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    powers = np.exp(scores)
    return scores, powers, np.einsum("ij->i", powers)


def _log_probability(weights: np.ndarray, first: np.ndarray, factor: Factor) -> np.ndarray:
    """Natural logarithm of the probability of each token's outcome."""
    out = np.empty(len(factor.outcome))
    for i in range(0, len(out), _STEP_TOKENS):
        part = factor.part(slice(i, i + _STEP_TOKENS))
        scores, _, total = _scores(weights, first, part)
        out[i : i + _STEP_TOKENS] = scores[np.arange(len(total)), part.outcome] - np.log(total)
    return out


def _sums(slope: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the slopes in each run of ``order``; most runs have one slope, which is copied."""
    sizes = np.diff(starts, append=len(order))
    sums, longer = slope.take(order[starts], 0), sizes > 1
    if longer.any():
        begin = np.cumsum(sizes[longer]) - sizes[longer]
        sums[longer] = np.add.reduceat(slope.take(order[np.repeat(longer, sizes)], 0), begin, axis=0)
    return sums


def _learn(weights: np.ndarray, moved: np.ndarray, first: np.ndarray, tokens: Tokens) -> None:
    """Gradient steps on the log likelihood, each over a few thousand tokens."""
    for factor in _factors(tokens):
        for i in range(0, len(factor.outcome), _STEP_TOKENS):
            part = factor.part(slice(i, i + _STEP_TOKENS))
            _, powers, total = _scores(weights, first, part)
            slope = powers / -total[:, None]
            slope[np.arange(len(total)), part.outcome] += 1
            for row in part.rows:
                # Within a factor, 16 bits tell all rows apart and sort fastest.
                order = np.argsort(row.astype(np.uint16), kind="stable")
                ordered = row[order]
                starts = np.flatnonzero(np.diff(ordered, prepend=-1))
                change, own = _sums(slope, order, starts), ordered[starts]
                reached = moved.take(own) + np.einsum("ij,ij->i", change, change) / _CLASSES
                moved[own] = reached
                change *= _RATE
                change /= np.sqrt(reached + 1e-2)[:, None]
                change += weights.take(own, 0)
                weights[own] = change


def _changes(texts: DataFrame, tokens: int, weights: np.ndarray, first: np.ndarray) -> DataFrame:
    """What tasks learn from their texts: changes of ``weights``, in blocks of rows.

    ``tokens`` is about how many the texts have.  Small partitions share a task,
    so the changes grow with the texts and not with the number of partitions.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moved = weights.copy(), np.zeros(len(weights), np.float32)
        for part in ta.slabs(batches):
            _learn(own, moved, first, read_tokens(part.column("text")))
        change = (own - weights) * np.sqrt(moved)[:, None]
        rows = np.concatenate([change, np.sqrt(moved)[:, None]], axis=1).reshape(-1, _BLOCK * (_CLASSES + 1))
        reached = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(reached, pa.int32()), pa.array([rows[i].tobytes() for i in reached], pa.binary())], names=["block", "sums"])

    return texts.coalesce(1 + tokens // _TASK_TOKENS).mapInArrow(learn, "block int, sums binary")


def train(docs: DataFrame, known: Counts, text: str = "text", key: str = "doc_id", rounds: int = ROUNDS) -> np.ndarray:
    """Weights of both softmaxes, learned from every text; ``known`` are the totals of the same texts.

    In each round the tasks start from the shared weights and take gradient
    steps on their own texts.  Spark then averages their weights, by the number
    of tokens that reached each row, and the next round starts from there.
    """
    weights = np.zeros(((1 << _CLASS_ROW_BITS) + (1 << _GROUP_ROW_BITS), _CLASSES), np.float32)
    first = known.first_scores()
    chosen = docs.select(F.col(text).alias("text"), F.pmod(F.xxhash64(key, F.lit(5)), F.lit(rounds)).alias("round"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("sums")):
                sums[block] = np.frombuffer(part.as_buffer(), np.float32) + sums.get(block, np.float64(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.astype(np.float32).tobytes() for x in sums.values()], pa.binary())],
            names=["block", "sums"])

    for number in range(rounds):
        changes = _changes(chosen.where(F.col("round") == number).select("text"), known.tokens // rounds, weights, first)
        weights = weights.copy()
        for row in changes.repartition("block").mapInArrow(add, changes.schema).toLocalIterator():
            sums = np.frombuffer(row["sums"], np.float32).reshape(_BLOCK, _CLASSES + 1)
            at = slice(row["block"] * _BLOCK, (row["block"] + 1) * _BLOCK)
            weights[at] += sums[:, :-1] / np.maximum(sums[:, -1:], 1e-6)
    return weights


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``times`` for every distinct word of the texts, END included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches, limit=_BATCH_BYTES):
            word, times = np.unique(read_tokens(part.column("text")).word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], names=["word", "times"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def totals(counts: DataFrame) -> Counts:
    group = F.shiftrightunsigned("word", 64 - 2 * _CLASS_BITS).cast("int").alias("group")
    tokens, distinct = np.zeros(_CLASSES**2, np.int64), np.zeros(_CLASSES**2, np.int64)
    for row in counts.groupBy(group).agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect():
        tokens[row["group"]], distinct[row["group"]] = row["times"], row["words"]
    return Counts(int(tokens.sum()), int(distinct.sum()), tokens.reshape(-1, _CLASSES), distinct.reshape(-1, _CLASSES))


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A table of fixed size with the most frequent words: each slot's word and count.

    If two words share a slot, the more frequent one has it.  A word without a
    slot is merely looked up in another way.
    """
    size = F.floor(8 * F.log2("times")).alias("size")
    room, least = _FREQUENT, None
    for row in sorted(counts.groupBy(size).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    words, times = np.zeros(1 << _TABLE_BITS, np.uint64), np.zeros(1 << _TABLE_BITS, np.int64)
    if least is not None:
        table = counts.where(size >= least).toArrow()
        word, count = table["word"].to_numpy().view(np.uint64), table["times"].to_numpy()
        order = np.argsort(count)
        slot = (word[order] & np.uint64(len(words) - 1)).astype(np.int64)
        words[slot], times[slot] = word[order], count[order]
    return words, times


def with_log_probability(docs: DataFrame, weights: np.ndarray, counts: DataFrame, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each whole text.

    ``base_score`` is the log10 probability under word counts alone, ``score``
    under the full model.  A null or empty text is an END alone.
    """
    known, (frequent, times) = totals(counts), frequent_words(counts)
    first, in_group = known.first_scores(), np.log10(known.group_tokens + known.group_distinct + 1)
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in ta.slabs(batches):
            tokens = read_tokens(part.column("text"))
            own = sum(_log_probability(weights, first, factor) for factor in _factors(tokens)) / np.log(10)
            own -= in_group[word_class(tokens.word), word_group(tokens.word)]
            slot = (tokens.word & np.uint64(len(frequent) - 1)).astype(np.int64)
            found = (frequent[slot] == tokens.word) & (times[slot] > 0)
            count = np.where(found, times[slot], 0)
            begin = tokens.first[:-1]
            rare = np.flatnonzero(~found)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"), pa.array(row + np.arange(part.num_rows)), pa.array(np.diff(tokens.first)),
                    pa.array(np.add.reduceat(found.astype(np.int64), begin)),
                    pa.array(np.add.reduceat(np.log10(count + 1.0), begin)),
                    pa.array(np.add.reduceat(own, begin)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, tokens.first), pa.int32()),
                                             pa.array(tokens.word[rare].view(np.int64))),
                ],
                names=["key", "row", "n_tokens", "found", "counted", "classed", "rare"],
            )
            row += part.num_rows

    kind = docs.schema[key].dataType.simpleString()
    scored = save(chosen.mapInArrow(score, f"key {kind}, row long, n_tokens long, found long, counted double, "
                                    "classed double, rare array<long>"), "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("times") + 1)).alias("more_counted"))
    )
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(float(np.log10(known.tokens + known.distinct + 1)))).alias("base_score"),
        (counted + F.col("classed")).alias("score"))


def held_out(key: Column) -> Column:
    """The documents that the model never learns from: a seventh, by their id."""
    return F.coalesce(id_remainder(key, 7) == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    training = docs.where(~held_out(F.col("doc_id")))
    counts = save(count_words(training), "word-counts")
    scored = with_log_probability(docs, train(training, totals(counts)), counts)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Quality scores from gradient-boosted trees over counts of a text's form."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm.sampling import bounded, id_remainder
from tiercraft.llm.shared_tables import save
from tiercraft.llm.text_statistics import COUNTS, with_statistics

#: At most about this many labelled documents train the trees.
MAX_TRAINING_ROWS = 60_000
#: A score from here on predicts quality 1.
GOOD_FROM = 0.3


class Trees(NamedTuple):
    """Complete binary trees as arrays: node i has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # tree x inner node
    cutoff: np.ndarray  # tree x inner node; larger values go right
    leaf: np.ndarray  # tree x leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, margin = np.arange(len(x)), np.full(len(x), self.base)
        for feature, cutoff, leaf in zip(self.feature, self.cutoff, self.leaf):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cutoff[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares and sizes that hardly depend on a text's length."""
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_marks"] / words,
            c["n_stops"] / words,
            c["n_repeat_words"] / words,
            c["n_distinct_words"] / words,
            c["n_dup_lines"] / lines,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            words / lines,
        ],
        axis=1,
    )


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, ridge: float = 1.0) -> Trees:
    """Boosts trees on the logistic loss; splits are searched on histograms of binned values.

    Without rows, or with one label only, every score is the label's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if share * len(y) < 1 or (1 - share) * len(y) < 1:
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    cutoff = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if trees else []
    binned = [np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)]
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            local, best = node - first, np.full(width, 1e-6)
            for f, column in enumerate(binned):
                cell = local * bins + column
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - (g[:, -1:] ** 2) / (h[:, -1:] + ridge)
                gain = gain[:, : len(edges[f])]
                if gain.size:
                    at = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better] = gain[better, at[better]]
                    feature[t, first + better], cutoff[t, first + better] = f, edges[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > cutoff[t, node])
        own = node - inner
        g, h = (np.bincount(own, w, inner + 1) for w in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        margin += leaf[t, own]
    return Trees(base, feature, cutoff, leaf)


def train(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Trees fitted on the counted documents that ``labels`` marks 0 or 1.

    Null labels are ignored; a document with several labels counts with each.
    At most about ``max_rows`` labelled documents are drawn, by a hash of the key.
    """
    known = labels.select(F.col(key), F.col(label).cast("double").alias("label")).where("label is not null")
    table = bounded(save(counts.join(known, key), "quality-labels"), key, max_rows).toArrow()
    columns = {c: table[c].to_numpy() for c in COUNTS}
    return fit_trees(features(columns), table["label"].to_numpy())


def with_scores(counts: DataFrame, trees: Trees) -> DataFrame:
    """``counts`` with ``score``, the probability of quality 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
            yield batch.append_column("score", pa.array(trees.score(x), pa.float64()))

    return counts.mapInArrow(score, f"{_ddl(counts)}, score double")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def held_out(key: Column) -> Column:
    """The documents that never train the classifier: a fifth, by their id."""
    return F.coalesce(id_remainder(key, 5) == 0, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    Null and empty texts are scored too, as texts without words.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts = save(with_statistics(docs, ["doc_id"]), "quality-counts")
    trees = train(counts.where(~held_out(F.col("doc_id"))), labels)
    return with_scores(counts, trees).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )

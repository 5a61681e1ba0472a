"""Allows or blocks web addresses by rules, and by a model where no rule fits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.sampling import bounded
from tiercraft.llm.url_examples import example_urls

ALLOW, BLOCK = "allow", "block"
#: A rule is a host with a path's beginning; it also fits the host's subdomains.
RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)
#: About this many labelled addresses at most train the model.
MAX_TRAINING_URLS = 20_000
_SLOT_BITS = 18


class Model(NamedTuple):
    bias: float
    weights: np.ndarray


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host``, in lower case, and ``path``; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": lower, "path": path})


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith("/" + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot and row of every run of 3 to 5 bytes."""
    data, offsets = ta.flat(column)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    wide, slots, rows = data.astype(np.uint64), [], []
    run = np.zeros(len(wide), np.uint64)
    for width in range(1, 6):
        run = (run[: max(0, len(wide) - width + 1)] << np.uint64(8)) + wide[width - 1 :]
        if width >= 3:
            whole = row[: len(run)] == row[width - 1 :]
            slots.append((ta.mix(run[whole] + np.uint64(width << 48)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64))
            rows.append(row[: len(run)][whole])
    return np.concatenate(slots), np.concatenate(rows)


def _text() -> Column:
    return F.concat(F.lit("^"), "host", "path", F.lit("$")).alias("text")


def train(labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS, steps: int = 150) -> Model:
    """Logistic regression on the character runs of ``host`` and ``path``; ``blocked`` is the label.

    About ``max_urls`` distinct addresses at most are drawn by their hash.  Without labels of
    both kinds the model gives every address the labels' share.
    """
    table = bounded(labelled.select(_text(), "blocked").distinct(), "text", max_urls).toArrow().combine_chunks()
    blocked = table["blocked"].to_numpy().astype(float)
    share = (blocked.sum() + 0.5) / (len(blocked) + 1)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(1 << _SLOT_BITS)
    if 0 < blocked.sum() < len(blocked):
        slots, rows = _slots(table["text"].chunk(0))
        moved = np.full(len(weights), 1e-3)
        for _ in range(steps):
            margin = bias + np.bincount(rows, weights[slots], len(blocked))
            wrong = blocked - 1 / (1 + np.exp(-margin))
            slope = np.bincount(slots, wrong[rows], len(weights)) / len(blocked) - 1e-5 * weights
            moved += slope**2
            weights += 0.05 * slope / np.sqrt(moved)
    return Model(bias, weights)


def with_probability(pages: DataFrame, model: Model) -> DataFrame:
    """``pages``, which have ``host`` and ``path``, with ``p_block``, the probability of being blocked."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches, "text_"):
            slots, rows = _slots(part.column("text_"))
            margin = model.bias + np.bincount(rows, model.weights[slots], part.num_rows)
            yield part.drop_columns(["text_"]).append_column("p_block", pa.array(1 / (1 + np.exp(-margin))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.withColumn("text_", _text()).mapInArrow(judge, f"{schema}, p_block double")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address: the rule's, else the model's.

    The model learns from the small table of example addresses.  A null
    address has an empty host and path.
    """
    examples = with_host_and_path(spark.createDataFrame(example_urls(), "url string, blocked int"))
    pages = with_host_and_path(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
    pages = pages.withColumn("found", longest_rule(RULES)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"))
    learned = F.when(F.col("p_block") > 0.5, BLOCK).otherwise(ALLOW)
    return with_probability(pages, train(examples)).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "p_block")

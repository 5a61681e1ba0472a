"""Quality rules whose cutoffs keep a stated share of good documents.

Each rule rejects documents whose share of symbols, repeated words, capitals
and so on lies above a cutoff.  Labelled good documents are split in two.  One
half proposes a ladder of ever stricter cutoffs.  The other half tests the
ladder step by step: a step holds if, by an exact binomial test, it rejects at
most ``MAX_REJECTED`` of good documents.  Testing stops at the first step that
fails, and the error level is divided among the strata, so that with
probability ``1 - ERROR`` the bound holds in all strata together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm.shared_tables import save
from tiercraft.llm.text_statistics import with_statistics

MAX_REJECTED = 0.01
ERROR = 0.05
#: Strata are bands of text length in words, from each bound to the next.
BANDS = (0, 50, 200, 1000)
#: Percentiles of good documents that serve as cutoffs, loosest first.
LADDER = (1.0, 0.9998, 0.9995, 0.999, 0.998, 0.995)

_SHARES = {
    "symbols": ("n_symbols", "n_words"),
    "marks": ("n_marks", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "n_chars"),
    "digits": ("n_digits", "n_chars"),
    "word_length": ("word_chars", "n_words"),
}

Cutoffs = dict[int, list[dict[str, float]]]


def band() -> Column:
    """Number of the length band of a counted document."""
    return sum((F.col("n_words") >= low).cast("int") for low in BANDS[1:])


def _share(rule: str) -> Column:
    part, whole = _SHARES[rule]
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def propose(good: DataFrame) -> Cutoffs:
    """For each band, the cutoffs of every rule at each step of the ladder."""
    steps = F.array(*[F.lit(x) for x in LADDER])
    found = good.groupBy(band().alias("band")).agg(
        *[F.percentile_approx(_share(r), steps, F.lit(10_000)).alias(r) for r in _SHARES]
    )
    return {row["band"]: [{r: row[r][i] for r in _SHARES} for i in range(len(LADDER))] for row in found.collect()}


def breaks(cutoffs: dict[int, dict[str, float]]) -> Column:
    """Whether a document lies above a cutoff of its band; false in bands without cutoffs."""
    out = F.lit(False)
    for number, rules in cutoffs.items():
        above = F.lit(False)
        for rule, most in rules.items():
            above = above | (_share(rule) > most)
        out = F.when(band() == number, above).otherwise(out)
    return out


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Probability of at most ``hits`` among ``trials`` that each hit at ``rate``."""
    logs = [
        math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1)
        + i * math.log(rate) + (trials - i) * math.log1p(-rate)
        for i in range(hits + 1)
    ]
    return min(1.0, math.fsum(map(math.exp, logs)))


def certify(ladder: Cutoffs, tested: DataFrame, max_rejected: float = MAX_REJECTED,
            error: float = ERROR) -> dict[int, dict[str, float]]:
    """The cutoffs of each band that pass the test and tell good from bad best.

    ``tested`` holds counted documents with their ``label``.  A band whose
    labels can't prove even the loosest step gets no cutoffs.
    """
    rejected = [breaks({b: steps[i] for b, steps in ladder.items()}) for i in range(len(LADDER))]
    counts = tested.groupBy(band().alias("band")).agg(
        F.count_if(F.col("label") == 1).alias("good"),
        *[F.count_if((F.col("label") == label) & r).alias(f"{name}_{i}")
          for i, r in enumerate(rejected) for name, label in (("good", 1), ("bad", 0))],
    )
    chosen = {}
    for row in counts.collect():
        best = -1
        for i in range(len(LADDER)):
            if binomial_tail(row[f"good_{i}"], row["good"], max_rejected) > error / len(BANDS):
                break
            gain = row[f"bad_{i}"] - row[f"good_{i}"]
            if gain > best and row["band"] in ladder:
                best, chosen[row["band"]] = gain, ladder[row["band"]][i]
    return chosen


def learn_cutoffs(counts: DataFrame, labels: DataFrame, key: str = "doc_id") -> dict[int, dict[str, float]]:
    """Certified cutoffs of each length band, from the counted documents that ``labels`` marks 0 or 1."""
    known = labels.select(F.col(key), F.col("quality").alias("label")).where("label is not null")
    labelled = save(counts.join(known, key).where(~base_failed()), "rule-labels")
    half = F.pmod(F.xxhash64(key), F.lit(2))
    return certify(propose(labelled.where((half == 0) & (F.col("label") == 1))), labelled.where(half == 1))


def kept(cutoffs: dict[int, dict[str, float]]) -> Column:
    """Whether a counted document passes the fixed rules and the certified cutoffs."""
    return ~base_failed() & ~breaks(cutoffs)


def drop_rejected(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that the rules reject; repeated rows fare alike."""
    cutoffs = learn_cutoffs(with_statistics(docs, [key], text), labels, key)
    whole = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    return with_statistics(whole, ["doc"]).where(kept(cutoffs)).select("doc.*")


def base_failed() -> Column:
    """Fixed rules: under 10 words, or over a fifth of the words in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the counts behind the fixed rules.

    Null and empty texts have no words and so fail.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    counts = save(with_statistics(docs, ["doc_id"]), "rule-counts")
    cutoffs = learn_cutoffs(counts, labels)
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), kept(cutoffs).alias("kept"))

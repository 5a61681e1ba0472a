"""How the vocabulary of each source of documents departs from that of others.

Arrow's compute functions cut and count the terms of each batch.  The partial
counts are merged into one count for each language, source and term.  The terms
are then dealt over shards, each a matrix of sources and terms, in which every
two sources of a language are compared.  The shards' sums add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.shared_tables import save

#: Probabilities are whole numbers of billionths.
SCALE = 1_000_000_000
#: A term counts in a language if this many of its documents have it.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
LISTED_TERMS = 200
#: Most cells of a shard's matrix, apart from chance.
SHARD_CELLS = 1 << 21

_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, times, documents``: occurrences, and documents that have the term.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case.
    """
    chosen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                           for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            pieces = pc.split_pattern_regex(pc.ascii_lower(part.column("text").cast(pa.large_string())), _BETWEEN_TERMS)
            terms = pc.list_flatten(pieces).dictionary_encode()
            found = pa.table({"row": pc.list_parent_indices(pieces), "term": terms.indices})
            empty = pc.index(terms.dictionary, pa.scalar("", pa.large_string())).as_py()
            by_row = found.filter(pc.not_equal(found["term"], empty)).group_by(["row", "term"], use_threads=False)
            by_row = by_row.aggregate([([], "count_all")])
            group = {c: part.column(c).take(by_row["row"].combine_chunks()) for c in ("lang", "source")}
            table = pa.table(group | {"term": by_row["term"], "times": by_row["count_all"]})
            merged = table.group_by(["lang", "source", "term"], use_threads=False).aggregate(
                [("times", "sum"), ("times", "count")])
            merged = merged.set_column(merged.schema.get_field_index("term"), "term",
                                       terms.dictionary.cast(pa.string()).take(merged["term"].combine_chunks()))
            yield from merged.select(["lang", "source", "term", "times_sum", "times_count"]).rename_columns(
                ["lang", "source", "term", "times", "documents"]).combine_chunks().to_batches()

    counted = chosen.mapInArrow(count, "lang string, source string, term string, times long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def _billionths(times, total, kinds) -> F.Column:
    """One more than the billionths of all terms that a term makes up, with each of them counted once more."""
    share = F.expr(f"({SCALE} * cast({times} + 1 AS decimal(28))) div nullif({total} + {kinds}, 0)")
    return F.lit(1) + F.coalesce(share, F.lit(0))


def _excess(p, q):
    return (p - q) * (p - q) // q


def _compare_sources(shard: pa.Table) -> pa.Table:
    """Sums over the shard's terms for each ordered pair of its sources.

    A row without a term holds what a source gives each term that it never uses.
    """
    term, source = (shard[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
    names, p = source.dictionary, shard["p"].to_numpy()
    row = source.indices.to_numpy()
    used = pc.is_valid(shard["term"]).to_numpy()
    chances = np.empty((len(names), len(term.dictionary)), np.int64)
    chances[row[~used]] = p[~used, None]
    chances[row[used], term.indices.drop_null().to_numpy()] = p[used]
    sums = np.array([_excess(own, chances).sum(axis=1) for own in chances], np.int64)
    own, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(shard["lang"][0], len(own))
    return pa.table({"lang": lang, "source": names.take(pa.array(own)), "item": names.take(pa.array(other)),
                     "value": sums[own, other]})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Each source's divergence from every other one of its language, and the terms it uses more than the language.

    Columns: ``lang, source, part, item, value, rank``.  Part ``pair`` has all other
    sources, part ``term`` the first LISTED_TERMS terms.  Null in any column counts
    as empty text.  Sources without terms are compared too.  A language without a
    term in LEAST_DOCUMENTS documents gives pairs of value 0.  Repeated rows count
    as often as they stand there.  An empty table gives no rows.
    """
    counts = save(term_counts(docs, text, lang, source), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("documents").alias("documents"))
    terms = terms.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")
    kept = save(counts.drop("documents").join(terms, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("times").alias("lang_total"), F.count_distinct("term").alias("kinds"))
    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    every = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))])
    groups = every.distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = save(groups.withColumn("unused", _billionths("0", "total", "kinds")), "sources")
    used = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _billionths("times", "total", "kinds").alias("p"),
        _billionths("lang_times", "lang_total", "kinds").alias("q"))
    used = save(used, "term-chances")

    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kinds")).alias("n")).agg(F.max("n")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    dealt = used.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    unused = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"),
                           F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
    sums = dealt.unionByName(unused).groupBy("lang", "shard").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    listed = used.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED_TERMS)
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        ranked.withColumn("part", F.lit("term")).select(*columns))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))

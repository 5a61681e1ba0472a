"""Mines phrases whose words stand together more often than chance explains.

Phrases grow word by word.  A phrase can only be frequent if the phrases
without its last and without its first word are.  So the frequent phrases of
one length go into a trie, which every task gets.  All words of a batch walk
it together, byte by byte.  Where a word and the one behind it both reach the
end of a phrase, a candidate of one more word stands.  The tasks count these
pairs of end states, and the counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercraft.llm import phrase_trie
from tiercraft.llm import text_arrays as ta
from tiercraft.llm.shared_tables import save

#: Occurrences that make a phrase a candidate.
LEAST = 100
#: Words in the longest phrase.
LONGEST = 5
#: Phrases listed for each language.
LISTED = 2000
#: Bytes of phrases that go into one trie.  More phrases are searched in blocks.
TRIE_BYTES = 16 << 20

_BREAK = ta.byte_table(b".,;:!?\n\x0b\x0c\r")
_IN_WORD = ~(_BREAK | ta.byte_table(b" \t"))
_LINE_END, _NOTHING, _SPACE = (pa.scalar(x, pa.large_string()) for x in ("\n", "", " "))


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case, each with a space behind it or, at the end of a piece of text, a line end.

    Returns the bytes, where each word starts, and the text of each word.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), _LINE_END, _NOTHING)
    data, offsets = ta.flat(ended)
    words = ta.find_words(data, offsets, _IN_WORD)
    breaks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_BREAK[data], out=breaks[1:])
    kept = _IN_WORD[data]
    kept[words.ends] = True
    out = ta.LOWER[data[kept]]
    after = (words.ends - words.starts + 1).cumsum()
    last = breaks[np.append(words.starts[1:], len(data))] > breaks[words.ends] if len(after) else np.zeros(0, bool)
    out[after - 1] = np.where(last, phrase_trie.LINE_END, phrase_trie.SPACE)
    return out, after - (words.ends - words.starts + 1), words.text_of()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, a``: how often each word occurs in each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            text, starts, text_of = spaced_words(part.column("text"))
            ends = np.append(starts[1:], len(text)) - 1
            inside = np.ones(len(text), bool)
            inside[ends] = False
            offsets = np.concatenate([[0], (ends - starts).cumsum()])
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text[inside]))
            words, langs = words.dictionary_encode(), part.column("lang").dictionary_encode()
            kinds = max(1, len(words.dictionary))
            code = langs.indices.to_numpy()[text_of].astype(np.int64) * kinds + words.indices.to_numpy()
            code, times = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(code // kinds)), words.dictionary.take(pa.array(code % kinds)).cast(pa.string()),
                 pa.array(times)], names=["lang", "phrase", "a"])

    return docs.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


class _Block:
    """A part of the frequent phrases of one length, sorted, and their trie."""

    def __init__(self, phrases: pa.Table):
        phrases = phrases.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
        self.lang, self.phrase = (phrases[c].combine_chunks().cast(pa.large_string()) for c in ("lang", "phrase"))
        self.trie = phrase_trie.build(self.phrase, self.lang)


def _count_pairs(docs: DataFrame, left: _Block, right: _Block, least: int) -> DataFrame:
    """Phrases that begin with one of ``left`` and end with one of ``right``, a word further on."""
    blocks = docs.sparkSession.sparkContext.broadcast((left, right))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = blocks.value
        for part in ta.slabs(batches):
            text, starts, text_of = spaced_words(part.column("text"))
            langs = part.column("lang").to_pylist()
            found = [
                block.trie.find(text, starts, np.array([block.trie.roots.get(x, -1) for x in langs], np.int64)[text_of])
                for block in ((left,) if left is right else (left, right))]
            first, second = found[0][:-1], found[-1][1:]
            joined = (first >= 0) & (second >= 0) & (text[starts[1:] - 1] == phrase_trie.SPACE)
            code, times = np.unique(first[joined] * len(right.phrase) + second[joined], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code // len(right.phrase)), pa.array(code % len(right.phrase)), pa.array(times)],
                names=["first", "second", "a"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = blocks.value
        for part in batches:
            last = pc.replace_substring_regex(right.phrase.take(part.column("second")), "(?s)^.* ", "")
            phrase = pc.binary_join_element_wise(left.phrase.take(part.column("first")), last, _SPACE)
            yield pa.RecordBatch.from_arrays(
                [left.lang.take(part.column("first")).cast(pa.string()), phrase.cast(pa.string()), part.column("a")],
                names=["lang", "phrase", "a"])

    pairs = docs.mapInArrow(count, "first long, second long, a long").groupBy("first", "second").agg(F.sum("a").alias("a"))
    return pairs.where(F.col("a") >= least).mapInArrow(spell, "lang string, phrase string, a long")


def _longer(docs: DataFrame, shorter: DataFrame, least: int) -> DataFrame:
    """The frequent phrases with one word more than those in ``shorter``."""
    size = shorter.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
    count = 1 + size // TRIE_BYTES
    dealt = shorter.select("lang", "phrase", F.pmod(F.xxhash64("phrase"), F.lit(count)).alias("block"))
    found = []
    for i in range(count):
        left = _Block(dealt.where(F.col("block") == i).toArrow())
        for j in range(count):
            right = left if i == j else _Block(dealt.where(F.col("block") == j).toArrow())
            found.append(save(_count_pairs(docs, left, right, least), "longer-phrases"))
    return reduce(DataFrame.unionByName, found)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, a, words`` for phrases that occur ``least`` times, and ``lang, n``: all word occurrences."""
    counts = save(word_counts(docs), "word-counts")
    phrases = [save(counts.where(F.col("a") >= least), "frequent-words")]
    while len(phrases) < longest:
        phrases.append(_longer(docs, phrases[-1], least))
    numbered = [p.withColumn("words", F.lit(i + 1)) for i, p in enumerate(phrases)]
    return reduce(DataFrame.unionByName, numbered), counts.groupBy("lang").agg(F.sum("a").alias("n"))


def _span(start, length) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                      longest: int = LONGEST, listed: int = LISTED) -> DataFrame:
    """The phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``n`` how many words the language has.  The
    phrase is cut in two where chance explains it best.  ``l`` and ``r`` count the two
    parts, and ``score`` is a thousand times a * n / (l * r), rounded down.  A phrase
    is left out if it never occurs outside one longer phrase.

    Phrases never cross marks or line ends.  Null text has no words, null ``lang`` is
    the language ``und``.  Repeated rows count as often as they stand there.  An
    empty table gives no rows.
    """
    docs = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    phrases, totals = frequent_phrases(docs, least, longest)
    candidates = phrases.where("words > 1")
    # A longer phrase can only be as frequent as this one if one with a single word more is.
    inner = phrases.where("words > 2").select(
        "lang", "a", F.explode(F.array(_span(F.lit(1), F.col("words") - 1), _span(F.lit(2), F.col("words") - 1))).alias("phrase"))
    cuts = candidates.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _span(F.lit(1), F.col("cut")).alias("first"),
                       _span(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    parts = phrases.select("lang", "phrase", "a")
    counted = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
               .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    score = F.expr("1000 * cast(a AS decimal(17)) * cast(n AS decimal(17)) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    lowest = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("*", "lowest.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def list_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

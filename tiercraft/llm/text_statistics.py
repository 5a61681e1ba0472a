"""Counts that describe a text's form: words, symbols, repetition, letter case.

The quality classifier and the quality rules both build on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.kept_columns import keep_columns

REPEAT_WINDOW = 5

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_chars",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_stops",
]

_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True
_CLASSES = {
    "n_symbols": ta.byte_table(b"#*$%&|<>"),
    "n_upper": ta.byte_table(bytes(range(65, 91))),
    "n_digits": ta.byte_table(b"0123456789"),
    "n_marks": ta.byte_table(b"!?;:=_~^@+/\\{}[]\"'"),
    "n_stops": ta.byte_table(b".,"),
}


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Every count of COUNTS, for each text."""
    texts = len(offsets) - 1
    words = ta.find_words(data, offsets)
    hashes = ta.hash_spans(data, words.starts, words.ends)
    text_of = words.text_of()
    own = text_of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    continued = np.searchsorted(np.flatnonzero(_CONTINUES[data]), offsets) if data.size else np.zeros_like(offsets)
    n_bytes = np.diff(offsets)
    out = {name: ta.count_by_text(table[data], offsets) for name, table in _CLASSES.items()}
    out["n_words"] = words.per_text()
    # White space is one byte a character, so what continues a character is in a word.
    in_words = np.bincount(text_of, words.ends - words.starts, texts).astype(np.int64)
    out["word_chars"] = in_words - np.diff(continued)
    out["n_chars"] = n_bytes - np.diff(continued)
    _, later = ta.repeats(hashes ^ own)
    out["n_distinct_words"] = out["n_words"] - np.bincount(text_of[later], minlength=texts)

    grams = ta.hash_windows(hashes, REPEAT_WINDOW)
    whole = np.flatnonzero(text_of[: len(grams)] == text_of[len(text_of) - len(grams) :])
    often, _ = ta.repeats(grams[whole] ^ own[whole])
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, whole[often], 1)
    np.add.at(edges, whole[often] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    out["n_repeat_words"] = np.bincount(text_of[covered], minlength=texts)

    lines = ta.find_words(data, offsets, ta.IN_LINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text = lines.text_of()[filled]
    line_keys = ta.hash_spans(data, lines.starts[filled], lines.ends[filled])
    _, later = ta.repeats(line_keys ^ (line_text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = np.bincount(line_text[later], minlength=texts)
    return out


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row, and the counts of its whole text.

    A null or empty text has zero for every count.  Other columns of ``docs``
    are ignored, whatever their names.
    """
    rows, kept = keep_columns(docs, keep, text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            counts = count_texts(*ta.flat(part.column("text")))
            yield kept.batch(part, {c: pa.array(counts[c], pa.int64()) for c in COUNTS})

    schema = kept.schema(", ".join(f"{c} long" for c in COUNTS))
    return kept.restore(rows.mapInArrow(measure, schema))

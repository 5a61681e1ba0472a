"""Texts of an Arrow batch as flat numpy arrays: bytes, word spans and hashes.

All functions work on the UTF-8 bytes of many texts at once, so the work per
word is a few vector operations rather than Python calls.  A batch is cut into
slabs of a few megabytes to bound memory; a text longer than that forms a slab
of its own and is still handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 4 << 20
_HASH_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def byte_table(members: bytes) -> np.ndarray:
    """Which of the 256 byte values are in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
IN_WORD = ~WHITE_SPACE
IN_LINE = ~byte_table(b"\n")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Spans of bytes, and for each text the index of its first span."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slabs(batches: Iterator[pa.RecordBatch], text: str = "text",
          limit: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut into runs of rows with at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = flat(batch.column(text))
        row = 0
        while row < batch.num_rows:
            fits = np.searchsorted(offsets, offsets[row] + limit, "right") - 1
            end = min(max(row + 1, int(fits)), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = IN_WORD) -> Words:
    """Maximal runs of bytes marked by the table ``inside``; none crosses two texts."""
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    member = inside[data]
    begins, stops = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    stops[:-1] &= ~member[1:]
    heads = offsets[:-1][offsets[:-1] < data.size]
    tails = offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = member[heads]
    stops[tails] = member[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    steps = np.empty((2, n + 1), np.uint64)
    steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, inverse
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever they stand.

    It is a polynomial in the bytes: differences of running sums, shifted back
    to position zero by the inverse power.
    """
    if not _POWERS:
        _POWERS.append(_powers(_HASH_BLOCK))
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _HASH_BLOCK, "right")))
        size = int(ends[j - 1] - low)
        up, down = _POWERS[0] if size <= _HASH_BLOCK else _powers(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes (windows may cross texts)."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def count_by_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions are true within each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values that occur twice or more, and of all but one of each."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later

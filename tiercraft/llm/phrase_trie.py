"""A double-array trie that finds known phrases at all words of many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiercraft.llm import text_arrays as ta

SPACE, LINE_END = 32, 10
#: Slots that no node may use, so that a missing edge always leads to a foreign slot.
_MARGIN = 256


class PhraseTrie(NamedTuple):
    """Phrases by language.  The node behind byte ``c`` of node ``s`` is ``base[s] + c``, if ``check`` there is ``s``.

    ``phrase`` is the number of the phrase that ends in a node, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray
    roots: dict[str, int]

    def find(self, text: np.ndarray, starts: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The phrase that begins at each start and ends with a word there, or -1.

        One byte of all starts that are still on a path is taken at a time.  The
        text must end with LINE_END, which no phrase holds.
        """
        found = np.full(len(starts), -1, np.int64)
        live = np.flatnonzero(roots >= 0)
        at, node = starts[live], roots[live]
        while len(live):
            byte = text[at]
            whole = np.flatnonzero((byte == SPACE) | (byte == LINE_END))
            found[live[whole]] = self.phrase[node[whole]]
            following = self.base[node] + byte
            on = np.flatnonzero(self.check[following] == node)
            live, at, node = live[on], at[on] + 1, following[on]
        return found


def build(phrases: pa.Array, langs: pa.Array) -> PhraseTrie:
    """The trie of distinct phrases with one number of words, sorted by language and then by their bytes."""
    data, offsets = ta.flat(phrases)
    names = langs.dictionary_encode()
    node = names.indices.to_numpy().astype(np.int64)
    nodes = len(names.dictionary)
    last = np.empty(len(phrases), np.int64)
    parents, labels = [], []
    live, depth = np.arange(len(phrases)), 0
    while True:
        more = offsets[live] + depth < offsets[live + 1]
        last[live[~more]] = node[~more]
        live, node = live[more], node[more]
        if not len(live):
            break
        label = data[offsets[live] + depth].astype(np.int64)
        new = np.ones(len(live), bool)
        new[1:] = (node[1:] != node[:-1]) | (label[1:] != label[:-1])
        parents.append(node[new])
        labels.append(label[new])
        node = nodes + np.cumsum(new) - 1
        nodes += int(new.sum())
        depth += 1
    parent, label = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (parents, labels))
    base, size = _place(parent, label, nodes)
    roots = len(names.dictionary)
    # Roots stand behind all other nodes; node ``roots + i`` is the one at the end of edge i.
    slot = np.concatenate([np.arange(size, size + roots), base[parent] + label])
    table = PhraseTrie(*(np.full(size + roots + _MARGIN, x, np.int32) for x in (0, -1, -1)),
                       dict(zip(names.dictionary.to_pylist(), slot.tolist())))
    table.base[slot] = base
    table.check[slot[roots:]] = slot[parent]
    table.phrase[slot[last]] = np.arange(len(phrases))
    return table


def _place(parent: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node, so that no two edges share a slot, and the number of slots.

    Nodes with many edges come first and try places at random; nodes with one edge fill the gaps.
    """
    random = np.random.default_rng(0)
    degree = np.bincount(parent, minlength=nodes)
    base = np.zeros(nodes, np.int64)
    free = np.ones(len(parent) + len(parent) // 2 + 4 * _MARGIN, bool)
    free[:_MARGIN] = False
    for low in (128, 64, 32, 16, 8, 4, 2):
        edges = np.flatnonzero((degree[parent] >= low) & (degree[parent] < 2 * low))
        tries = 0
        while len(edges):
            tries += 1
            if tries % 100 == 0:
                free = np.concatenate([free, np.ones(len(free), bool)])
            owners, own = np.unique(parent[edges], return_inverse=True)
            tried = random.integers(_MARGIN, len(free) - _MARGIN, len(owners))
            slots = tried[own] + label[edges]
            first = np.zeros(len(edges), bool)
            first[np.unique(slots, return_index=True)[1]] = True
            failed = np.bincount(own, ~(first & free[slots]), len(owners)) > 0
            base[owners[~failed]] = tried[~failed]
            free[slots[~failed[own]]] = False
            edges = edges[failed[own]]
    alone = np.flatnonzero(degree[parent] == 1)
    base[parent[alone]] = np.flatnonzero(free)[: len(alone)] - label[alone]
    return base, len(free)

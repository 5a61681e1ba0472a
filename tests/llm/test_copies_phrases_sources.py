"""Equal texts, collocations and source audits against plain Python, on rows made up here."""

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from tiercraft.llm import collocations, exact_dedup, phrase_trie, source_divergence

WORDS = "the Old mill stands by river and the new bridge crosses it, where boats wait; É日 a b c".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Null, empty and blank texts, copies that differ in white space, repeated rows and ids, one very long text."""
    draw = np.random.default_rng(5)
    texts = [None, "", " \n", "One", "one", "a\tb", "a  b", "a b ", "... 12 34", "x" * 5000]
    texts += [" ".join(draw.choice(WORDS, 80)) for _ in range(40)] * 2 + [" ".join(draw.choice(WORDS, 30_000))]
    rows = [(i, t, ["en", "fr", None][i % 3], ["s1", "s2", None, "s4"][i % 4]) for i, t in enumerate(texts)]
    return rows + [rows[12], rows[12], (None, texts[15], "en", "empty"), (None, "no id", "en", "s1"), (7, "?!", "de", "only marks")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns whose names the operators use themselves.
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, phrase string, a int")
    return table.repartition(3)


def stays(rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    least = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return groups, least


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: text.substr(1, 1)], ids=["sha256", "first letter only"])
def test_equal_texts_keep_their_first_document(spark, docs, rows, scratch, digest):
    docs.write.parquet(f"{scratch}/docs")
    found = exact_dedup.find_copies(spark, f"{scratch}/docs", f"{scratch}/work", digest=digest).collect()
    groups, least = stays(rows)
    expected = [(i, least[t], len(ids)) for t, ids in groups.items() for i in ids]
    assert sorted([(r.doc_id, r.keep_id, r.group_size) for r in found], key=repr) == sorted(expected, key=repr)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    if digest is exact_dedup.sha256:
        digests = {hashlib.sha256(t.encode()).hexdigest() for t in groups}
        assert {r.digest for r in found} == digests


def test_later_documents_join_the_groups_of_earlier_ones(spark, docs, rows, scratch):
    for part in ("doc_id >= 20", "doc_id < 20 or doc_id is null"):
        docs.where(part).write.mode("append").parquet(f"{scratch}/docs")
        found = exact_dedup.find_copies(spark, f"{scratch}/docs", f"{scratch}/work").collect()
    groups, least = stays(rows)
    assert {r.doc_id: r.keep_id for r in found if r.doc_id is not None} == {
        i: least[t] for t, ids in groups.items() for i in ids if i is not None and (i, t) != (7, "?!")} | {7: min(
            r.keep_id for r in found if r.doc_id == 7)}
    assert sum(r.kept for r in found) == len(groups)


def test_trie_finds_what_a_dictionary_finds():
    draw = np.random.default_rng(1)
    words = sorted({"".join(draw.choice(list("abcé"), draw.integers(1, 7))) for _ in range(3000)})
    known = words[::2]
    trie = phrase_trie.build(pa.array(known, pa.large_string()), pa.array(["en"] * len(known)))
    text = " ".join(words).encode() + b"\n"
    starts = np.array([0, *(np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1)])
    found = trie.find(np.frombuffer(text, np.uint8), starts, np.full(len(starts), trie.roots["en"]))
    assert [known[i] if i >= 0 else None for i in found] == [w if i % 2 == 0 else None for i, w in enumerate(words)]


@pytest.mark.parametrize("trie_bytes", [1 << 20, 900])
def test_collocations_match_a_count_of_all_phrases(docs, rows, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    times, total, least = collections.Counter(), collections.Counter(), 12
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            times.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words) + 1)))
    frequent = {p: a for p, a in times.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if (i, j) != (1, len(p)) and frequent[(p[0], *p[i:j])] == a}
    expected = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inner:
            cuts = [(times[(lang, *words[:k])], times[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            expected[lang].append((-score, -a, " ".join(words).encode(), left, right))
    expected = [(lang, i + 1, p.decode(), -a, x, y, total[lang], -s)
                for lang, found in expected.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:25])]
    got = collocations.mine_collocations(docs, least=least, longest=3, listed=25).collect()
    assert len(got) > 50 and sorted(map(tuple, got)) == sorted(expected)


def test_source_audit_matches_plain_arithmetic(docs, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_CELLS", 20)
    used, having = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        used[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    expected = []
    for lang, documents in having.items():
        kept = [t for t, n in documents.items() if n >= 3]
        groups = {s: c for (x, s), c in used.items() if x == lang}

        def chances(counts):
            whole = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // whole for t in kept}

        def excess(p, q):
            return (p - q) ** 2 // q

        p, all_sources = {s: chances(c) for s, c in groups.items()}, chances(sum(groups.values(), collections.Counter()))
        for s in groups:
            pairs = sorted((-sum(excess(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((-excess(p[s][t], all_sources[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > all_sources[t])
            for part, found in (("pair", pairs), ("term", terms[:200])):
                expected += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == sorted(expected)


def test_empty_tables_give_no_rows(spark, docs, scratch):
    none = docs.limit(0)
    none.write.parquet(f"{scratch}/none")
    assert exact_dedup.find_copies(spark, f"{scratch}/none", f"{scratch}/work").isEmpty()
    assert collocations.mine_collocations(none).isEmpty()
    assert source_divergence.source_divergence(none).isEmpty()

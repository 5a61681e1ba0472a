"""Corpus operators against plain Python on small tables made up here, odd rows included."""

import collections
import math
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tiercraft.llm import (
    decontamination,
    html_extraction,
    language_id,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    token_counts,
    url_filter,
)
from tiercraft.llm.components import connected_components
from tiercraft.llm.text_statistics import with_statistics
from tiercraft.llm.word_tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the river runs past an old mill and then the town wakes up with its small market of bread and fish".split()
FRENCH = "la rivière passe près du vieux moulin puis la ville se réveille avec son petit marché de pain et poisson".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(words, seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(words, n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, blank, repeated, near copies, one very long, marks without letters."""
    base = prose(ENGLISH, 1, 300)
    rows = [None, "", " \n\t", "One", "12 34 ... 56", base, base, base + " Bread.", base.upper(), prose(FRENCH, 2)]
    rows += [prose(ENGLISH, i) for i in range(3, 20)] + [prose(FRENCH, i) for i in range(20, 30)]
    rows += [prose(ENGLISH + FRENCH, 30, 40_000), "a b c d e " * 30, "Same line here\nSame line here\n \nno", "<|endoftext|> É ½ 日本"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "fr" if t and "rivière" in t or t and "é" in t else "en") for i, t in enumerate(texts)]
    rows += [(5, texts[5], "en"), (None, "no id here but ten words of text follow it now", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


def plain(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_near_duplicates_link_as_all_pairs_do(docs):
    def bits(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, bits(t)) for i, t in plain(docs)]
    group = {b: {b} for _, b in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    least = {b: min((i for i, x in rows if x in group[b] and i is not None), default=None) for b in group}
    got = [(r.doc_id, r.bits % 2**64, r.component) for r in simhash_dedup.near_duplicates(docs).collect()]
    assert collections.Counter(got) == collections.Counter((i, b, least[b]) for i, b in rows)
    kept = simhash_dedup.drop_near_duplicates(docs).collect()
    assert len(kept) == len({id(g) for g in group.values()})


def test_links_join_a_dense_group_and_crowded_keys(spark, monkeypatch):
    rng, base = np.random.default_rng(0), 0x0123456789ABCDEF
    flips = [base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(600)]
    bits = np.unique(np.array(flips + rng.integers(0, 2**63, 300).tolist(), np.uint64))
    frame = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    want = {frozenset(np.flatnonzero(row)) for row in _reach(np.bitwise_count(bits[:, None] ^ bits) <= 4)}
    for block in (1 << 16, 64):  # the smaller one spreads crowded keys over several tasks
        monkeypatch.setattr(simhash_dedup, "BLOCK_ROWS", block)
        roots = {r.node: r.root for r in connected_components(simhash_dedup.find_links(frame)).collect()}
        groups = collections.defaultdict(set)
        for i, b in enumerate(bits.view(np.int64).tolist()):
            groups[roots.get(b, b)].add(i)
        assert {frozenset(g) for g in groups.values()} == want


def _reach(near):
    while True:
        further = (near.astype(np.int64) @ near) > 0
        if (further == near).all():
            return near
        near = further


def test_statistics(docs):
    def counts(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        grams = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        hit = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(hit), len(text), len(lines), len(set(words)))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_lines", "n_distinct_words"]
    got = collections.Counter(map(tuple, with_statistics(docs, ["doc_id"]).select("doc_id", *names).collect()))
    assert got == collections.Counter((i, *counts(t or "")) for i, t in plain(docs))


def test_benchmark_passages(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(texts[5].split()[20:35])), (2, "One"), (3, None), (4, "..."), (10, texts[9].upper()), (11, "words not in any text at all")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    want = collections.Counter()
    for key, text in plain(docs):
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        want[key, len(words), len(hit), tuple(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(docs, table).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    clean = decontamination.drop_contaminated(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(n for k, n in want.items() if not k[2])


def test_token_counts_and_packing(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library, want, pieces = Tokenizer.from_file(path), collections.Counter(), collections.Counter()
    for key, text in plain(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[key, len((text or "").encode()), len(ids)] += 1
        data = np.array([*ids, 0], "<u4")
        for i in range(0, len(data), 64):
            pieces[key, i // 64, i, len(data[i : i + 64]), zlib.crc32(data[i : i + 64].tobytes())] += 1
    assert collections.Counter(map(tuple, token_counts.with_token_counts(docs, path, ["doc_id"]).collect())) == want
    packed = packing.pack(docs, path, capacity=64).collect()
    assert collections.Counter(tuple(r)[:5] for r in packed) == pieces
    bins = collections.defaultdict(list)
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) <= 64


def test_shortest_gives_way_to_two_that_fit_better():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.fill(counts, 10) == {6: 1, 2: 2}


def test_rules_keep_the_stated_share():
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99**100)
    assert quality_rules.binomial_tail(2, 5, 0.5) == pytest.approx(0.5)


def test_trees_learn_and_treat_single_labels():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality_classifier.fit_trees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert quality_classifier.fit_trees(x[:5], np.ones(5)).score(x).min() > 0.5
    assert quality_classifier.fit_trees(x[:0], y[:0]).score(x[:1])[0] == pytest.approx(0.5)


def test_quality_is_learned_from_labels(spark, tmp_path):
    """Made-up documents: good prose, prose full of symbols, and a length without any label."""
    rows = [(i, prose(ENGLISH, i), 1) for i in range(1200)]
    rows += [(i, prose([*ENGLISH, *"### $$$ <<>> &&".split() * 3], i), 0) for i in range(1200, 1500)]
    rows += [(1500, " ".join(["#%d" % i for i in range(20)]), None), (1501, None, 1), (1502, "", 0), (1503, " ", None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, quality int").drop("quality").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    scores = {r.doc_id: r for r in quality_classifier.score_quality(spark, folder).collect()}
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scores.items())
    unseen = [(r.predicted, q) for i, _, q in rows[:1500] if (r := scores[i]).held_out]
    assert len(unseen) > 200 and sum(p == q for p, q in unseen) > 0.98 * len(unseen)

    verdicts = {r.doc_id: r for r in quality_rules.judge_documents(spark, folder).collect()}
    assert sum(not verdicts[i].kept for i in range(1200)) <= 12
    assert sum(verdicts[i].kept for i in range(1200, 1500)) <= 3
    assert verdicts[1500].kept  # no label proves a cutoff for texts this short
    assert all(verdicts[i].base_failed and not verdicts[i].kept for i in (1501, 1502, 1503))


def test_language_of_texts_and_spans(spark, docs, texts):
    model = language_id.train(docs.where("length(text) < 5000"))  # the long text mixes both languages
    got = {r.doc_id: r for r in language_id.with_language(docs, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4 and got[0].score == 0
    assert [got[i].lang_pred for i in (9, 12, 30)] == ["fr", "en", "fr"]
    mixed = spark.createDataFrame([(1, prose(ENGLISH, 77) + " " + prose(FRENCH, 78))], "id long, text string")
    spans = language_id.with_language(mixed, model, ["id"]).first().spans
    assert [s.lang for s in spans] == ["en", "fr"] and abs(spans[0].n_words - 60) <= 3


def test_switches_are_the_best_over_all_paths():
    from itertools import product

    scores = np.random.default_rng(5).normal(size=(9, 3)) * 3
    first = np.array([0, 4, 4, 9])
    got = language_id.label_words(scores, first, 2.0)
    for a, b in zip(first[:-1], first[1:]):
        def value(path):
            return sum(scores[a + i, x] for i, x in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
        assert value(got[a:b]) == pytest.approx(max(map(value, product(range(3), repeat=int(b - a)))))


def test_word_model_is_exact_and_the_full_model_better(docs):
    counts = collections.Counter()
    for _, text in plain(docs):
        counts.update([*WORD.findall(lower(text)), None])
    total, distinct = sum(counts.values()), len(counts)
    words = language_model.count_words(docs)
    scored = language_model.with_log_probability(docs, language_model.train(docs, language_model.totals(words)), words)
    got = collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in scored.collect())
    want = collections.Counter()
    for key, text in plain(docs):
        tokens = [*WORD.findall(lower(text)), None]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        want[key, len(tokens), len(tokens), total, round(base, 5)] += 1
    assert got == want
    sums = scored.selectExpr("sum(score) AS score", "sum(base_score) AS base_score").first()
    assert sums.base_score < sums.score < 0


def test_words_of_one_class_are_told_apart_by_context(spark):
    rows = [(i, ("red ant " if i % 2 else "big ent ") * 30) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = language_model.count_words(docs)
    weights = language_model.train(docs, language_model.totals(words))
    asked = spark.createDataFrame([(1, "red ant"), (2, "red ent"), (3, "big ent"), (4, "big ant")], docs.schema)
    score = {r.doc_id: r.score for r in language_model.with_log_probability(asked, weights, words).collect()}
    # Both pairs hold the same words, so only their order can set them apart.
    assert score[1] + score[3] > score[2] + score[4] + 1


def test_learning_sends_no_more_for_texts_in_many_partitions(spark):
    docs = spark.createDataFrame([(prose(ENGLISH, i),) for i in range(40)], "text string")
    known = language_model.totals(language_model.count_words(docs))
    weights = np.zeros((3 << 15, 32), np.float32)
    one, many = (
        language_model._changes(docs.repartition(n), known.tokens, weights, known.first_scores()).count() for n in (1, 40))
    assert many == one > 0


def test_softmax_follows_its_definition():
    rng = np.random.default_rng(2)
    tokens = language_model.read_tokens(pa.array(["a few words, a few", None, "", "more words"]))
    known = language_model.Counts(99, 9, rng.integers(0, 9, (32, 32)), rng.integers(0, 9, (32, 32)))
    weights, first = rng.normal(size=(3 << 15, 32)).astype(np.float32), known.first_scores()
    for factor in language_model._factors(tokens):
        got = language_model._log_probability(weights, first, factor)
        for i, outcome in enumerate(factor.outcome):
            scores = [first[factor.start[i], k] + sum(weights[row[i], k] for row in factor.rows) for k in range(32)]
            assert got[i] == pytest.approx(scores[outcome] - math.log(sum(map(math.exp, scores))), abs=1e-4)


def test_url_rules_and_model(spark):
    urls = [(1, "http://A.Example.com/en/1?x#y"), (2, "https://www.example.com/en/"), (3, "ftp://x.net/fr/a"), (4, None),
            (5, "no address"), (6, "http://com"), (7, "http://notexample.com/en/"), (8, "https://poker-bonus.org/de/1"),
            (9, "https://village-library.org/de/1")]
    pages = url_filter.with_host_and_path(spark.createDataFrame(urls, "page_id long, url string"))
    rows = {r.page_id: r for r in pages.withColumn("found", url_filter.longest_rule(url_filter.RULES)).collect()}
    assert (rows[1].host, rows[1].path) == ("a.example.com", "/en/1") and (rows[4].host, rows[5].path) == ("", "")
    assert [r.found and r.found.rule for _, r in sorted(rows.items())] == [
        "example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, "com/", None, None]
    examples = url_filter.with_host_and_path(spark.createDataFrame(url_filter.example_urls(), "url string, blocked int"))
    p = {r.page_id: r.p_block for r in url_filter.with_probability(pages, url_filter.train(examples)).collect()}
    assert p[8] > 0.5 > p[9]


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>";</script></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>Menu</a></ul></nav><div id=content><h1>Title &amp; more</h1><p>First <b>para</b>graph
    of the&nbsp;text, long enough.<p>Second one, which is<br>longer still than the first.</div>
    <div class="comments"><p>I disagree with all of this and say so at length.</p></div><footer>Legal</footer></body></html>"""
    assert html_extraction.main_text(page) == (
        "Title & more First paragraph of the text, long enough. Second one, which is longer still than the first.")
    split = """<body><div><a href=a>Home</a></div><div><div><h1>Bridge closed</h1></div><div><p>The council met on Tuesday to
    discuss it.</p><p>Work should begin in June, officials said.</p></div></div><h1><a href=/>Site</a></h1></body>"""
    assert html_extraction.main_text(split) == (
        "Bridge closed The council met on Tuesday to discuss it. Work should begin in June, officials said.")
    assert [html_extraction.main_text(h) for h in ("", "<p>", "only text", "</div><b>x")] == ["", "", "only text", "x"]


def test_page_text_keeps_named_headings_and_paragraphs():
    # Made-up page with ids made from the headings' own words.
    page = """<article><h2 id="social-effects">Social effects</h2><p class="market-share">The share of the market grew.</p>
    <![foo[bar]]><p>More text.</p></article>"""
    assert html_extraction.main_text(page) == "Social effects The share of the market grew. More text."


def test_broken_pages_never_stop_the_job():
    # Made-up fragments in random order.
    parts = ["<", ">", "<!", "<![", "<!--", "-->", "<p>", "</p", '<a href="x', '"', "'", "&amp", "&#x", "&#99999999999;", "<script>",
             "</article>", "<article class=ad>", "text ", "/", "=", "<?", "]]>", "<title>", "<textarea>", "</", "CDATA[", "if IE]"]
    draw = np.random.default_rng(0)
    for _ in range(5000):
        html_extraction.main_text("".join(draw.choice(parts, draw.integers(0, 25))))


@pytest.mark.parametrize("page", ["<span>x </b>" * 20_000, "<p><div>" + "<span>" * 20_000 + "<p>a</p>" * 20_000])
def test_many_unclosed_elements_take_linear_time(page):
    started = time.process_time()
    assert html_extraction.main_text(page)
    assert time.process_time() - started < 10


def test_main_text_within_marked_wrappers():
    text = "The council met on Tuesday to discuss the bridge. Work should begin in June, officials said."
    menu, body = "<nav><ul><li><a href=/a>Menu</a></ul></nav>", f"<div><p>{text}</p></div>"
    comments = "<div class=comments><p>I disagree.</p></div>"
    for page in (f"<div class='site has-sidebar'>{menu}<article>{body}</article>{comments}</div>",
                 f"<form action=/page>{menu}{body}{comments}</form>",
                 f"<main><div class='content has-sidebar'>{body}{comments}</div></main>",
                 f"{menu}<div class=text-widget>{body}</div>",
                 f"<article><p>{text}</p></article><footer>{'All rights are reserved by the owner. ' * 9}</footer>"):
        assert html_extraction.main_text(f"<body>{page}</body>") == text, page


def test_main_text_of_several_sections():
    first = "<p>The council met on Tuesday to discuss the bridge, closed since May.</p>" * 3
    second = ("<p>The <a href=/c>council</a> will meet again in <em>June</em>, officials said to reporters.</p>"
              "<p>Until then the <b>northern</b> road stays open to all but the heaviest lorries.</p>")
    menu = "<ul><li><a href=/a>Menu</a><li><a href=/b>More <b>news</b></a></ul>"
    assert html_extraction.main_text(f"<body>{menu}<div>{first}</div><div>{second}</div>{menu}</body>") == " ".join(
        ["The council met on Tuesday to discuss the bridge, closed since May."] * 3 + [
            "The council will meet again in June, officials said to reporters.",
            "Until then the northern road stays open to all but the heaviest lorries."])


def test_main_text_of_sibling_articles():
    text = "The council met on Tuesday to discuss the bridge, closed since May."
    again = "Until then the <b>northern</b> road stays open to all but the heaviest lorries."
    menu = "<ul><li><a href=/a>Menu</a><li><a href=/b>More <b>news</b></a></ul>"
    page = f"<body>{menu}<article><p>{text}</p><p>{text}</p></article><article><p>{again}</p></article>{menu}</body>"
    assert html_extraction.main_text(page) == f"{text} {text} {again.replace('<b>', '').replace('</b>', '')}"


def test_pipeline_keeps_columns_of_any_name(spark, docs, tmp_path):
    folder = str(tmp_path)
    clash = docs.selectExpr("*", "1 AS score", "'x' AS bits", "2 AS n_words", "3 AS kept_0", "4 AS `a.b`")
    clash.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, 1), (6, None), (None, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "words not in any text at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stage = spark.read.parquet(f"{folder}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        stage = step(spark, stage, folder)
        assert stage.columns == clash.columns
    ids = [r.doc_id for r in stage.collect()]
    assert 10 in ids and len(ids) == len(set(ids)) and not {0, 1, 2, 3, 4} & set(ids)
    assert corpus_pipeline.run(spark, folder).count() >= len(ids)


def test_pipeline_gives_whole_training_sequences(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "words not in any text at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    sequences, found = collections.defaultdict(bytes), collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == 4 * r.offset
        sequences[r.sequence_id] += r.ids
    for r in sorted(rows, key=lambda r: r.piece):
        found[r.doc_id] += sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
    library, texts = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), dict(plain(docs))
    assert len(found) > 5
    for key, ids in found.items():
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(texts[key], add_special_tokens=False).ids, 0]


def test_empty_tables(spark, docs, tmp_path):
    folder = str(tmp_path)
    for name, schema in {"documents": docs.schema, "pages": "page_id long, url string, html string",
                         "labels": "doc_id long, quality int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for job in (simhash_dedup.link_documents, quality_classifier.score_quality, quality_rules.judge_documents,
                language_model.score_documents, decontamination.find_benchmark_passages, url_filter.judge_pages,
                token_counts.count_document_tokens, html_extraction.extract_pages, language_id.identify_languages,
                packing.pack_documents, corpus_pipeline.run):
        assert job(spark, folder).count() == 0, job

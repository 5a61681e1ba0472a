"""Main text of web pages by composite text density.

Every element's density is its characters for each tag, lowered by the share
that stands in links.  The element whose children's densities have the largest
sum holds the article.  The lowest density on the way from there up to the body
is the threshold that further parts of the article must reach.  The page's main
heading belongs to the article wherever it stands, unless it is a link.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm import text_arrays as ta
from tiercraft.llm.kept_columns import keep_columns

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
              "time tt u var wbr".split())
#: Elements that never hold article text.
_DROPPED = set("button head iframe noscript object script select style svg template textarea title".split())
#: Elements that hold none unless they are wrapped around the article.
_ASIDE = set("aside dialog footer form nav".split())
#: Words in class, id or role that mark menus, adverts, notices, comments and the like, or what is wrapped around them.
_MARKS = set("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
             "contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice "
             "notification pagination popup promo related search share sharing sidebar social sponsor sponsored "
             "subscribe toolbar widget".split())
_ARTICLE = {"article", "main"}
_CLOSED_BY_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                     "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose names often come from their own words, and say nothing about their part in the page.
_NAMED_FREELY = set("h1 h2 h3 h4 h5 h6 p".split())
_SCOPE = set("ul ol dl table body article section div".split())
_WORD = re.compile(r"[a-z]+")


class _Tree(HTMLParser):
    """Elements in page order with their parents, and the text with the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.dropped, self.marked = ["html"], [-1], [False], [False]
        self.open, self.texts = [0], []
        # Where elements of each tag stand among the open ones, innermost last.
        self.places = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.texts.append((self.open[-1], " "))
            if tag not in _VOID:
                self._close({"p"}, _SCOPE)
        self._close(_CLOSED_BY_ITSELF.get(tag, set()), _SCOPE)
        if tag in ("html", "body") and tag in self.tag[1:]:
            return
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        named = dict(attrs)
        self.dropped.append(self.dropped[self.open[-1]] or tag in _DROPPED
                            or ("hidden" in named and tag not in ("body", *_ARTICLE)))
        self.marked.append(self._is_marked(tag, named))
        if tag not in _VOID:
            self.places[tag].append(len(self.open))
            self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.texts.append((self.open[-1], " "))
        self._close({tag}, _SCOPE if tag in _INLINE else set())

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """Closes the innermost open element of ``tags`` unless one of ``scope`` encloses it more closely."""
        place, barrier = (max((self.places[t][-1] for t in some if self.places[t]), default=0) for some in (tags, scope))
        if place and place >= barrier:
            for node in self.open[place:]:
                self.places[self.tag[node]].pop()
            del self.open[place:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if IE]>`` is a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def _is_marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body") or tag in _NAMED_FREELY:
            return False
        named = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower()
        words = set(_WORD.findall(named))
        # A header within the article holds its title; elsewhere it is the site's.
        if tag not in _ARTICLE and (tag == "header" or "header" in words):
            return not any(self.places[t] for t in _ARTICLE)
        return tag in _ASIDE or bool(words & _MARKS)

    def drop_marked(self) -> None:
        """Drops marked elements, but none that is wrapped around the article.

        Such a wrapper holds an article about as long as the page's longest.  Where
        no article stands outside it, it may instead hold most of the page's unlinked
        text, and not only in marked elements.  If hardly any text would be left,
        and none in an article, the marks say nothing and all stay.
        """
        n, linked = len(self.tag), [tag == "a" for tag in self.tag]
        within = [tag in _ARTICLE for tag in self.tag]
        for i in range(1, n):
            linked[i] |= linked[self.parent[i]]
            within[i] |= within[self.parent[i]]
        free = [0] * n
        for node, text in self.texts:
            if not self.dropped[node] and not linked[node]:
                free[node] += len("".join(text.split()))
        left, article, goes = free.copy(), [0] * n, [False] * n
        for i in range(n - 1, 0, -1):
            free[self.parent[i]] += free[i]
        for i in range(n - 1, -1, -1):
            if self.tag[i] in _ARTICLE and not self.marked[i]:
                article[i] = max(article[i], free[i])
            if i:
                article[self.parent[i]] = max(article[self.parent[i]], article[i])
        for i in range(n - 1, 0, -1):
            most = 2 * free[i] > free[0] and 10 * left[i] >= free[i] and (within[i] or not article[0])
            wraps = most or 2 * article[i] >= article[0] > 0
            goes[i] = self.marked[i] and self.tag[i] not in _ARTICLE and not wraps
            left[self.parent[i]] += 0 if goes[i] else left[i]
        if 10 * left[0] >= free[0] or any(left[i] and article[i] and self.tag[i] in _ARTICLE for i in range(n)):
            for i in range(1, n):
                self.dropped[i] |= goes[i] or self.dropped[self.parent[i]]


def main_text(html: str) -> str:
    """The article's text, its blocks joined by one space; empty if the page has none."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.drop_marked()
    tags, parent, n = tree.tag, tree.parent, len(tree.tag)
    chars, links = [0] * n, [tag == "a" for tag in tags]
    for i in range(1, n):
        links[i] |= links[parent[i]]
    for node, text in tree.texts:
        if not tree.dropped[node]:
            chars[node] += len("".join(text.split()))
    linked = [c if link else 0 for c, link in zip(chars, links)]
    # A block's own text stands in it and in its inline elements, not in blocks within it.
    # Of these elements only links lower its density: emphasis is no sign of a menu.
    block, own, own_linked, own_links = list(range(n)), [0] * n, [0] * n, [0] * n
    for i in range(n):
        block[i] = block[parent[i]] if i > 0 and tags[i] in _INLINE else i
        own[block[i]] += chars[i]
        own_linked[block[i]] += linked[i]
        own_links[block[i]] += tags[i] == "a" and not tree.dropped[i]
    below, linked_below = [0] * n, [0] * n
    for i in range(n - 1, 0, -1):  # children stand behind their parents
        up = parent[i]
        chars[up] += chars[i]
        linked[up] += linked[i]
        if not tree.dropped[i]:
            below[up] += below[i] + 1
            linked_below[up] += linked_below[i] + (tags[i] == "a")
    if not chars[0]:
        return ""
    share = linked[0] / chars[0]
    density = [_density(*x, share) for x in zip(chars, below, linked, linked_below)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parent[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i)) if any(sums) else 0
    threshold, node, article = density[best], best, None
    while node >= 0:
        threshold = min(threshold, density[node])
        article = node if tags[node] in _ARTICLE and article is None else article
        node = parent[node]
    # Further articles and blocks count if they are as dense as the way to the best element.
    chosen = [False] * n
    for i in range(n):
        alike = tags[i] in _ARTICLE and density[i] >= threshold > 0
        heading = tags[i] == "h1" and not linked[i] and article is None
        chosen[i] = (i > 0 and chosen[parent[i]]) or i in (best, article) or alike or heading
    own_density = [_density(*x, share) for x in zip(own, own_links, own_linked, own_links)]
    dense = [x >= threshold > 0 for x in own_density]
    kept = (text for node, text in tree.texts if (chosen[node] or dense[block[node]]) and not tree.dropped[node])
    return " ".join("".join(kept).split())


def _density(chars: int, tags: int, linked: int, link_tags: int, share: float) -> float:
    if not chars:
        return 0.0
    tags, link_tags = max(tags, 1), max(link_tags, 1)
    base = math.log(chars * linked / max(chars - linked, 1) + share * chars + math.e)
    return chars / tags * math.log(chars / max(linked, 1) * tags / link_tags + 1e-9) / math.log(base + math.e - 1)


def with_main_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of the whole page; empty for null."""
    rows, kept = keep_columns(pages, keep, html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slabs(batches):
            texts = [main_text(page.as_py() or "") for page in part.column("text")]
            yield kept.batch(part, {"main_text": pa.array(texts, pa.string())})

    extracted = kept.restore(rows.mapInArrow(extract, kept.schema("main_text string")))
    return extracted.withColumnRenamed("main_text", "text")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return with_main_text(pages, ["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))

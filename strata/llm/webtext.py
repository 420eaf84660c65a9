"""Main text of web pages, with each site's template removed.

Pages are parsed into blocks of text inside elements. What is never article text goes by its element or class: menus,
headers, footers, sidebars, notices, adverts, forms, comments, scripts. A class alone never removes the article or an h1. What else a site repeats is found by counting:
every element subtree is hashed, Spark counts with how many different articles of a host each hash occurs, and subtrees
that recur with many are deleted. Headings, paragraphs and elements that hold them as an article are never template.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A subtree is template if it is on this many different pages of its host, however many the host has.
LEAST_PAGES = 5

_SKIPPED = frozenset("head title script style noscript template nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("div section ul ol dl table figure details center".split())
_ARTICLE = frozenset(("article", "main"))
_BLOCKS = _CONTAINERS | _ARTICLE | _SKIPPED | frozenset("html body header p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre address figcaption summary fieldset hr".split())
_CLOSES_P = _BLOCKS - frozenset("td th tr li dt dd".split())
_OUTSIDE = re.compile(r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|footer|sidebar|aside|ad|ads|advert|adverts|advertisement|sponsored|banner|cookie|cookies|notice|consent|popup|modal|newsletter|subscribe|comment|comments|disqus|replies|breadcrumb|breadcrumbs|share|social|related|promo|contentinfo|complementary|search)(?:$|[\s_-])", re.I)


class _Page(HTMLParser):
    """Blocks of one page in order: text, whether it is inside the article, and the hashes of containers around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []  # tag, skipped, container number or None, doubtful number or None
        self.blocks: list[tuple[str, bool, tuple[int, ...]]] = []
        self.found: list[tuple[str, bool, tuple[int, ...], frozenset[int]]] = []  # blocks with the doubtful elements around them
        self.held: list[bool] = []  # of each element with a doubtful name: whether it holds a main element or h1
        self.articles: list[frozenset[int]] = []  # the doubtful elements around each article
        self.containers: list[list] = []  # hash state, may be template
        self.text: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            around = tuple(x[2] for x in self.stack if x[2] is not None)
            self.found.append((text, any(x[0] in _ARTICLE for x in self.stack), around, self._doubtful()))

    def _doubtful(self) -> frozenset[int]:
        return frozenset(x[3] for x in self.stack if x[3] is not None)

    def finish(self) -> None:
        """Drop what is in elements named as surroundings, unless they hold a main element, an h1 or the page's article.

        Comments and teasers are often articles as well. The page's own are those inside fewest elements of such names.
        """
        self.close()
        self._flush()
        held = {k for k, holds in enumerate(self.held) if holds}
        outside = [around - held for around in self.articles]
        fewest = min(map(len, outside), default=0)
        held = held.union(*(around for around in outside if len(around) == fewest))
        for text, inside, around, doubtful in self.found:
            if doubtful <= held:
                for k in around:
                    self.containers[k][0].update(text + "\n")
                self.blocks.append((text, inside, around))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _BLOCKS:
            return
        self._flush()
        if tag in _VOID:
            return
        if tag in _CLOSES_P or tag == "li":
            for k in range(len(self.stack) - 1, -1, -1):
                if self.stack[k][0] in ("p", "li") and (self.stack[k][0] == "p" or tag == "li"):
                    del self.stack[k:]
                    break
                if self.stack[k][0] in _CONTAINERS | _ARTICLE:
                    break
        inside = any(x[0] in _ARTICLE for x in self.stack)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        skipped = tag in _SKIPPED or (tag == "header" and not inside) or bool(self.stack and self.stack[-1][1])
        doubtful = None
        if not skipped and tag not in ("html", "body") and names and _OUTSIDE.search(names):
            doubtful = len(self.held)
            self.held.append(False)
        number = None
        if tag in _CONTAINERS:
            number = len(self.containers)
            self.containers.append([xxhash.xxh3_64(tag), True])
        if tag in _ARTICLE or tag == "h1":
            for x in self.stack:
                if x[2] is not None:
                    self.containers[x[2]][1] = False
        self.stack.append([tag, skipped, number, doubtful])
        if not skipped and tag in ("main", "h1"):
            for k in self._doubtful():
                self.held[k] = True
        if not skipped and tag == "article":
            self.articles.append(self._doubtful())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _BLOCKS - _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _BLOCKS:
            return
        self._flush()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][1]):
            self.text.append(data)


def _parse(html: str) -> _Page:
    page = _Page()
    page.feed(html)
    page.finish()
    return page


def _marks(page: _Page) -> list[int | None]:
    """A hash for every container that has text and may be template."""
    used = {k for _, _, around in page.blocks for k in around}
    return [state.intdigest() - (1 << 63) if free and k in used else None for k, (state, free) in enumerate(page.containers)]


def _article(blocks: list[tuple[str, bool]]) -> str:
    whole = not any(inside for _, inside in blocks)
    return "\n\n".join(text for text, inside in blocks if inside or whole)


def main_text(html: str, template: Collection[int] = ()) -> str:
    """The article's blocks, two newlines between them. A page without an article or main element gives all that is left."""
    page = _parse(html)
    marks = _marks(page)
    return _article([(text, inside) for text, inside, around in page.blocks if not any(marks[k] in template for k in around)])


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's subtree hashes, with a hash of its article: copies of an article say nothing about the site."""
    for batch in batches:
        found = []
        for key, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = _parse(html.as_py())
            content = xxhash.xxh3_64_intdigest(_article([(text, inside) for text, inside, _ in page.blocks])) - (1 << 63)
            found += [(key, mark, content) for mark in set(_marks(page)) - {None}]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], names=["id", "mark", "content"])


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html: Column | str = "html") -> DataFrame:
    """Main text of every page: the id, the url, ``text`` and ``n_chars`` (its code points).

    Null and empty pages give an empty text. Pages without a url are one host. Ids must be unique.
    """
    html = F.col(html) if isinstance(html, str) else html
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    hosts = rows.select("id", F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]+)", 1)), F.lit("")).alias("host"))
    subtrees = rows.select("id", "html").mapInArrow(_subtrees, "id long, mark long, content long").join(hosts, "id")
    counts = subtrees.select("host", "mark", "content").distinct().groupBy("host", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES).select("host", "mark")
    template = subtrees.join(counts, ["host", "mark"]).groupBy("id").agg(F.collect_set("mark").alias("template"))

    @F.arrow_udf("string")
    def text(pages_: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), frozenset(t.as_py() or ())) for h, t in zip(pages_, templates)], pa.string())

    extracted = rows.join(template, "id", "left").select("id", "url", text("html", "template").alias("text"))
    return extracted.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))

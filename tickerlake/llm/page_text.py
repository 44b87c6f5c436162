"""The main text of web pages, without what a site repeats.

Each page is read once into blocks of text. Elements that are never part of an
article (menus, footers, forms, scripts and so on, by tag, role or class) go
at once. Every other element's subtree is hashed, and Spark counts on how many
pages of the host each hash occurs: a subtree found on many of them is part of
the site's template, and its blocks go too. Pages with the same text count
once, and so do pages that mostly consist of the same repeated text, so copies
of an article are no template, even with small changes in each.

On pages with an ``article`` or ``main`` element, only text inside it counts.
A class or id never drops that element or one around it; articles inside such
parts, which may be comments or teasers, count where the page has no other.
White space in a block becomes one space; blocks are joined by a line break.
A null or empty page has an empty text. A page without a usable URL belongs to
the nameless host. Repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import sliced, staged

#: A subtree is a template if it is on so many pages of a host, and on this
#: share of them.
PAGES, SHARE = 5, 0.3
BATCH_BYTES = 4 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
NOT_TEXT = frozenset(
    "script style noscript template head title nav header footer aside form button select option textarea iframe "
    "object svg canvas audio video dialog menu".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
#: Classes and ids that mark parts other than the article.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MAIN = frozenset(["article", "main"])
#: An opening tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Element:
    __slots__ = ("tag", "never", "marked", "main", "hash", "blocks")

    def __init__(self, tag: str, never: bool, marked: bool, main: str, first_block: int):
        self.tag, self.never, self.marked, self.main, self.blocks = tag, never, marked, main, first_block
        self.hash = xxhash.xxh64(tag.encode())

    @property
    def dropped(self) -> bool:
        return self.never or self.marked


class PageReader(HTMLParser):
    """Collects ``blocks`` of one page: text, hashes of the elements around it,
    and the main element it is in: its tag, "marked" if a class or id marks that
    element or one around it, or nothing."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[int], str]] = []
        self.stack = [_Element("", False, False, "", 0)]
        self.text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            # Inline elements have no hash of their own in the page's tree.
            holder = next(e for e in reversed(self.stack) if e.tag not in INLINE)
            holder.hash.update(b"\0" + text.encode("utf-8", "replace"))
            self.blocks.append((text, [], self.stack[-1].main))

    def _close(self) -> None:
        if self.stack[-1].tag not in INLINE:
            self._end_block()
        element = self.stack.pop()
        if element.tag in INLINE:
            return
        value = element.hash.intdigest() - 2**63
        for _, around, _ in self.blocks[element.blocks :]:
            around.append(value)
        self.stack[-1].hash.update(b"\1%d" % value)

    def _close_open(self, tags: set[str]) -> None:
        """End an open element of ``tags`` if only inline ones are inside it."""
        depth = len(self.stack) - 1
        while depth and self.stack[depth].tag in INLINE:
            depth -= 1
        if depth and self.stack[depth].tag in tags:
            while len(self.stack) > depth:
                self._close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE and tag not in VOID or tag == "hr":
            if not self.stack[-1].dropped or tag in MAIN:
                self._end_block()
            self._close_open({"p"})
            self._close_open(ENDS.get(tag, set()))
        if tag in VOID:
            return
        above = self.stack[-1]
        never, marked, main = above.never or tag in NOT_TEXT, above.marked, above.main
        if not never and tag not in ("html", "body"):
            values = {k: v.lower() for k, v in attrs if v and k in ("class", "id", "role")}
            never = values.get("role") in ROLES
            marked = marked or not MARKS.isdisjoint(f"{values.get('class', '')} {values.get('id', '')}".split())
        if tag in MAIN:
            main, marked = "marked" if marked or main == "marked" else "article" if main == "article" else tag, False
        self.stack.append(_Element(tag, never, marked, main, len(self.blocks)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        depth = len(self.stack) - 1
        while depth and self.stack[depth].tag != tag:
            if tag in INLINE and self.stack[depth].tag not in INLINE:
                return
            depth -= 1
        if depth:
            while len(self.stack) > depth:
                self._close()

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].dropped:
            self.text.append(data)

    def read(self, html: str) -> list[tuple[str, list[int], str]]:
        self.feed(html)
        self.close()
        while len(self.stack) > 1:
            self._close()
        self._end_block()
        inside = [b for b in self.blocks if b[2]]
        if any(b[2] == "article" for b in inside):
            inside = [b for b in inside if b[2] != "marked"]
        return inside or self.blocks


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "html", BATCH_BYTES):
        found = [[{"text": t, "around": a} for t, a, _ in PageReader().read(html or "")] for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["original"], batch["host"], pa.array(found, _BLOCKS)], names=["original", "host", "blocks"])


def extract(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``original`` (a struct of the row's other columns) and ``text``."""
    host = F.lower(F.regexp_extract(F.coalesce(pages[url], F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.struct(*(pages[c] for c in pages.columns if c != html)).alias("original"), host.alias("host"), pages[html].alias("html"))
    schema = T.StructType([*rows.schema.fields[:2], *T._parse_datatype_string("blocks array<struct<text: string, around: array<bigint>>>").fields])
    read = staged(rows.mapInArrow(_read_pages, schema), "page-blocks")

    page = F.xxhash64(F.col("blocks.text"))
    seen = read.select("host", page.alias("page"), F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("node")).distinct()
    totals = read.select("host", page.alias("page")).distinct().groupBy("host").agg(F.count("*").alias("pages"))
    repeated = seen.groupBy("host", "node").agg(F.count("*").alias("n")).where(F.col("n") >= PAGES)
    often = repeated.join(totals, "host").where(F.col("n") >= SHARE * F.col("pages"))
    # A host has few of them: together they make up a few of its pages.
    often = staged(often.groupBy("host").agg(F.collect_list("node").alias("often")), "page-repeats")

    # Edited copies of an article repeat its paragraphs too: count them as one page.
    length = lambda blocks: F.aggregate(blocks, F.lit(0), lambda n, b: n + F.length(b["text"]))
    again = F.filter("blocks", lambda b: F.arrays_overlap(b["around"], F.col("often")))
    longest = F.array_max(F.transform(again, lambda b: F.struct(F.length(b["text"]), b["text"])))
    copied = 2 * length(again) >= length(F.col("blocks"))
    nodes = F.array_intersect(F.flatten("blocks.around"), F.col("often"))
    counted = read.join(often, "host").select("host", F.when(copied, F.xxhash64(longest)).otherwise(page).alias("page"), nodes.alias("nodes"))
    totals = counted.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    seen = counted.select("host", "page", F.explode("nodes").alias("node")).distinct()
    repeated = seen.groupBy("host", "node").agg(F.count("*").alias("n")).where(F.col("n") >= PAGES)
    templates = repeated.join(totals, "host").where(F.col("n") >= SHARE * F.col("pages"))
    templates = staged(templates.groupBy("host").agg(F.collect_list("node").alias("template")), "page-templates")
    own = read.join(templates, "host", "left")
    kept = F.filter("blocks", lambda b: F.col("template").isNull() | ~F.arrays_overlap(b["around"], F.col("template")))
    return own.select("original", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))

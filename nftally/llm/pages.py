"""Main text of web pages, without site templates.

A site repeats its menus, notices and adverts on many pages.  Every element is
hashed with all that is in it, inside articles too; Spark counts beside how many different
articles of a host each hash occurs, and elements that recur beside many are deleted
before the text is taken.  Articles differ if their longest pieces of text do, the
element's own left aside, so copies and versions of a page count once.  Elements whose tag or name says what they are (menus, footers,
forms, comments) go whether they recur or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.llm.storage import materialize

#: An element is part of the template if this many different articles of the host have it, and this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.02

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
UNSEEN = frozenset("head title script style noscript template iframe object svg math canvas audio video map".split())
APART = frozenset("nav footer aside form button select textarea menu dialog".split())
ARTICLE = frozenset(("article", "main"))
#: Inside an article these, and paragraphs without attributes, go only with what they are in:
#: many articles have a heading "Summary", a cell "0" or a paragraph "Yes.".
PIECES = INLINE | frozenset("h1 h2 h3 h4 h5 h6 caption thead tbody tfoot tr td th li dt dd".split())
#: Words in a class, id or role that name something other than the article.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget alert complementary contentinfo search".split()
)
#: An open element of the first kind ends where one of the second kind begins.
ENDS = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(["option"]),
    "tr": frozenset(["tr"]), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
}


class _Element:
    __slots__ = ("tag", "dropped", "article", "parts", "outline", "start", "holds", "piece")

    def __init__(self, tag: str, dropped: bool, article: bool, start: int = 0, holds: bool = False, piece: bool = False):
        self.tag, self.dropped, self.article = tag, dropped, article
        #: What to return if the element stays: (text, whether it is in an article).
        self.parts: list[tuple[str, bool]] = []
        self.outline: list[str] = []
        #: The number of pieces of text before it, and whether it is or contains an article.
        self.start, self.holds = start, holds
        #: Whether it goes only with what it is in.
        self.piece = piece


def _named_apart(attributes: list[tuple[str, str | None]], separator: str) -> bool:
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and value and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and value and not NAMES.isdisjoint(re.split(separator, value.lower())):
            return True
    return False


class PageReader(HTMLParser):
    """Collects a page's text and the hashes of elements that may be part of a template."""

    def __init__(self, template: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.template = template
        #: Hashes of elements with the range of their pieces of text; those pieces, and whether they are in an article.
        self.elements: list[tuple[int, int, int]] = []
        self.pieces: list[tuple[str, bool]] = []
        self.open = [_Element("", False, False)]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        top = self.open[-1]
        if top.tag in ENDS and tag in ENDS[top.tag]:
            self._close()
            top = self.open[-1]
        if tag not in INLINE:
            top.parts.append((" ", top.article))
        if tag in VOID:
            return
        begins = tag in ARTICLE
        apart = tag in UNSEEN or tag in APART or tag == "header" and not top.article
        if not apart and tag not in ("html", "body"):
            # An article may well be called "post comments-open"; a comment is called just that.
            apart = _named_apart(attributes, r"\s+" if begins else r"[^a-z]+")
        top.outline.append(tag)
        article = top.article or begins and not apart
        piece = article and (tag in PIECES or tag == "p" and not attributes)
        self.open.append(_Element(tag, top.dropped or apart, article, len(self.pieces), begins and not apart, piece))

    def handle_endtag(self, tag: str) -> None:
        if any(x.tag == tag for x in self.open[1:]):
            while self.open[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        top.parts.append((data, top.article))
        top.outline.append(data)
        if not top.dropped and data.strip():
            self.pieces.append((" ".join(data.split()), top.article))

    def _close(self) -> None:
        element, parent = self.open.pop(), self.open[-1]
        outline = "\x1f".join([element.tag, *element.outline, ""])
        parent.outline.append(outline)
        parent.holds |= element.holds and not element.dropped
        if not element.dropped and self._may_recur(element) and outline.strip("\x1f") != element.tag:
            key = stable_hash(outline)
            self.elements.append((key, element.start, len(self.pieces)))
            element.dropped = key in self.template
        if not element.dropped:
            parent.parts += element.parts
        if element.tag not in INLINE:
            parent.parts.append((" ", parent.article))

    @staticmethod
    def _may_recur(element: _Element) -> bool:
        return not element.holds and not element.piece and element.tag not in ("html", "body")

    def surroundings(self) -> tuple[int, set[tuple[int, int]]]:
        """A hash of the page's longest piece of text, and each element's hash with that of the longest piece outside it.

        Pieces of articles count, or all pieces if the page has no article.
        """
        own = [i for i, (_, article) in enumerate(self.pieces) if article] or range(len(self.pieces))
        longest = sorted(own, key=lambda i: -len(self.pieces[i][0]))

        def outside(start: int, end: int) -> int:
            return next((stable_hash(self.pieces[i][0]) for i in longest if not start <= i < end), 0)

        return outside(0, 0), {(key, outside(start, end)) for key, start, end in self.elements}

    def finish(self, html: str) -> str:
        """Read a page; return its text: that of its articles, or all that stays if it has none."""
        # A tag that the page breaks off in is no text.
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))
        self.close()
        while len(self.open) > 1:
            self._close()
        parts = self.open[0].parts
        own = [text for text, article in parts if article]
        return " ".join("".join(own if any(x.strip() for x in own) else [text for text, _ in parts]).split())


def stable_hash(text: str) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_OUTLINES = "page long, host string, article long, elements array<struct<element: long, beside: long>>"


def _outline_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        longest, found = [], []
        for html in batch.column(1).to_pylist():
            reader = PageReader()
            reader.finish(html)
            article, elements = reader.surroundings()
            longest.append(article)
            found.append([{"element": x, "beside": y} for x, y in sorted(elements)])
        pairs = pa.array(found, pa.list_(pa.struct([("element", pa.int64()), ("beside", pa.int64())])))
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(longest, pa.int64()), pairs], names=["page", "host", "article", "elements"])


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            texts.append(PageReader(frozenset(template or ())).finish(html or ""))
        sizes = pa.array([len(x) for x in texts], pa.int64())
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``).

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``.
    Character references are decoded, white space becomes single spaces, and blocks
    follow each other in page order with a space between them.

    Null, empty and text-free pages have an empty text.  Pages with a null or
    unusual ``url`` count as pages of one host without a name.  A block inside an
    article is part of a template only if many otherwise different articles have it;
    a plain paragraph never is on its own.
    Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    # Equal pages of a host have equal templates, so their content can be their key.
    rows = rows.withColumn("page", F.xxhash64("host", "html"))
    outlines = rows.where("html is not null").select("page", "html", "host").mapInArrow(_outline_rows, _OUTLINES)
    outlines = materialize(outlines)
    elements = outlines.select("page", "host", F.inline("elements"))
    sizes = outlines.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    repeated = elements.select("host", "element", "beside").distinct().groupBy("host", "element").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    template = repeated.join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("articles")).select("host", "element")
    found = elements.join(template, ["host", "element"]).groupBy("page").agg(F.collect_set("element").alias("template"))
    return rows.join(found, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        _text_rows, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long"
    )

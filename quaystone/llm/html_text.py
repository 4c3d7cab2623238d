"""Main text of web pages by templates deduced from pages of one host.

Pages of a host come from a template: what always occurs together, equally often
on each page, belongs to it.  For every element and every text, told apart by
where they stand, the number of times it occurs on each page is its occurrence
vector, and what has equal vectors forms a class.  Texts of a class that is found
on most pages and also has elements are the template's own.  Nested in its
elements are slots; those that hold nothing but the template's own text are
left out, and those whose content varies are extracted whole.

Markup settles what vectors leave open: parts that say that they are something
else are left out, and an article element that holds most of the text found is
taken alone.

Vectors are compared by a hash that is summed up page by page, so a host with a
large share of all pages is counted in parallel.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize, read_table
from quaystone.llm.url_filter import url_host

# Hosts whose templates are sent to every task; a longer list is joined by shuffling.
MAX_BROADCAST_HOSTS = 500_000
# Fewer different pages do not tell a template from an article that was published twice.
MIN_PAGES = 3

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z][^>]*>|<[!?][^>]*>|<[/!?a-z][^<>]*\Z""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements, and whole names in class, id or role, that mark other parts than the article.
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
OTHER_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner",
               "cookie", "cookies", "consent", "notice", "notices", "popup", "modal", "newsletter", "menu",
               "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header",
               "comment", "comments", "related", "share", "social", "contentinfo", "complementary",
               "ad-banner", "cookie-banner", "cookie-consent", "cookie-notice", "main-menu", "main-nav",
               "site-nav", "site-header", "site-footer", "page-footer", "user-comments", "comment-list",
               "comments-area", "related-posts", "share-buttons", "social-share"}
ARTICLE_TAGS = ("article", "main")
# Elements that hold the article whatever their names say.
PAGE_TAGS = {"html", "body", *ARTICLE_TAGS}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are part of the text around them and no slot of their own.
TEXT_TAGS = {"p", *HEADINGS, "li", "dt", "dd", "td", "th", "tr", "thead", "tbody", "tfoot", "caption",
             "blockquote", "pre"}


@dataclass(slots=True)
class Element:
    """An element of one page; ``place`` is the same for its like on other pages."""
    tag: str
    names: list[str]
    parent: int
    path: str = ""
    named: str = ""
    chars: int = 0
    other: bool = False

    @property
    def place(self) -> str:
        return f"{self.path} {self.named}"


def parse(page: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, outer ones first, and its text blocks in order,
    each with the position of the element around it.

    The first element stands for the page.  White space in a block is one space
    and character references are decoded; empty blocks are left out.  Elements
    left open end with those around them.
    """
    page, at, text = page or "", 0, []
    elements, stack = [Element("", [], 0)], [0]
    found: list[tuple[int, str]] = []

    def block() -> None:
        if words := " ".join(html.unescape("".join(text)).split()):
            found.append((stack[-1], words))
            elements[stack[-1]].chars += len(words)
        text.clear()

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in INLINE or not tag:
            if tag == "br" or token["raw"]:
                text.append(" ")
            continue
        block()
        if token["end"]:
            open_tags = [elements[i].tag for i in stack]
            if tag in open_tags:
                del stack[len(stack) - 1 - open_tags[::-1].index(tag):]
        elif tag not in VOID:
            if tag == "p" and elements[stack[-1]].tag == "p":
                stack.pop()
            names = [w for m in _NAMES.findall(token["rest"]) for w in "".join(m).lower().split()]
            around = elements[stack[-1]]
            # Names of the whole page and numbers in names may differ from page to page.
            own = "" if tag in ("html", "body") else re.sub(r"\d+", "#", ".".join(names))
            elements.append(Element(tag, names, stack[-1], f"{around.path}/{tag}", own or around.named))
            stack.append(len(elements) - 1)
    text.append(page[at:])
    block()
    for element in elements[:0:-1]:
        elements[element.parent].chars += element.chars
    _mark_others(elements)
    return elements, found


def _mark_others(elements: list[Element]) -> None:
    """Mark the elements whose markup says that they are not the article.

    Names, and forms, do not count on an element that holds most of the page's
    text.  Headings in the header of an article belong to the article.
    """
    titled = set()  # headers of articles, and what is in them
    for i, e in enumerate(elements[1:], 1):
        around = elements[e.parent]
        named = e.tag not in PAGE_TAGS and not OTHER_NAMES.isdisjoint(e.names)
        if 2 * e.chars > elements[0].chars:
            marked = e.tag in OTHER_TAGS - {"form"}
        else:
            marked = e.tag in OTHER_TAGS or named
        if e.parent in titled and (not marked or e.tag in HEADINGS):
            titled.add(i)
            e.other = e.tag not in HEADINGS and around.tag not in HEADINGS
        elif e.tag == "header" and not around.other and not {*ARTICLE_TAGS}.isdisjoint(around.path.split("/")):
            titled.add(i)
            e.other = True
        else:
            e.other = around.other or marked


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) >> 1


def blocks(page: str | None) -> tuple[list[Element], list[tuple[int, int, int, str]]]:
    """The elements of a page and its text blocks that are not marked as another
    part: ``(element, slot, key, text)``.  The slot is the closest element that
    is not itself text; the key names the text and the slot's place."""
    elements, found = parse(page)
    kept = []
    for at, text in found:
        if not elements[at].other:
            slot = at
            while elements[slot].tag in TEXT_TAGS:
                slot = elements[slot].parent
            kept.append((at, slot, _key(elements[slot].place, text), text))
    return elements, kept


def _occurrences(page: str | None) -> tuple[int, list[tuple[int, bool, int]]]:
    """A key of the page's whole text and ``(key, is_element, times)`` of its
    elements and texts."""
    elements, found = blocks(page)
    held = {0}
    for at, *_ in found:
        while at not in held:
            held.add(at)
            at = elements[at].parent
    rows = [(_key(place), True, n) for place, n in Counter(elements[i].place for i in held).items()]
    rows += [(key, False, n) for key, n in Counter(key for _, _, key, _ in found).items()]
    return _key(*(text for *_, text in found)), rows


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, fixed)``: the keys of the texts that belong to the template of
    each host; ``pages`` has ``host`` and ``html``.

    Pages with the same text count once.  Hosts without such texts are left out.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, whole, *row) for host, text in zip(*(c.to_pylist() for c in batch.columns))
                    for whole, found in [_occurrences(text)] for row in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

    names = ["host", "page", "key", "is_element", "times"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
    seen = pages.where("host != ''").select("host", "html").mapInArrow(
        counted, "host string, page long, key long, is_element boolean, times long")
    once = seen.groupBy("host", "key", "is_element", "page").agg(F.max("times").alias("times"))
    # What occurs equally often on all its pages goes with what occurs once on each.
    vector = F.when(F.min("times") == F.max("times"), F.bit_xor(F.xxhash64("page"))).otherwise(
        F.bit_xor(F.xxhash64("page", "times")))
    vectors = materialize(once.groupBy("host", "key", "is_element").agg(
        F.count(F.lit(1)).alias("pages"), vector.alias("vector")).where(F.col("pages") >= MIN_PAGES))
    # Every page has the element that stands for it.
    sizes = vectors.where(F.col("is_element") & (F.col("key") == _key(Element("", [], 0).place))).select(
        "host", F.col("pages").alias("host_pages"))
    # Classes on fewer than half of a host's pages are content, not template.
    common = vectors.join(sizes, "host").where("2 * pages >= host_pages")
    classes = common.groupBy("host", "pages", "vector").agg(
        F.max("is_element").alias("has_element"),
        F.collect_list(F.when(~F.col("is_element"), F.col("key"))).alias("texts"))
    return (classes.where("has_element AND size(texts) > 0").groupBy("host")
            .agg(F.flatten(F.collect_list("texts")).alias("fixed")))


def main_text(page: str | None, fixed: list[int] | None) -> str:
    """The text blocks of all slots that hold more than the ``fixed`` texts of
    the template, joined by empty lines.  If most of that text lies in article
    elements, only they count."""
    elements, found = blocks(page)
    own = set(fixed or ())
    varying = {slot for _, slot, key, _ in found if key not in own}
    kept = [(elements[at].path.split("/"), text) for at, slot, _, text in found if slot in varying]
    for tag in ARTICLE_TAGS:
        inside = [(path, text) for path, text in kept if tag in path]
        if 2 * sum(len(text) for _, text in inside) > sum(len(text) for _, text in kept):
            kept = inside
            break
    return "\n\n".join(text for _, text in kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page, from ``page_id``, ``url``
    and ``html``.

    NULL and empty pages have an empty text; pages without a host are judged by
    their markup alone.  Repeated rows are returned as often as they come, and
    other columns of ``pages`` are ignored.
    """
    named = pages.select(F.col("page_id").cast("long"), "url", url_host(F.col("url")).alias("host"), "html")
    templates = materialize(host_templates(named)).withColumnRenamed("host", "template_host")
    if templates.count() <= MAX_BROADCAST_HOSTS:
        templates = F.broadcast(templates)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, s) for h, s in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (named.join(templates, F.col("host") == F.col("template_host"), "left")
            .select("page_id", "url", "html", "fixed")
            .mapInArrow(extracted, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_text(read_table(spark, tables_dir, "pages"))

"""Main text of web pages, without what surrounds it on the site.

Elements that say what they are (navigation, footers, forms, adverts by class
name, reader comments and so on) are left out at once.  What a site repeats
without saying so is found by counting: every remaining element subtree is
hashed from its texts and the hashes of the subtrees inside it, Spark counts on
how many different pages of a host each hash stands, and subtrees that recur on
many of them are deleted.  Paragraphs and headings inside an article are the
author's words and never count as template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import written
from tallyframe.sources.tables import read_table

# A subtree is template when it stands on LEAST_PAGES different pages of a host that are LEAST_SHARE
# of them, or on MANY_PAGES, so that the menu of one section of a large host is found too.
LEAST_PAGES, LEAST_SHARE, MANY_PAGES = 5, 0.3, 50

# A quote only opens a value right after "="; elsewhere it is an ordinary character, as in browsers.
# Nothing here is ever tried again in another way, so the time is in proportion to the page.
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s/>="']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
# Such an element's content is plain text up to its own end tag, whatever looks like a tag before.
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)|\Z", re.I) for tag in _RAW}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dd", "dt", "td", "th", "tr", "tbody", "figcaption"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "object", "audio", "video", "canvas"}
_DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
# Names of page furniture: alone, or as the last word of a name such as "site-menu".
_FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comments", "consent", "disqus", "footer",
              "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "overlay", "popup", "promo",
              "sidebar", "signup", "sponsored", "subscribe", "widget"}
# These say so only alone or before a word for a container: "share" and "share-buttons", but not "share-prices".
_SUBJECTS = _FURNITURE | {"comment", "cookie", "cookies", "related", "share", "sharing", "social"}
_CONTAINERS = {"area", "bar", "block", "box", "buttons", "container", "form", "icons", "item", "items", "links", "list", "panel", "posts",
               "section", "slot", "unit", "wrap", "wrapper"}


class Block(NamedTuple):
    text: str
    part: int  # 2 inside an article, 1 inside a main part, else 0


class Subtree(NamedTuple):
    mark: int  # hash of the tag and everything inside
    first: int  # the subtree holds the blocks from first up to, not including, end
    end: int


def _names_furniture(name: str, tag: str) -> bool:
    if name in _SUBJECTS:
        return True
    words = re.split("[-_]+", name.split("--")[0])
    return tag != "article" and (words[-1] in _FURNITURE or words[0] in _SUBJECTS and words[-1] in _CONTAINERS)


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _DROPPED or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    named = {k.lower(): (a or b or c).lower() for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    return ("hidden" in named or named.get("role") in _DROPPED_ROLES
            or any(_names_furniture(name, tag) for k in ("class", "id") for name in named.get(k, "").split()))


def page_blocks(source: str) -> tuple[list[Block], list[Subtree]]:
    """The text blocks of a page in page order, and the subtrees around them that can be template.

    Broken markup is read as browsers do: end tags without a start are
    ignored, an end tag closes what is open inside its element, a new block
    closes an open paragraph, and a tag cut off by the end of the page is no
    text.
    """
    blocks: list[Block] = []
    subtrees: list[Subtree] = []
    # Tag, first block inside, whether it can be template, part before, hashes of what is inside.  Inline
    # elements are only noted inside dropped ones, as nothing else depends on where they end.
    open_tags: list[tuple[str, int, bool, int, list[bytes]]] = [("", 0, False, 0, [])]
    opened: Counter[str] = Counter()
    text: list[str] = []
    dropped, part, at = 0, 0, 0

    def end_block():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(Block(joined, part))
            open_tags[-1][4].append(xxhash.xxh3_64_digest(joined))

    def close_last():
        nonlocal dropped, part
        if dropped:
            dropped -= 1
            opened[open_tags.pop()[0]] -= 1
            return
        end_block()
        tag, first, can_repeat, part, inside = open_tags.pop()
        opened[tag] -= 1
        if inside:
            mark = xxhash.xxh3_64_digest(tag.encode("utf-8", "replace") + b"".join(inside))
            open_tags[-1][4].append(mark)
            if can_repeat:
                subtrees.append(Subtree(int.from_bytes(mark, "big", signed=True), first, len(blocks)))

    while token := _TAG.search(source, at):
        if not dropped:
            text.append(source[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag, attributes = token[2].lower(), token[3]
        if token[1]:
            if opened[tag]:
                while open_tags[-1][0] != tag:
                    close_last()
                close_last()
            continue
        if tag in _RAW:
            at = _RAW_END[tag].search(source, at).end()
            continue
        inline = tag in _INLINE
        if not dropped and not inline:
            end_block()
            if open_tags[-1][0] == "p" and tag not in _VOID:
                close_last()
            if open_tags[-1][0] == tag == "li":
                close_last()
        if tag in _VOID or attributes.endswith("/") and tag in ("svg", "path", "use"):
            continue
        if dropped or _is_dropped(tag, attributes, part == 2):
            dropped += 1
        elif inline:
            continue
        can_repeat = tag not in ("html", "body", "article", "main") and not (part and tag in _PROSE)
        open_tags.append((tag, len(blocks), can_repeat, part, []))
        opened[tag] += 1
        if not dropped:
            part = max(part, {"article": 2, "main": 1}.get(tag, 0))
    if not dropped:
        text.append(source[at:])
    while len(open_tags) > 1:
        close_last()
    end_block()
    return blocks, subtrees


def joined_text(blocks: list[Block], templates: Iterable[tuple[int, int]]) -> str:
    """The blocks outside all ``templates`` (first, end), joined by one space.

    If the page's articles, or else its main parts, hold at least half of that
    text, only they count; a short teaser marked as an article does not hide a
    story beside it.
    """
    left, upto = [], 0
    for first, end in sorted(templates):
        left += blocks[upto:first]
        upto = max(upto, end)
    left += blocks[upto:]
    size = sum(len(b.text) for b in left)
    for part in (2, 1):
        inside = [b for b in left if b.part >= part]
        if inside and 2 * sum(len(b.text) for b in inside) >= size:
            left = inside
            break
    return " ".join(b.text for b in left)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every subtree of every page; one more without a subtree stands for the page itself."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = []
            part = batch.slice(start, 500)
            for key, host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                blocks, subtrees = page_blocks(page.as_py() or "")
                body = xxhash.xxh3_64_intdigest("\n".join(b.text for b in blocks)) - (1 << 63)
                rows.append((key, host, body, None, None, None))
                rows += [(key, host, body, *s) for s in subtrees]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["page", "host", "body", "subtree", "first", "end"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            texts = [joined_text(page_blocks(page.as_py() or "")[0], [(t["first"], t["end"]) for t in found.as_py() or ()])
                     for page, found in zip(rows.column(2), rows.column(3))]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _templates(subtrees: DataFrame, least_pages: int, least_share: float, many_pages: int) -> DataFrame:
    """(page, templates): where each page holds subtrees that recur on many different pages of its host.

    Copies of one page count once, so a text published many times is not taken
    for template.
    """
    counts = written(subtrees.select("host", "subtree", "body").distinct().groupBy("host", "subtree").count()
                     .where(F.col("count") >= least_pages), "subtree-counts")
    pages = counts.where("subtree is null").select("host", F.col("count").alias("pages"))
    repeated = counts.where("subtree is not null").join(pages, "host").where(
        (F.col("count") >= many_pages) | (F.col("count") >= least_share * F.col("pages"))).select("host", "subtree")
    return subtrees.where("subtree is not null").join(repeated, ["host", "subtree"]).groupBy("page").agg(
        F.collect_set(F.struct("first", "end")).alias("templates"))


def main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE, many_pages: int = MANY_PAGES) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored and repeated rows are kept.  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined in
    page order by one space.  A null or empty page has an empty text.  Pages
    without a readable host are compared with each other.  Time and memory are
    in proportion to a page's length, also where its markup is broken.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    page = F.xxhash64("page_id", "url", "html").alias("page")
    subtrees = written(pages.select(page, host.alias("host"), "html").mapInArrow(
        _subtrees, "page long, host string, body long, subtree long, first int, end int"), "subtrees")
    templates = written(_templates(subtrees, least_pages, least_share, many_pages), "templates")
    found = pages.select("page_id", "url", "html", page).join(templates, "page", "left").select("page_id", "url", "html", "templates")
    return found.mapInArrow(_texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all stored pages."""
    return main_text(read_table(spark, data_dir, "pages"))

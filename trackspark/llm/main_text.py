"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with the path of block elements from the
root to it. Text length and punctuation are averaged per path, smoothed over the
blocks' order in the page, and fused into one ratio; paths well below that of
most text are dropped, unless they are part of an element that the others show to
be the article. Elements that never hold an article's text, by name, role or class,
are left out before, so they don't count for any path. A class that wraps the
article says nothing about it and leaves nothing out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackspark.llm.common import slices, text_or_empty

#: Paths whose ratio reaches this share of the median, weighted by length, hold the main text.
LEAST_SHARE = 0.1
#: Weights of a block's neighbours in page order when ratios are smoothed, from two before to two after.
SMOOTHING = (1, 2, 4, 2, 1)

# Elements without text of their own, those that stay within a block, and those that never hold an article's text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split())
LEFT_OUT = frozenset("nav footer aside form button select menu dialog iframe object canvas svg head".split())
RAW = "script|style|noscript|template|textarea|title|xmp|noembed|noframes"
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Parts of class names and ids that mark the rest of a page.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs"
    " sidebar aside footer comment comments disqus respond replies cookie cookies consent gdpr notice notices alert popup modal overlay"
    " newsletter subscribe signup login share sharing social related recommended widget pagination pager toolbar skip".split()
)
# The same for elements that are a page's header, but may head an article too.
HEADERS = frozenset("header masthead topbar".split())
# Elements that class names and ids never leave out, and those that may be an article as a whole.
UNMARKED = frozenset("html body article main".split())
CONTAINERS = frozenset("article main section div".split())
# Elements that end when one of the same kind begins.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，]")


class Element(NamedTuple):
    """An open element: its number in the page, its label in paths (the name with its class), and why it may be left out."""

    number: int
    name: str
    label: str
    out: bool
    marks: frozenset[str]  # class names and ids that mark the rest of a page


class Block(NamedTuple):
    """Text of one block, the elements that hold it from the root on, and how much of the text is outside of links."""

    elements: tuple[Element, ...]
    text: str
    unlinked: int

    @property
    def path(self) -> tuple[str, ...]:
        return tuple(e.label for e in self.elements)


def _element(number: int, name: str, attributes: str, in_article: bool) -> Element:
    if name in LEFT_OUT or (name == "header" and not in_article):
        return Element(number, name, name, True, frozenset())
    found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", ""))
    words = MARKS if in_article else MARKS | HEADERS
    marks = frozenset(n for n in f"{found.get('class', '')} {found.get('id', '')}".split() if not words.isdisjoint(re.split(r"[^a-z0-9]+", n)))
    return Element(number, name, f"{name}.{found['class']}" if found.get("class") else name, bool(hidden) or found.get("role") in ROLES, marks)


def _without_marked(page: list[Block]) -> list[Block]:
    """Blocks outside of marked elements.

    A marked element stays if it wraps an <article> or <main>, other than one much
    shorter than the longest, as teasers are. So do elements whose mark is on most of
    the article's text, or of the page's if it names no article.
    """
    if not any(e.marks for block in page for e in block.elements):
        return page

    def is_article(e: Element) -> bool:
        return e.name == "main" or e.name == "article" and not e.marks

    outer = [next((k for k, e in enumerate(b.elements) if is_article(e)), -1) for b in page]
    size: Counter[int] = Counter()
    for block, k in zip(page, outer):
        if k >= 0:
            size[block.elements[k].number] += len(block.text)
    least = LEAST_SHARE * max(size.values(), default=0)
    inside = [(b, k) for b, k in zip(page, outer) if k >= 0 and size[b.elements[k].number] >= least]
    wraps = {e.number for b, k in inside for e in b.elements[:k]}
    named = [b for b, _ in inside if any(e.name == "article" and is_article(e) for e in b.elements)]
    scope = named or [b for b, _ in inside] or page
    marked: Counter[str] = Counter()
    for block in scope:
        for mark in frozenset().union(*(e.marks for e in block.elements)):
            marked[mark] += block.unlinked
    common = {mark for mark, n in marked.items() if 2 * n > sum(b.unlinked for b in scope)}
    gone = {e.number for b in page for e in b.elements if e.marks and e.name not in UNMARKED and e.number not in wraps and not e.marks & common}
    return [b for b in page if not any(e.number in gone for e in b.elements)]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, without those of elements that are left out."""
    found: list[Block] = []
    stack: list[Element] = []
    text: list[str] = []
    at = linked = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if text:
            if not (stack and stack[-1].out) and (words := " ".join(unescape("".join(text)).split())):
                found.append(Block(tuple(stack), words, max(0, len(words) - linked)))
            text.clear()
        linked = 0

    for number, m in enumerate(_MARKUP.finditer(html)):
        text.append(html[at : m.start()])
        linked += in_link * (m.start() - at)
        at = m.end()
        if not (name := (m["name"] or "").lower()):
            continue
        if name in VOID:
            text.append(" ")
            if name == "hr":
                close()
        elif name == "a":
            in_link = not m["end"]
        elif name not in INLINE:
            close()
            if m["end"]:
                names = [e.name for e in stack]
                if name in names:
                    del stack[len(names) - 1 - names[::-1].index(name) :]
                continue
            if stack and (stack[-1].name in SIBLINGS.get(name, "").split() or stack[-1].name == "p" or re.fullmatch("h[1-6]", stack[-1].name)):
                stack.pop()
            element = _element(number, name, m["attributes"], any(e.name in ("article", "main") for e in stack))
            stack.append(element._replace(out=element.out or bool(stack and stack[-1].out)))
    text.append(html[at:])
    close()
    return _without_marked(found)


def _held_by(path: tuple[str, ...]) -> list[tuple[str, ...]]:
    """The path and those of the two elements around it, which fuse headings and lists with the text they belong to."""
    return [path, *(up for up in (path[:-1], path[:-2]) if up and up[-1].split(".")[0] not in ("html", "body"))]


def _articles(page: list[Block], chosen: list[bool]) -> set[int]:
    """Numbers of the elements that are an article as a whole, judged by the blocks chosen so far.

    These are <article> elements of mostly chosen text, and the innermost container
    of most chosen text, unless it holds such an <article>.
    """
    size, good, elements = Counter(), Counter(), {}
    for block, is_good in zip(page, chosen):
        for e in block.elements:
            if e.name in CONTAINERS:
                elements[e.number] = e
                size[e.number] += len(block.text)
                good[e.number] += is_good * len(block.text)
    mostly = {n for n in size if 2 * good[n] > size[n]}
    found = {n for n in mostly if elements[n].name == "article"}
    half = sum(len(b.text) for b, is_good in zip(page, chosen) if is_good) / 2
    inner = max((n for n in mostly if good[n] > half), default=None)  # those that hold over half lie inside one another
    around = {e.number for b in page for k, e in enumerate(b.elements) if any(i.number in found for i in b.elements[k:])}
    return found if inner is None or inner in around else found | {inner}


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by empty lines; empty if the page has none."""
    page = blocks(html)
    paths = [block.path for block in page]
    length, stops, count = defaultdict(float), defaultdict(float), defaultdict(int)
    for path, block in zip(paths, page):
        for key in _held_by(path):
            length[key] += len(block.text)
            stops[key] += len(_PUNCTUATION.findall(block.text))
            count[key] += 1
    ratio = {key: (length[key] / n) * (1 + stops[key] / n) for key, n in count.items()}
    own = [max(ratio[key] for key in _held_by(path)) for path in paths]
    smooth = defaultdict(list)
    for k, path in enumerate(paths):
        near = [(w, own[i]) for i, w in enumerate(SMOOTHING, k - 2) if 0 <= i < len(page) and paths[i][:-1] == path[:-1]]
        smooth[path].append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    fused = {path: sum(values) / len(values) for path, values in smooth.items()}
    left, median = sum(len(block.text) for block in page) / 2, 0.0
    for median, size in sorted((fused[path], len(block.text)) for path, block in zip(paths, page)):
        left -= size
        if left <= 0:
            break
    chosen = [fused[path] >= LEAST_SHARE * median for path in paths]
    whole = _articles(page, chosen)
    return "\n\n".join(block.text for block, is_good in zip(page, chosen) if is_good or any(e.number in whole for e in block.elements))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    Null pages count as empty and have an empty text. One row per input row;
    columns other than page_id, url and html don't matter.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))

"""Extract the main text of web pages by removing the templates of their sites.

What a site puts on its pages by itself, such as menus, notices and footers, is the
same markup on many of them. So the subtrees of every page are hashed and Spark
counts, per host, around how many different texts each one stands. Subtrees that
stand around ``LEAST_PAGES`` of them are deleted, however many pages the host has.
Elements whose tag, role or class says that they are no part of the text go too,
which covers hosts with few pages.

The text of an article is not taken for a template: paragraphs and headings are
not deleted for recurring. Pages with the same longest blocks count as one, so
copies and edited versions of a page do not delete what they share, and a page does
not count for a subtree that holds nearly all of its text.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tasklake.llm.text import slices

# A template stands on at least this many different pages of a host.
LEAST_PAGES = 4
# Pages are told apart by this many of their longest blocks.
TELLING_BLOCKS = 3
# A page counts for a subtree if the text around it has at least this part of the subtree's length.
LEAST_AROUND = 0.1
# The pages with one template are dealt to this many groups when they meet it.
SPREAD = 16

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^"'>]+|"[^"]*"|'[^']*')*+|[^>]*)>
          | [!?/][^>]*> )""", re.S | re.I | re.X)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr tbody thead".split())
# The ids of these are often made from titles and say nothing about their part in the page.
_TITLED = _PROSE | _INLINE | {"html", "body", "section"}
_NEVER = frozenset("head nav footer aside form button select menu dialog object audio video canvas".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
    "cookies consent gdpr notice notices popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager sidebar aside footer masthead widget widgets newsletter subscribe signup share sharing social "
    "comment comments commentlist respond replies disqus related recommended".split())
# Readers' words and links to other texts go even if they are most of a page.
_OTHERS = frozenset("comment comments commentlist respond replies disqus related recommended".split())
# Words that say nothing by themselves: "main-menu" is as telling as "menu", "has-menu" and "menu-prices" are not.
_NEUTRAL = frozenset("area articles bar block body bottom box button buttons center col column container desktop fixed form "
                     "global header holder icons inner item items left link links list main mobile module outer page panel "
                     "posts primary right row secondary section site sticky text top widget wrap wrapper".split())
# A page has its text in <main> if that holds this many times as much as its articles.
MORE_IN_MAIN = 2
# More than the letters of any page: one letter outside links outweighs all within.
OUTSIDE_LINKS = 1 << 40


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    end: int = 0
    names: frozenset[str] = frozenset()
    role: str = ""
    hidden: bool = False


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, the first standing for the page itself, and its text.

    Text comes as pairs of the element that it stands in and a piece of text. A piece
    ``"\\0"`` marks the edge of a block. Elements that are not closed end with the
    element around them, and a paragraph ends where the next block begins.
    """
    elements, pieces, stack, at = [Element("", -1, 0, len(page))], [], [0], 0

    def close(depth: int, end: int) -> None:
        for i in stack[depth:]:
            elements[i].end = end
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append((stack[-1], entities.unescape(page[at:token.start()])))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append((stack[-1], " "))
        elif tag not in _INLINE:
            pieces.append((stack[-1], "\0"))
        if token["end"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag), 0)
            if depth:
                close(depth, token.end())
        elif tag not in _VOID:
            if tag not in _INLINE:
                depth = len(stack) - 1
                while depth and elements[stack[depth]].tag in _INLINE:
                    depth -= 1
                if elements[stack[depth]].tag == "p":
                    close(depth, token.start())
            element = Element(tag, stack[-1], token.start())
            if len(token["attributes"]) > 1:
                for name, value in _ATTRIBUTE.findall(token["attributes"]):
                    name, value = name.lower(), value.strip("\"'")
                    if name == "class" and tag not in ("html", "body") or name == "id" and tag not in _TITLED:
                        for whole in value.split():
                            words = {x.lower() for x in _NAME.findall(whole)}
                            if words <= _NAMES | _NEUTRAL:
                                element.names |= words & _NAMES
                    elif name == "role":
                        element.role = value.lower()
                    elif name == "hidden" or value.lower() == "true":
                        element.hidden = True
            stack.append(len(elements))
            elements.append(element)
    if at < len(page):
        pieces.append((stack[-1], entities.unescape(page[at:])))
    close(1, len(page))
    return elements, pieces


def subtree_hashes(page: str, elements: list[Element]) -> dict[int, int]:
    """Hashes of the markup of all elements that may be templates, by their index."""
    return {i: xxh64_intdigest(page[e.start:e.end].strip()) - (1 << 63) for i, e in enumerate(elements)
            if e.tag and e.tag not in _PROSE and e.tag not in _INLINE and e.tag not in ("html", "head", "body", "article", "main")}


def main_text(page: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The text of a page's article, or else of all the page, without what is no part of it.

    ``templates`` holds the hashes of subtrees to delete. White space within a block
    becomes one space; blocks are joined by one space.
    """
    return _text(page, *parse(page), templates) if page else ""


def _text(page: str, elements: list[Element], pieces: list[tuple[int, str]], templates: frozenset[int] = frozenset()) -> str:
    return " ".join("".join(text for _, text in _kept(page, elements, pieces, templates)).replace("\0", " ").split())


def _kept(page: str, elements: list[Element], pieces: list[tuple[int, str]],
          templates: frozenset[int] = frozenset()) -> list[tuple[int, str]]:
    """The pieces that belong to the page's text, and all edges of blocks.

    The text is that of the articles, unless ``<main>`` holds clearly more; without either it
    is that of the whole page.
    """
    aside = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        aside[i] = aside[e.parent] or e.tag in _NEVER - {"form"} or e.hidden or not e.names.isdisjoint(_OTHERS)
    articles, mains = ({i for i, e in enumerate(elements) if is_root(e) and not aside[i]} for is_root in (
        lambda e: e.tag == "article", lambda e: e.tag == "main" or e.role == "main"))
    kept = _kept_of(page, elements, pieces, templates, articles or mains)
    if articles and mains and _size(pieces) > MORE_IN_MAIN * _size(kept):
        wider = _kept_of(page, elements, pieces, templates, mains)
        kept = wider if _size(wider) > MORE_IN_MAIN * _size(kept) else kept
    return kept


def _size(pieces: list[tuple[int, str]]) -> int:
    return sum(len(text.strip("\0 \t\r\n")) for _, text in pieces)


def _kept_of(page: str, elements: list[Element], pieces: list[tuple[int, str]], templates: frozenset[int],
             roots: set[int]) -> list[tuple[int, str]]:
    """The pieces within ``roots`` (none: the page) that belong to the text.

    Forms and elements with telling names stay if they hold most of the text, as some sites
    wrap their pages in one. Text in links counts only
    if there is no other, or a long menu would stay.
    """
    around = set()
    for i in roots:
        while i >= 0 and i not in around:
            around.add(i)
            i = elements[i].parent
    hashes = subtree_hashes(page, elements) if templates else {}
    inside, dropped = [not roots] + [False] * (len(elements) - 1), [False] * len(elements)
    wraps, linked = [], [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        linked[i] = linked[e.parent] or e.tag == "a"
        inside[i] = inside[e.parent] or i in roots
        dropped[i] = dropped[e.parent] or i not in around and (
            e.tag in _NEVER - {"form"} or e.hidden or e.role in _ROLES - {"form"} or not e.names.isdisjoint(_OTHERS)
            or e.tag == "header" and not roots or hashes.get(i) in templates)
        if not dropped[i] and i not in around and (e.names or _is_form(e)):
            wraps.append(i)
    if wraps:
        sizes = [0] * (len(elements) + 1)
        for i, text in pieces:
            if inside[i] and not dropped[i]:
                sizes[i + 1] += len(text.strip("\0 \t\r\n")) * (1 if linked[i] else OUTSIDE_LINKS)
        sums, last = list(accumulate(sizes)), _last_inside(elements)
        for i in wraps:
            if 2 * (sums[last[i] + 1] - sums[i]) <= sums[-1]:
                dropped[i:last[i] + 1] = [True] * (last[i] + 1 - i)
    return [(i, text if text == "\0" else text.replace("\0", " "))
            for i, text in pieces if text == "\0" or inside[i] and not dropped[i]]


def _is_form(element: Element) -> bool:
    return element.tag == "form" or element.role == "form"


def _last_inside(elements: list[Element]) -> list[int]:
    """The index of the last element within each; all between the two are within it, too."""
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        last[elements[i].parent] = max(last[elements[i].parent], last[i])
    return last


def surroundings(page: str) -> dict[int, int | None]:
    """For each subtree that may be a template, by its hash, a digest of the text that it stands in.

    The digest is that of the longest blocks outside the subtree, or None if there is
    too little text around it for the page to count.
    """
    elements, pieces = parse(page)
    blocks, block, owner = [], [], 0
    for i, text in [*_kept(page, elements, pieces), (0, "\0")]:
        if text != "\0":
            block.append(text)
            owner = i
        elif block:
            blocks.append((" ".join("".join(block).split()), owner))
            block = []
    blocks = sorted((b for b in blocks if b[0]), key=lambda b: (-len(b[0]), b[0]))
    sizes = [0] * (len(elements) + 1)
    for text, i in blocks:
        sizes[i + 1] += len(text)
    sums, last = list(accumulate(sizes)), _last_inside(elements)
    found: dict[int, int | None] = {}
    for i, subtree in subtree_hashes(page, elements).items():
        within = sums[last[i] + 1] - sums[i]
        if found.setdefault(subtree) is None and sums[-1] - within > within * LEAST_AROUND:
            outside = islice((text for text, at in blocks if not i <= at <= last[i]), TELLING_BLOCKS)
            found[subtree] = xxh64_intdigest("\0".join(outside)) - (1 << 63)
    return found


def page_templates(pages: DataFrame) -> DataFrame:
    """``_row`` and ``templates``, the hashes of the templates of its host that stand on a page.

    ``pages`` has the columns ``_row``, ``_host`` and ``html``. Pages without templates are left out.
    The hashes are stored, so every page is parsed once here.
    """
    def hashed(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                found = [(row, host, subtree, around) for row, host, page in zip(*(part.column(c).to_pylist() for c in ("_row", "_host", "html")))
                         for subtree, around in surroundings(page).items()]
                yield pa.record_batch([pa.array([x[i] for x in found], kind) for i, kind in
                                       enumerate([pa.int64()] * 4)], ["_row", "_host", "subtree", "around"])

    found = (pages.where("_host != '' and html is not null").select("_row", F.xxhash64("_host").alias("_host"), "html")
             .mapInArrow(hashed, "_row long, _host long, subtree long, around long").checkpoint())
    templates = (found.where("around is not null").select("_host", "subtree", "around").distinct().groupBy("_host", "subtree").agg(F.count("*").alias("_pages"))
                 .where(F.col("_pages") >= LEAST_PAGES).select("_host", "subtree", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("_group")))
    return (found.select("_row", "_host", "subtree", F.pmod("_row", F.lit(SPREAD).cast("long")).alias("_group"))
            .join(templates, ["_host", "subtree", "_group"]).groupBy("_row").agg(F.collect_set("subtree").alias("templates")))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every row of ``pages``.

    The text is empty if the html is null or has none. Pages without a host in
    their url are judged by their own markup only.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))).alias("_host"),
        F.xxhash64("page_id", "url", "html").alias("_row"))

    def read(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page, frozenset(templates or ())) for page, templates
                         in zip(part.column("html").to_pylist(), part.column("templates").to_pylist())]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    return (hosted.join(page_templates(hosted), "_row", "left")
            .mapInArrow(read, pages.select("page_id", "url").schema.add("text", "string")))

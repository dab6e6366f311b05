"""Main text of web pages, found by scoring the page's tree.

Every block of text gives points to the elements around it, for its length and its
commas: all to its parent, half as many to each further ancestor. An element's points are
discounted by the share of its text that stands in links. The best element shows where
the article is. The article or main element around it is taken whole; on a page without
one, all text beside the best element belongs to the article unless it is mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.text import pieces

#: Comments and declarations, elements whose content isn't markup, tags, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|math|iframe|object|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)"""
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|\baria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split())
#: Blocks that hold text and no article.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd caption figcaption legend summary hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are never part of an article.
ASIDES = frozenset("nav footer aside form menu dialog fieldset button head".split())
#: Words in class, id or role that mark something beside the article.
SIGNS = frozenset(
    "ad ads adv advert advertisement advertising adsense breadcrumb breadcrumbs comment commentary commentlist comments"
    " consent contentinfo cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices"
    " pagination popup promo promoted promotion replies share sharing sidebar sponsor sponsored subscribe"
    " subscription".split())
#: Words that do so unless the same element is named as the article.
WEAK_SIGNS = frozenset("banner complementary modal pager related respond skip social toolbar widget".split())
CONTENT = frozenset("article content entry main post story".split())
#: Words that tell of the rest of the page, as in "no-sidebar".
_ABOUT = frozenset("no has with without".split())
#: Elements that an opening tag of the same kind closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Node:
    """An element. ``within`` is the article, main element or page around it, ``first`` its first block."""

    __slots__ = ("tag", "parent", "aside", "points", "chars", "linked", "depth", "first", "within", "in_main", "beside", "at")

    def __init__(self, tag: str, parent: _Node | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.points = 0.0
        self.chars = self.linked = 0
        self.depth = parent.depth + 1 if parent else 0
        self.first = 1 << 60
        self.within = self if tag in ("article", "main") or not parent else parent.within
        self.in_main = tag == "main" or bool(parent and parent.in_main)
        self.beside = self.at = None

    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars))

    def up(self) -> Iterator[_Node]:
        """The element and all around it, from the inside out."""
        node = self
        while node:
            yield node
            node = node.parent


def _is_aside(tag: str, attributes: str, parent: _Node) -> bool:
    if parent.aside or tag in ASIDES:
        return True
    if tag == "header" and not parent.within.parent:
        return True
    # An article within an article can be a reader's comment; its names tell.
    if not attributes or tag in ("html", "body", "main") or tag == "article" and parent.within.tag != "article":
        return False
    if _HIDDEN.search(attributes):
        return True
    names = [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()]
    words = [set(re.split(r"[^a-z]+", name)) for name in names]
    words = set().union(*(w for w in words if not w & _ABOUT))
    return bool(words & SIGNS or words & WEAK_SIGNS and not words & CONTENT)


def _blocks(page: str) -> tuple[list[tuple[_Node, str, int]], list[_Node]]:
    """The page's blocks of text, each with the element that holds it and its characters in links; and all elements.

    Elements come before those inside them. When all are known, each passes its sums and
    half of its points on to the one around it, so the work doesn't grow with the nesting.
    """
    root = node = _Node("", None, False)
    nodes = [root]
    out: list[tuple[_Node, str, int]] = []
    held: list[str] = []
    open_tags: Counter[str] = Counter()
    links = link_chars = 0

    def flush() -> None:
        nonlocal link_chars
        text = " ".join("".join(held).split())
        held.clear()
        linked, link_chars = min(link_chars, len(text)), 0
        if text and not node.aside:
            node.first = min(node.first, len(out))
            out.append((node, text, linked))
            to = node.parent if node.tag in LEAVES and node.parent else node
            to.points += 1 + text.count(",") + len(text) / 100
            node.chars += len(text)
            node.linked += linked

    def leave() -> None:
        nonlocal node
        if node.parent:
            open_tags[node.tag] -= 1
            node = node.parent

    for m in _TOKEN.finditer(page):
        text = m["text"]
        if text is not None:
            text = html.unescape(text) if "&" in text else text
            held.append(text)
            if links:
                link_chars += len(text)
            continue
        tag = (m["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        elif tag == "a":
            links = 0 if m["end"] else 1
        elif tag in BLOCKS or tag in ASIDES:
            flush()
            links = 0
            if m["end"]:
                if open_tags[tag]:
                    while node.tag != tag:
                        leave()
                    leave()
                continue
            if node.tag in LEAVES and node.tag not in ("li", "dt", "dd") or node.tag in _CLOSES.get(tag, ()):
                leave()
            if tag != "hr":
                node = _Node(tag, node, _is_aside(tag, m["rest"], node))
                nodes.append(node)
                open_tags[tag] += 1
    flush()
    for node in reversed(nodes[1:]):
        around = node.parent
        around.points += node.points / 2
        around.chars += node.chars
        around.linked += node.linked
        around.first = min(around.first, node.first)
    return out, nodes


def main_text(page: str) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks, nodes = _blocks(page)
    if not blocks:
        return ""
    # Of equal elements, the one with the earliest block is best, and of those the innermost.
    best = max((n for n in nodes if n.chars and n.tag not in LEAVES), key=lambda n: (n.score(), -n.first, n.depth), default=nodes[0])
    least = max(10.0, best.score() / 5)
    around = list(best.up())[::-1]
    marked = [n for n in around if n.tag == "article"] or [n for n in around if n.tag == "main"]
    whole = marked[0] if marked else best
    outer = set(whole.up()) - {whole}
    # For each element the nearest one that holds the article too (or the article), and what lies between.
    for node in nodes:
        if node is whole or node in outer:
            node.at = node
        else:
            node.at = node.parent.at
            node.beside = node.parent.beside or node

    def belongs(node: _Node, text: str, linked: int) -> bool:
        beside, at = node.beside, node.at
        if at is whole:
            return True
        if beside and at is whole.parent and beside.score() >= least:
            return True
        if marked and (beside and beside.tag not in LEAVES or not at.in_main):
            # Beside a marked article, only single blocks of the same main element are its title or lead.
            return False
        if beside and beside.tag in HEADINGS:
            return True
        return 2 * linked <= len(text) if beside is None else 2 * beside.linked <= beside.chars

    return "\n\n".join(block[1] for block in blocks if belongs(*block))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "html"):
            texts = [main_text(page) for page in piece.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Returns ``row`` (a struct of the columns named in ``keep``) and ``text``: white space
    inside a block is one blank, character references are decoded, and nothing is cut or
    left out of the article. Menus, page headers and footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are no part of it. The text is empty for a
    null or empty page and for one without an article. Broken markup is read as far as it
    goes. Of equally good elements the first on the page is taken.
    """
    rows = pages.select(F.struct(*keep).alias("row"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    return rows.mapInArrow(_extract, StructType([rows.schema["row"], StructField("text", StringType())]))

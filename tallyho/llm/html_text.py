"""Main-text extraction from web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import text_or_empty

# Elements that never hold article text, elements without content, and elements that begin a new block of text.
SKIPPED = frozenset("""nav footer aside script style noscript template iframe object svg canvas button select textarea
    dialog head title menu audio video""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4
    h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# An open element of the second group ends when an element of the first begins.
CLOSES = {**{tag: {"p"} for tag in BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "caption"}},
          "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Words of class, id and role attributes that mark reader comments, and those that hint at menus, notices and adverts.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs cookie cookies
    consent footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted
    related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    complementary contentinfo""".split())
# Elements that hold other blocks: one word is enough to mark them. Others are marked if all their words are listed.
GROUPS = frozenset("aside center details div dl fieldset footer header ol section table ul".split())
_ATTRIBUTE_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "sum", "hinted", "holds", "within")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.sum = 0.0
        self.hinted = False  # marked as a menu, notice or the like
        self.holds = False  # holds the headline or the article
        self.within = parent is not None and (parent.within or parent.tag == "article")

    def density(self) -> float:
        """Characters outside links per tag; links weigh against a node that holds little else."""
        return (self.chars - self.link_chars) / max(1, self.tags - self.link_tags) / (1 + self.link_chars / max(1, self.chars))


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("root", None)

    def _marks(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element never holds article text, and whether it is hinted not to."""
        if tag in SKIPPED:
            return True, False
        if tag in ("html", "body", "main"):
            return False, False
        values = [(value or "").lower() for name, value in attributes if name in ("class", "id", "role")]
        if tag == "article":
            return any(not COMMENT_WORDS.isdisjoint(v.split()) for v in values), False
        if any(name == "hidden" for name, _ in attributes):
            return True, False
        if tag == "header":
            node = self.at
            while node and node.tag not in ("article", "main"):
                node = node.parent
            if node is None:
                return True, False
        found = [_ATTRIBUTE_WORD.findall(v) for v in values]
        if tag in GROUPS:
            return (any(not COMMENT_WORDS.isdisjoint(words) for words in found),
                    any(not ASIDE_WORDS.isdisjoint(words) for words in found))
        return any(words and (ASIDE_WORDS | COMMENT_WORDS).issuperset(words) for words in found), tag == "form"

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        closes = CLOSES.get(tag)
        if closes:
            node = self.at
            while node.parent and node.tag not in closes and node.tag not in BLOCKS:
                node = node.parent
            while node.parent and node.tag in closes:
                self.at = node = node.parent
        if tag in VOID:
            self.at.parts.append("\n" if tag == "hr" else " ")
            self.at.tags += tag not in ("br", "wbr")
            return
        never, hinted = self._marks(tag, attributes)
        node = Node("skipped" if never else tag, self.at)
        node.hinted = hinted
        node.parts.append(tag)
        self.at.parts.append(node)
        self.at = node

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.parts[0] != tag:
            if tag not in BLOCKS and tag not in SKIPPED and node.tag in BLOCKS:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _nodes(root: Node) -> list[Node]:
    """All nodes that are not left out, each before those inside it."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [p for p in node.parts if isinstance(p, Node) and p.tag != "skipped"]
    return nodes


def _leave_out_hinted(root: Node) -> None:
    """Leaves out what is hinted to be no article text, unless it surrounds the article.

    On a page without a headline or article, whose text all lies in hinted elements, the one with the most text stays.
    """
    nodes = _nodes(root)
    own = dict.fromkeys(nodes, 0)  # characters, without those of hinted elements further in
    for node in reversed(nodes):
        node.holds |= node.tag in ("article", "main", "h1")
        own[node] += sum(len(p.strip()) for p in node.parts[node.parent is not None:] if isinstance(p, str))
        if node.parent:
            node.parent.holds |= node.holds
            own[node.parent] += 0 if node.hinted else own[node]
    kept = None if root.holds or own[root] else max(nodes, key=own.get)
    while kept:
        kept.hinted, kept = False, kept.parent
    for node in nodes:
        if node.hinted and (node.within or not node.holds):
            node.tag = "skipped"


def _measure(root: Node) -> list[Node]:
    """Adds up characters and tags from the leaves, and each node's sum of its children's densities."""
    nodes = _nodes(root)
    for node in reversed(nodes):
        node.chars += sum(len(_SPACE.sub(" ", p.strip())) for p in node.parts[node.parent is not None:] if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
            up.sum += node.density()
    return nodes


def _blocks(node: Node) -> list[str]:
    """The text of each block under a node, white space joined, empty blocks left out."""
    blocks, stack = [[]], [iter(node.parts[node.parent is not None:])]
    inside = [node]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if inside.pop().tag in BLOCKS:
                blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag != "skipped":
            if part.tag in BLOCKS:
                blocks.append([])
            stack.append(iter(part.parts[1:]))
            inside.append(part)
    joined = (_SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return [b for b in joined if b]


def main_text(html: str) -> str:
    """The article's text, one line per block.

    Menus, headers, notices and the like are left out first. Of the rest, the subtree with the largest sum of its
    children's densities is taken and widened up the path to the body: to an enclosing article or main
    element if there is one, and else while the parent is at least as dense as the body. Groups beside the article that
    hold little but links, such as lists of other stories, are left out of it.
    """
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _leave_out_hinted(tree.root)
    nodes = _measure(tree.root)
    best = max(nodes, key=lambda n: (n.sum, n.density()))
    if best.sum == 0:
        best = tree.root
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    above = set(path)
    for node in nodes:
        if node.tag in GROUPS and not node.within and node not in above and node.link_chars > 0.8 * node.chars:
            node.tag = "skipped"
    named = [n for n in path if n.tag in ("article", "main")]
    if named:
        return "\n".join(_blocks(named[-1]))
    body = next((n for n in path if n.tag == "body"), tree.root)
    while best is not body and best.parent and best.parent is not body and best.parent.density() >= body.density():
        best = best.parent
    return "\n".join(_blocks(best))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                         names=["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, empty if the page has none.

    ``pages`` needs ``page_id`` (integer), ``url`` and ``html``; other columns are ignored and a null page counts as
    empty. Broken nesting and unclosed elements are read as browsers do in the common cases. Each row is judged alone.
    """
    return pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        text_or_empty(pages, "html").alias("html")).mapInArrow(
        _extract, "page_id long, url string, text string")

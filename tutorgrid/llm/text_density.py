"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered for
text that is mostly links.  The node whose children's densities sum up highest
belongs to the article.  Where it lies in an <article> or <main>, that whole
element is the main text.  Elsewhere the lowest density on the way from it up to
the body is the threshold for what stands beside that way: columns, notices and
loose lines below half of it are left out, and so are blocks that are mostly links.

A page takes time in proportion to its length, however deep its elements nest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without content, elements that begin a block, and elements that never hold main text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4
    h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead tr ul aside summary""".split())
SKIPPED = frozenset("""script style noscript template nav aside footer form button select textarea iframe svg canvas dialog menu
    head title object""".split())
#: Whole names in class, id or role that mark what isn't part of an article.
MARKS = frozenset("""ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-wrapper banner breadcrumb
    breadcrumbs comment comments comment-form comment-list comments-area comments-section cookie cookies cookie-banner cookie-bar
    cookie-consent cookie-notice consent consent-banner disqus disqus_thread footer site-footer page-footer masthead menu main-menu
    nav-menu modal nav navbar navigation main-nav main-navigation site-nav newsletter newsletter-form newsletter-signup notice
    notices popup promo promos promotion related related-articles related-links related-posts replies reply share sharing
    share-buttons share-links sidebar social social-icons social-links social-media social-share sponsor sponsored sponsors
    subscribe toolbar widget widgets widget-area""".split())
#: Elements that lay out a page; what else stands beside the article's text is a part of its column.
CONTAINERS = frozenset("div section table tbody tr td fieldset details address".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


class Node:
    """An element: its children are nodes and strings in page order."""

    __slots__ = ("tag", "parent", "children", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "marked")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, marked: bool = False):
        self.tag, self.parent, self.skipped, self.marked, self.children = tag, parent, skipped or marked, marked, []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.articles: list[Node] = []
        self.around: Counter[str] = Counter()

    def _close(self, node: Node) -> None:
        """End the open elements up to this one."""
        while self.open is not node.parent:
            self.around[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        closed = _CLOSES.get(tag) or ({"p"} if tag in BLOCKS else None)
        if closed and any(self.around[x] for x in closed):
            node, fence = self.open, _SCOPES.get(tag, ()) if tag in _CLOSES else ()
            while node.parent and node.tag not in closed and node.tag not in fence and (
                    node.tag not in BLOCKS or tag in _SCOPES):
                node = node.parent
            if node.tag in closed:
                self._close(node)
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split()
        skipped = tag in SKIPPED or (tag == "header" and not (self.around["article"] or self.around["main"]))
        node = Node(tag, self.open, skipped, not skipped and tag not in ("article", "main") and not MARKS.isdisjoint(marks))
        if tag in ("article", "main"):
            self.articles.append(node)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node
            self.around[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open.tag == tag:
            self._close(self.open)

    def handle_endtag(self, tag):
        if self.around[tag]:
            node = self.open
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data):
        self.open.children.append(data)


def _in_page_order(root: Node, whole: bool = False) -> list[Node]:
    """The nodes that may hold main text, or all of them."""
    nodes, todo = [], [root]
    while todo:
        node = todo.pop()
        if whole or not node.skipped:
            nodes.append(node)
            todo += [child for child in reversed(node.children) if isinstance(child, Node)]
    return nodes


def keep_longest(root: Node, articles: list[Node]) -> None:
    """Keep what contains the longest article, whatever its names; shorter ones may be comments or teasers."""
    if not articles:
        return
    for node in reversed(_in_page_order(root, whole=True)):
        node.chars = sum(len(child.strip()) if isinstance(child, str) else 0 if child.skipped else child.chars for child in node.children)
    node = max(articles, key=lambda node: node.chars)
    while node := node.parent:
        node.skipped &= not node.marked


def density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, lowered by the share of links; ``page_links`` is that share of the whole page."""
    if not chars:
        return 0.0
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + page_links * chars + math.e)
    ratio = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
    return chars / max(tags, 1) * math.log(max(ratio, 1)) / max(math.log(base), 1)


def _sizes(parts: list[Node | str]) -> tuple[int, int, int, int]:
    """Characters, tags, characters in links and links of nodes and strings together."""
    nodes = [part for part in parts if isinstance(part, Node) and not part.skipped]
    return (sum(len(part.strip()) for part in parts if isinstance(part, str)) + sum(node.chars for node in nodes),
            sum(node.tags + 1 for node in nodes), sum(node.link_chars for node in nodes), sum(node.link_tags for node in nodes))


def measure(root: Node) -> float:
    """Set the density of every node that may hold main text and the sum over its children; returns the page's share of links."""
    nodes = _in_page_order(root)
    for node in reversed(nodes):
        node.chars, node.tags, node.link_chars, node.link_tags = _sizes(node.children)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    page_links = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        node.density = density(node.chars, node.tags, node.link_chars, node.link_tags, page_links)
        node.total = sum(child.density for child in node.children if isinstance(child, Node) and not child.skipped)
    return page_links


def _outer_articles(node: Node) -> int:
    """The number of articles below a node that aren't part of another one."""
    found, todo = 0, [node]
    while todo:
        below = [child for child in todo.pop().children if isinstance(child, Node) and not child.skipped]
        found += sum(child.tag == "article" for child in below)
        todo += [child for child in below if child.tag != "article"]
    return found


def _lines(children: list[Node | str]) -> Iterator[list[Node | str]]:
    """The blocks among a node's children, each alone, and the runs of text between them."""
    run = []
    for child in children:
        if isinstance(child, Node) and child.tag in BLOCKS:
            yield from ([run] if run else [])
            yield [child]
            run = []
        else:
            run.append(child)
    yield from ([run] if run else [])


def _leave_out_others(best: Node, page_links: float) -> None:
    """Take away what stands beside the way from ``best`` to the body and is less dense than the threshold."""
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold, whole = min(node.density for node in way) / 2, way[-1].chars
    for below, node in zip([None, *way], way):
        kept, follows = [], False
        for line in reversed(list(_lines(node.children))):
            first = line[0]
            block = isinstance(first, Node) and first.tag in BLOCKS
            chars, tags, link_chars, link_tags = _sizes(line)
            if below in line:
                stays = True
            elif 2 * link_chars > chars:
                stays = False
            elif block and first.tag in HEADINGS:
                stays = follows or node.chars < whole  # a heading belongs to what it stands above
            elif below is None:  # the article's own node: only columns of a page without any layout are judged
                column = block and first.tag in CONTAINERS and any(isinstance(x, Node) and x.tag in BLOCKS for x in first.children)
                stays = node.chars < whole or not column or first.density >= threshold
            else:
                judged = node.chars == whole or block and first.tag in CONTAINERS
                stays = not judged or density(chars, tags, link_chars, link_tags, page_links) >= threshold
            if stays:
                kept.append(line)
            if chars:
                follows = stays
        node.children = [child for line in reversed(kept) for child in line]


def main_node(root: Node) -> Node:
    """The node that holds the article around the highest sum of child densities; what else stands in it is taken away."""
    page_links = measure(root)
    best = max(_in_page_order(root), key=lambda node: node.total)
    if not best.total:
        return root
    path = [max((c for c in best.children if isinstance(c, Node) and not c.skipped), key=lambda node: node.density)]
    while path[-1].parent:
        path.append(path[-1].parent)
    # An article inside another one is a part of it, and the headline may stand beside the article in <main>.
    articles, mains = ([node for node in path if node.tag == tag] for tag in ("article", "main"))
    if mains and _outer_articles(mains[-1]) < 2:
        return mains[-1]
    if articles or mains:
        return (articles or mains)[-1]
    _leave_out_others(best, page_links)
    return root


def blocks_of(node: Node) -> list[str]:
    """Texts of the blocks below a node, white space collapsed, without empty ones."""
    blocks, own = [], []

    def end_block():
        if text := " ".join("".join(own).split()):
            blocks.append(text)
        own.clear()

    todo: list = [node]
    while todo:
        item = todo.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            own.append(item)
        elif item.tag == "br":
            own.append(" ")
        elif not item.skipped or item is node:
            if item.tag in BLOCKS:
                end_block()
                todo.append(None)
            todo += reversed(item.children)
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    keep_longest(builder.root, builder.articles)
    return "\n".join(blocks_of(main_node(builder.root)))


def _extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``; null or empty html has empty text."""
    extract = F.pandas_udf(_extract, "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))

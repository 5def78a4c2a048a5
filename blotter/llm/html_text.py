"""The main text of web pages, found by composite text density.

A page is parsed into a tree of block elements. Menus, footers, adverts and the like are known by
their tags and class names and left out; a class name is not believed where that would drop the article. Each remaining block has a density: characters per tag,
adjusted by how much of its text stands in links. The block whose children's densities have the
largest sum holds the article. The least density on the way from it up to the body is a threshold: of the blocks around
the article, those that are mostly links and less dense than this don't belong to it. Headings, short sections and closing
paragraphs do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
SKIPPED = frozenset("aside audio button canvas datalist dialog fieldset footer head header iframe input map menu nav noscript object option script select style svg template textarea title video".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end an open paragraph.
CLOSES_P = frozenset("address article blockquote center details div dl figcaption figure h1 h2 h3 h4 h5 h6 hr main ol p pre section table ul".split())
#: Elements that a sibling of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that can stand in a page's head; any other ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Words for boilerplate in a class, id or role.
BOILERPLATE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|"
    r"share|sharing|sidebar|site-?header|page-?header|social|sponsor\w*|subscribe|toolbar|widgets?"
)
#: Words for what readers wrote, which is often longer than the article.
COMMENTS = re.compile(r"comments?|disqus|replies|respond")
#: Words that only add where a block stands or which part it is, such as in "footer-links-2".
PLAIN = re.compile(
    r"\d+(x\d+)?|area|bar|block|body|bottom|box|btn|buttons?|center|container|content|desktop|form|global|header|icons?|inner|items?|left|links?|list|main|media|mobile|outer|"
    r"page|pane|panel|posts?|primary|right|rail|secondary|section|signup|site|slot|sticky|thread|top|trail|unit|wrap|wrapper|"
)


@lru_cache(10_000)
def _named(value: str) -> int:
    """Whether a class, id or role has a name that as a whole says boilerplate (1) or comments (2), unlike "has-sidebar"."""
    found = 0
    for name in value.lower().split():
        words = [name] if BOILERPLATE.fullmatch(name) else [x for x in re.split("[_-]", name) if not PLAIN.fullmatch(x)]
        if words and all(BOILERPLATE.fullmatch(x) or COMMENTS.fullmatch(x) for x in words):
            found = max(found, 2 if any(map(COMMENTS.fullmatch, words)) else 1)
    return found


class Block:
    """A block element: its child blocks and texts in page order, and counts over everything below it."""

    __slots__ = ("tag", "parent", "parts", "skipped", "named", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: Block | None, skipped: bool, named: int = 0):
        self.tag, self.parent, self.skipped, self.named = tag, parent, skipped, named
        self.parts: list[Block | str] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("body", None, False)
        self.links = 0
        self.hidden: list[str] = []  # open inline elements that hide their text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.block.tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if tag in ("html", "body"):
            return
        # A form is boilerplate too, but some frameworks write the whole page into one.
        named = max((_named(value) for name, value in attrs if value and name in ("class", "id", "role")), default=0) or int(tag == "form")
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag in VOID or tag in INLINE:
            self.block.tags += 1
            if tag in ("br", "hr", "img"):
                self.block.parts.append(" ")
            elif tag in INLINE and tag != "wbr":
                self.links += tag == "a"
                self.block.link_tags += tag == "a"
                if self.hidden or hidden or named:
                    self.hidden.append(tag)
            return
        if tag in CLOSES_P:
            self._close({"p"}, CLOSES_P - {"p"})
        elif tag in SIBLINGS:
            self._close(SIBLINGS[tag], {"ul", "ol", "dl", "table"})
        self.links, self.hidden = 0, []
        self.block = Block(tag, self.block, self.block.skipped or hidden or tag in SKIPPED, named)
        self.block.parent.parts.append(self.block)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Go up to the parent of the nearest open element among tags, not looking past one of within."""
        at = self.block
        while at.parent is not None and at.tag not in tags and at.tag not in within:
            at = at.parent
        if at.parent is not None and at.tag in tags:
            self.block, self.links, self.hidden = at.parent, 0, []

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag) :]
        elif tag not in VOID and tag not in ("html", "body"):
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.block.tag == "head" and data.strip():
            self._close({"head"}, set())
        if not self.block.skipped and not self.hidden:
            self.block.parts.append(data)
            size = len("".join(data.split()))
            self.block.chars += size
            self.block.link_chars += size if self.links else 0


def _skip_named(page: Block) -> None:
    """Skip the blocks that are named as boilerplate, but none that holds the article or most of its text.

    The article is the longest article or main element; a page without one counts as a whole. Adverts beside a
    short article can be longer than it, and comments longer than any, so their length does not save them.
    """
    order = [page]
    for block in order:
        order.extend(x for x in block.parts if isinstance(x, Block) and not x.skipped)
    if not any(b.named for b in order):
        return
    chars = {id(b): b.chars for b in order}
    for block in reversed(order[1:]):
        chars[id(block.parent)] += chars[id(block)]
    article = max((b for b in order if b.tag in ("article", "main") and not b.named and chars[id(b)]), key=lambda b: chars[id(b)], default=page)
    around, within, outer = set(), {id(article)}, article
    while outer is not None:
        around.add(id(outer))
        outer = outer.parent
    for block in order[1:]:
        if id(block.parent) in within:
            within.add(id(block))
        most = id(block) in within and block.named == 1 and 2 * chars[id(block)] > chars[id(article)]
        if block.named and id(block) not in around and not most:
            block.skipped = True


def _density(block: Block, page: Block) -> float:
    """Characters per tag, on a logarithm whose base grows with the share of text in links."""
    if not block.chars:
        return 0.0
    plain = max(1, block.chars - block.link_chars)
    base = math.log(block.chars / plain * block.link_chars + page.link_chars / page.chars * block.chars + math.e)
    inner = block.chars / max(1, block.link_chars) * block.tags / max(1, block.link_tags)
    return block.chars / block.tags * math.log(max(inner, 1.0) + 1) / math.log(base + 1)


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_named(tree.root)
    page, order = tree.root, [tree.root]
    for block in order:
        order.extend(x for x in block.parts if isinstance(x, Block) and not x.skipped)
    for block in reversed(order[1:]):
        for count in ("chars", "tags", "link_chars", "link_tags"):
            setattr(block.parent, count, getattr(block.parent, count) + getattr(block, count))
    if not page.chars:
        return ""
    density = {id(b): _density(b, page) for b in order}
    sums = {id(b): sum(density[id(x)] for x in b.parts if id(x) in density) or density[id(b)] for b in order}
    chosen = max(order, key=lambda b: sums[id(b)])
    path = [chosen]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(density[id(b)] for b in path)
    article = next((b for b in reversed(path) if b.tag in ("article", "main")), None)
    for outer in path[1:]:
        beside = [x for x in outer.parts if isinstance(x, Block) and not x.skipped and x.chars and x not in path]
        if article is not None and chosen is article:
            break
        if article is None or article not in path[path.index(outer) :]:
            for x in beside:
                x.skipped = density[id(x)] < threshold and 2 * x.link_chars > x.chars
        chosen = outer
    pieces, stack = [], [chosen]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.skipped:
            stack.extend([" ", *reversed(part.parts), " "])
    return " ".join("".join(pieces).split())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*batch.schema.names[:-1], "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every row of pages; null or empty html gives an empty text."""
    rows = pages.select(id_col, url_col, html_col)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_extract, f"{fields}text string, n_chars long")


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page of a folder."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))

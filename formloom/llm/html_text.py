"""Main text of web pages, without the parts that a site repeats around its articles.

Each page is parsed into a tree.  The hash of every subtree that could belong to a site's template
is counted per host, over pages with different contents.  Subtrees that recur on a large share of the
host's pages are deleted, and so are elements whose tag or class names a part that is not the article,
unless they hold the article or most of the text, as a form around a whole page does.  What is left
of the article, or of the body if no element marks one, is the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template button select textarea iframe object svg canvas audio video".split())
PARTS = frozenset("nav footer aside form dialog menu header".split())
BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre figcaption dt dd".split())
# List items and table cells may hold an article's facts, which other articles repeat.
ITEMS = frozenset("li dt dd tr td th caption thead tbody tfoot".split())
# So many characters of an element's own text outside links are a paragraph, whatever its tag.
PARAGRAPH = 100
# A start tag of the key ends an open element of the named kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body".split())
# Whole names in class, id and role of parts around an article: "site-footer", but not "has-footer".
_PART = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|share|sharing|social|related|recommended|(?P<replies>comments?|disqus)|pagination|pager|toolbar|"
    r"complementary|contentinfo|search)"
)
AROUND = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|entry|article|blog|primary|secondary|cookie|social|footer|sidebar|google)[_-])*"
    + _PART
    + r"(?:[_-](?:\d+|area|banner|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|media|menu|notice|posts|"
    r"articles|section|slot|thread|unit|widgets?|wrap|wrapper))*",
    re.IGNORECASE,
)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main)(?=$|[\s_-])", re.IGNORECASE)
WHITE = re.compile(r"\s+")


@dataclass(slots=True)
class Node:
    """An element: its tag, its children (elements and strings), and what its names mark it as.

    ``plain`` is the length of its visible text outside links; ``prose`` tells whether it holds
    a paragraph, or an item with text outside links.
    """

    tag: str
    around: bool = False
    replies: bool = False
    content: bool = False
    children: list[Node | str] = field(default_factory=list)
    plain: int = 0
    prose: bool = False


class _Tree(HTMLParser):
    """Builds the tree; unclosed and stray tags are handled as browsers do in the usual cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and len(self.open) == 1 and tag == "html":
            return
        if tag in BLOCKS:
            if self.open[-1].tag == "head":
                self.open.pop()
            self._end("p", BLOCKS - {"p"})
        if tag in CLOSES:
            for other in CLOSES[tag]:
                self._end(other, SCOPES)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" or k == "style" and v and "display:none" in v.replace(" ", "") for k, v in attrs)
        parts = [m for name in named.split() if (m := AROUND.fullmatch(name))]
        node = Node(tag, hidden or bool(parts), any(m["replies"] for m in parts), bool(named and CONTENT.search(named)))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, frozenset())

    def _end(self, tag: str, scopes: frozenset[str]) -> None:
        """Close the innermost open element ``tag``, unless one of ``scopes`` is open inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as <![if x]> are comments up to the next >, as in browsers."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page; comments and declarations are left out."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    order = [tree.root]
    for node in order:  # grows while it is read: every element comes before those inside it
        order += [c for c in node.children if isinstance(c, Node) and c.tag not in UNSEEN]
    for node in reversed(order):
        if node.tag != "a":
            node.plain = sum(len(c.strip()) if isinstance(c, str) else c.plain for c in node.children)
            own = sum(len(c.strip()) if isinstance(c, str) else c.plain for c in node.children if isinstance(c, str) or c.tag not in BLOCKS)
            node.prose = own >= PARAGRAPH or own > 0 and node.tag in {"p", "blockquote", "pre"} | ITEMS or any(
                c.prose for c in node.children if isinstance(c, Node)
            )
    return tree.root


def _dropped(node: Node, whole: Node, inside: bool) -> bool:
    """Whether an element is no part of the text of ``whole``, the article (``inside``) or the page.

    Its tag or name must say so, and it must not hold most of the text.  A header inside an
    article belongs to it; readers' comments on an article do not, however long they are.
    """
    if node.tag in UNSEEN:
        return True
    if not node.around and (node.tag not in PARTS or inside and node.tag == "header"):
        return False
    return 2 * node.plain <= whole.plain or inside and node.replies


def _main(root: Node) -> list[Node]:
    """The elements with the page's article: the one article, else all outermost article, main and content elements.

    Content elements that hold less than half of the text do not count, nor do elements inside
    parts around an article that hold less than all the text outside such parts.
    """
    outside = 0
    for everywhere in (False, True):
        articles: list[Node] = []
        outermost: list[Node] = []
        stack = [(root, False)]
        skipped = 0
        while stack:
            node, covered = stack.pop()
            if node.tag in ("article", "main") or node.content and node.tag in BLOCKS - {"body"}:
                if not covered:
                    outermost.append(node)
                covered = True
            if node.tag == "article":
                articles.append(node)
                continue
            for child in reversed(node.children):
                if isinstance(child, Node) and child.tag not in UNSEEN:
                    if everywhere or not (child.replies or _dropped(child, root, False)):
                        stack.append((child, covered))
                    else:
                        skipped += child.plain
        found = articles if len(articles) == 1 else outermost
        held = sum(n.plain for n in found)
        if not everywhere:
            outside = root.plain - skipped
            if len(articles) == 1 or found and 2 * held >= outside:
                return found
        elif held > outside:
            return found
    return []


def _digests(root: Node) -> dict[int, tuple[int, int]]:
    """Hash and text length of every subtree, by the element's identity; elements may be nested to any depth."""
    found: dict[int, tuple[int, int]] = {}
    order = [root]
    for node in order:  # grows while it is read: every element comes before those inside it
        order += [c for c in node.children if isinstance(c, Node)]
    for node in reversed(order):
        parts, size = [node.tag], 0
        for child in node.children:
            if isinstance(child, str):
                text = WHITE.sub(" ", child).strip()
                parts.append(text)
                size += len(text)
            else:
                digest, length = found[id(child)]
                parts.append(f"<{digest}>")
                size += length
        found[id(node)] = xxhash.xxh64_intdigest("\x00".join(parts).encode("utf-8", "replace")) - (1 << 63), size
    return found


def template_candidates(root: Node, main: list[Node]) -> Iterator[tuple[int, Node]]:
    """Hash and element of every subtree that may be deleted where the host repeats it.

    Articles may share passages, table rows and list items, and whole articles may have copies.  So
    inside the article only blocks of nothing but links are candidates, and these only if they hold
    less than half of it.  Elsewhere headings are none, nor is what holds a paragraph or an item's
    text outside links.
    """
    digests = _digests(root)
    most = sum(digests[id(n)][1] for n in main) / 2
    tops = {id(n) for n in main}
    article = Node("main", plain=sum(n.plain for n in main))
    stack = [(root, False), *((n, True) for n in main)]
    while stack:
        node, inside = stack.pop()
        top = id(node) in tops
        if top and not inside:
            continue
        digest, size = digests[id(node)]
        if inside:
            repeats = not node.plain and size < most and node.tag in BLOCKS - ITEMS
        else:
            repeats = not node.prose
        if size and repeats and node is not root and node.tag != "body" and node.tag not in PROSE:
            yield digest, node
        if top or node.tag not in PROSE and not _dropped(node, article if inside else root, inside):
            # Links and other inline elements within a text or an item belong to it.
            text = node.tag in ITEMS or any(isinstance(c, str) and c.strip() for c in node.children)
            stack += [(c, inside) for c in node.children if isinstance(c, Node) and (c.tag in BLOCKS or not text)]


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """Text of the article: its blocks in order, one a line, without subtrees in ``template``."""
    root = parse(html)
    main = _main(root)
    gone = {id(n) for digest, n in template_candidates(root, main) if digest in template} if template else set()
    whole = Node("main", plain=sum(n.plain for n in main)) if main else root
    tops = {id(n) for n in main or [root]}
    lines: list[list[str]] = [[]]
    stack: list[Node | str | None] = [*reversed(main or [root])]  # None ends a block
    while stack:
        node = stack.pop()
        if node is None:
            lines.append([])
        elif isinstance(node, str):
            lines[-1].append(node)
        elif node.tag == "br":
            lines[-1].append(" ")
        elif id(node) not in gone and (id(node) in tops or not _dropped(node, whole, bool(main))):
            edge = [None] if node.tag in BLOCKS else []
            stack += [*edge, *reversed(node.children), *edge]
    return "\n".join(text for parts in lines if (text := WHITE.sub(" ", "".join(parts)).strip()))


def extract_pages(
    pages: DataFrame, url: str = "url", html: str = "html", least_pages: int = 3, least_share: float = 0.5
) -> DataFrame:
    """``pages`` with the column ``text``: the main text of each whole page, empty if there is none.

    A subtree belongs to a host's template if it recurs on ``least_pages`` pages of the host whose
    contents differ, and on the part ``least_share`` of all of these.  Pages without a URL count as
    one host.  NULL and empty pages have no text.  Every row stays; an existing column ``text`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))

    @F.arrow_udf("array<long>")
    def candidates(texts: pa.Array) -> pa.Array:
        roots = (parse(t.as_py()) for t in texts)
        found = [sorted({d for d, _ in template_candidates(root, _main(root))}) for root in roots]
        return pa.array(found, pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(texts, templates, strict=True)
        return pa.array([main_text(t.as_py(), frozenset(x.as_py() or ())) for t, x in pairs], pa.string())

    keyed = pages.withColumns({"__host": host, "__page": F.xxhash64(html)})
    subtrees = keyed.select("__host", "__page", F.explode(candidates(html)).alias("digest")).distinct()
    sizes = keyed.where(F.length(html) > 0).select("__host", "__page").distinct().groupBy("__host").agg(F.count("*").alias("pages"))
    often = subtrees.groupBy("__host", "digest").count().where(F.col("count") >= least_pages)
    counted = often.join(sizes.where(F.col("pages") >= least_pages), "__host").where(F.col("count") >= F.col("pages") * least_share)
    by_page = (
        subtrees.join(counted, ["__host", "digest"]).groupBy("__host", "__page").agg(F.collect_list("digest").alias("__template"))
    )
    joined = keyed.join(by_page, ["__host", "__page"], "left").withColumn("text", extract(F.col(html), F.col("__template")))
    return joined.drop("__host", "__page", "__template")

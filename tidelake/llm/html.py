"""Main text of web pages by tree scoring.

A page becomes a tree of elements.  Every paragraph earns points for its length and commas and
passes them on: in full to its parent, half to its grandparent and less to each element above.  An
element's points are discounted by the share of its text that is links.  The element with the most
points is the article's core; what stands beside it or beside an element around it belongs to the article
if its own points come close or it reads like prose, and so does all that lies between two such parts.
Parts that are never article text (menus, adverts, forms, comments, ...) are left out by their tag,
role, class or id before anything is scored, unless the article itself is in them: a name may also
describe the layout of a whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.words import slices

#: Elements whose content is never text of the article.
DROPPED = frozenset(
    "script style noscript template head title nav header footer aside button select textarea iframe svg canvas "
    "object embed audio video dialog menu datalist".split()
)
#: Elements whose content is not markup: it ends at the first closing tag of the same name.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body address article blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul caption aside footer header nav form".split()
)
#: Opening one of these ends an open element of the second kind, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Words in a class, id or role that mark parts around the article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|consent|disqus|"
    r"disclaimer|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
#: Names that tell of such a part without being one, and the heading of an article.
BESIDE = re.compile(
    r"(?<![^\s_-])(?:(?:has|no|with|without)[_-]+\S*|comments?[_-]+(?:open|closed)(?!\S)|(?:article|entry|post|story)[_-]+header(?!\S))", re.I
)
HEADER = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.I)
#: Names of what readers wrote, which is often longer than the article.
READERS = re.compile(r"(?<![^\s_-])(?:comments?|commentlist|disqus|replies|respond)(?![^\s_-])", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|=)*)(?:>|\Z)", re.S
)
LABEL = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_BLANKS = re.compile(r"\s+")
#: Elements whose text is prose, a list or a heading rather than a label of the page.
PROSE = frozenset("p li blockquote pre dd dt figcaption h1 h2 h3 h4 h5 h6".split())
#: Elements that hold the page as a whole are kept whatever their class says.
_WHOLE = frozenset(("html", "body", "main", "article"))


class Element:
    """An element: its children are elements and strings, in order."""

    __slots__ = ("tag", "parent", "children", "out", "points", "chars", "links", "prose", "titled", "marked", "in_article")

    def __init__(self, tag: str, parent: Element | None, out: bool, marked: float = 0.0):
        self.tag, self.parent, self.out = tag, parent, out
        self.children: list[Element | str] = []
        #: Points, and the characters of all text, of links and of prose; whether there is a main heading.
        self.points, self.chars, self.links, self.prose, self.titled = 0.0, 0, 0, 0, tag == "h1"
        #: The share of the page's text above which the element stays in spite of its name; 0 without such a name.
        self.marked = marked
        self.in_article: bool = tag in ("article", "main") or (parent is not None and parent.in_article)


def _around(tag: str, attributes: str, in_article: bool) -> tuple[bool, float]:
    """Whether an element is never article text, and ``Element.marked``."""
    if tag in DROPPED and not (tag == "header" and in_article):
        return True, 0.0
    marked = 0.5 if tag == "form" else 0.0
    for name, *values in LABEL.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value.lower() == "true"):
            return tag not in _WHOLE, 0.0
        if name.lower() in ("class", "id", "role") and AROUND.search(value):
            value = BESIDE.sub("", value)
            if AROUND.search(HEADER.sub("", value) if in_article else value):
                marked = max(marked, 0.9 if READERS.search(value) else 0.5)
    return False, marked


def _leave_out_marked(elements: list[Element]) -> None:
    """Leave out the elements whose name says so, but not one that the page's article is in.

    That is one with most of the page's text outside links, or with an article or main element when
    none stands elsewhere.  ``elements`` has parents before their children, the root first.
    """
    if not any(e.marked and e.tag not in _WHOLE for e in elements):
        return
    prose, holds, inside = {}, set(), set()
    for e in elements:
        if e.parent is not None and (id(e.parent) in inside or (e.parent.marked and e.parent.tag not in _WHOLE)):
            inside.add(id(e))
    elsewhere = False
    for e in reversed(elements):
        if e.out:
            continue
        text = prose.get(id(e), 0) + sum(len(c.strip()) for c in e.children if isinstance(c, str))
        prose[id(e)] = text = 0 if e.tag == "a" else text
        if e.tag in ("article", "main") and not e.marked and text:
            holds.add(id(e))
            elsewhere = elsewhere or id(e) not in inside
        if e.parent is not None:
            prose[id(e.parent)] = prose.get(id(e.parent), 0) + text
            if id(e) in holds:
                holds.add(id(e.parent))
    total = prose[id(elements[0])]
    for e in elements:
        if e.marked and e.tag not in _WHOLE and not e.out:
            most = prose[id(e)] > e.marked * total and not (elsewhere and e.marked > 0.5)
            e.out = not (most or (id(e) in holds and not elsewhere))


def parse(html: str) -> Element:
    """The tree of a page.  Unclosed and misplaced tags are mended the way browsers do it."""
    root = here = Element("html", None, False)
    elements = [root]
    opened: Counter[str] = Counter()  # how many elements of each tag are open

    def back_to(node: Element) -> Element:
        above = here
        while above is not node:
            opened[above.tag] -= 1
            above = above.parent
        return node

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() < at:
            continue
        if token.start() > at and not here.out:
            here.children.append(html[at : token.start()])
        at = token.end()
        closing, tag = token.group(1), (token.group(2) or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if closing:
            if opened[tag]:
                node = here
                while node.tag != tag:
                    node = node.parent
                here = back_to(node.parent)
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            node = here
            while node is not root and node.tag not in BLOCKS:
                node = node.parent
            if node.tag == "p":
                here = back_to(node.parent)
        if tag in IMPLIED_ENDS and any(opened[end] for end in IMPLIED_ENDS[tag][0]):
            ends, limits = IMPLIED_ENDS[tag]
            node, stop = here, None
            while node is not root and node.tag not in limits:
                stop = node if node.tag in ends else stop
                node = node.parent
            here = back_to(stop.parent) if stop is not None else here
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        out, marked = _around(tag, token.group(3), here.in_article)
        child = Element(tag, here, here.out or out, marked)
        elements.append(child)
        if not child.out or tag not in VOID:
            here.children.append(child)
        if tag not in VOID:
            here = child
            opened[tag] += 1
    if at < len(html) and not here.out:
        here.children.append(html[at:])
    _leave_out_marked(elements)
    return root


def blocks(node: Element) -> Iterator[tuple[Element, str]]:
    """The blocks of text below an element in page order, each with the element that holds it."""
    stack: list[tuple[Element, Iterator]] = [(node, iter(node.children))]
    holder, parts = node, []

    def text() -> str:
        return _BLANKS.sub(" ", unescape("".join(parts))).strip()

    while stack:
        top, children = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if top.tag in BLOCKS or not stack:
                if parts and (done := text()):
                    yield holder, done
                parts = []
                holder = next((e for e, _ in reversed(stack) if e.tag in BLOCKS), node)
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append(" ")
        elif not child.out:
            if child.tag in BLOCKS:
                if parts and (done := text()):
                    yield holder, done
                holder, parts = child, []
            stack.append((child, iter(child.children)))


def score(root: Element, found: list[tuple[Element, str]]) -> list[Element]:
    """Give every element its points and counts; returns the elements with text, parents first.

    Each element adds itself to its parent once, from the leaves upwards.
    """
    for holder, text in found:
        node = holder if holder.tag in ("div", "section", "article", "main", "td", "html") else holder.parent or holder
        node.points += 1 + text.count(",") + min(len(text) / 100, 30)
        holder.chars += len(text)
        holder.prose += len(text) if holder.tag in PROSE else 0
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in node.children if not isinstance(c, str) and not c.out)
    for node in reversed(order):
        if node.tag == "a":
            node.links = _characters(node)
        if node.parent is not None:
            above = node.parent
            above.points += node.points / 2
            above.chars += node.chars
            above.links += node.links
            above.prose += node.prose
            above.titled = above.titled or node.titled
    return [node for node in order if node.points]


def _characters(node: Element) -> int:
    """All characters below a link; links do not nest, so each is counted once."""
    total, stack = 0, [node]
    while stack:
        for child in stack.pop().children:
            if isinstance(child, str):
                total += len(child)
            elif not child.out and child.tag != "a":
                stack.append(child)
            elif not child.out:
                total += child.links
    return total


def link_share(node: Element) -> float:
    return min(1.0, node.links / max(1, node.chars))


def core_element(scored: list[Element]) -> Element:
    """The element with the most points outside links.

    An explicit article element wins over what stands around it, but not a mere teaser: it must have the main
    heading or at least half of the text of the element that would win without it.
    """
    worth = lambda node: node.points * (1 - link_share(node))
    best = max(scored, key=worth)
    explicit = [node for node in scored if node.tag in ("article", "main") and (node.titled or 2 * node.chars >= best.chars)]
    return max(explicit, key=worth, default=best)


def article_parts(core: Element) -> set[int]:
    """The ids of the core and of the elements beside it, or beside an element around it, that belong to it."""
    kept = {id(core)}
    least = max(10.0, core.points * 0.2)
    inner, outer = core, core.parent
    while outer is not None:
        for child in outer.children:
            if isinstance(child, str) or child is inner or child.out or child.marked or not child.chars:
                continue
            if child.tag == "article" and not core.in_article and not child.titled:
                continue  # a teaser of another page
            links = link_share(child)
            reads = child.prose > 0.5 * child.chars and links < 0.25 and (child.tag in PROSE or not core.in_article)
            if child.points * (1 - links) >= least or reads or child.tag == "article" or child.titled:
                kept.add(id(child))
        if core.in_article:  # the page says where the article ends; only what is next to it may belong to it
            break
        inner, outer = outer, outer.parent
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by blank lines, or an empty text."""
    if not html:
        return ""
    root = parse(html)
    found = list(blocks(root))
    scored = score(root, found)
    if not scored:
        return ""
    core = core_element(scored)
    kept, around = article_parts(core), {id(core)}
    node = core
    while node.parent is not None:
        node = node.parent
        around.add(id(node))
    # Of each element: whether it belongs to the article, or is named as a part beside it.
    place: dict[int, tuple[bool, bool]] = {}
    stack = [(root, False, False)]
    while stack:
        node, belongs, beside = stack.pop()
        belongs = belongs or id(node) in kept
        beside = beside or (node.marked > 0 and node.tag not in _WHOLE and id(node) not in around and not belongs)
        place[id(node)] = belongs, beside
        stack.extend((c, belongs, beside) for c in node.children if not isinstance(c, str) and not c.out)
    inside = [k for k, (holder, _) in enumerate(found) if place[id(holder)][0]]
    between = found[inside[0] : inside[-1] + 1] if inside else []
    return "\n\n".join(text for holder, text in between if not place[id(holder)][1])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], names=["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars (its code points).

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by a blank line.  A null or empty page, and one without an article, has an empty text.
    Repeated rows are extracted again; an empty table gives no rows; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")

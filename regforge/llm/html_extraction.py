"""Main text of web pages by tag-path ratios.

Text nodes under one root-to-leaf tag path have one job on a page. For each
path the text length and punctuation per node are added up, fused into one
ratio and smoothed along the path. Nodes on paths above the page's threshold
are content. Paths that name their own purpose,
such as ``nav`` or ``class="ad"``, are never content.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose source holds no readable text.
_RAW = ("script", "style")
#: The same for elements that may also close themselves, as in ``<svg/>``.
_OPAQUE = ("noscript", "template", "iframe", "textarea", "svg", "math", "object", "canvas")
#: Where the source of each of them ends.
_UNREAD = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _RAW + _OPAQUE}
#: Elements that hold page furniture.
_FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "label"}
#: Words in a class, id or role that name page furniture.
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer",
    "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "promotion", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that hold a page or its main text, whatever their names say.
_CONTAINERS = {"html", "body", "main", "article"}
#: First words of names that tell what an element comes with, as in ``has-sidebar``.
_STATES = {"has", "no", "with", "without"}
#: Elements that a container of the main text holds, and page furniture does not.
_TITLES = {"main", "h1"}
#: Elements that run inside a line of text.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Elements that a new element of the given name ends, up to the enclosing list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "select"}

#: Elements that mark a page's main text, what a path outside of them counts on
#: a page that has them, and which part of the threshold a path inside must reach.
_MARKS, _UNMARKED_WEIGHT, _MARKED_SHARE = {"article", "main"}, 0.2, 0.5

#: A comment's beginning, a tag with its attributes, or a declaration. A quote
#: that is never closed is an ordinary character.
_TOKEN = re.compile(
    r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")


class Path:
    """A tag path, shared by all elements that lie on it, with the sums of its text nodes."""

    def __init__(self, tag: str, above: Path | None):
        self.tag, self.above = tag, above
        self.below: dict[str, Path] = {}
        self.nodes = self.length = self.marks = 0
        self.main = tag in _MARKS or above is not None and above.main
        #: Number of elements below html and body, and the sum of their values.
        self.depth, self.values = 0, 0.0

    def child(self, tag: str) -> Path:
        return self.below.get(tag) or self.below.setdefault(tag, Path(tag, self))


class TextNode(NamedTuple):
    """Text of one block, its tag path and whether the path names page furniture."""

    path: Path
    text: str
    furniture: bool


def _names_furniture(tag: str, attributes: str) -> bool:
    if tag in _CONTAINERS:
        return False
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").split():
            words = [word.lower() for word in _WORD.findall(name)]
            if words and words[0] not in _STATES and not _FURNITURE_NAMES.isdisjoint(words):
                return True
    return False


class _Element:
    """An open element: whether its tag or names mark furniture, and what it holds."""

    def __init__(self, tag: str, attributes: str, above: _Element | None, read: int):
        self.tag, self.above, self.furniture = tag, above, tag in _FURNITURE
        self.path = above.path.child(tag) if above else Path("", None)
        self.named = not self.furniture and _names_furniture(tag, attributes)
        self.titled = False
        #: Characters of text read before the element; once it is closed, inside it.
        self.size = read


def text_nodes(html: str) -> list[TextNode]:
    """The page's text block by block, in page order.

    Character references are decoded and white space runs become one space.
    Blocks without text are left out. Missing end tags are tolerated: an end
    tag closes everything opened since its start tag, and one without a start
    tag is ignored. An element with a furniture name still counts as content
    if it holds the page's title or ``main`` and over half of its text.

    The time grows with the page's length, however deep its elements are nested.
    """
    elements = [_Element("", "", None, 0)]
    nodes: list[tuple[_Element, str]] = []
    stack, open_tags = elements.copy(), Counter()
    pieces: list[str] = []
    read = 0

    def flush() -> None:
        nonlocal read
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            nodes.append((stack[-1], text))
            read += len(text)
        pieces.clear()

    def close(depth: int) -> None:
        for element in stack[depth:]:
            element.size = read - element.size
            open_tags[element.tag] -= 1
        del stack[depth:]

    at, last = 0, html.rfind(">") + 1
    while match := _TOKEN.search(html, at, last):
        pieces.append(html[at:match.start()])
        at = match.end()
        if match[0] == "<!--":
            at = html.find("-->", at) + 3
            if at == 2:
                at = len(html)
            continue
        if not match[2]:
            continue
        tag = match[2].lower()
        if not match[1] and tag in _UNREAD:
            if tag in _RAW or not match[3].endswith("/"):
                end = _UNREAD[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in _INLINE and not (match[3] and _names_furniture(tag, match[3])):
            if not match[1] or not open_tags[tag]:
                continue
        flush()
        if match[1]:
            if open_tags[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
        elif tag not in _VOID and not ("-" in tag and match[3].endswith("/")):
            if stack[-1].tag == "p":
                close(len(stack) - 1)
            ended = _ENDS.get(tag, ())
            if any(open_tags[other] for other in ended):
                depth = next(depth for depth in range(len(stack) - 1, 0, -1)
                             if stack[depth].tag in _SCOPES or stack[depth].tag in ended)
                if stack[depth].tag in ended:
                    close(depth)
            element = _Element(tag, match[3], stack[-1], read)
            elements.append(element)
            stack.append(element)
            open_tags[tag] += 1
            while tag in _TITLES and element and not element.titled:
                element.titled, element = True, element.above
    pieces.append(html[at:])
    flush()
    close(0)
    for element in elements:  # those above come first
        element.furniture |= element.named and not (element.titled and element.size > read / 2)
        element.furniture |= element.above is not None and element.above.furniture
    return [TextNode(element.path, text, element.furniture) for element, text in nodes]


def path_ratios(nodes: list[TextNode]) -> dict[Path, float]:
    """Fused ratio of each tag path.

    Text length and punctuation are added up per path and for every element
    above it, divided by the number of text nodes there, and fused into one
    value: the length on a log scale, times a factor that grows with
    punctuation up to one mark per node. A path's ratio is the mean of the values along it: a list of short
    items inside a long article keeps most of the article's ratio.
    """
    if not nodes:
        return {}
    for node in nodes:
        node.path.nodes += 1
        node.path.length += len(node.text)
        node.path.marks += len(_PUNCTUATION.findall(node.text))
    top = nodes[0].path
    while top.above:
        top = top.above
    paths = [top]
    for path in paths:
        paths.extend(path.below.values())
    for path in reversed(paths[1:]):
        path.above.nodes += path.nodes
        path.above.length += path.length
        path.above.marks += path.marks
    paths = [path for path in paths if path.nodes]
    marked = any(path.main for path in paths)
    ratios = {}
    for path in paths:
        value = math.log1p(path.length / path.nodes) * (0.5 + min(1, path.marks / path.nodes))
        if path.above and (path.above.depth or path.tag not in ("html", "body")):
            path.depth, path.values = path.above.depth + 1, path.above.values + value
        ratios[path] = (path.values / path.depth if path.depth else value) * (
            _UNMARKED_WEIGHT if marked and not path.main else 1)
    own = {node.path for node in nodes}
    return {path: ratio for path, ratio in ratios.items() if path in own}


def main_text(html: str | None, threshold: float = 0.48) -> str:
    """The article's text; blocks are joined by one space.

    Of the nodes outside page furniture, those count whose path reaches
    ``threshold`` times the best path's ratio, or half of that inside
    ``article`` or ``main``.
    """
    nodes = [node for node in text_nodes(html or "") if not node.furniture]
    ratios = path_ratios(nodes)
    least = threshold * max(ratios.values(), default=0)
    return " ".join(node.text for node in nodes if ratios[node.path] >= least * (_MARKED_SHARE if node.path.main else 1))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Returns one row per page: page_id, url, text (empty if the page has none)
    and n_chars (its code points). Null html counts as empty. Rows with null
    or repeated ids are extracted like any other. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")

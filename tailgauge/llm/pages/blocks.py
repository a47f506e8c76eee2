"""Segment an HTML page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple, Self

# HTML tag categories: void elements, inline elements, and elements that are not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. `names` holds its class, id, role and itemprop values, separated by spaces."""

    tag: str
    names: str = ""
    parent: Self | None = None
    depth: int = 0
    is_hidden: bool = False
    is_linked: bool = False


class Block(NamedTuple):
    """Text between block-level tags, with its containing element and link density.

    `distance` is the length of the path through the DOM tree from the previous block.
    """

    text: str
    element: Element
    link_share: float
    distance: int

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page(NamedTuple):
    """A parsed page: block-level elements (parents before children) and text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML leniently, ignoring unmatched end tags and inferring missing ones."""
    parser = _BlockReader()
    parser.feed(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.page


class _BlockReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.page = Page([root], [])
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._depth_of_last = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        is_block = tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS
        if is_block and self._open[-1].tag not in NON_CONTENT_TAGS:
            self._end_block()
            while (
                innermost_tag := self._open_blocks[-1].tag
            ) == "p" or innermost_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost_tag)
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        element = Element(
            tag,
            "",
            parent,
            parent.depth + 1,
            enclosing.is_hidden or tag in NON_CONTENT_TAGS,
            enclosing.is_linked,
        )
        if attrs:
            _apply_attributes(element, dict(attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
            self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag can't close a block, as in <b><p>text</b>; the element closes with its enclosing block.
        if (
            not self._open_tags[tag]
            or tag in INLINE_TAGS
            and self._open[-1] is self._open_blocks[-1]
        ):
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
                self._least_depth = min(self._least_depth, element.depth - 1)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            if self._open[-1].is_linked:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            distance = self._depth_of_last + element.depth - 2 * self._least_depth
            self.page.blocks.append(
                Block(text, element, min(self._link_chars / len(text), 1), distance)
            )
            self._depth_of_last = self._least_depth = element.depth
        self._pieces, self._link_chars = [], 0


def _apply_attributes(element: Element, attributes: dict[str, str | None]) -> None:
    element.names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    element.is_linked |= element.tag == "a" and "href" in attributes
    element.is_hidden |= "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )

"""Single-pass segmentation of HTML into text blocks, tolerant of malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# These tags structure content rather than page layout, so they do not count as containers.
_NON_CONTAINER_TAGS = frozenset(
    "blockquote dd dl figure header hgroup li ol table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: pair for pair in ({"dd", "dt"}, {"td", "th"}) for tag in pair
}

# Unterminated markup matches to the end of the page, so no alternative needs to backtrack.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the block indices from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    first: int
    end: int = 0
    parent: Element | None = field(default=None, repr=False)

    def lineage(self) -> Iterator[Element]:
        """Yield this element, followed by its block-level ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Text between two block-level tags, with its enclosing element and that element's container.

    List items and table cells inherit the ``container`` of their list or table.
    """

    text: str
    link_chars: int
    holder: Element
    container: Element


class Page(NamedTuple):
    """A page's text blocks and block-level elements, both in document order."""

    blocks: list[Block]
    elements: list[Element]


class _OpenElement(NamedTuple):
    element: Element
    holder: Element
    container: Element
    in_link: bool
    unread: bool


def parse_page(source: str, is_standalone: Callable[[Element], bool]) -> Page:
    """Parse a page's visible text, decoding character references and collapsing whitespace.

    Inline elements that satisfy ``is_standalone`` are treated as block-level elements.
    """
    parser, position = _PageParser(is_standalone), 0
    while markup := _MARKUP.search(source, position):
        parser.text(source[position : markup.start()])
        closing_slash, tag, attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self, is_standalone: Callable[[Element], bool]) -> None:
        root = Element("", {}, 0)
        self.stands_apart = is_standalone
        self.page = Page([], [])
        self.stack = [_OpenElement(root, root, root, False, False)]
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.stack[-1].unread:
            self.pieces.append(_unescape(raw_text))
            self.link_chars += self.stack[-1].in_link and len(
                " ".join(self.pieces[-1].split())
            )

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self.close("p")
            while self.stack[-1].holder.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.stack[-1].holder.tag)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        attributes = _parse_attributes(raw_attributes)
        parent = self.stack[-1]
        element = Element(tag, attributes, len(self.page.blocks), parent=parent.holder)
        if not is_block and self.stands_apart(element):
            self._end_block()
            is_block, element.first = True, len(self.page.blocks)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_skipped = (
            parent.unread
            or tag in _SKIPPED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        block_element = element if is_block else parent.holder
        parent_is_container = is_block and parent.holder.tag not in _NON_CONTAINER_TAGS
        container = parent.holder if parent_is_container else parent.container
        self.stack.append(
            _OpenElement(element, block_element, container, in_link, is_skipped)
        )
        self.n_open[tag] += 1
        if is_block:
            self.page.elements.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self.n_open[tag] - 1
        while self.n_open[tag] > max(target_depth, 0):
            self._pop()

    def finish(self) -> Page:
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        self.stack[0].element.end = len(self.page.blocks)
        return self.page

    def _pop(self) -> None:
        if self.stack[-1].element is self.stack[-1].holder:
            self._end_block()
        element = self.stack.pop().element
        element.end = len(self.page.blocks)
        self.n_open[element.tag] -= 1

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            current = self.stack[-1]
            self.page.blocks.append(
                Block(text, self.link_chars, current.holder, current.container)
            )
        self.pieces, self.link_chars = [], 0


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes to lowercase, hyphenating camelCase values ("cookieBar" -> "cookie-bar")."""
    pairs = (
        (name, "".join(value)) for name, *value in _ATTRIBUTE.findall(raw_attributes)
    )
    return {
        name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", value).lower()
        for name, value in pairs
    }


def _unescape(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return html.unescape(re.sub(r"&#[0-9]{600,};?", "�", raw_text))

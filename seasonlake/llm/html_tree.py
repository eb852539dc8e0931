"""Parse HTML into an arbitrarily deep tree of block elements, with text blocks in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from seasonlake.llm.furniture import BoilerplateSignal, classify_element

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements that make up an article's content and are therefore never its container.
CONTENT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")


@dataclass(eq=False, repr=False, slots=True)
class Node:
    """A block element. ``name`` is its first class, falling back to its id, with digits removed."""

    tag: str
    parent: Node | None = None
    css_class: str = ""
    mark: BoilerplateSignal = BoilerplateSignal.NONE
    name: str = ""
    has_headline: bool = field(default=False, init=False)
    children: list[Node] = field(default_factory=list, init=False)
    depth: int = field(default=0, init=False)
    # If this node's tag is in CONTENT_TAGS, the nearest ancestor whose tag is not.
    part_of: Node | None = field(default=None, init=False)

    def __post_init__(self):
        if parent := self.parent:
            parent.children.append(self)
            parent.has_headline |= self.tag == "h1"
            self.depth = parent.depth + 1
            self.part_of = (
                (parent.part_of or parent) if self.tag in CONTENT_TAGS else None
            )

    def lineage(self) -> Iterator[Node]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent

    def container(self) -> Node:
        """Return the element that contains this node's text as one of its paragraphs."""
        is_leaf = (
            not self.children and self.parent and self.tag not in ("article", "main")
        )
        node = self.parent if is_leaf else self
        node = node.part_of or node
        # Among several siblings of a headline, an element with a single paragraph is just a wrapper.
        is_headline_sibling = (
            node.parent and node.parent.has_headline and len(node.parent.children) > 2
        )
        return node.parent if is_headline_sibling and len(node.children) == 1 else node


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    node: Node
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page. ``nodes`` starts with the root and lists parents before their children."""

    nodes: list[Node]
    blocks: list[Block]

    def under(self, predicate: Callable[[Node], bool]) -> set[Node]:
        """Return the nodes matching ``predicate`` and their descendants."""
        matches = set()
        for node in self.nodes:
            if node.parent in matches or predicate(node):
                matches.add(node)
        return matches

    def around(self, predicate: Callable[[Node], bool]) -> set[Node]:
        """Return the nodes matching ``predicate`` and their ancestors."""
        matches = set()
        for node in reversed(self.nodes):
            if node in matches or predicate(node):
                matches.update([node, node.parent or node])
        return matches


def parse_page(html: str) -> Page:
    """Parse HTML into a :class:`Page` without raising on malformed markup.

    Unclosed elements end with their parent, and unmatched end tags are ignored. Only anchors with
    an ``href`` count as links, and an unclosed link ends with its block.
    """
    builder = _TreeBuilder()
    # Older parser versions raise on unknown marked sections, which HTML treats as comments.
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    """An open element, with the node that receives its text and whether that text is visible."""

    tag: str
    node: Node
    is_shown: bool
    # Stack index of the nearest block element.
    block_at: int
    # Whether an inline element marked as boilerplate is open within that block.
    is_marked: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Node("body")
        self.page = Page([root], [])
        self._stack = [_OpenElement("body", root, True, 0)]
        self._open_tags = Counter()
        # Index of the first block after the one where the currently open link started.
        self._link_from = None
        self._begin_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._handle_void(tag)
        elif tag not in _IMPLIED_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        if tag == "a":
            self._end_link()
        # An inline end tag does not close a block that was opened inside the inline element.
        stop_index = self._stack[-1].block_at if tag in _INLINE_TAGS else 0
        for index in range(len(self._stack) - 1, stop_index, -1):
            if self._stack[index].tag == tag:
                self._close_from(index)
                return

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_shown:
            self._parts.append(data)
            if not data.isspace():
                self._link_chars += len(" ".join(data.split())) if self._in_link else 0
                self._has_unmarked |= not self._stack[-1].is_marked
                self._after_break = False

    def end_block(self) -> None:
        """Flush the current block. Inline boilerplate is dropped only if the block has no other text."""
        if self._has_unmarked and (text := self._text()):
            self.page.blocks.append(Block(self._stack[-1].node, text, self._link_chars))
        if self._in_link:
            self._link_from = len(self.page.blocks)
        self._begin_block()

    def _begin_block(self) -> None:
        self._parts, self._link_chars = [], 0
        self._in_link = self._has_unmarked = self._after_break = False

    def _text(self) -> str:
        return " ".join("".join(self._parts).split())

    def _end_link(self) -> None:
        """Close the link and count spanned blocks as link text; only the end tag confirms the span."""
        if (start := self._link_from) is not None:
            blocks, self._link_chars = self.page.blocks, len(self._text())
            blocks[start:] = [
                Block(node, text, len(text)) for node, text, _ in blocks[start:]
            ]
        self._in_link, self._link_from = False, None

    def _handle_void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on consecutive ``<br>`` tags or an ``<hr>``."""
        if not self._stack[-1].is_shown:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block:
            self._close_implied(tag)
        parent = self._stack[-1]
        if is_block and parent.is_shown:
            self.end_block()
        if tag == "a":
            self._in_link, self._link_from = "href" in attributes, None
        is_shown = (
            parent.is_shown and tag not in _NON_TEXT_TAGS and not _is_hidden(attributes)
        )
        # Ignore classes and ids in headings (derived from their text) and code (syntax highlighting).
        in_heading_or_code = (
            parent.node.tag in HEADING_TAGS
            or self._open_tags["pre"]
            or self._open_tags["code"]
        )
        signal = (
            BoilerplateSignal.NONE
            if tag in HEADING_TAGS
            else classify_element(tag, attributes)
        )
        if is_block and is_shown:
            node = Node(
                tag, parent.node, attributes.get("class", ""), signal, _name(attributes)
            )
            self.page.nodes.append(node)
            self._stack.append(_OpenElement(tag, node, True, len(self._stack)))
        else:
            is_marked = parent.is_marked or (
                signal >= BoilerplateSignal.NAMED and not in_heading_or_code
            )
            block_index = parent.block_at if tag in _INLINE_TAGS else len(self._stack)
            self._stack.append(
                _OpenElement(tag, parent.node, is_shown, block_index, is_marked)
            )
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        while True:
            index = self._stack[-1].block_at
            if self._stack[index].tag != "p" and self._stack[
                index
            ].tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close_from(index)

    def _close_from(self, index: int) -> None:
        if self._stack[index - 1].node is not self._stack[-1].node:
            self.end_block()
        while len(self._stack) > index:
            self._open_tags[self._stack.pop().tag] -= 1
        self._in_link &= self._open_tags["a"] > 0


def _name(attributes: dict[str, str]) -> str:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split(
        maxsplit=1
    )
    return names[0].translate(_STRIP_DIGITS_TABLE) if names else ""


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )

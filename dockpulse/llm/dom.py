"""Parse the visible content of a web page into a tree of block elements with text leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from dockpulse.llm import markup

TEXT_TAG = "#text"

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby"
    " s samp small span strike strong sub sup time tt u var".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")


@dataclass
class Node:
    """A block element, or a text node if the tag is :data:`TEXT_TAG`.

    Attributes:
        parent: The parent's index, always smaller than the node's own; -1 for the root.
        names: The element's class, id, role and itemprop values. A text node uses those of the
            inline element it starts in.
        linked: The number of text characters inside links.
        controls: The number of form controls in the element, excluding nested blocks.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse any input into nodes in document order, recovering from unclosed and unmatched tags.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space
    and two in a row end a text block. Scripts, styles and hidden elements are skipped.
    """
    builder = _TreeBuilder()
    for token_type, content, attribute_text in markup.tokens(html):
        if token_type == markup.START:
            builder.start(content, attribute_text)
        elif token_type == markup.END:
            builder.end(content)
        else:
            builder.add_text(content)
    builder.end_text()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    Attributes:
        block: The index of the node that receives this element's content.
        scope: The tag of the innermost element, including this one, that a new block may
            implicitly close.
    """

    tag: str
    names: str
    block: int
    scope: str
    unseen: bool


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", "", 0, "body", False)]
        self._open_tags = Counter()
        self._pieces = []
        self._names = ""
        self._linked = 0
        self._after_break = False

    def start(self, tag: str, attribute_text: str) -> None:
        """Handle a start tag by opening an element or applying a line break."""
        current = self._open[-1]
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[current.block].controls += 1
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._begin(tag, attribute_text)
        elif current.unseen:
            return
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_text()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].block != self._open[-2].block:
                self.end_text()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def add_text(self, data: str) -> None:
        """Buffer text for the current block, unless it is hidden."""
        current = self._open[-1]
        is_whitespace = data.isspace()
        if current.unseen or is_whitespace and not self._pieces:
            return
        if not self._pieces:
            self._names = current.names if current.tag in _INLINE_TAGS else ""
        self._pieces.append(data)
        self._after_break &= is_whitespace
        if self._open_tags["a"]:
            self._linked += len(data.strip())

    def end_text(self) -> None:
        """Flush the buffered text to a new leaf node under the current block."""
        if text := " ".join("".join(self._pieces).split()):
            n_link_chars = min(self._linked, len(text))
            self.nodes.append(
                Node(self._open[-1].block, TEXT_TAG, self._names, text, n_link_chars)
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _begin(self, tag: str, attribute_text: str) -> None:
        names, is_hidden = (
            _parse_names_and_hidden(attribute_text) if attribute_text else ("", False)
        )
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[-1].scope in tags_to_close:
                self.end(self._open[-1].scope)
        parent = self._open[-1]
        block_index = parent.block
        skip_content = parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS
        if is_block and not skip_content:
            self.end_text()
            self.nodes.append(Node(block_index, tag, names))
            block_index = len(self.nodes) - 1
        scope = parent.scope if tag in _INLINE_TAGS and not is_hidden else tag
        self._open.append(_OpenElement(tag, names, block_index, scope, skip_content))
        self._open_tags[tag] += 1


def _parse_names_and_hidden(attribute_text: str) -> tuple[str, bool]:
    attributes = markup.parse_attributes(attribute_text)
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES))), bool(
        is_hidden
    )

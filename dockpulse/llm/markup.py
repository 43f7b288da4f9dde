"""Tokenise HTML into tags and text in linear time, even for malformed input.

As in a browser, an unterminated tag, comment or script consumes the rest of the page. No input is
rescanned, so one malformed page in a crawl cannot stall a task.
"""

import html
import re
from collections.abc import Iterator

START, END, DATA = range(3)

_MARKUP_PATTERN = re.compile(
    r"""
      < (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes> (?: [^>=/]++ | /(?!>) | =\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+ )
        (?P<empty>/?) >?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Used to truncate long numeric character references: eight significant digits already exceed the
# Unicode range, and int() raises on strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokens(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield each token's type, lowercase tag or decoded text, and attribute text (start tags only).

    Comments and declarations are skipped, as is the content of script, style, textarea and title
    elements. A self-closing tag yields both a start and an end token.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if position < match.start():
            yield DATA, _decode_entities(page[position : match.start()]), ""
        position = match.end()
        is_end_tag, tag, attribute_text, is_self_closing = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not is_end_tag:
            yield START, tag, attribute_text
        if is_end_tag or is_self_closing:
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_match.start() if end_match else len(page)
    if position < len(page):
        yield DATA, _decode_entities(page[position:]), ""


def parse_attributes(text: str) -> dict[str, str]:
    """Map lowercase attribute names to decoded values, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(text))
    return {
        name.lower(): _decode_entities("".join(value_groups))
        for name, *value_groups in matches
    }


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )

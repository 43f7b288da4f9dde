"""Tests for tokenizing valid and malformed HTML. All markup is synthetic."""

import random
import time
from html.parser import HTMLParser

import pytest

from dockpulse.llm import dom, markup
from dockpulse.llm.markup import DATA, END, START

VALID_MARKUP = [
    "<p>",
    "</P >",
    "<br/>",
    "<a href=/x/y/>",
    "<DIV Class='a > b' id=\"it's\" hidden>",
    '<img\nalt = "x &amp; y" />',
    "<!-- <p>not shown</p> -->",
    "<!DOCTYPE html>",
    '<?xml version="1.0"?>',
]
TEXTS = ["", "plain", " \n", "&lt;b&gt; &#x1F600; &#233; &copy; AT&T.", "é > 1"]


class ReferenceTokenizer(HTMLParser):
    """Collect reference tokens using the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.found.append((START, tag, {name: value or "" for name, value in attrs}))

    def handle_endtag(self, tag):
        self.found.append((END, tag, {}))

    def handle_data(self, data):
        self.found.append((DATA, data, {}))


def tokens(html):
    return [
        (kind, content, markup.parse_attributes(raw_attrs))
        for kind, content, raw_attrs in markup.tokens(html)
    ]


def test_valid_html_tokens_match_stdlib_parser():
    rng = random.Random(0)
    for _ in range(500):
        html = "".join(rng.choice(VALID_MARKUP) + rng.choice(TEXTS) for _ in range(8))
        assert tokens(html) == ReferenceTokenizer(html).found, html


def test_script_ends_only_at_matching_end_tag():
    html = '<script>a = "<p></scripts><!--"</SCRIPT >b'
    assert tokens(html) == [(START, "script", {}), (END, "script", {}), (DATA, "b", {})]


def test_decodes_character_references_of_any_length():
    html = f"<p id='&#{'0' * 5_000}65;' id=other>&#{'9' * 5_000};&#{'0' * 5_000};&#000128512;"
    assert tokens(html) == [(START, "p", {"id": "A"}), (DATA, "��😀", {})]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<a b=", "</", "<!--", "<![", "<?", "<style>"]
)
def test_unterminated_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    nodes = dom.parse("<p>kept</p>" + piece * 200_000)
    assert time.process_time() - start_time < 10
    assert [node.text for node in nodes if node.text] == ["kept"]

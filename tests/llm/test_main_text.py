"""Tests for HTML parsing, message passing and main text extraction. All pages are synthetic."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dockpulse.llm import dom, main_text, tree_model
from tests.llm.texts import generate_prose
from tests.support import values

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, text string"


def page(seed):
    """Generate a page containing an article and boilerplate, and return (html, article text)."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return f"{generate_prose(rng.random(), rng.randint(min_words, max_words))} {rng.randrange(10**6)}."

    title, *paragraphs = [
        random_text(1, 6),
        *(random_text(0, 60) for _ in range(rng.randint(1, 5))),
    ]
    body = [f"<p>{text}</p>" for text in paragraphs]
    body.insert(1, f'<div class="ad">{random_text(3, 20)}</div>' * rng.randrange(2))
    comments = "".join(
        f'<div class="comment"><p>{random_text(5, 90)}</p></div>' for _ in range(3)
    )
    tag = rng.choice(["article", "div"])
    html = (
        f'<nav><ul><li><a href="/">{random_text(1, 1)}</a></ul></nav>'
        f"<{tag}><h1>{title}</h1>{''.join(body)}</{tag}>"
        f'<section id="comments">{comments * rng.randrange(2)}</section>'
        f"<footer><p>{random_text(4, 30)}</p></footer>"
    )
    return html, "\n\n".join(" ".join(text.split()) for text in [title, *paragraphs])


def blocks(html):
    return [node.text for node in dom.parse(html) if node.text]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(page, range(200)), (None, "x"), ("<p>x</p>", None), ("", "")]
    return main_text.train(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p><b>one<br><p>two</p>three", ["one", "two", "three"]),
        (
            "<p>in<i>line</i> \n <a>link</a>&nbsp;&amp;lt; &#233;&copy</p>",
            ["inline link &lt; é©"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<span hidden>d</span>',
            ["c"],
        ),
        ("<ul><li>a<li>b</ul></div></p><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("a < b<![odd]> c<svg/>", ["a < b c"]),
        ("<ul><li hidden><a href=/x/>a<li>b</ul><p hidden><b>c<p>d", ["b", "d"]),
        ("<p>a<noscript><hr><br></noscript>b</p>", ["ab"]),
        ('<p>cut off<a href="x', ["cut off"]),
    ],
)
def test_parses_text_blocks_from_messy_html(html, expected):
    assert blocks(html) == expected


def test_fuzzed_markup_parses_to_valid_tree():
    fragments = (
        "< > </ <! <![ <? <!-- --> & &# ; p div li a br td script = ' \" / x".split()
        + [" "]
    )
    rng = random.Random(0)
    for _ in range(5_000):
        nodes = dom.parse("".join(rng.choices(fragments, k=rng.randrange(30))))
        assert all(node.parent < index for index, node in enumerate(nodes))


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 2, (6, 3, 3))
    trees = [[-1, 0, 0, 1, 1, 4], [-1], [-1, 0, 1]]
    featurized_trees = [
        (tree, rng.integers(0, 6, (len(tree), 2)).tolist()) for tree in trees
    ]
    expected = []
    for parents, features in featurized_trees:
        nodes = np.arange(len(parents))
        log_potentials = weights[np.array(features)].sum(axis=1)
        pair_weights = np.zeros_like(log_potentials)
        for states in itertools.product(range(3), repeat=len(parents)):
            parent_states = np.array([*states, tree_model.ROOT_PARENT_STATE])[parents]
            pair_weights[nodes, parent_states, states] += np.exp(
                log_potentials[nodes, parent_states, states].sum()
            )
        expected.append(pair_weights / pair_weights[0].sum())
    actual = tree_model.pair_marginals(tree_model.Forest.of(featurized_trees), weights)
    assert actual == pytest.approx(np.concatenate(expected))


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    held_out = {seed: page(seed) for seed in range(1_000, 1_100)}
    pages = spark.createDataFrame(
        [(n, None, html) for n, (html, _) in held_out.items()], PAGES_SCHEMA
    )
    actual = values(main_text.extract(pages, model), "page_id", "text")
    assert actual == [(seed, text) for seed, (_, text) in held_out.items()]


def test_returns_one_row_per_edge_case_page(spark, model):
    html, text = page(7)
    paragraphs = [" ".join(generate_prose(n, 40).split()) + "." for n in range(3_000)]
    long_html = "<article><h1>Title</h1><p>" + "<p>".join(paragraphs) + "</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", html),
        (3, "u", html),
        (None, None, html),
    ]
    rows += [
        (4, "u", long_html),
        (5, "u", "<div>" * 5_000),
        (6, "u", "<script>never closed"),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "tree": lit(2)}
    )
    assert values(main_text.extract(pages, model), "page_id", "text") == [
        (None, text),
        (1, ""),
        (2, ""),
        (3, text),
        (3, text),
        (4, "\n\n".join(["Title", *paragraphs])),
        (5, ""),
        (6, ""),
    ]


def test_train_and_extract_handle_empty_input(spark, model):
    assert (
        main_text.extract(spark.createDataFrame([], PAGES_SCHEMA), model).count() == 0
    )
    untrained_model = main_text.train(spark.createDataFrame([], LABELLED_SCHEMA))
    pages = spark.createDataFrame([(1, "u", page(1)[0])], PAGES_SCHEMA)
    assert values(main_text.extract(pages, untrained_model), "text") == [("",)]

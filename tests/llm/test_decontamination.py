"""Test winnowing-based decontamination against a brute-force search for every benchmark n-gram."""

import random
import re

import pytest

from dockpulse.llm.decontamination import find_contamination, winnow
from dockpulse.operators import joins
from tests.llm.texts import (
    collect_by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    split,
)
from tests.support import collect_records, values

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, length):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - length + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + length]), set()
            ).add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(matched_ids), bool(matched_positions)


def outcome(spark, rows, items, length):
    result = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), length
    )
    return sort_rows(
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            [
                position
                for span in row["spans"]
                for position in range(span["start"], span["end"])
            ],
            row["item_ids"],
            row["contaminated"],
        )
        for row in collect_records(result)
    )


@pytest.mark.parametrize(
    "length, broadcast_rows", [(10, 1_000_000), (10, 0), (3, 1_000_000)]
)
def test_repetitive_texts_match_brute_force(spark, monkeypatch, length, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(length)

    def generate_text(num_words):
        return " ".join(rng.choices(["a", "B,", "é", "x"], [8, 8, 2, 1], k=num_words))

    items = [
        *((n, generate_text(n)) for n in range(4, 25)),
        (1, "x"),
        (2, "é é"),
        (3, "a " * 12),
    ]
    rows = [(n, generate_text(rng.randrange(80))) for n in range(120)]
    assert outcome(spark, rows, items, length) == sort_rows(
        brute_force(rows, items, length)
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    suffix = " ".join(split(generate_prose("long", 30_000))[-10:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (5, "ONE"),
        (6, "İstanbul ΟΔΟΣ"),
    ]
    items += [(7, generate_prose("twice", 15))] * 2 + [
        (7, generate_prose("no id", 12)),
        (None, generate_prose("same id", 11)),
    ]
    items += [(8, "i̇stanbul οδος"), (9, generate_prose("long", 5_000))]
    assert outcome(spark, make_edge_case_rows(), items, 10) == sort_rows(
        brute_force(make_edge_case_rows(), items, 10)
    )


def test_empty_benchmark_finds_no_contamination(spark):
    assert outcome(spark, [(1, "some words")], [], 10) == [(1, 2, 0, [], [], False)]


def test_ignores_nine_word_overlap_and_merges_adjacent_spans(spark):
    item_words = split(generate_prose("item", 10))
    rows = [
        (1, " ".join(item_words[:9] + item_words[1:])),
        (2, " ".join(["x", *item_words, *item_words, "y", *item_words])),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    result = collect_by_id(find_contamination(documents(spark, rows), benchmark))
    assert not result[1]["contaminated"]
    assert result[2]["spans"] == [{"start": 1, "end": 21}, {"start": 22, "end": 32}]


def test_winnowing_is_sparse_and_covers_every_window(spark):
    df = spark.createDataFrame(
        [(split(generate_prose("text", 3_000)),)], "words array<string>"
    )
    positions = [position for (position,) in values(winnow(df, 10), "position")]
    assert len(positions) == pytest.approx(3_000 * 2 / 7, rel=0.1)
    assert max(b - a for a, b in zip([0, *positions], [*positions, 2_997])) <= 6

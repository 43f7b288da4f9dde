"""Tests for repeated passage removal against a brute-force comparison of all word windows."""

import random

import pytest

from dockpulse.llm import repeated_passages
from tests.llm.texts import (
    collect_by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    split,
)
from tests.support import collect_records


def brute_force(rows, window_size):
    def get_windows(text):
        words = split(text)
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row[:2] for row in rows if None not in row[:2]), reverse=True
    ):
        min_doc_id_by_window |= dict.fromkeys(get_windows(text), doc_id)
    for doc_id, text, *_ in rows:
        removed_indices = {
            start + offset
            for start, window in enumerate(get_windows(text))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
            for offset in range(window_size)
        }
        words = split(text)
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def outcome(spark, rows, window_size):
    result = collect_records(
        repeated_passages.remove_repeats(documents(spark, rows), window_size)
    )
    return sort_rows(
        (r["doc_id"], r["n_words"], r["n_removed"], split(r["text"])) for r in result
    )


@pytest.mark.parametrize("length, slab", [(1, 7), (5, 40), (8, 500_000)])
def test_random_repetitive_texts_match_brute_force(spark, monkeypatch, length, slab):
    monkeypatch.setattr(repeated_passages, "SLAB_WINDOWS", slab)
    rng = random.Random(length)
    doc_ids = rng.sample(range(-500, 500), 150)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in doc_ids
    ]
    assert outcome(spark, rows, length) == sort_rows(brute_force(rows, length))


def test_edge_cases_and_duplicates_match_brute_force(spark):
    rows = make_edge_case_rows() + [
        (1_000 + n, row[1]) for n, row in enumerate(make_edge_case_rows())
    ]
    rows += [(None, generate_prose("twice", 70)), (5, generate_prose("same id", 55))]
    assert outcome(spark, rows, 50) == sort_rows(brute_force(rows, 50))


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c - d e f - a b c"),
        (2, " x\ta b  c d e\nf y\n\nz a b c"),
        (3, "A b c a b"),
    ]
    result = collect_by_id(repeated_passages.remove_repeats(documents(spark, rows), 3))
    assert result[2]["removed"] == [{"start": 1, "end": 7}, {"start": 9, "end": 12}]
    assert [result[n]["text"] for n in (1, 2, 3)] == [
        rows[0][1],
        " x\ty\n\nz ",
        rows[2][1],
    ]


def test_removal_requires_full_window_match(spark):
    passage = split(generate_prose("shared", 50))
    rows = [
        (1, " ".join(passage)),
        (2, " ".join([*passage[:49], "end"])),
        (3, "\n".join(passage)),
    ]
    assert [row[2] for row in outcome(spark, rows, 50)] == [0, 0, 50]


def test_rolling_hash_depends_only_on_window_contents():
    hashes = repeated_passages.rolling_hashes(
        b"x a b c y a b c b a c".split(), 3
    ).tolist()
    assert hashes[1] == hashes[5]
    assert len({hash_value for pair in hashes for hash_value in pair}) == 2 * (
        len(hashes) - 1
    )

"""Tests for temperature-based mixing: exponent selection, token quotas and sample ordering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dockpulse.llm import mixing
from dockpulse.llm.mixing import MixtureTarget
from tests.llm.texts import documents, make_edge_case_rows, split
from tests.support import collect_records, values

SIZES = {"web": 900, "books": 200, "code": 40, "papers": 8}
ROWS = [
    (doc_id, "w " * (10 + doc_id % 21), source)
    for doc_id, source in enumerate(
        name for name, size in SIZES.items() for _ in range(size)
    )
]
TOKENS_BY_SOURCE = {
    name: sum(len(split(row[1])) for row in ROWS if row[2] == name) for name in SIZES
}
TARGET = MixtureTarget(levelling=0.5, max_epochs=50, block_tokens=200)


def weights(exponent):
    raw_weights = np.array(list(TOKENS_BY_SOURCE.values())) ** exponent
    return raw_weights / raw_weights.sum()


def entropy(shares):
    return -np.sum(shares * np.log(shares))


def exponent_for(target):
    token_counts = np.array(list(TOKENS_BY_SOURCE.values()), float)
    return mixing.choose_exponent(
        token_counts, np.ones(4), target.budget or token_counts.sum(), target
    )


@pytest.fixture(scope="module")
def draws(spark):
    return collect_records(mixing.mix(documents(spark, ROWS), TARGET))


@pytest.mark.parametrize("levelling", [0, 0.3, 1])
def test_exponent_meets_target_entropy(levelling):
    actual = entropy(weights(exponent_for(MixtureTarget(levelling, max_epochs=1_000))))
    assert actual == pytest.approx(
        (1 - levelling) * entropy(weights(1)) + levelling * np.log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    shares = weights(exponent_for(MixtureTarget(levelling=1, max_epochs=3)))
    assert shares[-1] * sum(TOKENS_BY_SOURCE.values()) / TOKENS_BY_SOURCE[
        "papers"
    ] == pytest.approx(3)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="epochs"):
        exponent_for(
            MixtureTarget(max_epochs=2, budget=3 * sum(TOKENS_BY_SOURCE.values()))
        )


def test_each_source_meets_quota_within_half_a_document(draws):
    for source, weight in zip(SIZES, weights(exponent_for(TARGET))):
        source_rows = [row for row in draws if row["source"] == source]
        assert source_rows[0]["weight"] == pytest.approx(weight)
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - weight * sum(TOKENS_BY_SOURCE.values())
            )
            <= 15.5
        )


def test_source_is_exhausted_before_documents_repeat(draws):
    draw_counts = Counter(row["doc_id"] for row in draws)
    for source in SIZES:
        source_counts = [
            draw_counts[doc_id] for doc_id, _, name in ROWS if name == source
        ]
        assert max(source_counts) - min(source_counts) <= 1
    assert len({(row["doc_id"], row["epoch"]) for row in draws}) == len(draws)


def test_sources_are_interleaved_and_reshuffled_each_epoch(draws):
    sorted_rows = sorted(draws, key=lambda row: row["position"])
    first_quarter = sorted_rows[: len(sorted_rows) // 4]
    code_rows = [row for row in first_quarter if row["source"] == "code"]
    share = sum(row["n_tokens"] for row in code_rows) / sum(
        row["n_tokens"] for row in first_quarter
    )
    assert share == pytest.approx(code_rows[0]["weight"], abs=0.01)
    first_epoch, second_epoch = (
        [
            row["block"]
            for row in sorted_rows
            if (row["source"], row["epoch"]) == ("code", epoch)
        ]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert first_epoch == sorted(first_epoch, key=first_epoch.index)


def test_sampling_depends_on_seed_but_not_row_order(spark, draws):
    def normalize(rows):
        return sorted((row["doc_id"], row["epoch"], row["position"]) for row in rows)

    reversed_df = documents(spark, ROWS[::-1], partitions=7)
    assert normalize(collect_records(mixing.mix(reversed_df, TARGET))) == normalize(
        draws
    )
    reseeded_target = MixtureTarget(
        TARGET.levelling, TARGET.max_epochs, block_tokens=200, seed=1
    )
    assert normalize(
        collect_records(mixing.mix(reversed_df, reseeded_target))
    ) != normalize(draws)


def test_equal_size_sources_split_budget_evenly(spark):
    docs = documents(spark, [(n, "text", "ab"[n % 2]) for n in range(20)])
    result = mixing.mix(docs, MixtureTarget(budget=150), tokens=lit(5))
    assert Counter(values(result, "source")) == {("a",): 15, ("b",): 15}


def test_zero_levelling_samples_each_nonblank_edge_case_document_once(spark):
    result = mixing.mix(
        documents(spark, make_edge_case_rows()), MixtureTarget(levelling=0)
    )
    expected = Counter(
        (doc_id, len(split(text))) for doc_id, text, *_ in set(make_edge_case_rows())
    )
    assert Counter(values(result, "doc_id", "n_tokens")) == {
        row: count for row, count in expected.items() if row[1]
    }

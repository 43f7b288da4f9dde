"""Tests for quality rule metrics, beta priors and host-level blocking."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, try_parse_url

from dockpulse.llm import host_rules, shrinkage
from tests.llm.texts import (
    collect_by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    split,
)
from tests.support import values


def compute_reference_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_starts = [
        start for group in trigram_starts.values() if len(group) > 1 for start in group
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated_starts for offset in range(3)}),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a a a a"),
        (2, "x y\n \nx y\nx y \n \n<b>&"),
        (3, "a b c d a b c"),
    ]
    result = host_rules.judge(documents(spark, rows))
    expected = [(row[0], *compute_reference_metrics(row[1])) for row in rows]
    assert values(result, "doc_id", *host_rules.METRIC_COLUMNS[:5]) == sort_rows(
        expected
    )


def test_documents_exactly_at_thresholds_pass(spark):
    def make_text(num_repeated, total):
        return " ".join(
            ["same"] * num_repeated + [f"word{n}" for n in range(total - num_repeated)]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(30, 60), make_text(31, 60)]
    result = host_rules.judge(documents(spark, enumerate(texts)))
    assert values(result, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    assert set(values(result, "host_failure_rate", "host_blocked")) == {(0.5, False)}


def test_blocks_high_failure_rate_host_unless_sample_is_small(spark):
    host_counts = {f"host{n}": (n % 4, 20) for n in range(12)} | {
        "spam": (36, 40),
        "sparse": (2, 3),
    }
    rows = []
    for host, (num_failed, total) in host_counts.items():
        for index in range(total):
            text = generate_prose(len(rows), 60)
            rows.append(
                (
                    len(rows),
                    text.replace(" ", " ### ") if index < num_failed else text,
                    host,
                )
            )
    result = collect_by_id(host_rules.judge(documents(spark, rows))).values()
    assert {row["host"] for row in result if row["host_blocked"]} == {"spam"}
    assert all(row["kept"] == (row["host"] != "spam") for row in result)
    assert all(
        0.2 < row["host_failure_rate"] < 0.5
        for row in result
        if row["host"] == "sparse"
    )


def test_host_accepts_column_expression(spark):
    rows = [(1, "a", "https://one.example/x"), (2, "b", "no address"), (3, "c", None)]
    host = try_parse_url("source", lit("HOST"))
    result = host_rules.judge(documents(spark, rows), host)
    assert values(result, "doc_id", "host") == [(1, "one.example"), (2, ""), (3, "")]


@pytest.mark.parametrize("alpha, beta", [(2, 8), (15, 15)])
def test_recovers_beta_prior_from_simulated_counts(spark, alpha, beta):
    rng = np.random.default_rng(1)
    trials = np.append(rng.integers(1, 80, 3_000), 10_000_000)
    events = rng.binomial(trials, rng.beta(alpha, beta, len(trials)))
    counts_df = spark.createDataFrame(
        zip(events.tolist(), trials.tolist()), "events long, n long"
    )
    mean = shrinkage.prior_mean(counts_df, col("events"), col("n"))
    strength = shrinkage.prior_strength(counts_df, col("events"), col("n"), mean)
    assert mean == pytest.approx(alpha / (alpha + beta), abs=0.01)
    assert strength == pytest.approx(alpha + beta, rel=0.15)

"""Tests that every document operator handles empty input and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from dockpulse.llm import (
    decontamination,
    host_rules,
    mixing,
    quality,
    repeated_passages,
    secret_scan,
    simhash,
    token_counts,
)
from dockpulse.sources.scratch import new_scratch_path
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import collect_records

OPERATORS = (
    "rules quality mixing passages tokens simhash secrets decontamination".split()
)
INTERNAL_COLUMN_NAMES = "key row size hash block found words rules content root first position _salt".split()


@pytest.fixture
def apply(spark, sample_model, tokenizer_dir):
    tokenizer = token_counts.Tokenizer.from_file(
        tokenizer_dir / "word_bpe_49k.json", by_word=True
    )
    benchmark = spark.createDataFrame(
        [(1, generate_prose("twice", 20))], "item_id long, text string"
    )
    operators = {
        "rules": host_rules.judge,
        "quality": lambda docs: quality.classify(docs, sample_model),
        "mixing": mixing.mix,
        "passages": repeated_passages.remove_repeats,
        "tokens": lambda docs: token_counts.count_tokens(
            docs, tokenizer, new_scratch_path(spark, "cache")
        ),
        "simhash": simhash.near_duplicates,
        "secrets": secret_scan.scan,
        "decontamination": lambda docs: decontamination.find_contamination(
            docs, benchmark
        ),
    }
    return lambda name, docs: operators[name](docs)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, side_by_side, apply, name):
    assert (
        side_by_side(lambda name: collect_records(apply(name, documents(spark, []))))
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_column_name_collisions_do_not_affect_result(spark, side_by_side, apply, name):
    def run_with_and_without_collisions(name):
        docs = documents(spark, make_edge_case_rows())
        baseline_df = apply(name, docs)
        colliding_columns = {*INTERNAL_COLUMN_NAMES, *baseline_df.columns} - set(
            docs.columns
        )
        collision_df = apply(
            name, docs.withColumns(dict.fromkeys(colliding_columns, lit("clash")))
        )
        return [
            sorted(map(repr, collect_records(result)))
            for result in (baseline_df, collision_df)
        ]

    expected, actual = side_by_side(run_with_and_without_collisions)
    assert expected and actual == expected

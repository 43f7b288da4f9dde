"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dockpulse.llm import corpus, decontamination, secret_scan
from dockpulse.operators import joins
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import physical_plan, collect_records, values

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, side_by_side, sample_dir, name):
    empty_df = documents(spark, [])
    assert (
        side_by_side(
            lambda name: collect_records(STAGES[name](spark, empty_df, sample_dir))
        )
        == []
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_input_columns_on_edge_cases(
    spark, side_by_side, sample_dir, name
):
    colliding_columns = dict.fromkeys(
        ["key", "row", "kept", "found", "repeat", "a.b"], lit("own")
    )
    docs = documents(spark, make_edge_case_rows()).withColumns(colliding_columns)
    rows = side_by_side(
        lambda name: collect_records(STAGES[name](spark, docs, sample_dir))
    )
    input_rows = collect_records(docs)
    assert rows and all(
        {column: row[column] for column in docs.columns} in input_rows for row in rows
    )
    assert name == "source_mixing" or list(rows[0]) == docs.columns


def test_near_deduplication_keeps_one_row_per_group(spark, sample_dir):
    text = generate_prose("original", 2_000)
    rows = [
        (3, text),
        (2, text, "b"),
        (2, text, "a"),
        (2, text + " more"),
        (None, text),
    ]
    rows += [(7, None), (8, ""), (None, "alone"), (9, generate_prose("other", 99))]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, rows), sample_dir
    )
    assert values(deduplicated_df, "doc_id") == [(None,), (2,), (7,), (9,)]


@pytest.mark.parametrize("name", ["simhash_near_dedup", "source_mixing"])
def test_texts_are_shuffled_once_when_broadcast_is_disabled(spark, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = STAGES[name](
        session, documents(session, [(1, "a"), (2, "a"), (3, "b")]), ""
    )
    assert physical_plan(result).count("Exchange hashpartitioning(key") == 2
    assert "hashpartitioning(cast" not in physical_plan(result)
    assert result.count() == (2 if name == "simhash_near_dedup" else 3)


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    docs = corpus.documents(spark, sample_dir)
    labels = corpus.labels(spark, sample_dir)
    benchmark = corpus.benchmark(spark, sample_dir)
    clean_df = docs.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id").filter(
        "n_chars > 2000"
    )
    unseen_texts = [
        " ".join(text.split()[::-1]) for (text,) in values(clean_df, "text")[::20]
    ]
    # The access key is a dummy value.
    injected_texts = {
        10_000: unseen_texts[0],
        10_001: unseen_texts[0].replace(" ", "  ", 1),
        10_002: unseen_texts[1].upper().replace(" ", "!! "),
        10_003: f"{unseen_texts[2]} {benchmark.first().text}",
        10_004: f"{unseen_texts[3]} AKIA{'X' * 16}",
    }
    injected_df = documents(
        spark, [(doc_id, text, "small") for doc_id, text in injected_texts.items()]
    )
    tables = {
        "documents": docs.unionByName(injected_df),
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    mixture = corpus_pipeline.run(spark, str(tmp_path))
    draw_counts = Counter(values(mixture.filter("source = 'small'"), "doc_id", "text"))
    assert set(draw_counts) == {
        (10_000, unseen_texts[0]),
        (10_004, f"{unseen_texts[3]} [REDACTED]"),
    }
    assert all(1 < count <= 4 for count in draw_counts.values())
    assert secret_scan.scan(mixture).filter("size(secrets) > 0").isEmpty()
    assert (
        decontamination.find_contamination(mixture, benchmark)
        .filter("contaminated")
        .isEmpty()
    )

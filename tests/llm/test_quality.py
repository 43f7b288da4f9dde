"""Tests for document model accuracy on held-out labels, and for host and path priors."""

import os

import pytest
from pyspark.sql.functions import col, lit, struct

from dockpulse.llm import corpus, document_model, quality
from tests.llm.texts import (
    collect_by_id,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_records, values

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


class StubDocumentModel:
    """Document model stub that casts each text to a double and uses it as the junk probability."""

    sound_share = 0.5

    def fault_probabilities(self, text):
        return struct(text.cast("double").alias("p_junk"), lit(0.0).alias("p_toxic"))


def test_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = corpus.documents(spark, data_dir)
    labels = corpus.labels(spark, data_dir)
    is_held_out = col("doc_id") % 3 == 0
    model = document_model.fit(docs, labels.filter(~is_held_out))
    rows = collect_records(
        quality.classify(docs, model).join(labels.filter(is_held_out), "doc_id")
    )

    def compute_keep_rate(**label):
        kept_flags = [row["kept"] for row in rows if label.items() <= row.items()]
        return sum(kept_flags) / len(kept_flags)

    assert compute_keep_rate(quality=1, toxic=0) > 0.98
    assert compute_keep_rate(quality=0) < 0.05
    assert compute_keep_rate(toxic=1) < 0.1


def test_site_prior_decides_only_uncertain_documents(spark):
    sections = {
        ("good", "news"): "0.02",
        ("bad", "news"): "0.98",
        ("mixed", "news"): "0.02",
        ("mixed", "forum"): "0.98",
    }
    rows = [(None, text, *site) for site, text in sections.items() for _ in range(40)]
    rows += [(doc_id, "0.5", *site) for doc_id, site in enumerate(sections)]
    rows += [
        (4, "0.9999", "good", "news"),
        (5, "0.0001", "bad", "news"),
        (6, "0.5", "good", "new"),
    ]
    result = collect_by_id(
        quality.classify(documents(spark, rows), StubDocumentModel())
    )
    assert [doc_id for doc_id in range(7) if result[doc_id]["kept"]] == [0, 2, 5, 6]
    assert result[6]["path_prior"] == result[6]["host_prior"] > 0.9


def test_sparse_sites_are_shrunk_toward_global_prior(spark):
    rows = [(None, "0.1", f"host{n}") for n in range(20) for _ in range(10)]
    rows += [(None, "1.0", "large")] * 60 + [(None, "1.0", "small")]
    rows += [
        (1, "0.4", "large"),
        (2, "0.4", "small"),
        (3, "0.0", "alone"),
        (4, "1.0", "apart"),
    ]
    result = collect_by_id(
        quality.classify(documents(spark, rows), StubDocumentModel())
    )
    assert result[1]["host_prior"] < result[2]["host_prior"] < result[3]["host_prior"]
    assert (
        result[3]["host_prior"]
        == result[4]["host_prior"]
        == pytest.approx(0.8, abs=0.02)
    )
    assert (result[1]["kept"], result[2]["kept"]) == (False, True)


def test_edge_case_rows_get_valid_probabilities(spark, sample_model):
    result = quality.classify(documents(spark, make_edge_case_rows()), sample_model)
    scores = values(result, "doc_id", "score")
    assert [(doc_id,) for doc_id, _ in scores] == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[901] == dict(scores)[902]


@pytest.mark.parametrize(
    "labels", [[], [(904, 0, 1), (907, None, None), (None, 1, 0), (5, 1, 0)]]
)
def test_empty_or_single_class_labels_keep_all_documents(spark, labels):
    docs = documents(spark, make_edge_case_rows())
    model = document_model.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert set(values(quality.classify(docs, model), "kept")) == {(True,)}


def test_training_sample_is_capped_and_toxic_label_takes_precedence(spark):
    rows = [(n, "grawlix " * (n % 2) + generate_prose(n, 40)) for n in range(200)]
    labels = [(n, 1, 0) for n in range(200)] + [(n, 1, 1) for n in range(1, 200, 2)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    assert document_model.fit(docs, labels, max_labelled=100).lexicons == (
        set(),
        {b"grawlix"},
    )
    assert document_model.fit(docs, labels, max_labelled=6).lexicons == (set(), set())


def test_near_duplicate_toxic_texts_do_not_add_lexicon_terms(spark):
    rows = [
        (n, generate_prose(n, 60) if n < 100 else f"{n} {generate_prose('copied', 60)}")
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, 1, n // 100) for n in range(200)], LABELS_SCHEMA
    )
    assert document_model.fit(documents(spark, rows), labels).lexicons == (set(), set())


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.a.example/en/1?x=/y/",
        "http://m.a.example/page",
        "not a url",
        None,
    ]
    host, path = quality.extract_host_and_path("url")
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    actual = [tuple(row) for row in urls_df.select(host, path).collect()]
    assert actual == [
        ("a.example", "en"),
        ("a.example", ""),
        (None, None),
        (None, None),
    ]

"""Queries that run each operator with production settings on a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from dockpulse.llm import (
    corpus,
    decontamination,
    document_model,
    host_rules,
    mixing,
    quality,
    repeated_passages,
    secret_scan,
    simhash,
    token_counts,
)
from dockpulse.llm.words import split_on_whitespace
from dockpulse.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, whether its host is blocked, and whether it is kept."""
    return host_rules.judge(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being clean, given its text, source and language."""
    docs = corpus.documents(spark, data_dir)
    model = document_model.fit(docs, corpus.labels(spark, data_dir))
    return quality.classify(docs, model).drop("key")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with more balanced sources."""
    return mixing.mix(corpus.documents(spark, data_dir)).drop("key")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the remaining text's hash."""
    normalized_text = array_join(split_on_whitespace("text"), " ")
    return repeated_passages.remove_repeats(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    Args:
        cache: Directory that caches counts between runs. Defaults to a new, empty directory.
        tokenizer_dir: Directory containing the vocabulary. Defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    tokenizer = token_counts.Tokenizer.from_file(vocab_path, by_word=True)
    counts = token_counts.count_tokens(
        corpus.documents(spark, data_dir),
        tokenizer,
        cache or new_scratch_path(spark, "token-cache"),
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.near_duplicates(corpus.documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule and the spans of all detected secrets."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return secret_scan.scan(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination by overlapping words and matched items."""
    contamination = decontamination.find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )

"""Rule-based document quality checks that block hosts with a high failure rate."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, count_if, size, when

from dockpulse.llm import corpus, shrinkage
from dockpulse.llm.batches import apply_text_udf
from dockpulse.operators.joins import join_group_aggregates
from dockpulse.sources.scratch import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules and for blocking a host."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5


def judge(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flag documents that fail a base rule or have a blocked host.

    A document that is too short or repetitive is ``base_failed`` and never kept. The other rules
    are too noisy to reject a single document, but every failure counts towards the host's rate.

    A null or empty text has no words and is too short. Null and empty hosts are grouped together.
    Duplicate rows are each counted and returned. A rate equal to the threshold does not block.
    Texts are never truncated, extra columns are ignored, and empty input gives an empty result.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and any columns that ``host`` references.
        host: Column or expression for the document's domain, such as ``try_parse_url(url, 'HOST')``.

    Returns:
        ``key``, ``doc_id``, the :data:`METRIC_COLUMNS`, ``base_failed``, ``failed_rules``,
        ``host``, ``host_failure_rate``, ``host_blocked`` and ``kept``.
    """
    metrics = apply_text_udf(
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
        col("text"),
    )
    docs_with_metrics = corpus.select_with_key(
        docs, host=corpus.string_or_empty(host)
    ).withColumn("measures", metrics)
    rules = _build_rule_conditions(limits)
    failed_rules = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    checked_docs = materialize(
        docs_with_metrics.select("key", "doc_id", "host", "measures.*").withColumns(
            {
                "base_failed": rules["too_short"] | rules["repetitive"],
                "failed_rules": failed_rules,
            }
        ),
        "checked-documents",
    )
    docs_with_host_stats = join_group_aggregates(
        checked_docs, evaluate_hosts(checked_docs, limits), ["host"], "key"
    )
    return docs_with_host_stats.withColumn(
        "kept", ~col("base_failed") & ~col("host_blocked")
    )


def evaluate_hosts(
    checked_docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``size``, the smoothed ``host_failure_rate`` and ``host_blocked`` per ``host``."""
    n_failures = col("failures")
    n_docs = col("size")
    host_stats = materialize(
        checked_docs.groupBy("host").agg(
            count("*").alias("size"),
            count_if(size("failed_rules") > 0).alias("failures"),
        ),
        "host-failures",
    )
    prior_mean = shrinkage.prior_mean(host_stats, n_failures, n_docs)
    prior_strength = shrinkage.prior_strength(
        host_stats, n_failures, n_docs, prior_mean
    )
    failure_rate = F.round(
        shrinkage.posterior_mean(n_failures, n_docs, prior_mean, prior_strength), 9
    )
    is_blocked = (failure_rate > limits.max_host_failure_rate).alias("host_blocked")
    return host_stats.select(
        "host", n_docs, failure_rate.alias("host_failure_rate"), is_blocked
    )


def _build_rule_conditions(limits: QualityThresholds) -> dict[str, Column]:
    n_words, (min_mean_length, max_mean_length) = (
        col("n_words"),
        limits.mean_word_length,
    )
    return {
        "too_short": n_words < limits.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > limits.max_repeated_percent * n_words,
        "symbols": col("n_symbols") > limits.max_symbols_per_word * n_words,
        "duplicate_lines": (
            col("n_dup_lines") > limits.max_duplicate_line_share * col("n_lines")
        ),
        "word_length": ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }


def _compute_text_metrics(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": len(lines),
    }


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

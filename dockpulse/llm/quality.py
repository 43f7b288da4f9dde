"""Document quality classifier that combines text scores with host and path priors.

The beta priors are hierarchical and estimated from the corpus itself: a host's rate of clean
(neither junk nor toxic) documents is shrunk toward the mean of all hosts, and a path's toward its
host's. The path's posterior then replaces the training set prior in the document model's odds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from dockpulse.llm import corpus, shrinkage
from dockpulse.llm.document_model import DocumentModel
from dockpulse.operators.joins import join_group_aggregates
from dockpulse.sources.scratch import materialize

_PROBABILITY_EPSILON = 1e-6
_EXPLANATION_COLUMNS = ("p_junk", "p_toxic", "host_prior", "path_prior")


def classify(
    docs: DataFrame,
    model: DocumentModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Score the probability that each document is neither junk nor toxic, and flag those to keep.

    Host and path posteriors are leave-one-out, to avoid double counting a document's evidence.
    A host's only document therefore falls back to the global prior.

    Null text is scored as empty. Null and empty hosts are grouped together, and likewise paths.
    Duplicate rows are each counted and scored. The threshold is inclusive.
    Texts are never truncated, extra columns are ignored, and empty input gives empty output.

    Args:
        docs: Rows with ``doc_id``, ``text`` and any columns used by ``host`` and ``path``.
        model: See :func:`dockpulse.llm.document_model.fit`.
        host: The document's site. For URLs, see :func:`extract_host_and_path`.
        path: The section within the site. Defaults to the language, for corpora without URLs.

    Returns:
        ``key``, ``doc_id``, ``host``, ``path``, the text-only ``p_junk`` and ``p_toxic``, the
        posteriors ``host_prior`` and ``path_prior``, the combined ``score`` and ``kept``.
    """
    keyed_docs = corpus.select_with_key(
        docs, host=corpus.string_or_empty(host), path=corpus.string_or_empty(path)
    )
    scored_docs = materialize(
        keyed_docs.withColumn("faults", model.fault_probabilities(col("text")))
        .select("key", "doc_id", "host", "path", "faults.*")
        .withColumn("sound", (1 - col("p_junk")) * (1 - col("p_toxic"))),
        "rated-documents",
    )
    log_likelihood_ratio = _log_odds(col("sound")) - _log_odds(lit(model.sound_share))
    score = F.round(
        1 / (1 + exp(-log_likelihood_ratio - _log_odds(col("path_prior")))), 6
    )
    return with_site_priors(scored_docs).select(
        "key",
        "doc_id",
        "host",
        "path",
        *[F.round(name, 6).alias(name) for name in _EXPLANATION_COLUMNS],
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host, without a ``www.`` or ``m.`` prefix, and its top-level directory."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def with_site_priors(scored_docs: DataFrame) -> DataFrame:
    """Add the leave-one-out clean rate estimates ``host_prior`` and ``path_prior``.

    Args:
        scored_docs: Materialized rows with ``key``, ``host``, ``path`` and ``sound``, the
            probability that the document is clean.
    """
    path_totals = materialize(
        scored_docs.groupBy("host", "path").agg(
            F.sum("sound").alias("path_sound"), count("*").alias("path_docs")
        ),
        "path-totals",
    )
    host_totals = materialize(
        path_totals.groupBy("host").agg(
            F.sum("path_sound").alias("host_sound"),
            F.sum("path_docs").alias("host_docs"),
            count("*").alias("size"),
        ),
        "host-totals",
    )
    site_totals = materialize(
        join_group_aggregates(path_totals, host_totals, ["host"], "path").withColumn(
            "size", col("path_docs")
        ),
        "sites",
    )
    host_clean = col("host_sound")
    host_docs = col("host_docs")
    path_clean = col("path_sound")
    path_docs = col("path_docs")
    global_mean = shrinkage.prior_mean(host_totals, host_clean, host_docs)
    host_strength = shrinkage.prior_strength(
        host_totals, host_clean, host_docs, global_mean
    )
    host_rate = shrinkage.posterior_mean(
        host_clean, host_docs, global_mean, host_strength
    )
    multi_path_sites = site_totals.filter(path_docs < host_docs)
    path_strength = shrinkage.prior_strength(
        multi_path_sites, path_clean, path_docs, host_rate
    )

    p_clean = col("sound")
    host_prior = shrinkage.posterior_mean(
        host_clean - p_clean, host_docs - 1, global_mean, host_strength
    )
    path_prior = shrinkage.posterior_mean(
        path_clean - p_clean, path_docs - 1, host_prior, path_strength
    )
    return join_group_aggregates(
        scored_docs, site_totals, ["host", "path"], "key"
    ).select(
        *scored_docs.columns,
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _log_odds(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))

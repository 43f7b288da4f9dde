"""Temperature sampling: rebalance a corpus by upsampling small sources and downsampling large ones.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 preserves the original distribution and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockpulse.llm import corpus
from dockpulse.llm.words import count_words
from dockpulse.operators.joins import join_group_aggregates
from dockpulse.sources.scratch import materialize

# A single task sorts the blocks of each source and epoch, so cap the count and let block size grow.
MAX_BLOCKS = 1 << 18

_BISECTION_STEPS = 50
_SAMPLE_COLUMNS = (
    "source",
    "n_tokens",
    "epoch",
    "block",
    "position",
    "exponent",
    "weight",
    "quota",
)


@dataclass(frozen=True)
class MixtureTarget:
    """Targets and constraints for the sampled mixture.

    Attributes:
        levelling: Sets the target entropy of the weights: 0 is the entropy of the original
            distribution, 1 that of uniform weights.
        max_epochs: Maximum passes over any source. Takes precedence over the target entropy.
        budget: Total tokens to sample. Defaults to the corpus token count.
        block_tokens: Target size of each shuffled block, in tokens.
    """

    levelling: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def mix(
    docs: DataFrame,
    target: MixtureTarget = MixtureTarget(),
    source: Column | str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Sample documents so that each source fills its weighted share of the token budget.

    Each source's documents are hashed into blocks. Every epoch reshuffles the blocks and the
    documents within them, and epochs are read in order until the source's quota is reached, to
    within half a document. No document repeats until its whole source has been sampled once.
    The result is deterministic for a given seed, regardless of row order or partitioning.

    Documents with no tokens, such as null and empty texts, are never sampled. Null and empty
    sources are grouped together. Duplicate rows are deduplicated, keeping the source that sorts
    first. Texts are never truncated, extra columns are ignored, and empty input gives empty output.

    Args:
        docs: Rows with ``doc_id``, ``text`` and any columns used by ``source`` and ``tokens``.
        tokens: Token count expression. Defaults to the whitespace-delimited word count.

    Returns:
        One row per sample: ``key``, ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``,
        ``position``, the chosen ``exponent``, and the source's ``weight`` and ``quota``. Positions
        range from 0 to 1, and sorting by them interleaves sources in proportion to their weights.

    Raises:
        ValueError: If the budget exceeds ``max_epochs`` times the corpus token count.
    """
    token_count = (
        count_words(corpus.string_or_empty("text"))
        if tokens is None
        else tokens.cast("long")
    )
    doc_lengths = materialize(
        corpus.select_with_key(
            docs, source=corpus.string_or_empty(source), n_tokens=token_count
        )
        .groupBy("key")
        .agg(F.min("source").alias("source"), F.max("n_tokens").alias("n_tokens"))
        .filter(col("n_tokens") > 0),
        "sized-documents",
    )
    block = pmod(xxhash64(lit(target.seed), "key"), col("blocks"))
    doc_quotas = join_group_aggregates(
        doc_lengths, compute_source_quotas(doc_lengths, target), ["source"], "key"
    )
    doc_blocks = materialize(doc_quotas.withColumn("block", block), "dealt-documents")

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(lit(target.seed), "epoch", "key"), "key"
    )
    midpoint = (
        col("offset") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    return (
        doc_blocks.join(_schedule_blocks(doc_blocks, target.seed), ["source", "block"])
        .withColumn("position", midpoint / col("quota"))
        .filter(col("position") <= 1)
        .select("key", "key.doc_id", *_SAMPLE_COLUMNS)
    )


def compute_source_quotas(doc_lengths: DataFrame, target: MixtureTarget) -> DataFrame:
    """Compute the sampling weight, token quota and block count for each ``source``.

    The result also includes ``size`` (document count) and ``supply`` (available tokens). Sources
    with equal token totals get equal weights, so only the distinct totals are collected to the
    driver. There are fewer than ``sqrt(2 * corpus tokens)`` of them.
    """
    source_totals = materialize(
        doc_lengths.groupBy("source").agg(
            count("*").alias("size"), F.sum("n_tokens").alias("supply")
        ),
        "source-supplies",
    )
    histogram = source_totals.groupBy("supply").count().toArrow().sort_by("supply")
    token_totals, counts = (
        histogram[name].to_numpy().astype(float) for name in ("supply", "count")
    )
    budget = float(token_totals @ counts if target.budget is None else target.budget)
    exponent = choose_exponent(token_totals, counts, budget, target)
    weight = F.pow("supply", exponent) / float(token_totals**exponent @ counts)
    n_blocks = least(ceil(col("supply") / target.block_tokens), lit(MAX_BLOCKS))
    quota = F.round(weight * budget).cast("long")
    return source_totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "quota": quota,
            "blocks": n_blocks,
        }
    )


def choose_exponent(
    token_totals: np.ndarray, counts: np.ndarray, budget: float, target: MixtureTarget
) -> float:
    """Find the exponent that meets the target entropy, raising it if ``max_epochs`` requires.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.

    Args:
        counts: Number of sources with each value in ``token_totals``.
    """
    if len(token_totals) and budget > target.max_epochs * (token_totals @ counts):
        raise ValueError(
            f"{budget:.0f} tokens need more than {target.max_epochs} epochs"
        )
    if len(token_totals) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return token_totals**exponent / (token_totals**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ counts

    def required_epochs(exponent: float) -> float:
        return (budget * weights(exponent) / token_totals).max()

    target_entropy = entropy(1) + target.levelling * (entropy(0) - entropy(1))
    return max(
        _bisect(entropy, target_entropy), _bisect(required_epochs, target.max_epochs)
    )


def _bisect(decreasing_fn: Callable[[float], float], limit: float) -> float:
    """Find the smallest exponent in [0, 1] at which a decreasing function is at most ``limit``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if decreasing_fn(mid) <= limit else (mid, high)
    return high


def _schedule_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return each block and epoch that starts within its source's quota, with its token offset."""
    block_totals = doc_blocks.groupBy("source", "block", "supply", "quota").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epochs = sequence(lit(0), floor(col("quota") / col("supply")).cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    offset = (
        col("epoch") * col("supply")
        + F.sum("tokens").over(epoch_window)
        - col("tokens")
    )
    schedule = block_totals.withColumn("epoch", explode(epochs)).withColumn(
        "offset", offset
    )
    return schedule.filter(col("offset") < col("quota")).select(
        "source", "block", "epoch", "offset"
    )

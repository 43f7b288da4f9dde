"""Detect benchmark contamination in training text by winnowing, using only built-in functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``k``-word n-gram and keeps the
minimum of each ``w`` consecutive hashes. Two texts that share ``k + w - 1`` consecutive words share
a fingerprint at the same offset within those words. Only a fraction of a text's positions is joined
with the benchmark, and expanding each match to a full window still finds every occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from dockpulse.llm import corpus
from dockpulse.llm.words import (
    NORMALISED_WORD_PATTERN,
    extract_normalised_words,
    count_words,
)
from dockpulse.operators import joins
from dockpulse.operators.rows import union_by_name, with_column_evaluated_once
from dockpulse.sources.scratch import materialize, materialize_with_metric

_BITMAP_FILTER_ROWS = 1 << 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Flag the word spans in each document that match a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Words are compared with ASCII punctuation removed and ASCII letters lowercased.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Every row of ``docs`` produces an output row. Items with the same id count as one; an item with
    a null id still matches words but is omitted from ``item_ids``.
    Texts are never truncated, extra columns are ignored, and empty ``docs`` gives an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``. Its fingerprints are broadcast if the
            row count is small enough, and joined on a salted key otherwise.

    Returns:
        ``key``, ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words
        (0-based, end exclusive), the sorted matching ``item_ids``, and ``contaminated``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows, window_count = _benchmark_windows(benchmark, window_words)
    guarantees = sorted(
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    )
    keyed_docs = corpus.select_with_key(docs)
    tokenised = with_column_evaluated_once(
        keyed_docs, "words", extract_normalised_words("text")
    ).select("key", "words")
    candidates = [
        _find_candidate_windows(tokenised, windows, window_count, guarantee)
        for guarantee in guarantees or [window_words]
    ]
    matches = materialize(
        _verify_candidates(union_by_name(candidates), windows, window_count),
        "contaminated-documents",
    )
    word_counts = keyed_docs.select(
        "key", "doc_id", count_words("text", NORMALISED_WORD_PATTERN).alias("n_words")
    )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    ]
    return word_counts.join(matches, "key", "left").select(
        "key",
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *array_columns,
        isnotnull("n_hit").alias("contaminated"),
    )


def winnow(df: DataFrame, guarantee: int) -> DataFrame:
    """Return one row per ``fingerprint`` selected from ``words``, with its 1-based ``position``.

    Any ``guarantee`` consecutive words contain a selected fingerprint. Ties go to the leftmost
    hash, so the selection depends only on those words.
    """
    ngram_size = (guarantee + 1) // 2
    window_size = guarantee - ngram_size + 1

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *[get("words", start + offset) for offset in range(-1, ngram_size - 1)]
        )

    def find_min_position(start: Column) -> Column:
        window_hashes = F.slice("hashes", start, window_size)
        return (
            start
            + array_position(window_hashes, array_min(window_hashes)).cast("int")
            - 1
        )

    start = col("run_start")
    return (
        with_column_evaluated_once(
            df, "hashes", transform(_starts("words", ngram_size), hash_ngram)
        )
        .withColumn("run_start", explode(_starts("hashes", window_size)))
        .withColumn("position", find_min_position(start))
        .filter(
            (start == 1)
            | (col("position") != find_min_position(greatest(start - 1, lit(1))))
        )
        .withColumn("fingerprint", get("hashes", col("position") - 1))
        .drop("hashes", "run_start")
    )


def _benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, int]:
    """Return each window's ``item_id``, ``words``, ``digest`` and ``guarantee``, and the row count.

    Short items need denser fingerprints, so an item's guarantee threshold is ``window_words``,
    halved repeatedly until it no longer exceeds the item's length.
    """
    items = with_column_evaluated_once(
        benchmark, "all_words", extract_normalised_words(corpus.string_or_empty("text"))
    )
    length = greatest(least(size("all_words"), lit(window_words)), lit(1))
    thresholds = [window_words >> shift for shift in range(window_words.bit_length())]
    words = F.slice("all_words", "start", length)
    windows = items.withColumn("start", explode(_starts("all_words", length))).select(
        "item_id",
        words.alias("words"),
        _hash_words(words).alias("digest"),
        coalesce(
            *[when(length >= threshold, threshold) for threshold in thresholds]
        ).alias("guarantee"),
    )
    return materialize_with_metric(windows, "benchmark-windows", count("*"))


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, window_count: int, guarantee: int
) -> DataFrame:
    """Return the ``start``, ``length`` and ``digest`` of the window around each fingerprint match.

    Each fingerprint carries only its surrounding words into the join, so full texts are never
    shuffled. This is enough context because every window is shorter than twice its guarantee.
    """
    anchors = winnow(windows.filter(col("guarantee") == guarantee), guarantee)
    anchors = anchors.groupBy("digest", size("words").alias("length")).agg(
        min_by("fingerprint", "position").alias("fingerprint"),
        F.min("position").alias("anchor"),
    )
    context_start = greatest(col("position") - guarantee, lit(1))
    context_words = F.slice("words", context_start, 3 * guarantee).alias("nearby")
    fingerprints = winnow(docs, guarantee).select(
        "key", "fingerprint", "position", context_words
    )
    lookup = anchors.drop("digest").distinct()
    if window_count > joins.BROADCAST_ROWS:
        fingerprints = _apply_bitmap_filter(fingerprints, lookup)
    start = greatest(col("position") - col("anchor") + 1, lit(1))
    window = F.slice("nearby", start - context_start + 1, "length")
    matches = joins.join_lookup(
        fingerprints, lookup, ["fingerprint"], window_count, identity="key"
    )
    return matches.select(
        "key",
        start.alias("start"),
        size(window).alias("length"),
        _hash_words(window).alias("digest"),
    )


def _apply_bitmap_filter(fingerprints: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter out most fingerprints absent from a large benchmark, using a bounded-size bitmap."""
    bit_index = pmod("fingerprint", lit(64)).cast("int")
    slot = pmod(shiftright("fingerprint", 6), lit(_BITMAP_FILTER_ROWS)).alias("slot")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = broadcast(lookup.groupBy(slot).agg(bit_or(mask).alias("bits")))
    return (
        fingerprints.select("*", slot)
        .join(bitmap, "slot")
        .filter(getbit("bits", bit_index) == 1)
    )


def _verify_candidates(
    candidates: DataFrame, windows: DataFrame, window_count: int
) -> DataFrame:
    """Keep the candidate windows whose digest is in the benchmark and aggregate them by ``key``."""
    item_lookup = windows.select("digest", "item_id").distinct()
    matches = (
        joins.join_lookup(
            candidates, item_lookup, ["digest"], window_count, identity="key"
        )
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("places"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    positions = transform(
        "places", lambda span: sequence(span.start - 1, span.start + span.length - 2)
    )
    return matches.withColumn(
        "hit", sort_array(array_distinct(flatten(positions)))
    ).select(
        "key",
        size("hit").cast("long").alias("n_hit"),
        _consecutive_ranges(col("hit")).alias("spans"),
        "item_ids",
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Return the start and exclusive end of each run of consecutive integers in a sorted array."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _hash_words(words: Column) -> Column:
    return unhex(sha2(array_join(words, " "), 256))


def _starts(array_column: str, length: Column | int) -> Column:
    """Return the 1-based start position of every sliding window of ``length`` elements."""
    last_start = size(array_column) - length + 1
    return when(last_start > 0, sequence(lit(1), last_start)).otherwise(array())

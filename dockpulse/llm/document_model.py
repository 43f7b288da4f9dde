"""Logistic regression models that classify a document as junk or toxic from its text alone."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    get,
    log,
    posexplode,
    when,
    xxhash64,
)

from dockpulse.llm import corpus
from dockpulse.llm.batches import apply_text_udf
from dockpulse.llm.words import extract_normalised_words
from dockpulse.operators.rows import with_column_evaluated_once
from dockpulse.sources.scratch import materialize

# Maps each defect to its label column and the value of the positive class.
DEFECT_LABELS = {"junk": ("quality", 0), "toxic": ("toxic", 1)}

# A word indicates a defect if at least this share of its occurrences is in defective documents and
# its likelihood-ratio (G-test) statistic exceeds this threshold (roughly p < 0.0001).
_MIN_INDICATOR_SHARE = 0.75
_MIN_INDICATOR_STATISTIC = 15.0
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50
_CHARACTER_CLASSES = tuple(
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&|<>=_~^\\{}[]",
    )
)
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class DocumentModel:
    """Classifier over text statistics and indicator words, with one weight column per defect.

    Attributes:
        lexicons: The indicator words for each defect.
        sound_share: The share of the training sample predicted to be defect-free. This is the
            prior already reflected in the model's probabilities.
    """

    lexicons: tuple[frozenset[bytes], ...]
    weights: np.ndarray
    sound_share: float

    def fault_probabilities(self, text: Column) -> Column:
        """Score the full text and return a struct with ``p_junk`` and ``p_toxic``."""
        return apply_text_udf(
            self._predict, ", ".join(f"p_{name} double" for name in DEFECT_LABELS), text
        )

    def _predict(self, text: bytes) -> tuple[float, ...]:
        return tuple(_sigmoid(features(self.lexicons, text) @ self.weights))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    words_per_defect: int = 2_000,
) -> DocumentModel:
    """Fit the model on at most ``max_labelled`` labelled documents, sampled by a hash of the id.

    Spark selects the indicator words and computes the features; only a fixed-length vector per
    document is collected. Null labels are ignored for that defect, and conflicting labels resolve
    to defective. Duplicate ids keep the first text in sort order. A defect without both positive
    and negative examples is never predicted, so with no labels every document is defect-free.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id``, ``quality`` and ``toxic``.
    """
    defect_flags = [
        F.max(col(label) == value).alias(name)
        for name, (label, value) in DEFECT_LABELS.items()
    ]
    doc_labels = labels.groupBy("doc_id").agg(*defect_flags)
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    labelled_docs = corpus.select_with_key(docs).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        labelled_docs.groupBy("doc_id", *DEFECT_LABELS).agg(
            F.min("text").alias("text")
        ),
        "labelled-sample",
    )
    lexicons = _select_indicator_words(sample, words_per_defect)
    feature_vector = apply_text_udf(
        partial(features, lexicons), "array<float>", col("text")
    )
    table = (
        sample.select("doc_id", *DEFECT_LABELS, feature_vector.alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features = table["vector"].combine_chunks().flatten().to_numpy()
    feature_matrix = flat_features.reshape(-1, len(features(lexicons, b""))).astype(
        np.float64
    )
    targets = [np.array(table[name].to_pylist(), np.float64) for name in DEFECT_LABELS]
    weights = np.column_stack(
        [_fit_logistic_regression(feature_matrix, target) for target in targets]
    )
    clean_probs = (1 - _sigmoid(feature_matrix @ weights)).prod(axis=1)
    return DocumentModel(
        lexicons, weights, float((clean_probs.sum() + 1) / (len(clean_probs) + 2))
    )


def features(lexicons: tuple[frozenset[bytes], ...], text: bytes) -> np.ndarray:
    """Build the feature vector: an intercept, text statistics and match counts for each lexicon."""
    words = text.translate(_NORMALISATION_TABLE).split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = [
        *(
            (len(text) - len(text.translate(None, chars))) / n_bytes
            for chars in _CHARACTER_CLASSES
        ),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        1 - len(set(lines)) / max(len(lines), 1),
    ]
    length_features = [
        math.log1p(len(words)),
        1 / n_words,
        math.log1p(word_lengths.sum() / n_words),
    ]
    match_counts = np.array(
        [len(lexicon.intersection(word_counts)) for lexicon in lexicons]
    )
    lexicon_features = [np.log1p(match_counts), np.log1p(100 * match_counts / n_words)]
    return np.concatenate(
        [[1.0], length_features, 4 * np.sqrt(ratios), *lexicon_features],
        dtype=np.float32,
    )


def _select_indicator_words(
    sample: DataFrame, words_per_defect: int
) -> tuple[frozenset[bytes], ...]:
    """Select the words most significantly associated with each defect.

    A word is counted once per distinct next word, so duplicate texts do not inflate the counts.
    """
    count_columns = [
        count_if(col(name) == present).alias(f"{name}_{present}")
        for name in DEFECT_LABELS
        for present in (True, False)
    ]
    tokenised = with_column_evaluated_once(
        sample, "words", extract_normalised_words("text")
    )
    exploded = tokenised.select(
        *DEFECT_LABELS, "words", posexplode("words").alias("place", "word")
    )
    next_word_hash = F.hash(get("words", col("place") + 1))
    bigrams = exploded.select(
        *DEFECT_LABELS, col("word").cast("binary"), next_word_hash
    ).distinct()
    word_counts = materialize(bigrams.groupBy("word").agg(*count_columns), "word-uses")
    totals = word_counts.agg(
        *[F.sum(name).alias(name) for name in word_counts.columns[1:]]
    ).first()

    def build_lexicon(defect: str) -> frozenset[bytes]:
        n_positive = col(f"{defect}_True")
        n_negative = col(f"{defect}_False")
        total_positive = totals[f"{defect}_True"]
        total_negative = totals[f"{defect}_False"]
        if not total_positive or not total_negative:
            return frozenset()

        def compute_g_term(observed: Column, class_total: int) -> Column:
            expected = (n_positive + n_negative) * (
                class_total / (total_positive + total_negative)
            )
            return when(
                observed > 0, 2 * observed * log(observed / expected)
            ).otherwise(0.0)

        statistic = compute_g_term(n_positive, total_positive) + compute_g_term(
            n_negative, total_negative
        )
        min_share = max(
            _MIN_INDICATOR_SHARE, total_positive / (total_positive + total_negative)
        )
        is_indicator = (n_positive >= min_share * (n_positive + n_negative)) & (
            statistic > _MIN_INDICATOR_STATISTIC
        )
        top_words = (
            word_counts.filter(is_indicator)
            .orderBy(statistic.desc(), "word")
            .take(words_per_defect)
        )
        return frozenset(bytes(row.word) for row in top_words)

    return tuple(map(build_lexicon, DEFECT_LABELS))


def _fit_logistic_regression(
    feature_matrix: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps, ignoring NaN targets."""
    is_labelled = ~np.isnan(target)
    feature_matrix, target = feature_matrix[is_labelled], target[is_labelled]
    weights = np.zeros(feature_matrix.shape[1])
    if len(np.unique(target)) < 2:
        weights[0] = -30.0
        return weights

    def compute_loss(candidate: np.ndarray) -> float:
        logits = feature_matrix @ candidate
        penalty = _L2_PENALTY / 2 * candidate @ candidate
        return np.sum(np.logaddexp(0, logits) - target * logits) + penalty

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(feature_matrix @ weights)
        gradient = feature_matrix.T @ (probs - target) + _L2_PENALTY * weights
        hessian = (
            feature_matrix.T * (probs * (1 - probs))
        ) @ feature_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

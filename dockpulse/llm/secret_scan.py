"""Detect and redact credentials, using a trigram index to prefilter the texts for each rule."""

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    size,
    when,
)

from dockpulse.llm import corpus
from dockpulse.llm.batches import apply_text_udf
from dockpulse.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from dockpulse.sources.scratch import materialize

PLACEHOLDER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted string"
)


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of an ASCII-mode regex.

    Matches whose ``value`` group is shorter than ``least_value`` are dropped.
    """

    kind: str
    pattern: str
    least_value: int = 0

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each match, in code points."""
        return [
            match.span()
            for match in self.regex.finditer(text)
            if not self.least_value or len(match["value"]) >= self.least_value
        ]


# Generic secret patterns.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        least_value=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"\b(gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{22,})"),
    Rule("gitlab", r"\bglpat-[\w-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_(live|test)_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization:\x20*bearer\x20+[\w.~+/=-]{16,}"),
    Rule("url_login", r"\b[a-z][a-z0-9+]{1,19}://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan the full text of each document for secrets.

    Each rule's regex is converted to a Boolean trigram query. Evaluating it against the postings
    selects candidate documents, and the regex runs only on those. Rules with no required trigram
    run on every document.

    Null and empty texts have no findings. Duplicate rows and rows with null ids each get a result.
    Texts are never truncated, extra columns are ignored, and empty input gives empty output.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        index: Materialized postings for ``docs`` from :func:`build_index`, covering at least the
            rules' trigrams. By default, only those trigrams are indexed.

    Returns:
        ``key``, ``doc_id`` and ``secrets``: kind, start and exclusive end in code points, sorted
        by start and then by rule order.
    """
    return _scan_documents(docs, rules, index).select(
        "key", "key.doc_id", "found.secrets"
    )


def redact(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace secrets with a placeholder, merging overlapping matches.

    All rows and columns are preserved. If present, ``n_chars`` is recomputed for redacted texts.
    Other texts, including nulls, are unchanged. See :func:`scan` for the arguments.
    """
    updates = {"text": coalesce("found.redacted", "row.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length("found.redacted"), "row.n_chars")
    return corpus.unnest_rows(_scan_documents(docs, rules, index), **updates)


def build_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build an inverted index of ``(trigram, key)`` postings, optionally limited to ``trigrams``.

    A full index stored sorted by ``trigram`` can be reused for any future rule, and each scan then
    reads only the postings it needs.
    """
    wanted = None if trigrams is None else _TrigramSet(trigrams)
    doc_trigrams = apply_text_udf(
        partial(_distinct_trigrams, wanted), "array<int>", col("text")
    )
    return corpus.select_with_key(docs).select(
        explode(doc_trigrams).alias("trigram"), "key"
    )


def find_candidates(index: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return each ``key`` whose postings match a query, with the matching ids in ``rules``."""
    postings = index.filter(
        col("trigram").isin(
            [_encode_trigram(trigram) for trigram in _collect_query_trigrams(queries)]
        )
    )
    doc_trigrams = postings.groupBy("key").agg(collect_set("trigram").alias("held"))
    matches = [
        when(_build_term_predicate(col("held"), query), rule_id)
        for rule_id, query in queries.items()
    ]
    rule_ids = array_compact(array(*matches).cast("array<int>"))
    return doc_trigrams.select("key", rule_ids.alias("rules")).filter(size("rules") > 0)


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return the nested input rows with their scan results in a ``found`` column."""
    queries = {
        rule_id: build_trigram_query(rule.regex) for rule_id, rule in enumerate(rules)
    }
    full_scan_rule_ids = [
        rule_id for rule_id, query in queries.items() if query == MATCH_ALL
    ]
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = materialize(
            build_index(docs, _collect_query_trigrams(indexed_queries)),
            "trigram-postings",
        )
    docs_with_rules = corpus.join_results(
        corpus.nest_rows(docs), find_candidates(index, indexed_queries), "left"
    )
    scan_text = partial(_scan_and_redact_text, tuple(rules), full_scan_rule_ids)
    findings = apply_text_udf(
        scan_text, _FINDINGS_SCHEMA, corpus.string_or_empty("row.text"), col("rules")
    )
    return docs_with_rules.withColumn("found", findings)


class _TrigramSet:
    """A set of encoded trigrams with a fast prefilter on their last two bytes."""

    def __init__(self, trigrams: Collection[bytes]):
        self._codes = frozenset(map(_encode_trigram, trigrams))
        self._endings = np.zeros(1 << 16, bool)
        self._endings[[code & 0xFFFF for code in self._codes]] = True

    def among(self, codes: np.ndarray) -> frozenset[int]:
        return self._codes.intersection(
            codes[self._endings.take(codes & 0xFFFF)].tolist()
        )


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def _collect_query_trigrams(queries: dict[int, TrigramQuery]) -> list[bytes]:
    return sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )


def _distinct_trigrams(wanted: _TrigramSet | None, text: bytes) -> list[int]:
    byte_values = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    codes = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    return list(wanted.among(codes)) if wanted else np.unique(codes).tolist()


def _build_term_predicate(doc_trigrams: Column, term: bytes | TrigramQuery) -> Column:
    if not isinstance(term, TrigramQuery):
        return array_contains(doc_trigrams, _encode_trigram(term))
    predicates = [
        _build_term_predicate(doc_trigrams, subterm) for subterm in term.terms
    ]
    return reduce(operator.and_ if term.needs_all else operator.or_, predicates)


def _scan_and_redact_text(
    rules: Sequence[Rule],
    everywhere: list[int],
    raw: bytes,
    suspected: list[int] | None,
) -> dict:
    text = raw.decode(errors="replace")
    matches = sorted(
        (start, rule_id, end)
        for rule_id in everywhere + (suspected or [])
        for start, end in rules[rule_id].spans(text)
    )
    parts, cursor = [], 0
    for start, _, end in matches:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return {
        "secrets": [
            (rules[rule_id].kind, start, end) for start, rule_id, end in matches
        ],
        "redacted": "".join(parts) + text[cursor:] if matches else None,
    }

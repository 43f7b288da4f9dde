"""Compile a regular expression into a trigram query that every match satisfies.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using Python's built-in
regex parser. A trigram is three UTF-8 bytes with ASCII letters lowercased.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

# Limit on the number of exact strings to enumerate when concatenating subexpressions.
_MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over trigrams and nested queries."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in this query and its nested queries."""
        trigram_sets = [
            term.trigrams() if isinstance(term, TrigramQuery) else {term}
            for term in self.terms
        ]
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(terms: Iterable[bytes | TrigramQuery]) -> TrigramQuery:
    """Return the conjunction (AND) of the terms."""
    return _flatten_terms(True, terms)


def any_of(terms: Iterable[bytes | TrigramQuery]) -> TrigramQuery:
    """Return the disjunction (OR) of the terms."""
    query = _flatten_terms(False, terms)
    return MATCH_ALL if MATCH_ALL in query.terms else query


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Return the pattern's trigram prefilter, or :data:`MATCH_ALL` if no trigram is guaranteed."""
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        return MATCH_ALL
    return _as_query(_analyse_sequence(_parser.parse(pattern.pattern, pattern.flags)))


def _flatten_terms(
    needs_all: bool, terms: Iterable[bytes | TrigramQuery]
) -> TrigramQuery:
    flat_terms = set()
    for term in terms:
        flat_terms |= (
            term.terms
            if isinstance(term, TrigramQuery) and term.needs_all == needs_all
            else {term}
        )
    if len(flat_terms) == 1 and isinstance(
        single_term := next(iter(flat_terms)), TrigramQuery
    ):
        return single_term
    return TrigramQuery(needs_all, frozenset(flat_terms))


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(items: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the sequence's exact match set if it is small, else a query every match satisfies."""
    conjuncts, exact_strings = [], {b""}
    for opcode, argument in items:
        match_info = _analyse_item(opcode, argument)
        if isinstance(match_info, TrigramQuery):
            conjuncts += [exact_strings, match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_item(opcode, argument) -> set[bytes] | TrigramQuery:
    if opcode is op.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {b""}
    if opcode is op.IN:
        return _merge_alternatives([_analyse_item(*member) for member in argument])
    if opcode is op.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is op.SUBPATTERN:
        _, added_flags, _, items = argument
        return MATCH_ALL if added_flags else _analyse_sequence(items)
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, items = argument
        if max_repeats == 1:
            return (
                _analyse_sequence(items)
                if min_repeats
                else _merge_alternatives([{b""}, _analyse_sequence(items)])
            )
        return _as_query(_analyse_sequence(list(items) * min(min_repeats, 3)))
    return MATCH_ALL


def _merge_alternatives(
    alternatives: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if any(isinstance(alternative, TrigramQuery) for alternative in alternatives):
        return any_of(map(_as_query, alternatives))
    return set().union(*alternatives)

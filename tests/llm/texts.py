"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tu sa vé dor ni pel ño gru ßa the ing".split()


def generate_prose(seed, num_words):
    """Generate random words, twelve per line. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    padded_rows = [
        (*row, "web", "en")[:4] if len(row) == 2 else (*row, "en")[:4] for row in rows
    ]
    records = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text, source, lang in padded_rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(partitions)


def make_edge_case_rows():
    """Return edge cases: nulls in each column, blank and very long texts, duplicate rows and ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\v\f "),
        (904, "one"),
        (905, generate_prose("long", 30_000)),
        (906, "Ünï code 😀 İSTANBUL ΟΔΟΣ é \x00nul " + generate_prose("marks", 60)),
        (907, generate_prose("twice", 70)),
        (907, generate_prose("twice", 70)),
        (908, generate_prose("same id", 70)),
        (908, generate_prose("other text", 70)),
        (None, generate_prose("no id", 70)),
        (None, None, None, None),
        (909, generate_prose("no source", 70), None, None),
        (2**63 - 1, generate_prose("largest id", 70)),
        (-(2**63), generate_prose("smallest id", 70)),
    ]


def collect_by_id(df):
    """Collect rows into a dict keyed by ``doc_id``. Assumes the ids are unique."""
    return {row["doc_id"]: row for row in collect_records(df)}


def sort_rows(rows):
    """Tuples in the order that :func:`tests.support.values` gives them."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split(text):
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]

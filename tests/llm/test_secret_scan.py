"""Tests for secret scanning against a brute-force regex scan. All credentials are dummy values."""

import hashlib
import random
import re

import pytest

from dockpulse.llm import corpus, queries, secret_scan
from dockpulse.llm.secret_scan import RULES, Rule
from dockpulse.llm.trigram_query import (
    MATCH_ALL,
    TrigramQuery,
    all_of,
    any_of,
    build_trigram_query,
)
from tests.llm.texts import documents, sort_rows, make_edge_case_rows, generate_prose
from tests.support import collect_records, values

EXAMPLES = {
    "assign": 'Api_KEY" = "made-up-value',
    "access": "AKIA" + "X" * 12,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN EC PRIVATE KEY-----\nAAAA\n-----END EC PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "0" * 12,
    "stripe": "sk_test_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Authorization: Bearer " + "x" * 20,
    "url_login": "postgres://nobody:nothing@",
}
NEAR_MISSES = [
    "token=token: abcdefgh",
    "password = 1234567 secret:\tabcdefghij",
    "paſſword=abcdefghij toKen=abcdefghij",
    "AKIA" + "X" * 11 + " akia" + "x" * 20,
    "a" * 31 + "G" + "A" * 40,
    "😀é secret='" + "ab" * 20 + "' AKIAAKIA" + "1" * 40,
]


def satisfies(text, term):
    if not isinstance(term, TrigramQuery):
        return term in text.encode().lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def compute_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized_spans = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("AKIA[A-Z0-9]+", all_of([b"aki", b"kia"])),
        ("ab(c|de)", any_of([all_of([b"abc"]), all_of([b"abd", b"bde"])])),
        (r"foo\d+bar", all_of([b"foo", b"bar"])),
        ("x{5}", all_of([b"xxx"])),
        ("[0-9a-f]+", MATCH_ALL),
        ("foo|b", MATCH_ALL),
        ("(foo)*", MATCH_ALL),
        ("[^a]bc", MATCH_ALL),
    ],
)
def test_builds_trigram_queries_for_simple_patterns(pattern, expected):
    assert build_trigram_query(re.compile(pattern)) == expected


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth):
        if not depth:
            return rng.choice(
                [*"abBé.", "ab", "bab", "[ab]", "[^a]", "[a-c]", r"\b", "(?!bb)"]
            )
        left = generate_pattern(depth - 1)
        right = generate_pattern(rng.randrange(depth))
        quantifier = rng.choice(["?", "*", "+", "{2}", "{0}", "{1,2}?", "{4,}"])
        return rng.choice(
            [left + right] * 2 + [f"({left}|{right})", f"(?:{right}){quantifier}"]
        )

    texts = ["".join(rng.choices("aabbBcé ", k=rng.randrange(10))) for _ in range(300)]
    num_selective = 0
    for _ in range(600):
        regex = re.compile(generate_pattern(3), rng.choice([0, re.I | re.A]))
        query = build_trigram_query(regex)
        num_selective += query != MATCH_ALL
        assert all(
            satisfies(text, query) for text in texts if regex.search(text)
        ), regex
    assert num_selective > 50


def test_scan_matches_brute_force(spark):
    texts = [
        f"{generate_prose(kind, 30)} {secret} é" for kind, secret in EXAMPLES.items()
    ] + NEAR_MISSES
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts),
        (None, texts[0]),
        (908, texts[1]),
    ]
    rows.append((99, generate_prose("long", 30_000) + " ".join(texts)))
    result = collect_records(secret_scan.scan(documents(spark, rows)))
    expected = [
        (
            doc_id,
            sorted(
                (rule.kind, *span) for rule in RULES for span in rule.spans(text or "")
            ),
        )
        for doc_id, text, *_ in rows
    ]
    spans = [
        (row["doc_id"], sorted(tuple(s.values()) for s in row["secrets"]))
        for row in result
    ]
    assert sort_rows(spans) == sort_rows(expected)
    assert {secret["kind"] for row in result for secret in row["secrets"]} == set(
        EXAMPLES
    )


def test_candidates_must_contain_rule_trigrams(spark):
    docs = documents(
        spark, [(1, "my Token"), (2, "tok ken"), (3, "akia token"), (4, "nothing")]
    )
    queries_by_rule = {
        rule_index: build_trigram_query(RULES[rule_index].regex)
        for rule_index in (0, 1)
    }
    candidates_df = secret_scan.find_candidates(
        secret_scan.build_index(docs), queries_by_rule
    )
    assert values(candidates_df, "key.doc_id", "rules") == [(1, [0]), (3, [0, 1])]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.regex) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("pattern", [r"clé-\d+", r"\S+-\d\d"])
def test_full_index_supports_new_rules(spark, pattern):
    docs = documents(spark, [(1, "la clé-42"), (2, "la clé")])
    result = secret_scan.scan(
        docs, [Rule("own", pattern)], secret_scan.build_index(docs)
    )
    assert values(result, "doc_id", "secrets.start", "secrets.end") == [
        (1, [3], [9]),
        (2, [], []),
    ]


def test_redacts_all_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f"é token={'ab' * 20} and {EXAMPLES['access']}."),
        (2, None),
        (3, "clean"),
    ]
    redacted_df = secret_scan.redact(documents(spark, rows))
    expected_text = "é [REDACTED] and [REDACTED]."
    assert values(redacted_df, "doc_id", "text", "n_chars") == [
        (1, expected_text, len(expected_text)),
        (2, None, None),
        (3, "clean", 5),
    ]


def test_secret_findings_query_matches_reference_for_generic_rules(
    spark, sample_dir, tmp_path
):
    sample_rows = values(corpus.documents(spark, sample_dir), "doc_id", "text")
    rows = sample_rows + [
        (5_000 + n, text) for n, text in enumerate([None, *NEAR_MISSES])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_findings(spark, str(tmp_path))
    expected = [(doc_id, *compute_reference_spans(text or "")) for doc_id, text in rows]
    assert (
        values(result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )

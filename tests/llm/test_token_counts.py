"""Tests for token counts against the reference tokenizer libraries, and for the token count cache."""

import random
import tracemalloc

import pytest
import sentencepiece
import tokenizers

from dockpulse.llm import corpus, queries
from dockpulse.llm.token_counts import Tokenizer, count_tokens
from tests.llm.texts import documents, sort_rows, make_edge_case_rows
from tests.support import values

ROWS = [
    *make_edge_case_rows(),
    (1, "It's <|endoftext|> <|ENDOFTEXT|>x<s> 12,5　\u0085 ́a\x1cb  "),
]


def load_reference_counter(path):
    if path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def by_word(tokenizer_dir):
    return Tokenizer.from_file(tokenizer_dir / "word_bpe_49k.json", by_word=True)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_library(spark, tmp_path, tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(
        tokenizer_dir / name, by_word=name.startswith("word")
    )
    result = count_tokens(documents(spark, ROWS), tokenizer, str(tmp_path))
    reference_counter = load_reference_counter(tokenizer_dir / name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text, *_ in ROWS
    ]
    assert values(result, "doc_id", "n_bytes", "n_tokens") == sort_rows(expected)


def test_per_word_counts_match_full_text_counts(tokenizer_dir, by_word):
    reference_counter = load_reference_counter(tokenizer_dir / "word_bpe_49k.json")
    per_word_counter = by_word.counter()
    fragments = [*" \t\n\v\f\r\x1c\x85\xa0 ̸́'sStΣİ=<|1.é😀한ᅡ", "<|endoftext|>", "'ll"]
    rng = random.Random(0)
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert per_word_counter(text.encode()) == reference_counter(text), text


def test_texts_without_spaces_are_counted_but_not_kept_in_memory(
    tokenizer_dir, by_word
):
    reference_counter = load_reference_counter(tokenizer_dir / "word_bpe_49k.json")
    per_word_counter = by_word.counter()
    texts = [f"{i}{'自転車。' * 200}" for i in range(100)]
    expected = sum(map(reference_counter, texts))
    tracemalloc.start()
    try:
        assert sum(per_word_counter(text.encode()) for text in texts) == expected
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < sum(len(text.encode()) for text in texts) / 4


def test_only_distinct_cache_misses_are_appended(spark, tmp_path, by_word):
    def run(rows):
        result = count_tokens(documents(spark, rows), by_word, str(tmp_path))
        return (
            values(result, "doc_id", "cached"),
            spark.read.parquet(str(tmp_path)).count(),
        )

    assert run([(1, "a b"), (2, " a\n\tb "), (3, "c")]) == (
        [(1, False), (2, False), (3, False)],
        2,
    )
    assert run([(4, "a  b"), (5, "d")]) == ([(4, True), (5, False)], 3)
    assert run([(6, "d")]) == ([(6, True)], 3)


def test_duplicate_rows_are_tokenized_once_per_task(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    class SpyTokenizer(Tokenizer):
        def counter(self):
            return lambda text: calls.add(1) or len(text)

    docs_df = documents(spark, [(1, "a b")] * 25_000 + [(None, "c")] * 3, partitions=1)
    result = count_tokens(docs_df, SpyTokenizer("tokenizers", b""), str(tmp_path))
    assert values(result.groupBy("n_tokens").count(), "*") == [(1, 3), (3, 25_000)]
    assert calls.value == 2


def test_cache_hit_returns_one_row_despite_duplicate_entries(spark, tmp_path, by_word):
    docs_df = documents(spark, [(1, "a b")])
    count_tokens(docs_df, by_word, str(tmp_path / "true"))
    cache_df = spark.read.parquet(str(tmp_path / "true")).selectExpr(
        "content", "99L AS n_tokens"
    )
    cache_df.union(cache_df).write.parquet(
        f"{tmp_path}/forged/tokenizer={by_word.version()}/load=a"
    )
    assert values(count_tokens(docs_df, by_word, f"{tmp_path}/forged"), "n_tokens") == [
        (99,)
    ]


def test_cache_is_isolated_per_tokenizer(spark, tmp_path, tokenizer_dir, by_word):
    docs_df = documents(spark, [(1, "dockpulse")])
    count_tokens(docs_df, by_word, str(tmp_path))
    other_tokenizer = Tokenizer.from_file(tokenizer_dir / "byte_bpe_50k.json")
    assert values(count_tokens(docs_df, other_tokenizer, str(tmp_path)), "cached") == [
        (False,)
    ]


def test_query_counts_tokens_for_every_sample_document(
    spark, sample_dir, tokenizer_dir
):
    reference_counter = load_reference_counter(tokenizer_dir / "word_bpe_49k.json")
    texts = values(corpus.documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (doc_id, n := reference_counter(text), n > 2048) for doc_id, text in texts
    ]
    result = queries.cached_token_counts(spark, sample_dir)
    assert values(result, "doc_id", "n_tokens", "over_limit") == expected

"""Token counting with a content-addressed cache to avoid encoding the same text twice."""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from dockpulse.llm import corpus
from dockpulse.operators.joins import join_group_aggregates
from dockpulse.sources.parquet import append_once, read_folder
from dockpulse.sources.scratch import materialize

TOKEN_CACHE_SCHEMA = (
    StructType().add("content", BinaryType()).add("n_tokens", LongType())
)

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHED_CONTENTS = 100_000
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 64


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary and the library that loads it, serialised to the executors with each task.

    Attributes:
        by_word: Whether the tokenizer splits on ASCII whitespace and discards it. If so, texts that
            differ only in whitespace share a cache entry, and a text's count is the sum of per-word
            counts, which each task memoises. Leave disabled for tokenizers that encode spaces.
    """

    library: str
    vocabulary: bytes = field(repr=False)
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> "Tokenizer":
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path.name} is neither a .json nor a .model file")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes(), by_word)

    def version(self) -> str:
        """Return a hash of the library, settings and vocabulary that determine token counts."""
        config = (
            f"{self.library} {metadata.version(self.library)} by_word={self.by_word}\n"
        )
        return hashlib.sha256(config.encode() + self.vocabulary).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace when doing so cannot change the token count."""
        if not self.by_word:
            return text
        return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))

    def counter(self) -> Callable[[bytes], int]:
        """Load the vocabulary and return a function that counts the tokens in UTF-8 text."""
        if self.library == "sentencepiece":
            encode = sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            ).encode
        else:
            hf_tokenizer = tokenizers.Tokenizer.from_buffer(self.vocabulary)
            hf_tokenizer.no_truncation()
            hf_tokenizer.no_padding()
            encode = partial(hf_tokenizer.encode, add_special_tokens=False)

        def count_text_tokens(text: bytes) -> int:
            return len(encode(text.decode(errors="replace")))

        if not self.by_word:
            return count_text_tokens
        count_word_tokens = _WordTokenCountCache(count_text_tokens).__getitem__
        return lambda text: sum(map(count_word_tokens, text.split()))


class _WordTokenCountCache(dict):
    """A bounded cache of per-word token counts, computed on demand.

    Long words are not cached: in scripts without spaces a word can be a whole paragraph, which
    would exhaust task memory. Frequent words tend to appear early, so the newest quarter of the
    entries is evicted when the cache is full.
    """

    def __init__(self, count: Callable[[bytes], int]):
        self._count = count

    def __missing__(self, word: bytes) -> int:
        num_tokens = self._count(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= _MAX_CACHED_WORDS:
                for _ in range(_MAX_CACHED_WORDS // 4):
                    self.popitem()
            self[word] = num_tokens
        return num_tokens


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Count the tokens in each document, without special tokens, truncation or padding.

    The cache is keyed by tokenizer version and the SHA-256 digest of the normalised text. One text
    is encoded per missing digest, and the new counts are appended atomically. An interrupted run
    therefore adds nothing, and duplicate entries from concurrent runs are harmless.

    Null text is treated as empty and has zero tokens. Duplicate rows and null ids are preserved.
    Texts of any length are read in full, extra columns are ignored, and empty input produces empty
    output.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        cache_dir: A directory accessible to all executors. It need not exist yet and can be shared
            between tokenizers.

    Returns:
        ``key``, ``doc_id``, ``n_bytes``, ``n_tokens``, and ``cached`` (true for cache hits).
    """
    texts_df = corpus.select_with_key(docs)
    content_digest = unhex(sha2(tokenizer.normalised(col("text")), 256)).alias(
        "content"
    )
    num_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests_df = materialize(
        texts_df.select("key", "doc_id", num_bytes, content_digest), "content-digests"
    )

    partition_path = f"{cache_dir}/tokenizer={tokenizer.version()}"
    cache_df = read_folder(
        docs.sparkSession, partition_path, TOKEN_CACHE_SCHEMA
    ).dropDuplicates(["content"])
    distinct_df = digests_df.groupBy("content").agg(
        F.count("*").alias("size"), F.min("key").alias("key")
    )
    lookup_df = materialize(
        distinct_df.join(cache_df, "content", "left"), "looked-up-contents"
    )

    misses_df = lookup_df.filter(isnull("n_tokens")).drop("n_tokens")
    uncached_texts_df = texts_df.join(misses_df, "key").select(
        "content", "size", col("text").cast("binary")
    )
    encoded_df = uncached_texts_df.mapInArrow(
        partial(_count_batch_tokens, tokenizer),
        "content binary, size long, n_tokens long",
    )
    new_counts_df = materialize(encoded_df.distinct(), "new-token-counts")
    append_once(new_counts_df.drop("size"), partition_path, load=uuid.uuid4().hex)

    hits_df = (
        lookup_df.filter(isnotnull("n_tokens"))
        .drop("key")
        .withColumn("cached", lit(True))
    )
    counts_df = hits_df.unionByName(new_counts_df.withColumn("cached", lit(False)))
    doc_counts_df = join_group_aggregates(digests_df, counts_df, ["content"], "key")
    return doc_counts_df.select("key", "doc_id", "n_bytes", "n_tokens", "cached")


def _count_batch_tokens(
    tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens per content digest, skipping recently seen digests.

    Duplicate rows share a join key, so the upstream join returns all of them.
    """
    count_text_tokens, seen_digests = None, set()
    for batch in batches:
        count_text_tokens = count_text_tokens or tokenizer.counter()
        row_indices, counts = [], []
        for row_index, (digest, text) in enumerate(
            zip(batch["content"].to_pylist(), batch["text"])
        ):
            if digest not in seen_digests:
                if len(seen_digests) >= _MAX_CACHED_CONTENTS:
                    seen_digests.clear()
                seen_digests.add(digest)
                row_indices.append(row_index)
                counts.append(count_text_tokens(text.as_py()))
        deduplicated_batch = batch.drop_columns("text").take(
            pa.array(row_indices, pa.int64())
        )
        yield deduplicated_batch.append_column("n_tokens", pa.array(counts, pa.int64()))

"""Exact token counts of a corpus, as a histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and truncation statistics are then derived from the histogram.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sqrt, when

from stockyard.llm.batches import map_texts
from stockyard.llm.running_sums import with_prefix_sums
from stockyard.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Rank files do not store their pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's splitter fails on a run of about a million spaces, so texts of this length or more are split in Python.
_SPLITTER_STACK = 500_000


class Tokenizer:
    """A tokenizer loaded from BPE ranks (.tiktoken), a `tokenizers` file (.json) or a SentencePiece model (.model).

    The default vocabulary is read from the TOKENIZER_DIR directory. Only the driver needs access to the file.
    No special tokens are added, and any that appear in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, split_pattern: str = SPLIT_PATTERN):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}."
            )
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(
                f"{file.name} is not a kind of vocabulary file that can be read."
            )
        self._kind = file.suffix
        self._content = file.read_bytes()
        self._split_pattern = split_pattern
        self._encode = None

    def lengths(self, texts: list[bytes]) -> list[int]:
        self._encode = self._encode or self._load()
        return [len(self._encode(text.decode(errors="replace"))) for text in texts]

    def _load(self) -> Callable[[str], Sequence]:
        """Build the encode function. Imports are lazy, so only the library for this file format must be installed."""
        if self._kind == ".model":
            return (
                import_module("sentencepiece")
                .SentencePieceProcessor(model_proto=self._content)
                .encode
            )
        if self._kind == ".json":
            tokenizer = import_module("tokenizers").Tokenizer.from_buffer(self._content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: tokenizer.encode(text, add_special_tokens=False)
        regex = import_module("regex")
        tiktoken = import_module("tiktoken")
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }

        @cache
        def get_encoder(pattern: str) -> Callable[[str], list[int]]:
            return tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

        def encode(text: str) -> list[int]:
            if len(text) < _SPLITTER_STACK:
                return get_encoder(self._split_pattern)(text)
            matches = regex.finditer(self._split_pattern, text)
            return [
                token for match in matches for token in get_encoder("(?s).+")(match[0])
            ]

        return encode


def with_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text. Null and empty texts count as 0."""
    return docs.withColumn(
        "n_tokens", map_texts(col("text"), tokenizer.lengths, "long")
    )


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct length `n_tokens`. Duplicate rows are counted; an empty corpus returns no rows.

    Each row has the number of `documents`, the suffix sums `documents_at_least` and `tokens_at_least`, the corpus
    totals, the `cumulative_share` of documents up to this length, and the `truncated_tokens` that remain if every
    document is truncated to this length.
    """
    lengths = with_token_counts(docs.select("text"), tokenizer)
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("documents")))
    length = col("n_tokens")
    counts = counts.withColumn("tokens", length * col("documents"))
    suffix_sums = with_prefix_sums(
        counts, [], -floor(sqrt(length)), [-length], ["documents", "tokens"]
    )
    longer_docs = col("documents_before")
    longer_doc_tokens = col("tokens_before")
    return suffix_sums.select(
        "n_tokens",
        "documents",
        (longer_docs + col("documents")).alias("documents_at_least"),
        (longer_doc_tokens + col("tokens")).alias("tokens_at_least"),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
        ((col("documents_total") - longer_docs) / col("documents_total")).alias(
            "cumulative_share"
        ),
        (col("tokens_total") - longer_doc_tokens + length * longer_docs).alias(
            "truncated_tokens"
        ),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return, for each quantile (`share`), the smallest length whose cumulative share of documents reaches it."""
    exploded = histogram.withColumn(
        "share", explode(lit([*quantiles]).cast("array<double>"))
    )
    return (
        exploded.filter("cumulative_share >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the number of truncated documents, lost tokens and remaining tokens for each `context_limit`."""

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            when(col("n_tokens") > col("context_limit"), col(suffix_sum_col)).otherwise(
                0
            )
        )

    truncated_docs = total_above_limit("documents_at_least")
    lost_tokens = total_above_limit("tokens_at_least") - truncated_docs * col(
        "context_limit"
    )
    exploded = histogram.withColumn(
        "context_limit", explode(lit([*limits]).cast("array<long>"))
    )
    return exploded.groupBy("context_limit").agg(
        truncated_docs.alias("cut_documents"),
        lost_tokens.alias("lost_tokens"),
        (F.max("total_tokens") - lost_tokens).alias("truncated_tokens"),
    )

import math
import os
from itertools import product
from pathlib import Path

import pytest
import tokenizers

from stockyard.llm import jobs, token_counts
from stockyard.llm.token_counts import Tokenizer
from tests.support import index_by, load_rows, collect_rows


def vocabulary(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def test_histogram_statistics_match_reference_token_lengths(spark, tiny_data_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary("byte_bpe_50k.json")
    )
    lengths = sorted(
        len(reference_tokenizer.encode(row["text"]))
        for row in load_rows(tiny_data_dir, "documents")
    )
    histogram = jobs.token_length_histogram(spark, tiny_data_dir)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert index_by(
        histogram,
        "n_tokens",
        "documents",
        "documents_at_least",
        "total_tokens",
        "truncated_tokens",
    ) == {
        n: (
            lengths.count(n),
            sum(length >= n for length in lengths),
            sum(lengths),
            count_retained_tokens(n),
        )
        for n in lengths
    }
    quantiles = [0.25, 0.5, 0.999, 1]
    limits = [0, 512, lengths[100], 10**9]
    assert index_by(
        token_counts.length_quantiles(histogram, quantiles), "share", "n_tokens"
    ) == {
        quantile: lengths[math.ceil(quantile * len(lengths)) - 1]
        for quantile in quantiles
    }
    assert index_by(
        token_counts.truncation_stats(histogram, limits),
        "context_limit",
        "cut_documents",
        "truncated_tokens",
    ) == {
        limit: (sum(length > limit for length in lengths), count_retained_tokens(limit))
        for limit in limits
    }


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_all_vocabulary_formats_count_without_special_tokens(name):
    empty, two_words, special = Tokenizer(vocabulary(name)).lengths(
        [b"", b"the world", b"<|endoftext|>"]
    )
    assert (empty, two_words) == (0, 2) and special > 1


@pytest.mark.parametrize("unit", [b" ", b"a", b"\n"])
def test_counts_tokens_in_long_character_runs(unit):
    short, long = Tokenizer().lengths([unit * 2**12 + b"!", unit * 2**21 + b"!"])
    assert long == pytest.approx(short * 2**9, rel=0.01)


def test_long_text_splitter_gives_same_counts_as_default(monkeypatch, tiny_data_dir):
    texts = [
        "".join(parts).encode() for parts in product([*" \n\xa0aÉ7!漢", "'s"], repeat=4)
    ]
    texts += [row["text"].encode() for row in load_rows(tiny_data_dir, "documents")]
    expected = Tokenizer().lengths(texts)
    monkeypatch.setattr(token_counts, "_SPLITTER_STACK", 0)
    assert Tokenizer().lengths(texts) == expected


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        Tokenizer()


def test_edge_case_rows(odd_docs):
    histogram = index_by(
        token_counts.length_histogram(odd_docs, Tokenizer()), "n_tokens", "documents"
    )
    assert (
        histogram == {0: 2, 2: 4, 3: 1, 4: 1, max(histogram): 1}
        and max(histogram) > 140_000
    )
    assert (
        collect_rows(token_counts.length_histogram(odd_docs.limit(0), Tokenizer()))
        == []
    )

"""Winnowing: fingerprint a text by selecting the k-gram with the minimum hash in each sliding window of words.

The selection depends only on the words in the window, so two texts that share a window also share its fingerprint.
See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from stockyard.llm.batches import splitmix64

# A seed holds a fingerprint, its k-gram and as many context words per side as fit in a window, nearest first.
SEEDED_TEXT_SCHEMA = """struct<n_words: long, seeds: array<struct<
    window: int, fingerprint: long, position: int, gram: binary, before: array<binary>, after: array<binary>>>>"""

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def seeds(
    texts: list[bytes],
    window_sizes: Iterable[int],
    ngram_size: int,
    seed_filter: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> list[tuple[int, list[tuple]]]:
    """Return each text's word count and its seeds for all window sizes.

    `seed_filter` takes the window size, the fingerprints and their texts' word counts, and selects the seeds to keep.
    """
    tokens = _TokenizedTexts(texts)
    results = [(n_words, []) for n_words in tokens.counts.tolist()]
    for window_size in window_sizes:
        k = min(ngram_size, window_size)
        positions, fingerprints = tokens.winnow(window_size, k)
        mask = seed_filter(
            window_size, fingerprints, tokens.counts[tokens.owner[positions]]
        )
        for position, fingerprint in zip(
            positions[mask].tolist(), fingerprints[mask].tolist(), strict=True
        ):
            text_index = tokens.owner[position]
            text_start, text_end = tokens.firsts[text_index : text_index + 2].tolist()
            before = tokens.between(
                max(position + k - window_size, text_start), position
            )
            after = tokens.between(position + k, min(position + window_size, text_end))
            gram = b" ".join(tokens.between(position, position + k))
            results[text_index][1].append(
                (
                    window_size,
                    fingerprint,
                    position - text_start,
                    gram,
                    before[::-1],
                    after,
                )
            )
    return results


class _TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch."""

    def __init__(self, texts: list[bytes]):
        self._content = b" ".join([b"", *texts, b" " * 8]).translate(
            _WORD_TRANSLATION_TABLE
        )
        is_word_byte = np.frombuffer(self._content, np.uint8) != 0x20
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.firsts = np.searchsorted(
            self._starts, np.cumsum([0, *[len(text) + 1 for text in texts]])
        )
        self.counts = np.diff(self.firsts)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = self._hash_words()

    def between(self, start: int, end: int) -> list[bytes]:
        return (
            self._content[self._starts[start] : self._ends[end - 1]].split()
            if start < end
            else []
        )

    def winnow(self, window_size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the k-grams that are the leftmost minimum of a window within one text."""
        n_windows = max(len(self._hashes) - window_size + 1, 0)
        gram_hashes = np.zeros(max(len(self._hashes) - k + 1, 0), np.uint64)
        for i in range(k):
            gram_hashes = (
                gram_hashes * _HASH_MULTIPLIER + self._hashes[i : i + len(gram_hashes)]
            )
        gram_hashes = splitmix64(gram_hashes).view(np.int64)

        min_hashes = gram_hashes[:n_windows]
        min_offsets = np.zeros(n_windows, np.int32)
        for i in range(1, window_size - k + 1):
            candidates = gram_hashes[i : i + n_windows]
            min_offsets = np.maximum(
                min_offsets, (candidates < min_hashes) * np.int32(i)
            )
            min_hashes = np.minimum(min_hashes, candidates)
        valid_starts = np.flatnonzero(
            self.owner[:n_windows] == self.owner[window_size - 1 :]
        )
        is_selected = np.zeros(len(gram_hashes), bool)
        is_selected[valid_starts + min_offsets[valid_starts]] = True
        positions = np.flatnonzero(is_selected)
        return positions, gram_hashes[positions]

    def _hash_words(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes. This suffices as matches are verified on the words."""
        uint64_view = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=1
        )
        lengths = (self._ends - self._starts).astype(np.uint64)
        unused_bits = 8 * (8 - np.minimum(lengths, 8))
        prefix = uint64_view[self._starts]
        suffix = uint64_view[np.maximum(self._ends - 8, self._starts)]
        return splitmix64(
            splitmix64((prefix << unused_bits) + lengths) + (suffix << unused_bits)
        )

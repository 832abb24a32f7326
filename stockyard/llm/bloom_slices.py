"""Bit-sliced Bloom filter signatures for a block of documents, stored by bit position instead of by document.

A slice is a bitmap of the documents whose signature has a given bit set. ANDing a term's slices gives all documents
that contain the term, plus a few false positives. A term is inserted once for each frequency tier it reaches, so the
slices also give an upper bound on term frequency. There are no false negatives, and frequency is never underestimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from stockyard.llm.batches import find_run_starts, splitmix64

# Minimum term frequency for each tier. A term that does not match a tier has a frequency below that minimum.
TERM_FREQUENCY_TIERS = (1, 2, 3, 5, 9, 17)
BITS_PER_ENTRY = 16

_NUM_PROBES = 5
_MIN_WIDTH = 64

# Document count and a packed bit matrix with one row per slice.
Shard = tuple[int, bytes]


def compute_signature_widths(
    term_freqs: np.ndarray,
    doc_indices: np.ndarray,
    num_docs: int,
    bits_per_entry: float,
) -> np.ndarray:
    """Return each document's signature width, a power of two that keeps the fill ratio similar across documents."""
    num_entries = np.bincount(
        doc_indices,
        np.searchsorted(TERM_FREQUENCY_TIERS, term_freqs, "right"),
        num_docs,
    )
    return 2 ** np.ceil(
        np.log2(np.maximum(num_entries * bits_per_entry, _MIN_WIDTH))
    ).astype(np.int64)


def build_shards(
    term_hashes: np.ndarray,
    term_freqs: np.ndarray,
    doc_indices: np.ndarray,
    widths: np.ndarray,
) -> Iterator[Shard]:
    """Yield one shard per run of documents with equal signature width. Terms must be sorted by document index."""
    for start, end in pairwise([*find_run_starts(widths).tolist(), len(widths)]):
        term_indices = np.arange(*np.searchsorted(doc_indices, [start, end]))
        width = widths[start]
        bits = np.zeros((end - start, width), bool)
        for tier, min_freq in enumerate(TERM_FREQUENCY_TIERS):
            term_indices = term_indices[term_freqs[term_indices] >= min_freq]
            bits.ravel()[
                (doc_indices[term_indices] - start) * width
                + (_probe_positions(term_hashes[term_indices], tier) & width - 1)
            ] = True
        yield end - start, np.packbits(np.ascontiguousarray(bits.T), axis=1).tobytes()


def count_matching_tiers(shards: list[Shard], term_hashes: np.ndarray) -> np.ndarray:
    """Count consecutive matching tiers for each term and document. A count of 0 guarantees the term is absent."""
    probes = np.stack(
        [
            _probe_positions(term_hashes, tier)
            for tier in range(len(TERM_FREQUENCY_TIERS))
        ]
    )
    shard_counts = []
    for num_docs, bits in shards:
        slices = np.frombuffer(bits, np.uint8).reshape(-1, -(-num_docs // 8))
        bitmap, tier_counts = 0xFF, 0
        for tier_bitmap in np.bitwise_and.reduce(
            slices.take(probes & len(slices) - 1, axis=0), axis=1
        ):
            bitmap = bitmap & tier_bitmap
            tier_counts = tier_counts + np.unpackbits(bitmap)
        shard_counts.append(tier_counts.reshape(len(term_hashes), -1)[:, :num_docs])
    return np.hstack(shard_counts)


def _probe_positions(term_hashes: np.ndarray, tier: int) -> np.ndarray:
    """Compute bit positions by double hashing, one row per probe. Callers must mask them to the signature width."""
    tier_hashes = splitmix64(term_hashes + tier)
    return (
        tier_hashes
        + np.arange(_NUM_PROBES, dtype=np.uint64)[:, None] * (tier_hashes >> 32 | 1)
    ).view(np.int64)

"""Vectorised locality-sensitive line fingerprints that are robust to small edits.

The SimHash has 256 bits. Each feature is a character paired with its position bin (one of sixteen), so a typo changes
one feature rather than a whole word or several n-grams. A character's weights vary smoothly across bins and sum to
zero over all of them. Small shifts therefore have little effect, and a language's frequent letters bias no bit.

A large insertion or deletion at one end shifts every position, as does a single word in a short line. MinHash samples
cover those cases: the minimum 8-gram hashes in the head, middle and tail of the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stockyard.llm.batches import splitmix64

SCHEMA = "struct<simhash: binary, samples: binary>"
SIMHASH_BITS = 256
REGIONS, SAMPLES_PER_REGION = 3, 10

CLASSES, PLACES = 64, 16
# A feature's weight for a bit is the sum, over basis functions, of the value at its bin times its character's sign.
COSINE_BASIS = np.round(
    16 * np.cos(np.pi * np.outer(range(1, 7), np.arange(PLACES) + 0.5) / PLACES)
).astype(np.float32)
_N_SIGNS = len(COSINE_BASIS) * CLASSES * SIMHASH_BITS

_NGRAM_CHARS = 8
# Regions overlap, especially in short lines, so the edits in a near duplicate cannot cover an entire region.
_REGION_PERCENT, _MIN_REGION_GRAMS = 40, 36
_ODD_MULTIPLIERS = (
    splitmix64(np.arange(1, 1 + SAMPLES_PER_REGION, dtype=np.uint64)) | 1
).astype(np.uint32)


def fingerprints(texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    lines = [text.decode(errors="replace") for text in texts]
    return zip(
        map(bytes, compute_simhashes(lines)), map(bytes, samples(lines)), strict=True
    )


def projection_signs() -> np.ndarray:
    """Return the random projection signs, with shape (basis function, character class, bit)."""
    bits = np.unpackbits(
        splitmix64(np.arange(1, 1 + _N_SIGNS // 64, dtype=np.uint64))
        .astype("<u8")
        .view(np.uint8)
    )
    return (bits.astype(np.float32) * 2 - 1).reshape(
        len(COSINE_BASIS), CLASSES, SIMHASH_BITS
    )


def compute_simhashes(lines: list[str]) -> np.ndarray:
    """Return one row of packed SimHash bytes per line. A bit is set if its feature weights sum to more than 0."""
    lengths = np.array([*map(len, lines)])
    bin_sizes = np.diff((np.outer(lengths, range(PLACES + 1)) + PLACES // 2) // PLACES)
    features = (
        np.repeat(np.arange(bin_sizes.size) * CLASSES, bin_sizes.ravel())
        + _to_code_points("".join(lines)) % CLASSES
    )
    counts = np.bincount(features, minlength=len(lines) * PLACES * CLASSES).astype(
        np.float32
    )
    coefficients = COSINE_BASIS @ counts.reshape(-1, PLACES, CLASSES)
    return np.packbits(
        coefficients.reshape(len(lines), -1)
        @ projection_signs().reshape(-1, SIMHASH_BITS)
        > 0,
        axis=1,
    )


def samples(lines: list[str]) -> np.ndarray:
    """Return one row of MinHash samples per line: the low 16 bits of the minimum hash per region and hash function."""
    hashes = _to_code_points((" " * (_NGRAM_CHARS - 1)).join(["", *lines, " "]))
    for offset in (_NGRAM_CHARS // 8, _NGRAM_CHARS // 4, _NGRAM_CHARS // 2):
        hashes = (
            hashes[:-offset] * _ODD_MULTIPLIERS[0] + hashes[offset:]
        ) * _ODD_MULTIPLIERS[1]
        hashes ^= hashes >> 15
    ngram_counts = np.array([*map(len, lines)]) + _NGRAM_CHARS - 1
    widths = np.clip(
        ngram_counts * _REGION_PERCENT // 100, _MIN_REGION_GRAMS, ngram_counts
    )[:, None]
    starts = (np.cumsum(ngram_counts) - ngram_counts)[:, None] + (
        ngram_counts[:, None] - widths
    ) * np.arange(REGIONS) // (REGIONS - 1)
    boundaries = np.stack([starts, starts + widths], axis=-1).ravel()
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, boundaries)[::2]
        for multiplier in _ODD_MULTIPLIERS
    ]
    return np.column_stack(min_hashes).astype("<u2").reshape(len(lines), -1)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

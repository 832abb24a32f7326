"""Random allocation of blocks from several sources to shards, which each shard can compute independently."""

from __future__ import annotations

import numpy as np

from stockyard.llm.batches import splitmix64

_FEISTEL_ROUNDS = 4


def allocate_shard_blocks(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, how many blocks of its quota go to preceding shards and how many to this shard.

    The shards are the leaves of a binary tree. Each node splits its blocks between its two children with the same
    distribution as a full shuffle. The split is seeded per node, so all shards under a node compute the same result
    and the allocations sum to the quotas.
    """
    total, low, high = int(quotas.sum()), 0, n_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = multivariate_hypergeometric(
            quotas, left_capacity, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def multivariate_hypergeometric(
    counts: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `n_draws` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one takes a Bernoulli sample, then adds or removes uniformly
    chosen items to reach the exact size. All items are treated symmetrically, so every subset is equally likely.
    """
    sampled = rng.binomial(counts, n_draws / max(counts.sum(), 1))
    shortfall = n_draws - sampled.sum()
    pool = counts - sampled if shortfall > 0 else sampled
    categories = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(shortfall), replace=False),
        side="right",
    )
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through a keyed pseudorandom permutation of range(size), leaving out-of-range ones unchanged.

    A Feistel network permutes the range up to the next power of four, and is reapplied until the result is in range
    (cycle walking).
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    permuted = positions.astype(np.uint64)
    pending = np.flatnonzero(positions < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(keys[pending] + right * _FEISTEL_ROUNDS + round_idx) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)

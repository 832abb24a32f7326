"""Vectorized SuperMinHash signatures (Ertl, 2017).

As in MinHash, each signature slot holds the minimum value over all elements of the set. Unlike in MinHash, each
element visits the slots in a random permutation and assigns its j-th slot a value in [j, j + 1). This keeps a single
element from dominating many slots by chance, which reduces the variance of the similarity estimate by up to half.
It also allows early termination: once all slots of a set are filled, higher ranks cannot lower any minimum.
"""

from __future__ import annotations

import numpy as np

from stockyard.llm.batches import splitmix64

MAX_SLOTS = 256
EMPTY_SLOT = np.uint64(2**64 - 1)

_FRACTION_BITS = 40
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature row per set of distinct 64-bit hashes.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    """
    elements, set_ids = np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [*map(len, sets)]
    )
    signatures = np.full(len(sets) * n_slots, EMPTY_SLOT)
    empty_counts = np.full(len(sets), n_slots)

    def update_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Update the slot minima and return the indices of the elements whose sets still have empty slots."""
        flat_idx = set_ids * n_slots + slots
        np.minimum.at(signatures, flat_idx, values)
        np.subtract.at(empty_counts, set_ids[signatures[flat_idx] == values], 1)
        return np.flatnonzero(empty_counts[set_ids] > 0)

    # Large sets fill all slots at the first rank, so no permutations need to be allocated for their elements.
    first_slots, values = draw_slot_values(elements, 0, n_slots)
    active = update_slots(first_slots, values)
    # Vectorized Fisher-Yates shuffles. Entries are stored XORed with their index, so all zeros is the identity.
    permutations = np.zeros(len(active) * n_slots, np.uint8)
    offsets = np.arange(len(active)) * n_slots
    permutations[offsets + first_slots[active]] = first_slots[active]
    for rank in range(1, n_slots):
        if not len(active):
            break
        elements, set_ids = elements[active], set_ids[active]
        swap_idx, values = draw_slot_values(elements, rank, n_slots)
        selected_slots = permutations[offsets + swap_idx] ^ swap_idx
        permutations[offsets + swap_idx] = (
            permutations[offsets + rank] ^ swap_idx ^ rank
        )
        active = update_slots(selected_slots, values)
        offsets = offsets[active]
    return signatures.reshape(-1, n_slots)


def draw_slot_values(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's swap index in [rank, n_slots) and its fixed-point value, `rank` plus a random fraction."""
    bits = splitmix64(elements + np.uint64((rank + 1) * _GOLDEN_GAMMA % 2**64))
    swap_idx = rank + (
        (bits >> _FRACTION_BITS) * (n_slots - rank) >> 64 - _FRACTION_BITS
    )
    return (
        swap_idx.view(np.int64),
        bits & (2**_FRACTION_BITS - 1) | rank << _FRACTION_BITS,
    )

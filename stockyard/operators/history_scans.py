"""Vectorized aggregations that scan every peer of an event, computed one block at a time. See `history`.

Each aggregator takes `inputs` sorted by peer group and offset, `first_peer` (the start index of each row's window),
and `rows` (the indices that need a result). Skipped rows get 0 or an empty list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RangeAggregator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Array]


def aggregate_over_peers(
    block: pa.Table,
    keys: Sequence[str],
    window_size: int,
    aggregator: RangeAggregator,
    inputs: pa.Table,
) -> pa.Array:
    """Aggregate the last `window_size` offsets for rows flagged `wanted` in `inputs`, preserving the block's row order."""
    offsets = block["offset_no"].to_numpy()
    # Encode group and offset as one sort key, with gaps large enough that no window spans two groups.
    sort_keys = offsets - offsets.min()
    for key in keys:
        sort_keys = sort_keys + _dictionary_encode(block[key]) * (
            sort_keys.max() + window_size
        )
    sort_indices = np.argsort(sort_keys)
    first_peer = np.searchsorted(
        sort_keys[sort_indices], sort_keys[sort_indices] - (window_size - 1)
    )
    sorted_inputs = inputs.take(sort_indices)
    return aggregator(
        sorted_inputs, first_peer, np.flatnonzero(sorted_inputs["wanted"].to_numpy())
    ).take(np.argsort(sort_indices))


def recent_total(
    inputs: pa.Table, first_peer: np.ndarray, rows: np.ndarray, seconds: int
) -> pa.Array:
    """Sum `amount` over peers whose timestamp is later than the row's timestamp minus `seconds`."""
    timestamps = inputs["micros"].to_numpy()
    amounts = inputs["amount"].to_numpy()
    totals, lag = np.zeros_like(amounts), 0
    while len(rows):
        peer_indices = rows - lag
        totals[rows] += amounts[peer_indices] * (
            timestamps[peer_indices] > timestamps[rows] - seconds * 1_000_000
        )
        rows = rows[peer_indices > first_peer[rows]]
        lag = lag + 1
    return pa.array(totals)


def commonest(
    inputs: pa.Table, first_peer: np.ndarray, rows: np.ndarray, limit: int
) -> pa.Array:
    """Return the peers' `limit` most frequent non-empty `text` values, breaking ties by first occurrence."""
    codes = _dictionary_encode(inputs["text"])
    is_non_empty = pc.not_equal(inputs["text"], "").to_numpy()
    peer_counts = rows + 1 - first_peer[rows]
    row_indices = np.repeat(rows, peer_counts)
    peer_indices = np.arange(peer_counts.sum()) + np.repeat(
        rows + 1 - peer_counts.cumsum(), peer_counts
    )
    row_indices = row_indices[is_non_empty[peer_indices]]
    peer_indices = peer_indices[is_non_empty[peer_indices]]
    _, first_indices, frequencies = np.unique(
        row_indices * len(codes) + codes[peer_indices],
        return_index=True,
        return_counts=True,
    )
    ranked = first_indices[
        np.lexsort((first_indices, -frequencies, row_indices[first_indices]))
    ]
    top_indices = ranked[
        np.arange(len(ranked))
        - np.searchsorted(row_indices[ranked], row_indices[ranked])
        < limit
    ]
    list_offsets = np.searchsorted(
        row_indices[top_indices], np.arange(len(inputs) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, inputs["text"].combine_chunks().take(peer_indices[top_indices])
    )


def quantile(
    inputs: pa.Table,
    first_peer: np.ndarray,
    _: np.ndarray,
    fraction: float,
    min_peers: int,
) -> pa.Array:
    """Return the linearly interpolated quantile of the peers' `amount` for all rows; null with fewer than `min_peers`."""
    amounts = inputs["amount"].to_numpy()
    ends = np.arange(1, len(inputs) + 1)
    position = (ends - first_peer - 1) * fraction
    lower, upper = (
        _range_nth_smallest(amounts, first_peer, ends, round_fn(position))
        for round_fn in (np.floor, np.ceil)
    )
    return pa.array(
        lower + (upper - lower) * (position % 1), mask=ends - first_peer < min_peers
    )


def _range_nth_smallest(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the `n`-th smallest value (zero-based) in each range, at a cost independent of range length.

    Traverses a wavelet matrix: values are stably partitioned by one bit of their rank at a time, and each range
    descends into the side that contains its result.
    """
    unique_values, ranks = np.unique(values, return_inverse=True)
    for bit in reversed(range((len(unique_values) - 1).bit_length())):
        is_low = ranks >> bit & 1 == 0
        low_prefix_counts = np.concatenate([[0], is_low.cumsum()])
        low_count_in_range = low_prefix_counts[ends] - low_prefix_counts[starts]
        is_target_high = n >= low_count_in_range
        n = n - is_target_high * low_count_in_range
        starts, ends = (
            np.where(
                is_target_high,
                low_prefix_counts[-1] + bound - low_prefix_counts[bound],
                low_prefix_counts[bound],
            )
            for bound in (starts, ends)
        )
        ranks = np.concatenate([ranks[is_low], ranks[~is_low]])
    return unique_values[ranks[starts]]


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.dictionary_encode(values.combine_chunks())
        .indices.to_numpy()
        .astype(np.int64)
    )

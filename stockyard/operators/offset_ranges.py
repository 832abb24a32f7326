"""Streaming state for `redeliveries`: the offsets seen in one block, stored as sorted, disjoint, non-adjacent ranges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE = "firsts array<int>, lasts array<int>"
PLACE, IS_COPY = "_place", "is_copy"


def mark_copies(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Flag duplicates by replacing each row's offset within its block (`PLACE`) with `IS_COPY`, true if already seen.

    Only one frame is held in memory at a time.
    """
    starts, ends = (
        np.array(bounds, np.int64) for bounds in state.getOption or ([], [])
    )
    for frame in frames:
        offsets, first_indices = np.unique(frame.pop(PLACE), return_index=True)
        is_new = np.searchsorted(starts, offsets, "right") == np.searchsorted(
            ends, offsets, "left"
        )
        if is_new.any():
            starts, ends = _merge_offsets_into_ranges(starts, ends, offsets[is_new])
            state.update((starts.tolist(), ends.tolist()))
        yield frame.assign(
            **{IS_COPY: ~np.isin(np.arange(len(frame)), first_indices[is_new])}
        )


def _merge_offsets_into_ranges(
    starts: np.ndarray, ends: np.ndarray, new_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.union1d(starts, new_offsets)
    ends = np.union1d(ends, new_offsets)
    is_gap = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]

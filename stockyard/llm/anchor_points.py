"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor points of a covering code.

Every bit string is within the covering radius of an anchor, called its home anchor. By the triangle inequality, its
neighbours are within that radius plus the distance threshold of the same anchor. Each fingerprint is therefore
replicated to all anchors within that distance, and each anchor compares its home fingerprints with all it receives.

A code over all 64 bits would need thousands of replicas per fingerprint. However, neighbours differ by at most half
the threshold in one of their two halves, so the code is applied to each half separately. It is the perfect Hamming
code on 31 bits of each half, with covering radius 1. At threshold 3, the average replication factor is 31, across
2^27 anchors.

See Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy Joins Using MapReduce" (2012).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from stockyard.llm.batches import map_batches, ranges, find_run_starts
from stockyard.session import materialize

TILE_ROWS = 4096

_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7
_COMPARISON_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that connect all pairs within `max_distance`.

    Each anchor emits at most one edge per fingerprint rather than every matching pair, which yields the same
    connected components. To handle skew, an anchor with more than `tile_rows` fingerprints is split into tiles of
    about that size, and each pair of tiles is compared in its own cell.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {_MAX_DISTANCE} bits.")
    replicated_df = _explode_by_anchor(
        fingerprints_df, _COVERING_RADIUS + max_distance // 2
    )
    skewed_anchors_df = materialize(
        replicated_df.groupBy("anchor").count().filter(col("count") > tile_rows)
    )
    num_tiles = coalesce(ceil(col("count") / tile_rows), lit(1))
    tile_id = pmod(xxhash64("fingerprint"), num_tiles)
    cell_id = xxhash64(
        "anchor", least(tile_id, "other_tile"), greatest(tile_id, "other_tile")
    )
    cells_df = (
        replicated_df.join(skewed_anchors_df, "anchor", "left")
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .select(cell_id.alias("cell"), "fingerprint", "is_home")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _build_spanning_forest(*columns, max_distance)
            for columns in _rebatch_by_cell(batches)
        )

    return map_batches(cells_df, find_partition_edges, "a long, b long")


def _explode_by_anchor(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Emit one row per fingerprint and `anchor` within `radius` bits of either half of the fingerprint."""
    halves = [
        shiftright("fingerprint", shift).bitwiseAND(2**_CODE_BITS - 1)
        for shift in (0, 32)
    ]
    flip_masks = from_json(
        lit(json.dumps(_bit_flips_by_syndrome(radius))), "array<array<long>>"
    )
    return (
        fingerprints_df.select(
            "fingerprint", posexplode(array(*halves)).alias("half_no", "half")
        )
        .withColumn("flip", explode(flip_masks[_syndrome(col("half"))]))
        .select(
            (col("half").bitwiseXOR(col("flip")) * 2 + col("half_no")).alias("anchor"),
            "fingerprint",
            (bit_count("flip") <= _COVERING_RADIUS).alias("is_home"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of the set bits. Anchors have syndrome 0."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(masks)
    )


def _bit_flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most `radius` bits that map a word with it to an anchor."""
    flip_masks = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flip_masks


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Regroup batches sorted by cell into NumPy columns so that no cell spans two batches."""
    remainder = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if remainder is not None:
            columns = [
                np.concatenate(parts) for parts in zip(remainder, columns, strict=True)
            ]
        last_cell_start = np.searchsorted(columns[0], columns[0][-1])
        yield [column[:last_cell_start] for column in columns]
        remainder = [column[last_cell_start:] for column in columns]
    if remainder is not None:
        yield remainder


def _build_spanning_forest(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    is_home: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    home_indices = np.flatnonzero(is_home)
    bits = fingerprints.view(np.uint64)
    cell_starts = np.searchsorted(cell_ids, cell_ids[home_indices])
    cell_sizes = (
        np.searchsorted(cell_ids, cell_ids[home_indices], side="right") - cell_starts
    )
    roots = np.arange(len(cell_ids))
    for chunk in np.split(
        np.arange(len(home_indices)),
        find_run_starts(np.cumsum(cell_sizes) // _COMPARISON_BATCH_SIZE)[1:],
    ):
        left = np.repeat(home_indices[chunk], cell_sizes[chunk])
        right = ranges(cell_starts[chunk], cell_sizes[chunk])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_pairs(roots, left[is_match], right[is_match])
    non_root_indices = np.flatnonzero(fingerprints != fingerprints[roots])
    return fingerprints[non_root_indices], fingerprints[roots[non_root_indices]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach the larger root of each pair to the smaller, then compress paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

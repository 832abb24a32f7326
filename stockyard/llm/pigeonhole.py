"""Similarity join of fingerprints on blocking keys, each made of a few fingerprint blocks.

Good recall needs over a thousand keys, far too many to shuffle on. Many keys share a prefix, however, so each line is
shuffled once per prefix (a blocking pass, identified by the `route` column), and the task that receives a bucket sorts
it by each key's remaining blocks. Larger inputs use longer prefixes, and skewed buckets are split into tiles that are
compared pairwise, one cell per pair of tiles. Neither changes which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stockyard.llm.batches import (
    rebatch,
    map_batches,
    ranges,
    find_run_starts,
    splitmix64,
)
from stockyard.llm.union_find import DisjointSets

TILE_ROWS = 1 << 18

_ROW_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16
_ROW_BITS = 22
_SAMPLES_PER_TILE = 1024


@dataclass(frozen=True)
class BlockingKeys:
    """Blocking keys and distance threshold for a fingerprint `column`.

    Two lines match if they agree on all blocks of some key and differ in at most `max_distance` bits or blocks.
    """

    column: str
    block_type: str
    keys: Sequence[tuple[int, ...]]
    max_distance: int
    counts_bits: bool

    def routes(self, n_lines: int, tile_rows: int) -> Iterator[BlockingPass]:
        """Yield one pass per key prefix, using the shortest prefix length whose average bucket fits in a tile.

        Each extra block multiplies the number of passes, and so of shuffles, which costs more than tiling the
        larger buckets.
        """
        prefix_length, block_cardinality = 1, 256 ** np.dtype(self.block_type).itemsize
        while n_lines > tile_rows * block_cardinality**prefix_length:
            prefix_length += 1
        for prefix, keys in groupby(sorted(self.keys), lambda key: key[:prefix_length]):
            yield BlockingPass(self, prefix, [key[prefix_length:] for key in keys])


@dataclass(frozen=True)
class BlockingPass:
    of: BlockingKeys
    lead: tuple[int, ...]
    rests: Sequence[tuple[int, ...]]

    def as_sql(self, pass_id: int) -> str:
        width = np.dtype(self.of.block_type).itemsize
        column = self.of.column
        prefix_sql = "".join(
            f", substring({column}, {block * width + 1}, {width})"
            for block in self.lead
        )
        return f"struct({pass_id} AS route, xxhash64({pass_id}{prefix_sql}) AS bucket, {column} AS bits)"


def find_skewed_buckets(
    lines: DataFrame, passes: Sequence[tuple[int, BlockingPass]], tile_rows: int
) -> DataFrame:
    """Return each `bucket` that needs multiple `tiles`. The count only affects task size, so a sample is enough."""
    step = max(tile_rows // _SAMPLES_PER_TILE, 1)
    counts = (
        _explode_by_pass(lines.filter(xxhash64("line", lit(step)) % step == 0), passes)
        .groupBy("bucket")
        .count()
    )
    return counts.select(
        "bucket", ceil(col("count") * step / tile_rows).alias("tiles")
    ).filter("tiles > 1")


def find_near_pairs(
    lines: DataFrame,
    passes: Sequence[tuple[int, BlockingPass]],
    skewed_buckets: DataFrame,
    min_length_ratio: float,
    spanning: bool,
) -> DataFrame:
    """Return the matching pairs `a` < `b` of `line` ids that have a different `group` and a similar `length`.

    A pair may appear once per pass. With `spanning`, each task emits only a spanning forest of its matches, so it
    returns fewer pairs than it has lines.
    """
    num_tiles = coalesce("tiles", lit(1))
    own_tile = pmod(xxhash64("line"), num_tiles)
    cell = xxhash64(
        "bucket", least(own_tile, "other_tile"), greatest(own_tile, "other_tile")
    )
    cells = (
        _explode_by_pass(lines, passes)
        .join(skewed_buckets, "bucket", "left")
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .select("route", cell.alias("cell"), "line", "group", "length", "bits")
        .repartition("cell")
        .sortWithinPartitions("route", "cell")
    )
    passes_by_id = dict(passes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows in _rebatch_by_cell(batches):
            yield from _NearPairSearch(
                rows, passes_by_id[rows["route"][0].as_py()], min_length_ratio, spanning
            ).pairs()

    return map_batches(cells, search_partition, "a long, b long")


def _explode_by_pass(
    lines: DataFrame, passes: Sequence[tuple[int, BlockingPass]]
) -> DataFrame:
    structs_sql = ", ".join(
        blocking_pass.as_sql(pass_id) for pass_id, blocking_pass in passes
    )
    return lines.selectExpr("line", "group", "length", f"inline(array({structs_sql}))")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that each table holds a single pass and no cell is split across tables."""
    pending = []
    for rows in rebatch(batches, _ROW_BATCH_SIZE):
        rows = pa.concat_tables([*pending, rows])
        boundaries = sorted(
            {
                *find_run_starts(rows["route"].to_numpy()),
                find_run_starts(rows["cell"].to_numpy())[-1],
            }
        )
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        pending = [rows[boundaries[-1] :]]
    yield from pending


class _NearPairSearch:
    """Finds matches in a batch of cells from one pass. Rows are sorted by length, as is every run of equal keys."""

    def __init__(
        self,
        rows: pa.Table,
        blocking_pass: BlockingPass,
        min_length_ratio: float,
        spanning: bool,
    ):
        rows = rows.sort_by("length")
        self._route = blocking_pass
        self._min_length_ratio = min_length_ratio
        self._spanning = spanning
        self._cell, self._line, self._length = (
            rows[name].to_numpy() for name in ("cell", "line", "length")
        )
        self._blocks = np.frombuffer(
            b"".join(rows["bits"].to_numpy()), blocking_pass.of.block_type
        ).reshape(len(rows), -1)
        groups, self._group = np.unique(rows["group"].to_numpy(), return_inverse=True)
        self._joined = DisjointSets(len(groups))

    def pairs(self) -> Iterator[np.ndarray]:
        buffer = [np.empty((2, 0), np.int64)]
        n_buffered = 0
        for key_index, packed_keys in enumerate(self._sorted_keys()):
            for a, b in self._within_runs(packed_keys):
                is_new = (
                    slice(None)
                    if self._spanning
                    else ~self._share_key(a, b, self._route.rests[:key_index])
                )
                buffer.append(
                    np.sort([self._line[a[is_new]], self._line[b[is_new]]], axis=0)
                )
                if (n_buffered := n_buffered + len(a)) >= _PAIR_BATCH_SIZE:
                    yield np.hstack(buffer)
                    buffer, n_buffered = buffer[:1], 0
        yield np.hstack(buffer)

    def _sorted_keys(self) -> Iterator[np.ndarray]:
        """Yield, for each key, a sorted array with the key hash in the high bits and the row index in the low bits.

        Rows that do not even share the key's prefix with another group are pruned first.
        """
        used_blocks = {block for suffix in self._route.rests for block in suffix}
        block_hashes = {
            block: splitmix64(self._blocks[:, block] + np.uint64(block + 1 << 16))
            << _ROW_BITS
            for block in used_blocks
        }
        base_keys = self._cell.view(np.uint64) << _ROW_BITS | np.arange(
            len(self._cell), dtype=np.uint64
        )
        for shared_blocks, suffixes in groupby(
            self._route.rests, lambda suffix: suffix[:-1]
        ):
            prefix_keys = sum(
                (block_hashes[block] for block in shared_blocks), base_keys
            )
            rows = _find_cross_group_candidates(prefix_keys, self._group)
            prefix_keys = prefix_keys[rows]
            groups = self._group[rows]
            for suffix in suffixes:
                packed_keys = sum(
                    (block_hashes[block][rows] for block in suffix[-1:]), prefix_keys
                )
                yield np.sort(
                    packed_keys[_find_cross_group_candidates(packed_keys, groups)]
                )

    def _within_runs(
        self, packed_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matching pairs within each run of equal keys.

        Adjacent rows are compared first, which connects a cluster of near duplicates. Rows that are still in
        different components are then compared pairwise.
        """
        adjacent = np.flatnonzero(packed_keys[1:] ^ packed_keys[:-1] < 1 << _ROW_BITS)
        if not len(adjacent):
            return
        rows = (packed_keys & (1 << _ROW_BITS) - 1).view(np.int64)
        adjacent = adjacent[self._have_like_lengths(rows[adjacent], rows[adjacent + 1])]
        unmerged = adjacent[
            self._party(rows[adjacent]) != self._party(rows[adjacent + 1])
        ]
        if not len(unmerged):
            return
        yield from self._near(rows[unmerged], rows[unmerged + 1])

        starts = find_run_starts(adjacent - np.arange(len(adjacent)))
        sizes = np.diff(starts, append=len(adjacent)) + 1
        starts = adjacent[starts]
        is_unresolved = (sizes > 2) & (
            np.searchsorted(unmerged, starts)
            < np.searchsorted(unmerged, starts + sizes)
        )
        starts = starts[is_unresolved]
        sizes = sizes[is_unresolved]
        if not len(sizes):
            return
        members = rows[ranges(starts, sizes)]
        components = np.repeat(starts << _ROW_BITS, sizes) | self._party(members)
        order = np.argsort(components)
        members = members[order]
        components = components[order]
        component_ends = np.searchsorted(components, components, "right")
        n_pairs = np.repeat(np.cumsum(sizes), sizes) - component_ends
        for chunk in np.split(
            np.arange(len(members)),
            find_run_starts(np.cumsum(n_pairs) // _PAIR_BATCH_SIZE)[1:],
        ):
            a = np.repeat(members[chunk], n_pairs[chunk])
            b = members[ranges(component_ends[chunk], n_pairs[chunk])]
            has_similar_length = self._have_like_lengths(a, b)
            yield from self._near(a[has_similar_length], b[has_similar_length])

    def _party(self, rows: np.ndarray) -> np.ndarray:
        """Return the union-find root of each row's group, given the merges made so far in this search."""
        return self._joined.find(self._group[rows])

    def _share_key(
        self, a: np.ndarray, b: np.ndarray, suffixes: Sequence[tuple[int, ...]]
    ) -> np.ndarray:
        is_equal = self._blocks[a] == self._blocks[b]
        return (
            is_equal[:, np.array(suffixes)].all(axis=2).any(axis=1)
            if suffixes
            else np.zeros(len(a), bool)
        )

    def _have_like_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            self._length[np.minimum(a, b)] + 1e-6
            >= self._min_length_ratio * self._length[np.maximum(a, b)]
        )

    def _near(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = self._route.of
        differences = self._blocks.take(a, axis=0) ^ self._blocks.take(b, axis=0)
        distances = (
            np.bitwise_count(differences.view(np.uint64))
            if keys.counts_bits
            else differences > 0
        ).sum(axis=1)
        matches = np.flatnonzero(distances <= keys.max_distance)
        if self._spanning and len(matches):
            matches = matches[
                self._joined.union(self._group[a[matches]], self._group[b[matches]])
            ]
        if len(matches):
            yield a[matches], b[matches]


def _find_cross_group_candidates(
    packed_keys: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the indices of keys that occur in multiple groups, plus a few false positives. Far cheaper than a sort."""
    slot_bits = len(packed_keys).bit_length() + 3
    slots = (packed_keys >> 64 - slot_bits).view(np.int64)
    last_group = np.empty(1 << slot_bits, np.int32)
    is_shared = np.zeros(1 << slot_bits, bool)
    last_group[slots] = groups
    is_shared[slots[last_group[slots] != groups]] = True
    return np.flatnonzero(is_shared[slots])

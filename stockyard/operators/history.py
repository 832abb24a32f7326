"""Sliding windows over an event's history: the last 1000 offsets of its topic partition, including the event itself.

A topic has few partitions and items and actions can be skewed, so none of them is a suitable window key on its own.
Instead, the log is split into blocks of offsets, each overlapping the preceding 999 offsets. Every history
then fits within one block of bounded size, and all windows share a single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from stockyard.operators import history_scans
from stockyard.operators.history_scans import aggregate_over_peers
from stockyard.session import get_rows_per_task, get_default_num_tasks

# Pickle `history_scans` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(history_scans)

HISTORY_OFFSETS = 1000
# Keep each block, including its overlap, under 4096 rows, where Spark windows switch to a spillable buffer.
BLOCK_OFFSETS = 4096 - HISTORY_OFFSETS

_BLOCK, _TASK = "_block", "_task"
# A task buffers its rows once per distinct window sort order, so it gets a fraction of the usual row budget.
_SHARE_OF_TASK = 0.25


def partition_into_blocks(events: DataFrame) -> DataFrame:
    """Partition deduplicated events into overlapping blocks. Call `drop_overlap_rows` after applying the windows.

    Blocks are counted first so that a longer log increases the number of tasks rather than their size.
    """
    offset = col("offset_no")
    rows_per_task = get_rows_per_task(events.sparkSession) * _SHARE_OF_TASK
    num_blocks = events.select("partition_no", _block_start(offset)).distinct().count()
    num_tasks = math.ceil(
        num_blocks / max(rows_per_task // (BLOCK_OFFSETS + HISTORY_OFFSETS), 1)
    )
    block_starts = sequence(
        _block_start(offset),
        _block_start(offset + (HISTORY_OFFSETS - 1)),
        lit(BLOCK_OFFSETS),
    )
    blocked = events.withColumn(_BLOCK, explode(block_starts)).withColumn(
        _TASK, _assign_block_to_task(max(num_tasks, 1))
    )
    if num_tasks > get_default_num_tasks(events.sparkSession):
        return blocked.repartitionById(num_tasks, _TASK)
    return blocked.repartition(_BLOCK, "partition_no")


def drop_overlap_rows(blocked: DataFrame) -> DataFrame:
    return blocked.where(_is_in_own_block()).drop(_BLOCK, _TASK)


def in_order(*keys: str) -> WindowSpec:
    """Return a window partitioned by block and `keys`, ordered by offset."""
    return Window.partitionBy(_BLOCK, "partition_no", _TASK, *keys).orderBy("offset_no")


def peers(*keys: str) -> WindowSpec:
    """Return a sliding window over an event's peers: the events in its history with the same `keys`."""
    return in_order(*keys).rangeBetween(1 - HISTORY_OFFSETS, 0)


def sum_over_peers(int_column: Column, *keys: str) -> Column:
    """Sum integers over `peers` as the difference of two running sums, since Spark rescans a sliding frame per row."""
    cumulative_window = in_order(*keys).rangeBetween(Window.unboundedPreceding, 0)
    expired_window = in_order(*keys).rangeBetween(
        Window.unboundedPreceding, -HISTORY_OFFSETS
    )
    return F.sum(int_column).over(cumulative_window) - coalesce(
        F.sum(int_column).over(expired_window), lit(0)
    )


def peer_count(*keys: str, where: Column | None = None) -> Column:
    return sum_over_peers(lit(1) if where is None else where.cast("int"), *keys)


@dataclass(frozen=True)
class PeerScan:
    """A `history_scans` aggregation (`figure`) over the peers' `inputs`, computed for events where `wanted` is true.

    A window could collect each event's peers into a list instead, but for a hot item that creates hundreds of
    boxed values per row and is several times slower than a vectorized scan of the block.
    """

    keys: Sequence[str]
    inputs: Mapping[str, Column]
    wanted: Column
    figure: history_scans.RangeAggregator
    data_type: DataType


def with_scans(blocked: DataFrame, scans: Mapping[str, PeerScan]) -> DataFrame:
    """Add one column per scan. Call this after all window functions to avoid an extra shuffle."""
    if not scans:
        return blocked
    schema = StructType(
        [
            *blocked.schema,
            *[StructField(n, scan.data_type) for n, scan in scans.items()],
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    original_columns = blocked.columns
    window_size = HISTORY_OFFSETS
    input_columns, scan_specs = {}, {}
    for name, scan in scans.items():
        inputs = {
            **scan.inputs,
            "wanted": (_is_in_own_block() & scan.wanted).eqNullSafe(True),
        }
        input_columns |= {
            f"_{name}_{input_name}": column for input_name, column in inputs.items()
        }
        scan_specs[name] = scan.keys, scan.figure, list(inputs)

    def scan_block(block: pa.Table) -> pa.Table:
        result = block.select(original_columns)
        for name, (keys, aggregator, input_names) in scan_specs.items():
            inputs = pa.table(
                {
                    input_name: block[f"_{name}_{input_name}"]
                    for input_name in input_names
                }
            )
            result = result.append_column(
                name, aggregate_over_peers(block, keys, window_size, aggregator, inputs)
            )
        return result.cast(arrow_schema)

    return (
        blocked.withColumns(input_columns)
        .groupBy(_BLOCK, "partition_no", _TASK)
        .applyInArrow(scan_block, schema)
    )


def _assign_block_to_task(num_tasks: int) -> Column:
    """Assign consecutive blocks to tasks round-robin, since hash partitioning would overload some tasks.

    Each round starts at a hashed task index, so that regularly spaced blocks are also distributed evenly.
    """
    block_index = f"({_BLOCK} div {BLOCK_OFFSETS})"
    return expr(
        f"int(pmod({block_index} + hash(partition_no, {block_index} div {num_tasks}), {num_tasks}))"
    )


def _is_in_own_block() -> Column:
    return col(_BLOCK) == _block_start(col("offset_no"))


def _block_start(offset: Column) -> Column:
    return offset - pmod(offset, lit(BLOCK_OFFSETS))

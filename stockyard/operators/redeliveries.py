"""Deduplicate redelivered stream messages, however late they arrive, and report which offsets were consumed.

A watermark would evict messages that may still be redelivered, and `dropDuplicates` keeps one state row per message
forever. Because offsets are consecutive, the state here stores offset ranges instead: one row per block of a
partition's offsets, which collapses to a single range once the block has no gaps. A high-volume partition spans many
blocks, so it is spread across many state groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from stockyard.functions.packing import packed, unpack_field_sql
from stockyard.operators import offset_ranges
from stockyard.operators.offset_ranges import IS_COPY, PLACE
from stockyard.operators.ordering import OrderedGroups, max_before

# Pickle the state function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(offset_ranges)

BLOCK_BITS = 14


def offset_block(offset: Column | str) -> Column:
    return shiftright(offset, BLOCK_BITS)


def mark_duplicates(stream: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Add an `is_copy` duplicate flag, which is false for exactly one row per message position.

    The last of `position_columns` is a sequential integer offset, and the others identify its partition. The stream
    must have a flat schema.
    """
    *partition_keys, offset = position_columns
    packed_stream = stream.selectExpr(
        *[f"{packed(field)} AS `{field.name}`" for field in stream.schema],
        f"shiftright({offset}, {BLOCK_BITS}) AS _block",
        f"coalesce({offset} & {2**BLOCK_BITS - 1}, 0) AS {PLACE}",
    )
    output_schema = ", ".join(
        [
            *[f"`{name}` binary" for name in stream.columns],
            "_block long",
            f"{IS_COPY} boolean",
        ]
    )
    marked_stream = packed_stream.groupBy(
        *partition_keys, "_block"
    ).applyInPandasWithState(
        offset_ranges.mark_copies,
        output_schema,
        offset_ranges.STATE,
        "append",
        "NoTimeout",
    )
    return marked_stream.selectExpr(
        *[f"{unpack_field_sql(f, f'`{f.name}`')} AS `{f.name}`" for f in stream.schema],
        IS_COPY,
    )


def deduplicate_stream(stream: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Drop duplicate messages from the stream. See `mark_duplicates` for the arguments."""
    return mark_duplicates(stream, position_columns).where(~col(IS_COPY)).drop(IS_COPY)


def to_offset_ranges(deliveries: DataFrame) -> DataFrame:
    """Convert each row of the message log to a single-offset range."""
    offset_bounds = ("offset_no AS first_offset", "offset_no AS last_offset")
    arrival_bounds = ("broker_time AS first_arrival", "broker_time AS last_arrival")
    return deliveries.selectExpr(
        "topic", "partition_no", *offset_bounds, "1L AS deliveries", *arrival_bounds
    )


def merge_ranges(ranges: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges. `missing_before` counts the offsets missing since the previous range."""
    aggregates = [
        F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]
    first_offset = col("first_offset")
    gap = first_offset - col("covered_to") - 1
    new_range_start = when(coalesce(gap > 0, lit(True)), first_offset)
    ordered_ranges = (
        OrderedGroups.of(
            ranges.groupBy(*partition_keys, "first_offset").agg(*aggregates),
            partition_keys,
            ["first_offset"],
        )
        .with_running(covered_to=max_before(col("last_offset")))
        .with_running(earlier_start=max_before(new_range_start))
    )
    merged_start = coalesce(new_range_start, "earlier_start").alias("first_offset")
    return ordered_ranges.rows.groupBy(*partition_keys, merged_start).agg(
        *aggregates, F.max(when(gap > 0, gap)).alias("missing_before")
    )


def compute_offset_coverage(ranges: DataFrame) -> DataFrame:
    """Return the contiguous ranges of consumed offsets per topic partition, with message and redelivery counts."""
    message_count = col("last_offset") - col("first_offset") + 1
    return merge_ranges(ranges, ["topic", "partition_no"]).select(
        *("topic", "partition_no", "first_offset", "last_offset"),
        message_count.alias("message_count"),
        (col("deliveries") - message_count).alias("redeliveries"),
        *("first_arrival", "last_arrival", "missing_before"),
    )

"""Skew-safe row numbers and running aggregates over groups of any size.

A window function processes an entire group in one task. This module splits groups into consecutive slices instead:
one window runs within each slice, and a second window over per-slice aggregates carries over the earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from stockyard.session import checkpoint, get_rows_per_task, spread

_GROUP = "_of_group"
_SLICE = "_slice"
_PLACE = "_place"
# Spark's window operator holds this many rows without a spillable buffer, so smaller slices would gain nothing.
_MIN_SLICE_ROWS = 4096

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def per_slice(self) -> Column:
        if self.aggregate is _last:
            return max_by(self.value, when(self.value.isNotNull(), col(_PLACE)))
        return self.aggregate(self.value)

    def from_other_slices(self, partial: Column, window: WindowSpec) -> Column:
        return (
            _add(self.over(partial, window), -partial)
            if self.whole_group
            else self.over(partial, window)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows in the group. The first row gets 0."""
    return RunningAggregate(value, F.sum, _add)


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null `value` from the preceding rows in the group."""
    return RunningAggregate(value, _last, coalesce)


def group_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add, whole_group=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a total ordering within each group. Construct with `of` or `in_spans`."""

    _rows: DataFrame
    _border_groups: DataFrame | None = None
    _tasks: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> OrderedGroups:
        """Range-partition the rows, then split each partition into task-sized slices.

        Only the first group in a slice can have started in an earlier slice.
        """
        rows_per_slice = max(get_rows_per_task(df.sparkSession), _MIN_SLICE_ROWS)
        helper_columns = {_GROUP: _group(keys), _PLACE: monotonically_increasing_id()}
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        # Checkpoint so that every downstream read sees the same sampled range boundaries.
        sliced_df = checkpoint(sorted_df.withColumns(helper_columns)).withColumn(
            _SLICE, _slice_start_id(rows_per_slice)
        )
        boundary_groups = sliced_df.filter(col(_PLACE) == col(_SLICE)).select(_GROUP)
        return cls(sliced_df, boundary_groups, sliced_df.count() // rows_per_slice)

    @classmethod
    def in_spans(
        cls, df: DataFrame, keys: Sequence[str], sort_key: Column, span: int
    ) -> OrderedGroups:
        """Slice a numeric `sort_key` into ranges of width `span`, without sampling.

        Each group must have only a small number of rows in any one range.
        """
        return cls(
            df.withColumns(
                {_GROUP: _group(keys), _SLICE: floor(sort_key / span), _PLACE: sort_key}
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_GROUP, _SLICE, _PLACE)

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate. Chained calls can reference columns added by earlier calls."""
        slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_PLACE)
        running_columns = [
            agg.merge(agg.over(agg.value, slice_window), col(f"_carried_{name}")).alias(
                name
            )
            for name, agg in aggregates.items()
        ]
        df = self._rows.join(self._carried(aggregates), [_GROUP, _SLICE], "left")
        # Repartition only once; chained calls reuse the partitioning.
        df = spread(df, self._tasks, _GROUP, _SLICE) if self._tasks else df
        return replace(
            self, _rows=df.select(*self._rows.columns, *running_columns), _tasks=0
        )

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry-over from the other slices of its group.

        Range partitioning yields at most two rows per slice, so that result is small enough to broadcast.
        """
        df = self._rows
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        if self._border_groups is not None:
            df = df.join(broadcast(self._border_groups), _GROUP, "left_semi")
        partials = df.groupBy(_GROUP, _SLICE).agg(
            *[agg.per_slice().alias(name) for name, agg in aggregates.items()]
        )
        carry_columns = [
            agg.from_other_slices(col(name), group_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        carry_df = partials.select(_GROUP, _SLICE, *carry_columns)
        return carry_df if self._border_groups is None else broadcast(carry_df)


@dataclass(frozen=True)
class SingleTaskGroups:
    """A variant of `OrderedGroups` for groups known to fit in one task. Needs no sampling, checkpoint or join."""

    rows: DataFrame
    in_order: WindowSpec

    def with_running(self, **aggregates: RunningAggregate) -> SingleTaskGroups:
        running_columns = {
            name: agg.merge(agg.over(agg.value, self.in_order), lit(None))
            for name, agg in aggregates.items()
        }
        return replace(self, rows=self.rows.withColumns(running_columns))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, column_name: str
) -> DataFrame:
    """Add a 1-based row number per group, or across all rows if `keys` is empty. `order_by` must not have ties."""
    groups = OrderedGroups.of(df, keys, order_by).with_running(
        **{column_name: sum_before(lit(1))}
    )
    return groups.rows.withColumn(column_name, col(column_name) + 1)


def get_top_rows(
    df: DataFrame, order_by: Order, limit: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows, overall or per group, with their rank in `rank_no`.

    Up to `windowGroupLimitThreshold`, Spark keeps only each task's top rows before the shuffle, so hot keys are safe.
    """
    if keys and limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_number(df, keys, order_by, "rank_no").filter(
            col("rank_no") <= limit
        )
        return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    if keys:
        return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)
    return df.orderBy(*order_by).limit(limit).withColumn("rank_no", rank)


def _slice_start_id(rows_per_slice: int) -> Column:
    """Return the ID of the first row in each row's slice.

    `monotonically_increasing_id` stores the partition ID in the upper bits and the row index in the lower 33 bits.
    """
    return col(_PLACE) - col(_PLACE).bitwiseAND(2**33 - 1) % rows_per_slice


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into a null-safe join key: structs with null fields still match in a join."""
    return struct(*keys) if keys else lit(0)


def _last(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))

"""Distributed prefix sums over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `<name>_before`, the exclusive prefix sum in the group, and `<name>_total`, the group sum, per value column.

    Rows are ordered by `bucket` and then by `order_by`. Each window partition holds either the rows of one bucket or
    one row per bucket, so no task has to process a whole group.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols)
    preceding_buckets = group_window.orderBy("_bucket").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    def sum_over(name: str, window: WindowSpec) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    df = df.withColumn("_bucket", bucket)
    bucket_sums = df.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    bucket_offsets = bucket_sums.select(
        *group_cols,
        "_bucket",
        *[
            sum_over(name, preceding_buckets).alias(f"{name}_before")
            for name in value_cols
        ],
        *[sum_over(name, group_window).alias(f"{name}_total") for name in value_cols],
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + sum_over(name, preceding_rows)
        for name in value_cols
    }
    return (
        df.join(bucket_offsets, [*group_cols, "_bucket"])
        .withColumns(prefix_sums)
        .drop("_bucket")
    )

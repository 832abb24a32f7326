"""Health metrics for the inventory consumer, computed within its micro-batches to avoid rereading messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from stockyard.functions import clock
from stockyard.operators.joins import filter_by_matching_keys, union_by_name
from stockyard.session import checkpoint, run_concurrently, create_local_df
from stockyard.sources.outputs import Output
from stockyard.streaming.tables import (
    MergeOnReadTable,
    read_by_sort_key,
    time_partitioned_table,
)

_HOURLY_KEY = ("partition_no", "hour_start")
# The aggregate function that merges partial values of each hourly metric.
_METRIC_AGGREGATORS = {
    **dict.fromkeys(
        ["accepted", "rejected", "anomalies", "delays", "delay_micros"], F.sum
    ),
    **dict.fromkeys(["last_offset", "max_delay_micros"], F.max),
}
_COUNTERS_SCHEMA = "batch_no long, counter_name string, label string, total long"


class HealthMonitor:
    """Maintains `batch_counters` and `hourly_health`. Both are committed with the batch to prevent double counting.

    A late message can change the detection result of an earlier one. Its batch then retracts the old result, so a
    batch's count for an anomaly type may be negative, while the sum over all batches matches the current results.
    """

    def __init__(self, output: Output):
        self._output = output
        self._counters = output.table("batch_counters")
        self._hours = MergeOnReadTable(
            time_partitioned_table(
                output, "hourly_health", "hour_start", key=_HOURLY_KEY
            )
        )

    def record(
        self, batch_no: int, validated_df: DataFrame, scored_df: DataFrame
    ) -> None:
        """Record the counters and hourly metrics for a batch.

        `validated_df` holds its new messages, and `scored_df` its detection results with any `former_type` of anomaly.
        """
        metrics_df = union_by_name(
            _get_message_metrics(validated_df), _get_anomaly_metrics(scored_df)
        )
        observation = Observation()
        counter_key = ("counter_name", "label")
        totals_df = metrics_df.groupingSets(
            [_HOURLY_KEY, counter_key], *_HOURLY_KEY, *counter_key
        ).agg(*_build_metric_aggregates(), F.sum("total").alias("total"))
        # Observe after the shuffle, where a retried task is counted only once.
        counters = collect_list(
            when(isnotnull("label"), struct(*counter_key, "total"))
        ).alias("rows")
        has_rows = not validated_df.isEmpty()
        totals_df = checkpoint(
            totals_df.observe(observation, counters) if has_rows else totals_df
        )
        counter_rows = (
            [(batch_no, *row) for row in observation.get["rows"] if row[-1]]
            if has_rows
            else []
        )
        run_concurrently(
            self._output.spark,
            lambda: self._counters.append(
                create_local_df(
                    self._output.spark, counter_rows, _COUNTERS_SCHEMA
                ).coalesce(1)
            ),
            lambda: self._add_hours(
                totals_df.filter("label IS NULL").select(
                    *_HOURLY_KEY, *_METRIC_AGGREGATORS
                )
            ),
        )

    def hourly(self) -> DataFrame:
        """Return hourly health metrics for each partition.

        The running total is computed on read, because a late message would otherwise change every later hour.
        """
        running_total = F.sum(expr("accepted + rejected")).over(
            Window.partitionBy("partition_no").orderBy("hour_start")
        )
        mean_delay = try_divide(col("delay_micros").cast("double"), "delays")
        return self._hours.read().select(
            *(
                *_HOURLY_KEY,
                "accepted",
                "rejected",
                "anomalies",
                running_total.alias("messages_so_far"),
                "last_offset",
            ),
            (mean_delay / clock.MICROS_PER_SECOND).alias("avg_delay_seconds"),
            (col("max_delay_micros") / clock.MICROS_PER_SECOND).alias(
                "max_delay_seconds"
            ),
        )

    def _add_hours(self, hourly_df: DataFrame) -> None:
        if self._hours.exists():
            stored_df = filter_by_matching_keys(
                read_by_sort_key(self._hours, hourly_df, "hour_start"),
                hourly_df,
                _HOURLY_KEY,
            )
            hourly_df = (
                hourly_df.unionByName(stored_df)
                .groupBy(*_HOURLY_KEY)
                .agg(*_build_metric_aggregates())
            )
        self._hours.update(hourly_df)


def _build_metric_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _METRIC_AGGREGATORS.items()
    ]


def _get_message_metrics(validated_df: DataFrame) -> DataFrame:
    is_accepted = isnull("reject_reason")
    delay = when(
        is_accepted & col("time_parsed"),
        unix_micros("broker_time") - unix_micros("event_time"),
    )
    metric_cols = {
        "counter_name": lit("messages_processed"),
        "label": coalesce("reject_reason", lit("accepted")),
        "total": lit(1),
        "accepted": is_accepted.cast("int"),
        "rejected": (~is_accepted).cast("int"),
        "anomalies": lit(0),
        "last_offset": col("offset_no"),
        "delays": delay.isNotNull().cast("int"),
        "delay_micros": delay.cast("decimal(38,0)"),
        "max_delay_micros": delay,
    }
    return _select_hourly_metrics(validated_df, metric_cols)


def _get_anomaly_metrics(scored_df: DataFrame) -> DataFrame:
    deltas_expr = "stack(2, if(anomaly_detected, anomaly_type, NULL), 1, former_type, -1) AS (label, total)"
    deltas_df = scored_df.selectExpr("partition_no", "broker_time", deltas_expr).filter(
        "label IS NOT NULL"
    )
    metric_cols = {name: col(name) for name in ("label", "total")}
    return _select_hourly_metrics(
        deltas_df,
        {
            "counter_name": lit("anomalies_detected"),
            "anomalies": col("total"),
            **metric_cols,
        },
    )


def _select_hourly_metrics(df: DataFrame, metric_cols: dict[str, Column]) -> DataFrame:
    hour_start = clock.floor_time("broker_time", clock.HOUR).alias("hour_start")
    return df.select(
        "partition_no",
        hour_start,
        *[column.alias(name) for name, column in metric_cols.items()],
    )

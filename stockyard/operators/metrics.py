"""Queries over the time-series store. Duplicate writes are counted once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    sort_array,
    substr,
    when,
)

from stockyard.functions import clock
from stockyard.functions.classify import all_matching_labels
from stockyard.functions.text import any_of
from stockyard.operators.listing import build_filter_condition
from stockyard.operators.ordering import get_top_rows

TAG_COLUMNS = ("source", "node", "warehouse_zone", "severity")

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "mean": avg, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Panel:
    """A dashboard chart: the field it displays and the aggregation applied to each window."""

    name: str
    bucket_name: str
    measurement: str
    field_name: str
    statistic: str
    tags: Mapping[str, str] = field(default_factory=dict)

    def shows(self) -> Column:
        series_filters = {
            "bucket_name": self.bucket_name,
            "measurement": self.measurement,
            "field_name": self.field_name,
        }
        return build_filter_condition({**series_filters, **self.tags})


STANDARD_PANELS = (
    Panel(
        "total_transactions",
        "metrics",
        "inventory_throughput",
        "total_transactions",
        "sum",
    ),
    Panel("inbound", "metrics", "inventory_throughput", "inbound_transactions", "sum"),
    Panel(
        "outbound", "metrics", "inventory_throughput", "outbound_transactions", "sum"
    ),
    Panel("success_rate", "metrics", "system_health", "success_rate", "mean"),
    Panel(
        "anomaly_score",
        "metrics",
        "anomaly_detection",
        "anomaly_score",
        "max",
        {"source": "inventory"},
    ),
    Panel(
        "critical_alerts",
        "alerts",
        "active_alerts",
        "count",
        "sum",
        {"severity": "critical"},
    ),
    Panel("uptime", "performance", "system_availability", "uptime_percentage", "mean"),
    Panel("p95_latency", "performance", "processing_latency", "p95", "mean"),
    Panel("p99_latency", "performance", "processing_latency", "p99", "mean"),
)


def downsample(
    points: DataFrame,
    panels: Sequence[Panel] = STANDARD_PANELS,
    every_seconds: int = clock.HOUR,
) -> DataFrame:
    """Downsample all panels in a single pass, to one value per series and non-empty window, labelled by `window_end`."""
    matching_points = points.filter(
        any_of(panel.shows() for panel in panels)
    ).distinct()
    panel_points = matching_points.select(
        explode(
            all_matching_labels({panel.name: panel.shows() for panel in panels})
        ).alias("panel"),
        *[coalesce(tag, lit("")).alias(tag) for tag in TAG_COLUMNS],
        _window_end(every_seconds),
        "field_value",
    )
    aggregates = [
        when(
            col("panel") == panel.name,
            _AGGREGATE_FUNCTIONS[panel.statistic]("field_value"),
        )
        for panel in panels
    ]
    return panel_points.groupBy("panel", *TAG_COLUMNS, "window_end").agg(
        coalesce(*aggregates).alias("panel_value")
    )


def with_tag_list(points: DataFrame) -> DataFrame:
    """Add `tags` to stored points: their tag columns as sorted 'key=value' strings, the format of loaded points."""
    pairs = array(*[concat(lit(f"{tag}="), tag) for tag in TAG_COLUMNS])
    return points.withColumn("tags", sort_array(array_compact(pairs)))


def with_tag_columns(points: DataFrame, bucket_name: str) -> DataFrame:
    """Add the bucket and tag columns that queries filter on to loaded points."""

    def extract_tag_value(tag: str) -> Column:
        pair = get(F.filter("tags", lambda entry: entry.startswith(f"{tag}=")), 0)
        return substr(pair, lit(len(tag) + 2))

    return points.withColumns(
        {
            "bucket_name": lit(bucket_name),
            **{tag: extract_tag_value(tag) for tag in TAG_COLUMNS},
        }
    )


def downsample_series(points: DataFrame, every_seconds: int = clock.HOUR) -> DataFrame:
    """Compute statistics per series (identified by all its `tags`) and non-empty window. Points are not deduplicated."""
    series = concat_ws(",", "tags").alias("series")
    return points.groupBy(
        "bucket_name", "measurement", "field_name", series, _window_end(every_seconds)
    ).agg(
        count("*").alias("point_count"),
        *[
            _AGGREGATE_FUNCTIONS[name]("field_value").alias(f"{name}_value")
            for name in ("sum", "mean", "max")
        ],
    )


def filter_time_range(
    points: DataFrame,
    start: clock.TimestampLike,
    stop: clock.TimestampLike | None,
    filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the distinct points from `start` (inclusive) to `stop` (exclusive) that match the filters."""
    point_time = col("point_time")
    filtered = points.filter(
        build_filter_condition(filters) & (point_time >= clock.at(start))
    )
    return (
        filtered if stop is None else filtered.filter(point_time < clock.at(stop))
    ).distinct()


def compute_hourly_service_trend(points: DataFrame) -> DataFrame:
    hour = clock.floor_time("point_time", clock.HOUR).alias("hour_start")
    return points.groupBy(hour, coalesce("source", lit("")).alias("service_name")).agg(
        avg("field_value").alias("avg_value"),
        F.max("field_value").alias("max_value"),
        F.min("field_value").alias("min_value"),
        count("*").alias("data_points"),
    )


def get_latest_per_measurement(points: DataFrame, limit: int) -> DataFrame:
    detail_columns = ("field_name", "field_value", "bucket_name", *TAG_COLUMNS)
    ranked = get_top_rows(
        points, [desc("point_time"), *detail_columns], limit, ["measurement"]
    )
    return ranked.select("measurement", "rank_no", "point_time", *detail_columns)


def _window_end(seconds: int) -> Column:
    return clock.add_seconds(clock.floor_time("point_time", seconds), seconds).alias(
        "window_end"
    )

"""Jobs that query the time-series store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockyard.functions import clock
from stockyard.functions.clock import TimestampLike
from stockyard.operators import metrics
from stockyard.plans import DEFAULT_AS_OF
from stockyard.sources.inputs import read_table

_ZONE_A = {"bucket_name": "metrics", "warehouse_zone": "A"}


def metric_dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    every_seconds: int = clock.HOUR,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute the nine dashboard metric panels, downsampled to one value per series and window."""
    points = read_table(spark, data_dir, "metric_points").filter(
        clock.in_time_range("point_time", start, end)
    )
    return metrics.downsample(points, every_seconds=every_seconds)


def service_performance_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "request_duration",
    hours: int = 24,
    as_of: TimestampLike = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute a metric's hourly mean, min and max per service, starting `hours` hours before `as_of`."""
    start = clock.instant(as_of) - timedelta(hours=hours)
    filters = {"measurement": metric, "field_name": "value"}
    points = metrics.filter_time_range(
        read_table(spark, data_dir, "metric_points"), start, None, filters
    )
    return metrics.compute_hourly_service_trend(points)


def metric_range_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = "inventory_throughput",
    start: TimestampLike = "2024-01-01T00:00:00Z",
    stop: TimestampLike = DEFAULT_AS_OF,
    tags: Mapping[str, str] = _ZONE_A,
) -> DataFrame:
    """Return a measurement's points in [`start`, `stop`), dropping the measurement and tag filter columns."""
    filters = {"measurement": measurement, **tags}
    return metrics.filter_time_range(
        read_table(spark, data_dir, "metric_points"), start, stop, filters
    ).drop(*filters)


def latest_metric_points(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 100,
    as_of: TimestampLike = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the latest `limit` points per measurement from the hour before `as_of`."""
    points = read_table(spark, data_dir, "metric_points")
    last_hour_points = metrics.filter_time_range(
        points, clock.instant(as_of) - timedelta(hours=1), as_of
    )
    return metrics.get_latest_per_measurement(last_hour_points, limit)

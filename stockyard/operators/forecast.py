"""Per-item demand forecasting using a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from stockyard.functions import clock, stats
from stockyard.functions.classify import OUTBOUND_ACTIONS
from stockyard.operators.events import (
    get_distinct_inventory_events,
    filter_inventory_topic,
    size,
)
from stockyard.operators.stock import sum_stock_per_item


def forecast_demand(
    raw_events: DataFrame, stock_levels: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Forecast each item's total demand over the next `horizon_days` days.

    Fits a least-squares line to daily outbound units over the full history. Days with zero demand contribute
    nothing to the two sums that define the line, so they are never materialized.
    """
    epoch_day = clock.epoch_units("event_time", clock.DAY)
    first_day, last_day = (
        filter_inventory_topic(raw_events)
        .select(F.min(epoch_day), F.max(epoch_day))
        .fillna(0)
        .first()
    )
    num_days = lit(last_day - first_day + 1)

    outbound_events = raw_events.filter(
        col("action").isin(*OUTBOUND_ACTIONS) & (col("item_id") != "")
    )
    weighted_sum = F.sum(stats.exact((epoch_day - first_day) * col("size")))
    item_trends = (
        get_distinct_inventory_events(outbound_events, "item_id", "event_time", size())
        .groupBy("item_id")
        .agg(
            F.sum("size").alias("total_demand"),
            stats.least_squares_slope(num_days, F.sum("size"), weighted_sum).alias(
                "daily_slope"
            ),
        )
    )
    slope = col("daily_slope")
    # The line equals the mean at the history's midpoint, and the horizon's midpoint is
    # (num_days + horizon_days) / 2 days later.
    mean_daily_forecast = (
        col("total_demand") / num_days + slope * (num_days + horizon_days) / 2
    )
    return item_trends.join(sum_stock_per_item(stock_levels), "item_id", "left").select(
        "item_id",
        "total_demand",
        slope,
        stats.trend(num_days, slope).alias("trend"),
        greatest(mean_daily_forecast * horizon_days, lit(0.0)).alias(
            f"forecast_{horizon_days}d"
        ),
        coalesce("total_stock", lit(0)).alias("total_stock"),
    )

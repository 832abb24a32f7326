"""Daily KPIs per warehouse zone: stock levels, turnover, processing time and shipping costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from stockyard.functions import clock, stats
from stockyard.functions.payload import field
from stockyard.operators.events import (
    POSITION_COLUMNS,
    deduplicate_messages,
    parse_raw_data,
)
from stockyard.operators.joins import skew_safe_join

ZONE_DAY_KEY = ("kpi_date", "warehouse_zone")

_MICROS_PER_DAY = clock.DAY * clock.MICROS_PER_SECOND


def compute_daily_stock(
    booked_legs: DataFrame,
    stock_levels: DataFrame,
    locations: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """Compute stock and turnover per zone for every date in the `kpi_date` range of `days`, including inactive days.

    Each leg's quantity is weighted by the fraction of the day remaining, so the time-weighted mean is a plain sum
    and legs need no sorting. Only each zone's daily rows are sorted, to carry the stock balance forward.
    """
    location_zones = locations.select("location_id", "warehouse_zone")
    quantity = col("quantity")
    remaining_micros = _MICROS_PER_DAY - pmod(
        unix_micros("requested_at"), lit(_MICROS_PER_DAY)
    )
    daily_movements = (
        skew_safe_join(booked_legs, location_zones, "location_id", "inner")
        .groupBy(_kpi_date("requested_at"), "warehouse_zone")
        .agg(
            F.sum(quantity).alias("change"),
            F.sum(stats.exact(quantity) * stats.exact(remaining_micros)).alias(
                "unit_micros"
            ),
            stats.total(when(col("action") == "stock_out", -quantity)).alias(
                "withdrawn"
            ),
        )
    )
    location_stock = stock_levels.groupBy("location_id").agg(
        F.sum(quantity).alias("quantity")
    )
    grouped_by_zone = location_zones.join(
        location_stock, "location_id", "left"
    ).groupBy("warehouse_zone")
    initial_stock = grouped_by_zone.agg(stats.total(quantity).alias("stock"))
    date_spine = days.select(sequence(F.min("kpi_date"), F.max("kpi_date"))).scalar()
    zone_days = initial_stock.withColumn("days", date_spine).withColumn(
        "kpi_date", explode("days")
    )

    closing = col("stock") + F.sum("change").over(
        Window.partitionBy("warehouse_zone").orderBy("kpi_date")
    )
    opening = closing - col("change")
    avg_stock = (stats.exact(opening) * _MICROS_PER_DAY + col("unit_micros")).cast(
        "double"
    ) / _MICROS_PER_DAY
    return (
        zone_days.join(daily_movements, [*ZONE_DAY_KEY], "left")
        .fillna(0)
        .select(
            *(
                *ZONE_DAY_KEY,
                opening.alias("opening_stock"),
                closing.alias("closing_stock"),
                avg_stock.alias("avg_stock_level"),
            ),
            when(avg_stock > 0, col("withdrawn") / avg_stock).alias(
                "stock_turnover_rate"
            ),
        )
    )


def with_processing_time_and_costs(
    zone_days: DataFrame, raw_events: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add the mean processing time of deduplicated events and the total shipping costs per zone and day.

    A shipment's cost is attributed to the zone and date of its first event.
    """
    parsed = parse_raw_data(
        raw_events, "processing_time_ms", only_with="processing_time_ms"
    )
    samples = deduplicate_messages(
        parsed,
        _kpi_date("event_time"),
        "warehouse_zone",
        field("processing_time_ms").number.alias("millis"),
    )
    processing_times = samples.groupBy(*ZONE_DAY_KEY).agg(
        (avg("millis") / 60_000).alias("avg_processing_time_minutes")
    )

    first_event = F.min(
        struct("event_time", *POSITION_COLUMNS, "warehouse_zone")
    ).alias("first")
    shipment_origins = (
        raw_events.filter(col("shipment_id") != "")
        .groupBy("shipment_id")
        .agg(first_event)
    )
    costs = (
        shipments.join(shipment_origins, "shipment_id")
        .groupBy(_kpi_date("first.event_time"), "first.warehouse_zone")
        .agg(F.sum("shipping_cost").alias("shipping_costs"))
    )
    joined = zone_days.join(processing_times, [*ZONE_DAY_KEY], "left").join(
        costs, [*ZONE_DAY_KEY], "left"
    )
    return joined.withColumn(
        "shipping_costs", stats.to_money(coalesce("shipping_costs", lit(0)))
    )


def _kpi_date(timestamp_col: str) -> Column:
    return clock.utc_date(timestamp_col).alias("kpi_date")

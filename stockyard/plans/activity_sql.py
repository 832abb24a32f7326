"""DuckDB SQL reference queries for the activity jobs."""

from stockyard.plans.common_sql import EVENTS_CTE, json_object

_WINDOW_START_SQL = "time_bucket(INTERVAL 5 MINUTE, event_time)"
_WINDOW_LENGTHS_SQL = "(VALUES (1), (5), (15), (60)) lengths(window_minutes)"
_DISTINCT_COUNTS_SQL = """count(DISTINCT nullif(item_id, '')) AS unique_items,
    count(DISTINCT nullif(location_id, '')) AS unique_locations"""
_PERCENTILES_SQL = ", ".join(
    f"quantile_cont(amount::DOUBLE, 0.{p}) AS p{p}" for p in (50, 75, 90, 95, 99)
)


def _build_trend_sql(count: str, slope: str) -> str:
    return f"""CASE WHEN {count} < 3 THEN 'insufficient_data' WHEN round({slope}, 9) > 0.1 THEN 'increasing'
                    WHEN round({slope}, 9) < -0.1 THEN 'decreasing' ELSE 'stable' END"""


def _build_trailing_window_sql(aggregate: str, alias_prefix: str) -> str:
    return ", ".join(
        f"({aggregate} OVER (ORDER BY event_time RANGE INTERVAL {n} MINUTE PRECEDING))::BIGINT AS {alias_prefix}_{n}m"
        for n in (1, 5, 15, 60)
    )


AGGREGATOR_SNAPSHOT_STREAM = f"""
WITH {EVENTS_CTE}, minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start, max(event_time) AS snapshot_time,
           (sum(count(*)) OVER (ORDER BY max(event_time)))::BIGINT AS running
    FROM events GROUP BY 1),
snapshots AS (SELECT *, snapshot_time - to_minutes(window_minutes) AS since FROM minutes, {_WINDOW_LENGTHS_SQL})
SELECT minute_start, window_minutes, snapshot_time, min(event_time) AS first_time, count(*) AS transaction_count,
       sum(size)::BIGINT AS total_volume, sum(value) AS total_value, {_DISTINCT_COUNTS_SQL},
       count(*) / window_minutes AS transactions_per_minute, any_value(running) AS running_transactions
FROM snapshots JOIN events ON event_time BETWEEN since AND snapshot_time GROUP BY 1, 2, 3"""

TUMBLING_WINDOW_SUMMARY_STREAM = f"""
WITH {EVENTS_CTE}
SELECT window_minutes, time_bucket(to_minutes(window_minutes), event_time) AS window_start,
       min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS transaction_count,
       sum(size)::BIGINT AS total_volume, avg(size) AS average_volume, sum(value) AS total_value, {_DISTINCT_COUNTS_SQL},
       list_sort([{{'action': e.key, 'events': e.value::BIGINT}} FOR e IN map_entries(histogram(action))])
           AS action_counts
FROM events, {_WINDOW_LENGTHS_SQL} GROUP BY 1, 2"""

SLIDING_THROUGHPUT_STREAM = f"""
WITH {EVENTS_CTE}
SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS transaction_count,
       sum(size)::BIGINT AS total_volume, count(*) / 5 AS transactions_per_minute, sum(size) / 5 AS volume_per_minute
FROM events, range(5) steps(back) GROUP BY 1"""

LATE_EVENT_AUDIT = f"""
WITH {EVENTS_CTE}, arrivals AS (
    SELECT partition_no, offset_no, item_id, event_time, max(event_time) OVER (
        PARTITION BY partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM events)
SELECT *, (epoch_us(newest_seen) - epoch_us(event_time)) / 1e6 AS late_seconds FROM arrivals WHERE late_seconds > 600"""

TRAILING_WINDOW_THROUGHPUT = f"""
WITH {EVENTS_CTE}
SELECT *, volume_5m / 5 AS volume_per_minute
FROM (SELECT partition_no, offset_no, event_time, {_build_trailing_window_sql("count(*)", "count")}, {_build_trailing_window_sql("sum(size)", "volume")}
      FROM events)"""

RUNNING_INVENTORY_TOTALS = f"""
WITH {EVENTS_CTE}
SELECT partition_no, offset_no, count(*) OVER so_far AS total_transactions,
       (sum(size) OVER so_far)::BIGINT AS total_volume, sum(value) OVER so_far AS total_value,
       count(DISTINCT nullif(item_id, '')) OVER so_far AS unique_items,
       count(DISTINCT nullif(location_id, '')) OVER so_far AS unique_locations,
       count(DISTINCT supplier_id) OVER so_far AS unique_suppliers
FROM events LEFT JOIN item_catalog USING (item_id)
WINDOW so_far AS (ORDER BY event_time, partition_no, offset_no ROWS UNBOUNDED PRECEDING)"""

TOP_ITEMS_BY_TRANSACTIONS = f"""
WITH {EVENTS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, item_id))::INT AS rank_no, item_id, count(*) AS transaction_count
FROM events WHERE item_id <> '' GROUP BY item_id QUALIFY rank_no <= 10"""

ITEM_USUAL_LOCATIONS = f"""
WITH {EVENTS_CTE}
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, location_id))::INT AS rank_no,
       location_id, count(*) AS transaction_count
FROM events WHERE item_id <> '' AND location_id <> '' GROUP BY item_id, location_id QUALIFY rank_no <= 3"""

ACTIVITY_DISTRIBUTIONS = f"""
WITH {EVENTS_CTE}, members AS (
    SELECT 'location' AS dimension, location_id AS member FROM events
    UNION ALL SELECT 'action', action FROM events
    UNION ALL SELECT 'supplier', supplier_id::VARCHAR FROM events JOIN item_catalog USING (item_id))
SELECT dimension, member, count(*) AS transaction_count, 100 * count(*) / (SELECT count(*) FROM events) AS percentage
FROM members WHERE member <> '' GROUP BY 1, 2"""

VOLUME_WINDOW_STATISTICS = f"""
WITH {EVENTS_CTE}, scoped AS (
    SELECT {_WINDOW_START_SQL} AS window_start, unnest(['overall', 'action:' || action]) AS scope, size AS amount, *
    FROM events),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, scope ORDER BY event_time, partition_no, offset_no) AS place
    FROM scoped)
SELECT window_start, scope, count(*) AS event_count, sum(amount)::BIGINT AS total_volume, avg(amount) AS mean_volume,
       min(amount) AS min_volume, max(amount) AS max_volume, stddev_pop(amount) AS stddev_volume, {_PERCENTILES_SQL},
       {_build_trend_sql("count(*)", "regr_slope(amount, place)")} AS trend
FROM placed GROUP BY 1, 2"""

VALUE_WINDOW_STATISTICS = f"""
WITH {EVENTS_CTE}, placed AS (
    SELECT {_WINDOW_START_SQL} AS window_start, value AS amount,
           row_number() OVER (same ORDER BY event_time, partition_no, offset_no) AS place,
           (value - avg(value) OVER same) / nullif(stddev_pop(value) OVER same, 0) AS z_score
    FROM events WHERE value <> 0 WINDOW same AS (PARTITION BY {_WINDOW_START_SQL}))
SELECT window_start, count(*) AS event_count, sum(amount) AS total_value, avg(amount) AS mean_value,
       min(amount) AS min_value, max(amount) AS max_value, stddev_pop(amount) AS stddev_value, {_PERCENTILES_SQL},
       mean_value + 2 * stddev_value AS high_threshold, count(*) FILTER (round(z_score, 11) > 2) AS high_count,
       100 * high_count / event_count AS high_percentage, {_build_trend_sql("count(*)", "regr_slope(amount, place)")} AS trend
FROM placed GROUP BY 1"""

QUALITY_WINDOW_SCORES = f"""
WITH {EVENTS_CTE}
SELECT {_WINDOW_START_SQL} AS window_start, count(*) AS event_count,
       100 * count(*) FILTER (item_id <> '') / count(*) AS item_completeness,
       100 * count(*) FILTER (location_id <> '') / count(*) AS location_completeness,
       100 * count(*) FILTER (quantity <> 0) / count(*) AS quantity_validity,
       100 * count(*) FILTER (json_extract({json_object("raw_data")}, '$.anomaly_detected')::VARCHAR = 'true')
           / count(*) AS anomaly_rate,
       0.3 * item_completeness + 0.2 * location_completeness + 0.3 * quantity_validity
           + 0.2 * (100 - anomaly_rate) AS quality_score
FROM events GROUP BY 1"""

THROUGHPUT_RATE_OF_CHANGE = f"""
WITH {EVENTS_CTE}, counts AS (SELECT {_WINDOW_START_SQL} AS window_start, count(*) AS transaction_count FROM events GROUP BY 1),
pairs AS (
    SELECT *, lag(transaction_count) OVER (ORDER BY window_start) AS previous_count,
           date_diff('second', lag(window_start) OVER (ORDER BY window_start), window_start) AS gap_seconds
    FROM counts)
SELECT *, coalesce((transaction_count - previous_count) / gap_seconds, 0) AS change_per_second FROM pairs"""

ITEM_DEMAND_TREND_FORECAST = f"""
WITH {EVENTS_CTE}, span AS (
    SELECT min(event_time::DATE) AS first_day, max(event_time::DATE) - first_day + 1 AS n FROM events),
demand AS (
    SELECT item_id, event_time::DATE - first_day AS day_no, sum(size) AS units FROM events, span
    WHERE action IN ('stock_out', 'picked', 'shipped') AND item_id <> '' GROUP BY 1, 2),
grid AS (SELECT item_id, n, unnest(range(n)) AS day_no FROM (SELECT DISTINCT item_id FROM demand), span),
fitted AS (
    SELECT item_id, n, sum(units)::BIGINT AS total_demand,
           if(n = 1, 0, regr_slope(coalesce(units, 0), day_no)) AS daily_slope,
           if(n = 1, sum(units), regr_intercept(coalesce(units, 0), day_no)) AS intercept
    FROM grid LEFT JOIN demand USING (item_id, day_no) GROUP BY 1, 2)
SELECT item_id, total_demand, daily_slope, {_build_trend_sql("n", "daily_slope")} AS trend,
       greatest(list_sum([intercept + daily_slope * d FOR d IN range(n, n + 7)]), 0) AS forecast_7d,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM stock_levels s WHERE s.item_id = fitted.item_id) AS total_stock
FROM fitted"""

# Assumes the watermark drops no events, which holds when they are read in one batch or in event-time order.
WATERMARKED_WINDOW_STREAM = f"""
WITH {EVENTS_CTE}
SELECT window_minutes, time_bucket(to_minutes(window_minutes), event_time) AS window_start,
       count(*) AS transaction_count,
       count(*) FILTER (action IN ('stock_in', 'received', 'restocked')) AS inbound_count,
       count(*) FILTER (action IN ('stock_out', 'picked', 'shipped')) AS outbound_count,
       sum(size)::BIGINT AS total_volume, max(size) AS max_volume, sum(value) AS total_value
FROM events, {_WINDOW_LENGTHS_SQL} GROUP BY 1, 2
HAVING window_start + to_minutes(window_minutes + 10) <= (SELECT max(event_time) FROM events)"""

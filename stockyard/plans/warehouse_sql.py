"""DuckDB SQL equivalents of the warehouse table and dashboard jobs."""

from stockyard.plans.common_sql import (
    AS_OF,
    INVENTORY_ROWS,
    cents,
    json_object,
    number,
    numeric,
    text,
    days_between,
)
from stockyard.plans.stock_sql import MOVEMENT_REQUEST_VALIDATION
from stockyard.plans.storage_sql import AGGREGATED_RECORDS_LOAD, RAW_EVENTS_LOAD

_DISTINCT_EVENTS = f"(SELECT *, {json_object('raw_data')} AS doc FROM (SELECT DISTINCT * FROM raw_events))"
_IS_OUTBOUND = "action IN ('stock_out', 'picked', 'shipped')"


def _build_hourly_metrics_sql(source: str) -> str:
    return f"""
WITH figures AS (
    SELECT *, action IN ('stock_in', 'received', 'restocked') AS inbound, {_IS_OUTBOUND} AS outbound,
           coalesce({numeric("processing_time_ms")}, 0) AS time_ms, coalesce({numeric("anomaly_score")}, 0) AS score,
           coalesce({cents("transaction_value")}, 0) AS worth, coalesce({text("status")} = 'error', false) AS failed
    FROM {source} WHERE event_type = 'inventory')
SELECT event_time::DATE AS event_date, hour(event_time)::INT AS hour_of_day, warehouse_zone, item_category,
       location_id, count(*) AS total_transactions, count(*) FILTER (inbound) AS inbound_transactions,
       count(*) FILTER (outbound) AS outbound_transactions, sum(quantity)::BIGINT AS total_quantity,
       sum(if(inbound, quantity, 0))::BIGINT AS inbound_quantity,
       sum(if(outbound, abs(quantity::BIGINT), 0))::BIGINT AS outbound_quantity,
       avg(time_ms) AS avg_processing_time_ms, count(*) FILTER (failed) AS error_count,
       count(*) FILTER (NOT failed) / count(*) AS success_rate, avg(worth) AS avg_transaction_value,
       sum(worth) AS total_transaction_value, stddev_pop(quantity) AS quantity_stddev,
       quantile_cont(quantity::DOUBLE, 0.95) AS quantity_p95, quantile_cont(quantity::DOUBLE, 0.99) AS quantity_p99,
       count(*) FILTER (score > 0.7) AS anomaly_count, avg(score) FILTER (score > 0) AS avg_anomaly_score,
       max(score) FILTER (score > 0) AS max_anomaly_score
FROM figures GROUP BY ALL"""


HOURLY_INVENTORY_METRICS = _build_hourly_metrics_sql(
    f"(SELECT *, {json_object('raw_data')} AS doc FROM raw_events)"
)
HOURLY_INVENTORY_METRICS_STREAM = _build_hourly_metrics_sql(_DISTINCT_EVENTS)

DAILY_INVENTORY_SUMMARY = f"""
SELECT event_date, warehouse_zone, item_category, sum(total_transactions)::BIGINT AS total_transactions,
       sum(inbound_quantity)::BIGINT AS total_inbound, sum(outbound_quantity)::BIGINT AS total_outbound,
       avg(success_rate) AS avg_success_rate, sum(anomaly_count)::BIGINT AS total_anomalies
FROM ({HOURLY_INVENTORY_METRICS}) GROUP BY ALL"""

_STORED_AND_LOADED_EVENTS = f"""(
    SELECT *, {json_object("raw_data")} AS doc
    FROM (SELECT DISTINCT * FROM raw_events UNION ALL BY NAME FROM ({RAW_EVENTS_LOAD})))"""

WAREHOUSE_INGEST_STREAM = f"""
SELECT event_date, warehouse_zone, item_category, count(*) AS metric_rows,
       sum(total_transactions)::BIGINT AS total_transactions, sum(inbound_quantity)::BIGINT AS total_inbound,
       sum(outbound_quantity)::BIGINT AS total_outbound, avg(success_rate) AS avg_success_rate,
       sum(anomaly_count)::BIGINT AS total_anomalies
FROM (FROM ({_build_hourly_metrics_sql(_STORED_AND_LOADED_EVENTS)})
      UNION ALL BY NAME SELECT *, event_time::DATE AS event_date FROM ({AGGREGATED_RECORDS_LOAD}))
GROUP BY ALL"""

DAILY_ZONE_KPIS = f"""
WITH marked AS (
    SELECT *, event_time::DATE AS event_date, event_type = 'inventory' AS moved, abs(quantity::BIGINT) AS size,
           event_type = 'order' AND order_id <> '' AND 1 = row_number() OVER (
               PARTITION BY event_time::DATE, warehouse_zone, event_type, order_id
               ORDER BY event_time DESC, topic DESC, partition_no DESC, offset_no DESC) AS counted
    FROM {_DISTINCT_EVENTS} WHERE event_type IN ('inventory', 'order')),
held AS (
    SELECT warehouse_zone, sum(quantity) AS units FROM stock_levels JOIN storage_locations USING (location_id)
    GROUP BY 1 HAVING units > 0)
SELECT event_date, warehouse_zone, count(*) FILTER (counted) AS total_orders,
       count(*) FILTER (counted AND order_status = 'delivered') AS completed_orders,
       count(*) FILTER (counted AND order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (counted AND order_status = 'pending') AS pending_orders,
       coalesce(100 * completed_orders / nullif(total_orders, 0), 0) AS order_completion_rate,
       coalesce(avg(order_value) FILTER (counted), 0) AS avg_order_value,
       coalesce(sum(order_value) FILTER (counted AND order_status = 'delivered'), 0) AS total_revenue,
       count(*) FILTER (moved) AS stock_movements, sum(if(moved, size, 0))::BIGINT AS items_processed,
       count(DISTINCT item_id) FILTER (moved AND item_id <> '') AS unique_items_touched,
       items_processed / 24 AS throughput_items_per_hour,
       100 * count(*) FILTER ({text("status")} = 'error') / count(*) AS error_rate,
       coalesce(sum(size) FILTER (moved AND {_IS_OUTBOUND}) / any_value(units), 0) AS stock_turnover_rate
FROM marked LEFT JOIN held USING (warehouse_zone) GROUP BY 1, 2"""

PERIOD_PERFORMANCE_REPORTS = f"""
WITH facts AS (
    SELECT 'event' AS fact, event_time AS placed_at, action, {number("anomaly_score")} AS score
    FROM {_DISTINCT_EVENTS} WHERE event_type = 'inventory'
    UNION ALL BY NAME SELECT 'order' AS fact, created_at AS placed_at, status, total_value FROM customer_orders
    UNION ALL BY NAME SELECT 'shipment' AS fact, created_at AS placed_at, status,
                             {days_between("shipped_date", "actual_delivery_date")} AS transit_days FROM shipments)
SELECT report_type, date_trunc(unit, placed_at)::DATE AS period_start,
       count(*) FILTER (fact = 'event') AS total_transactions,
       count(*) FILTER (action = 'stock_in') AS stock_in_count,
       count(*) FILTER (action = 'stock_out') AS stock_out_count,
       count(*) FILTER (action = 'adjustment') AS adjustment_count,
       count(*) FILTER (action = 'transfer') AS transfer_count, count(*) FILTER (score > 0.7) AS anomalies_detected,
       count(*) FILTER (fact = 'order') AS orders_created,
       count(*) FILTER (fact = 'order' AND status = 'delivered') AS orders_completed,
       count(*) FILTER (fact = 'order' AND status = 'cancelled') AS orders_cancelled,
       coalesce(avg(total_value), 0) AS average_order_value, count(*) FILTER (fact = 'shipment') AS shipments_created,
       count(*) FILTER (fact = 'shipment' AND status = 'delivered') AS shipments_delivered,
       coalesce(avg(transit_days), 0) AS average_delivery_days,
       coalesce(100 * orders_completed / nullif(orders_created, 0), 0) AS order_completion_rate,
       coalesce(100 * shipments_delivered / nullif(shipments_created, 0), 0) AS shipment_success_rate
FROM facts,
     (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month'), ('quarterly', 'quarter')) p(report_type, unit)
GROUP BY 1, 2"""

ADHOC_SQL_JSON_ROWS = """
SELECT user_id, date_trunc('month', event_time)::DATE AS month_start, count(*) AS event_count,
       count(DISTINCT nullif(session_id, '')) AS session_count, max(event_time) AS last_seen
FROM raw_events GROUP BY ALL"""

ZONE_QUANTITY_LAST_DAY = f"""
SELECT warehouse_zone, sum(quantity)::BIGINT AS total_items FROM {INVENTORY_ROWS}
WHERE event_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY ALL"""

HOURLY_ZONE_MOVEMENT = f"""
SELECT date_trunc('hour', event_time) AS hour_start, warehouse_zone,
       sum(abs(quantity::BIGINT))::BIGINT AS total_quantity
FROM {INVENTORY_ROWS} GROUP BY ALL"""

ZONE_CATEGORY_HEATMAP = f"""
SELECT warehouse_zone, item_category, count(*) AS transaction_count FROM {INVENTORY_ROWS} GROUP BY ALL"""

INVENTORY_ZONES = f"SELECT DISTINCT warehouse_zone FROM {INVENTORY_ROWS}"

CATEGORY_QUANTITY_TOTALS = f"""
SELECT item_category, count(*) AS transactions, sum(size)::BIGINT AS total_quantity, avg(size) AS avg_quantity,
       max(size) AS max_quantity
FROM (SELECT item_category, abs(quantity::BIGINT) AS size FROM {INVENTORY_ROWS}) GROUP BY ALL"""

HOURLY_ACTION_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, action, count(*) AS event_count
FROM {INVENTORY_ROWS} GROUP BY ALL"""

PROCESSING_LATENCY_HISTOGRAM = f"""
WITH samples AS (SELECT topic, {number("processing_time_ms")} AS time_ms FROM {_DISTINCT_EVENTS}),
bounds AS (SELECT unnest(string_split('5 10 25 50 75 100 250 500 750 1000 2500 5000 7500 10000 inf', ' ')) AS upper_ms)
SELECT topic, upper_ms, count(*) FILTER (time_ms <= upper_ms::DOUBLE) AS sample_count
FROM samples, bounds WHERE time_ms IS NOT NULL GROUP BY ALL"""

# A recursive CTE applies each item's movement requests sequentially.
DAILY_ZONE_STOCK_AND_COSTS = f"""
WITH RECURSIVE accepted AS (
    SELECT item_id, requested_at, request_id, action, location_id, destination_id, signed_quantity AS units,
           coalesce(stock_levels.quantity, 0) AS opening
    FROM movement_requests JOIN ({MOVEMENT_REQUEST_VALIDATION}) USING (request_id)
    LEFT JOIN stock_levels USING (item_id, location_id) WHERE reject_reason IS NULL),
queues AS MATERIALIZED (
    SELECT list(accepted ORDER BY requested_at, request_id) AS queue FROM accepted GROUP BY item_id),
states(queue, request, earlier, booked) AS (
    SELECT queue, queue[1], []::STRUCT(shelf TEXT, change BIGINT)[] AS no_legs, no_legs FROM queues
    UNION ALL
    SELECT queue[2:], r, so_far, CASE
        WHEN r.action <> 'stock_in'
             AND list_sum([r.opening, r.units] || [leg.change FOR leg IN so_far IF leg.shelf = r.location_id]) < 0
        THEN [] WHEN r.action = 'transfer' THEN [(r.location_id, r.units), (r.destination_id, -r.units)]
        ELSE [(r.location_id, r.units)] END
    FROM (SELECT queue, queue[1] AS r, earlier || booked AS so_far FROM states WHERE len(queue) > 0)),
legs AS MATERIALIZED (SELECT request.action, request.requested_at, unnest(booked, recursive := true) FROM states),
moved AS (
    SELECT requested_at::DATE AS kpi_date, warehouse_zone, sum(change) AS net,
           sum(change::HUGEINT * (86400000000 - epoch_us(requested_at) % 86400000000)) / 86400e6 AS weighted,
           -sum(change) FILTER (action = 'stock_out') AS withdrawn
    FROM legs JOIN storage_locations ON shelf = location_id GROUP BY 1, 2),
calendar AS (SELECT generate_series(min(requested_at)::DATE, max(requested_at)::DATE, INTERVAL 1 DAY) AS days
             FROM movement_requests),
zones AS (SELECT warehouse_zone, coalesce(sum(quantity), 0) AS stock
          FROM storage_locations LEFT JOIN stock_levels USING (location_id) GROUP BY 1),
zone_days AS (SELECT unnest(days)::DATE AS kpi_date, warehouse_zone, stock FROM zones, calendar),
levels AS (
    SELECT *, (stock + sum(coalesce(net, 0)) OVER (PARTITION BY warehouse_zone ORDER BY kpi_date))::BIGINT AS closing
    FROM zone_days LEFT JOIN moved USING (kpi_date, warehouse_zone)),
times AS (SELECT event_time::DATE AS kpi_date, warehouse_zone, avg({number("processing_time_ms")}) / 60000 AS minutes
          FROM {_DISTINCT_EVENTS} GROUP BY 1, 2),
origins AS (SELECT DISTINCT ON (shipment_id) shipment_id, event_time::DATE AS kpi_date, warehouse_zone
            FROM raw_events WHERE shipment_id <> '' ORDER BY event_time, topic, partition_no, offset_no),
costs AS (SELECT kpi_date, warehouse_zone, sum(shipping_cost) AS cost
          FROM origins JOIN shipments USING (shipment_id) GROUP BY 1, 2)
SELECT kpi_date, warehouse_zone, (closing - coalesce(net, 0))::BIGINT AS opening_stock, closing AS closing_stock,
       opening_stock + coalesce(weighted, 0) AS avg_stock_level,
       if(avg_stock_level > 0, coalesce(withdrawn, 0) / avg_stock_level, NULL) AS stock_turnover_rate,
       minutes AS avg_processing_time_minutes, coalesce(cost, 0) AS shipping_costs
FROM levels LEFT JOIN times USING (kpi_date, warehouse_zone) LEFT JOIN costs USING (kpi_date, warehouse_zone)"""

"""DuckDB SQL for the time-series jobs."""

from stockyard.plans.common_sql import AS_OF

_DISTINCT_POINTS = "(SELECT DISTINCT * FROM metric_points)"

METRIC_DASHBOARD_PANELS = f"""
WITH panels(panel, bucket_name, measurement, field_name, statistic) AS (VALUES
    ('total_transactions', 'metrics', 'inventory_throughput', 'total_transactions', 'sum'),
    ('inbound', 'metrics', 'inventory_throughput', 'inbound_transactions', 'sum'),
    ('outbound', 'metrics', 'inventory_throughput', 'outbound_transactions', 'sum'),
    ('critical_alerts', 'alerts', 'active_alerts', 'count', 'sum'),
    ('success_rate', 'metrics', 'system_health', 'success_rate', 'mean'),
    ('uptime', 'performance', 'system_availability', 'uptime_percentage', 'mean'),
    ('p95_latency', 'performance', 'processing_latency', 'p95', 'mean'),
    ('p99_latency', 'performance', 'processing_latency', 'p99', 'mean'),
    ('anomaly_score', 'metrics', 'anomaly_detection', 'anomaly_score', 'max'))
SELECT panel, coalesce(source, '') AS source, coalesce(node, '') AS node,
       coalesce(warehouse_zone, '') AS warehouse_zone, coalesce(severity, '') AS severity,
       date_trunc('hour', point_time) + INTERVAL 1 HOUR AS window_end,
       CASE any_value(statistic) WHEN 'sum' THEN sum(field_value) WHEN 'mean' THEN avg(field_value)
            ELSE max(field_value) END AS panel_value
FROM {_DISTINCT_POINTS} JOIN panels USING (bucket_name, measurement, field_name)
WHERE (panel <> 'critical_alerts' OR severity = 'critical') AND (panel <> 'anomaly_score' OR source = 'inventory')
GROUP BY 1, 2, 3, 4, 5, 6"""

SERVICE_PERFORMANCE_TRENDS = f"""
SELECT date_trunc('hour', point_time) AS hour_start, coalesce(source, '') AS service_name,
       avg(field_value) AS avg_value, max(field_value) AS max_value, min(field_value) AS min_value,
       count(*) AS data_points
FROM {_DISTINCT_POINTS}
WHERE measurement = 'request_duration' AND field_name = 'value' AND point_time >= {AS_OF} - INTERVAL 24 HOUR
GROUP BY ALL"""

METRIC_RANGE_LOOKUP = f"""
SELECT point_time, field_name, field_value, source, node, severity FROM {_DISTINCT_POINTS}
WHERE bucket_name = 'metrics' AND measurement = 'inventory_throughput' AND warehouse_zone = 'A'
  AND point_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND point_time < {AS_OF}"""

LATEST_METRIC_POINTS = f"""
SELECT measurement,
       (row_number() OVER (
            PARTITION BY measurement
            ORDER BY point_time DESC, field_name, field_value, bucket_name, source NULLS FIRST, node NULLS FIRST,
                     warehouse_zone NULLS FIRST, severity NULLS FIRST))::INT AS rank_no,
       point_time, field_name, field_value, bucket_name, source, node, warehouse_zone, severity
FROM {_DISTINCT_POINTS} WHERE point_time >= {AS_OF} - INTERVAL 1 HOUR AND point_time < {AS_OF}
QUALIFY rank_no <= 100"""

"""DuckDB SQL equivalents of the load, archive and retention jobs."""

from stockyard.plans.common_sql import (
    AS_OF,
    MESSAGES_CTE,
    as_number,
    cents,
    parse_epoch_timestamp,
    has_key,
    parse_iso_timestamp,
    number,
    numeric,
    text,
)


def _first(name: str, *keys: str, default: str = "") -> str:
    return f"coalesce({', '.join(map(text, keys or [name]))}, '{default}') AS {name}"


def _select_text_fields(*keys: str) -> str:
    return ", ".join(map(_first, keys))


def _parse_timestamp(key: str) -> str:
    return f"coalesce({parse_iso_timestamp(key)}, {parse_epoch_timestamp(key, number(key))})"


def _record_time(key: str = "timestamp") -> str:
    return f"date_trunc('millisecond', coalesce({_parse_timestamp(key)}, broker_time))"


def _parse_integer(key: str, sql_type: str) -> str:
    return f"try_cast(trunc({cents(key)}) AS {sql_type})"


def _entries(key: str, top_level_keys: str = "[]::VARCHAR[]") -> str:
    """Build SQL that merges the non-null entries of a nested object with `top_level_keys`, which take precedence."""
    nested = f"json_extract(doc, '$.{key}')"
    return f"""(
        [{{'key': k, 'value': doc ->> k}} FOR k IN {top_level_keys} IF (doc ->> k) IS NOT NULL]
        || coalesce([{{'key': k, 'value': {nested} ->> k}} FOR k IN json_keys({nested})
                     IF ({nested} ->> k) IS NOT NULL AND NOT (k IN {top_level_keys} AND (doc ->> k) IS NOT NULL)], []))"""


def _format_key_value_pairs(entries: str) -> str:
    return f"list_sort([e.key || '=' || e.value FOR e IN {entries}])"


_ROUTING_CTES = f"""{MESSAGES_CTE},
typed AS (
    SELECT *, lower({text("event_type")}) AS kind, lower({text("source")}) AS origin, CASE
        WHEN coalesce({text("metric_name")}, {text("measurement")}) IS NOT NULL THEN 'metrics'
        WHEN kind LIKE '%alert%' OR {text("severity")} <> '' THEN 'alerts'
        WHEN {text("data_type")} ILIKE '%aggregated%' THEN 'aggregated'
        WHEN origin LIKE '%performance%' THEN 'performance'
        WHEN {text("level")} <> '' OR {text("message")} <> '' THEN 'logs'
        ELSE 'events' END AS record_type
    FROM messages WHERE doc IS NOT NULL),
routed AS (
    SELECT *, 'timeseries' AS store, 'points' AS target FROM typed WHERE record_type IN ('metrics', 'performance')
    UNION ALL
    SELECT *, 'search', CASE
        WHEN kind = 'alert' OR lower({text("level")}) IN ('error', 'critical') OR {text("alert")} IS NOT NULL
            THEN 'alerts'
        WHEN kind = 'audit' OR origin LIKE '%audit%' THEN 'audit' ELSE 'logs' END
    FROM typed WHERE record_type IN ('logs', 'alerts')
    UNION ALL
    SELECT *, 'warehouse', CASE
        WHEN record_type = 'alerts' THEN 'alert_events' WHEN kind LIKE '%metric%' THEN 'performance_metrics'
        WHEN record_type = 'aggregated' THEN 'inventory_metrics' ELSE 'raw_events' END
    FROM typed WHERE record_type NOT IN ('metrics', 'logs'))"""

MESSAGE_DEDUP_STREAM = "SELECT DISTINCT * FROM topic_messages"

OFFSET_COVERAGE_STREAM = """
WITH numbered AS (
    SELECT *, offset_no - dense_rank() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS run
    FROM topic_messages)
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(DISTINCT offset_no) AS message_count, count(*) - message_count AS redeliveries,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival,
       run - lag(run) OVER (PARTITION BY topic, partition_no ORDER BY run) AS missing_before
FROM numbered GROUP BY topic, partition_no, run"""

STORAGE_FANOUT_STREAM = f"WITH {_ROUTING_CTES} SELECT topic, partition_no, offset_no, record_type, store, target FROM routed"

RAW_EVENTS_LOAD = f"""
WITH {_ROUTING_CTES}
SELECT topic, partition_no, offset_no, {_first("event_id", "event_id", "correlation_id")},
       {_record_time()} AS event_time, (year(event_time) * 100 + month(event_time))::INT AS year_month,
       {_first("event_type", default="unknown")},
       {_select_text_fields("source", "correlation_id", "user_id", "session_id", "item_id", "action")},
       coalesce({_parse_integer("quantity", "INT")}, 0) AS quantity,
       {_select_text_fields("location_id", "warehouse_zone", "item_category", "order_id", "order_status", "customer_id")},
       coalesce(try_cast({cents("order_value")} AS DECIMAL(18, 2)), 0) AS order_value,
       {_select_text_fields("shipment_id", "carrier", "tracking_number", "destination_country")}, payload AS raw_data
FROM routed WHERE target = 'raw_events'"""

ALERT_EVENTS_LOAD = f"""
WITH {_ROUTING_CTES}
SELECT topic, partition_no, offset_no, {_first("alert_id", "alert_id", "correlation_id")},
       {_record_time()} AS event_time, {_first("alert_type", "alert_type", "event_type")},
       {_first("severity", default="info")}, {_first("source")}, {_first("title", "title", "message")},
       {_first("description")}, coalesce({numeric("confidence_score")}, 0) AS confidence_score,
       {_first("affected_item_id", "item_id")}, {_first("affected_location", "location_id")},
       {_first("warehouse_zone")}, false AS resolved, {_select_text_fields("assignee", "source_event_id")},
       {_first("source_correlation_id", "correlation_id")}
FROM routed WHERE target = 'alert_events'"""

PERFORMANCE_METRICS_LOAD = f"""
WITH {_ROUTING_CTES}
SELECT topic, partition_no, offset_no, {_record_time()} AS event_time, {_first("metric_name", "metric_name", "name")},
       {_first("metric_type", default="gauge")}, {_first("service_name", "service_name", "source")},
       coalesce({numeric("value")}, 0) AS metric_value, coalesce({_parse_integer("count", "BIGINT")}, 1) AS sample_count,
       {_format_key_value_pairs(_entries("labels"))} AS labels, {numeric("duration_ms")} AS duration_ms,
       {_parse_integer("status_code", "INT")} AS status_code, {_first("error_message")}
FROM routed WHERE target = 'performance_metrics'"""

_AGGREGATED_COUNTS = """total_transactions inbound_transactions outbound_transactions total_quantity inbound_quantity
    outbound_quantity error_count anomaly_count""".split()

AGGREGATED_RECORDS_LOAD = f"""
WITH {_ROUTING_CTES}
SELECT topic, partition_no, offset_no, {_record_time()} AS event_time,
       {_select_text_fields("warehouse_zone", "item_category", "location_id")},
       {", ".join(f"coalesce({_parse_integer(key, 'BIGINT')}, 0) AS {key}" for key in _AGGREGATED_COUNTS)},
       coalesce({numeric("success_rate")}, 0) AS success_rate, payload AS raw_data
FROM routed WHERE target = 'inventory_metrics'"""

_TAG_KEYS = """['event_type', 'topic', 'source', 'warehouse_zone', 'location_id', 'item_category', 'action',
    'severity', 'alert_type']"""
_FIELD_KEYS = """['quantity', 'processing_time_ms', 'anomaly_score', 'confidence_score', 'value', 'count',
    'duration_ms', 'error_count', 'success_rate', 'throughput', 'latency_p95', 'latency_p99']"""

METRIC_POINTS_LOAD = f"""
WITH {_ROUTING_CTES}, points AS (
    SELECT topic, partition_no, offset_no,
           coalesce(nullif({text("measurement")}, ''), {text("event_type")}, {text("metric_name")},
                    'warehouse_metric') AS measurement,
           if({text("timestamp")} <> '', {_parse_timestamp("timestamp")}, broker_time) AS point_time,
           {_format_key_value_pairs(_entries("tags", _TAG_KEYS))} AS tags, {_entries("fields", _FIELD_KEYS)} AS fields
    FROM routed WHERE store = 'timeseries'),
readings AS (
    SELECT * EXCLUDE (fields), unnest(if(fields = [], [{{'key': 'event_count', 'value': '1'}}], fields)) AS f
    FROM points WHERE point_time IS NOT NULL)
SELECT * EXCLUDE (f), f.key AS field_name, {as_number("f.value")} AS field_value FROM readings"""

_DOCUMENT_TEXT_FIELDS = ("level", "logger", "source", "message", "title", "user_id")

LOG_INDEX_UPSERT = f"""
WITH {_ROUTING_CTES}, incoming AS (
    SELECT target AS index_name, coalesce(nullif({text("id")}, ''), nullif({text("correlation_id")}, '')) AS doc_id,
           if({has_key("@timestamp")}, {_record_time("@timestamp")}, {_record_time()}) AS logged_at,
           {", ".join(f"nullif({text(key)}, '') AS {key}" for key in _DOCUMENT_TEXT_FIELDS)},
           {numeric("processing_time_ms")} AS processing_time_ms, true AS from_message
    FROM routed WHERE store = 'search'
    QUALIFY doc_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY index_name, doc_id ORDER BY broker_time DESC, topic DESC, partition_no DESC, offset_no DESC))
SELECT * FROM incoming
UNION ALL
SELECT index_name, doc_id, logged_at, {", ".join(_DOCUMENT_TEXT_FIELDS)}, processing_time_ms, false
FROM log_documents ANTI JOIN incoming USING (index_name, doc_id)"""

LOG_RETENTION_PURGE = f"""
SELECT index_name, doc_id, logged_at, level, message FROM log_documents
WHERE index_name <> 'logs' OR logged_at >= {AS_OF} - INTERVAL 30 DAY"""

STORE_RETENTION_SWEEP = f"""
WITH stored AS (
    SELECT 'topic_messages' AS table_name, topic AS dataset, broker_time AS stored_at,
           MAP {{'inventory': 7, 'orders': 30, 'shipments': 30, 'alerts': 14, 'audit': 90, 'metrics': 3}}[topic]
               AS kept_days
    FROM topic_messages
    UNION ALL SELECT 'raw_events', 'all', event_time, 730 FROM raw_events
    UNION ALL SELECT 'log_documents', index_name, logged_at, MAP {{'logs': 30, 'alerts': 90, 'audit': 730}}[index_name]
    FROM log_documents
    UNION ALL SELECT 'metric_points', bucket_name, point_time,
                     MAP {{'metrics': 30, 'alerts': 90, 'performance': 7, 'aggregates': 365}}[bucket_name]
    FROM metric_points),
judged AS (SELECT *, {AS_OF} - to_days(kept_days) AS cutoff, coalesce(stored_at < cutoff, false) AS expired FROM stored)
SELECT table_name, dataset, cutoff, count(*) FILTER (expired) AS expired_rows,
       count(*) FILTER (NOT expired) AS kept_rows, min(stored_at) FILTER (NOT expired) AS oldest_kept
FROM judged GROUP BY ALL"""

RAW_EVENTS_MONTHLY_ARCHIVE = """
SELECT (year(event_time) * 100 + month(event_time))::INT AS year_month, event_type, count(*) AS row_count,
       sum(quantity)::BIGINT AS total_quantity, min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT DISTINCT * FROM raw_events) GROUP BY ALL"""

METRIC_STORE_DOWNSAMPLE = f"""
WITH store AS (
    SELECT bucket_name, measurement, field_name, point_time, field_value,
           ['source=' || source, 'node=' || node, 'warehouse_zone=' || warehouse_zone, 'severity=' || severity] AS tags
    FROM (SELECT DISTINCT * FROM metric_points)
    UNION ALL
    SELECT 'metrics', measurement, field_name, point_time, field_value, tags
    FROM ({METRIC_POINTS_LOAD}) WHERE field_value IS NOT NULL)
SELECT bucket_name, measurement, field_name,
       coalesce(array_to_string(list_sort([tag FOR tag IN tags IF tag IS NOT NULL]), ','), '') AS series,
       date_trunc('hour', point_time) + INTERVAL 1 HOUR AS window_end, count(*) AS point_count,
       sum(field_value) AS sum_value, avg(field_value) AS mean_value, max(field_value) AS max_value
FROM store GROUP BY ALL"""

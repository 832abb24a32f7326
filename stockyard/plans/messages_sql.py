"""DuckDB SQL for the inventory topic jobs."""

from stockyard.plans.anomalies_sql import DETECTION_CTES
from stockyard.plans.common_sql import (
    MESSAGES_CTE,
    is_business_hours,
    parse_epoch_timestamp,
    has_key,
    parse_iso_timestamp,
    number,
    numeric,
    shift,
    text,
)

_PIPELINE_CTES = f"""{MESSAGES_CTE},
validated AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN NOT list_has_all(json_keys(doc), ['item_id', 'action', 'quantity', 'timestamp']) THEN 'missing_field'
        WHEN coalesce({text("action")}, '') NOT IN ('stock_in', 'stock_out', 'adjustment', 'transfer')
            THEN 'invalid_action'
        WHEN {numeric("quantity")} IS NULL THEN 'invalid_quantity'
        WHEN {text("action")} = 'stock_in' AND {numeric("quantity")} < 0 THEN 'negative_stock_in'
        WHEN {has_key("unit_price")} AND {numeric("unit_price")} IS NULL THEN 'invalid_price'
    END AS reject_reason
    FROM messages WHERE topic = 'inventory'),
timed AS (
    SELECT *, coalesce({parse_iso_timestamp("timestamp")}, {parse_epoch_timestamp("timestamp", numeric("timestamp"))}) AS stated_time
    FROM validated WHERE reject_reason IS NULL),
normalized AS (
    SELECT partition_no, offset_no, {text("item_id")} AS item_id, {text("location_id")} AS location_id,
           {text("action")} AS action,
           CASE action WHEN 'stock_in' THEN 'inbound' WHEN 'stock_out' THEN 'outbound' ELSE action END
               AS normalized_action,
           abs({numeric("quantity")}) AS quantity_abs,
           if(action = 'stock_out', 0 - quantity_abs, quantity_abs) AS quantity_normalized,
           if(action = 'stock_out', 'negative', 'positive') AS quantity_direction,
           quantity_abs * {numeric("unit_price")} AS total_value,
           coalesce(stated_time, broker_time) AS event_time, stated_time IS NOT NULL AS time_parsed,
           hour(event_time)::INT AS hour_of_day, (isodow(event_time) - 1)::INT AS day_of_week,
           day_of_week >= 5 AS is_weekend, {is_business_hours("event_time")} AS is_business_hours,
           {shift("event_time")} AS shift
    FROM timed),
enriched AS (
    SELECT partition_no, offset_no, item_name, category, supplier_id, unit_cost, warehouse_zone, location_type,
           normalized_action AS event_class,
           CASE WHEN quantity_abs < 10 THEN 'low' WHEN quantity_abs < 100 THEN 'medium'
                WHEN quantity_abs < 1000 THEN 'high' ELSE 'bulk' END AS volume_category,
           CASE WHEN coalesce(total_value, 0) = 0 THEN 'unknown' WHEN total_value < 100 THEN 'low'
                WHEN total_value < 1000 THEN 'medium' WHEN total_value < 10000 THEN 'high'
                ELSE 'critical' END AS value_category,
           CASE WHEN is_perishable OR is_high_value THEN 'high' WHEN action = 'stock_out' THEN 'medium'
                ELSE 'low' END AS urgency
    FROM normalized LEFT JOIN item_catalog USING (item_id) LEFT JOIN storage_locations USING (location_id)),
assessed AS (
    SELECT partition_no, offset_no,
           [f FOR f IN [if(is_high_value, 'high_value_item', NULL), if(quantity_abs >= 1000, 'bulk_transaction', NULL),
                        if(is_business_hours, NULL, 'after_hours'), if(is_perishable, 'perishable_item', NULL)]
              IF f IS NOT NULL] AS risk_factors,
           if(is_high_value, 3, 0) + if(quantity_abs >= 1000, 2, 0) + if(is_business_hours, 0, 1)
               + if(is_perishable, 1, 0) AS risk_score,
           CASE WHEN risk_score >= 5 THEN 'high' WHEN risk_score >= 3 THEN 'medium' ELSE 'low' END AS risk_level,
           ['winter', 'spring', 'summer', 'fall'][month(event_time) % 12 // 3 + 1] AS season,
           if(season || category IN ('winterClothing', 'summerElectronics'), 'high', 'normal') AS seasonal_demand
    FROM normalized LEFT JOIN item_catalog USING (item_id))"""

_SCORED_CTES = f"""{_PIPELINE_CTES},
events AS MATERIALIZED (
    SELECT partition_no, offset_no, coalesce(item_id, '') AS item_id, coalesce(location_id, '') AS location_id,
           action, event_time, quantity_abs AS size, total_value AS value
    FROM normalized),
{DETECTION_CTES}"""

INVENTORY_MESSAGE_VALIDATION = f"""
WITH {_PIPELINE_CTES} SELECT partition_no, offset_no, reject_reason IS NULL AS accepted, reject_reason FROM validated"""
INVENTORY_EVENT_NORMALIZATION = f"WITH {_PIPELINE_CTES} SELECT * FROM normalized"
INVENTORY_EVENT_ENRICHMENT = f"WITH {_PIPELINE_CTES} SELECT * FROM enriched"
INVENTORY_RISK_ASSESSMENT = f"WITH {_PIPELINE_CTES} SELECT * FROM assessed"

INVENTORY_CONSUMER_STREAM = f"""
WITH {_SCORED_CTES}
SELECT partition_no, offset_no, item_id, action, event_time, quantity_normalized, total_value, warehouse_zone,
       volume_category, urgency, risk_level, anomaly_detected, anomaly_type, confidence, severity
FROM normalized JOIN enriched USING (partition_no, offset_no) JOIN assessed USING (partition_no, offset_no)
JOIN verdicts USING (partition_no, offset_no)"""

CONSUMER_COUNTERS = f"""
WITH {_SCORED_CTES}
SELECT 'messages_processed' AS counter_name, coalesce(reject_reason, 'accepted') AS label, count(*) AS total
FROM validated GROUP BY 2
UNION ALL SELECT 'anomalies_detected', anomaly_type, count(*) FROM verdicts WHERE anomaly_detected GROUP BY 2"""

CONSUMER_HEALTH_STREAM = f"""
WITH {_SCORED_CTES},
delays AS (SELECT partition_no, offset_no, (epoch_us(broker_time) - epoch_us(stated_time)) / 1e6 AS delay FROM timed)
SELECT partition_no, date_trunc('hour', broker_time) AS hour_start, count(*) - count(reject_reason) AS accepted,
       count(reject_reason) AS rejected, count(*) FILTER (anomaly_detected) AS anomalies,
       (sum(count(*)) OVER (PARTITION BY partition_no ORDER BY hour_start))::BIGINT AS messages_so_far,
       max(offset_no) AS last_offset, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM validated LEFT JOIN delays USING (partition_no, offset_no) LEFT JOIN verdicts USING (partition_no, offset_no)
GROUP BY 1, 2"""

USER_SECURITY_REPORT = f"""
WITH {_PIPELINE_CTES},
seen AS (
    SELECT broker_time::DATE AS activity_date, coalesce({text("user_id")}, '') AS user_id, topic, partition_no,
           offset_no, coalesce({text("action")}, '') AS action, {number("user_activity_score")} > 0.8 AS is_suspicious
    FROM messages WHERE topic IN ('inventory', 'audit')),
operations AS (SELECT 'inventory' AS topic, partition_no, offset_no, is_business_hours FROM normalized),
audits AS (
    SELECT activity_date, user_id, list({{'action': action, 'events': events}} ORDER BY action) AS actions
    FROM (SELECT activity_date, user_id, action, count(*) AS events FROM seen WHERE topic = 'audit' GROUP BY ALL)
    GROUP BY ALL)
SELECT activity_date, user_id, count(is_business_hours) AS stock_operations,
       count(*) FILTER (NOT is_business_hours) AS after_hours_operations,
       count(*) FILTER (topic = 'inventory') - stock_operations AS invalid_messages,
       count(*) FILTER (topic = 'audit') AS audit_events, coalesce(any_value(actions), []) AS audit_actions,
       count(*) FILTER (is_suspicious) AS suspicious_events
FROM seen LEFT JOIN operations USING (topic, partition_no, offset_no) LEFT JOIN audits USING (activity_date, user_id)
GROUP BY 1, 2"""

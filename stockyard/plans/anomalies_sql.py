"""DuckDB SQL for the anomaly jobs, using a brute-force self-join of each event to its history."""

from stockyard.plans.common_sql import EVENTS_CTE, is_business_hours

_HISTORY_JOIN_CONDITION = "h.partition_no = e.partition_no AND h.offset_no BETWEEN e.offset_no - 999 AND e.offset_no"
_ITEM_ACTION_HISTORY_JOIN = f"events e JOIN events h ON {_HISTORY_JOIN_CONDITION} AND h.item_id = e.item_id AND h.action = e.action"

RULE_CTES = f"""
volume AS (
    SELECT * EXCLUDE (size), 1.0::DOUBLE AS confidence, if(round(z_score, 10) > 5, 'high', 'medium') AS severity
    FROM (
        SELECT e.partition_no, e.offset_no, e.item_id, e.action, e.size, count(*) AS peer_count,
               avg(h.size) AS peer_mean, stddev_pop(h.size) AS peer_stddev,
               abs(e.size - avg(h.size)) / nullif(stddev_pop(h.size), 0) AS z_score
        FROM {_ITEM_ACTION_HISTORY_JOIN} GROUP BY 1, 2, 3, 4, 5)
    WHERE peer_count >= 5 AND round(z_score, 10) > 3),
after_hours AS (
    SELECT e.partition_no, e.offset_no, e.action, hour(e.event_time)::INT AS hour_of_day,
           count(*) FILTER (NOT {is_business_hours("h.event_time")}) / count(*) AS after_hours_share,
           0.7::DOUBLE AS confidence, 'medium' AS severity
    FROM events e JOIN events h ON {_HISTORY_JOIN_CONDITION} AND h.action = e.action
    WHERE NOT {is_business_hours("e.event_time")}
    GROUP BY ALL HAVING after_hours_share < 0.1),
frequency AS (
    SELECT e.partition_no, e.offset_no, e.item_id, e.action, count(*) AS recent_count,
           (count(*) - 5.7) / 2.1 AS z_score, 1.0::DOUBLE AS confidence, 'medium' AS severity
    FROM {_ITEM_ACTION_HISTORY_JOIN} WHERE h.event_time > e.event_time - INTERVAL 1 HOUR
    GROUP BY ALL HAVING recent_count >= 13),
withdrawals AS (
    SELECT e.partition_no, e.offset_no, e.item_id, e.size,
           coalesce(any_value(baseline), 0) + sum(if(h.action = 'stock_out', -h.size, h.size)) AS stock,
           sum(h.size) FILTER (h.action = 'stock_out' AND h.event_time > e.event_time - INTERVAL 1 HOUR) AS depleted
    FROM events e JOIN events h ON {_HISTORY_JOIN_CONDITION} AND h.item_id = e.item_id
    LEFT JOIN (SELECT item_id, sum(quantity) AS baseline FROM stock_levels GROUP BY 1) s ON s.item_id = e.item_id
    WHERE e.action = 'stock_out' GROUP BY 1, 2, 3, 4),
negative_stock AS (
    SELECT partition_no, offset_no, item_id, greatest(stock + size, 0) AS stock_before,
           stock_before - size AS projected_stock, 0.9::DOUBLE AS confidence, 'high' AS severity
    FROM withdrawals WHERE projected_stock < -10),
depletion AS (
    SELECT partition_no, offset_no, item_id, stock AS current_stock, depleted, depleted / stock AS depletion_rate,
           least(depletion_rate, 1) AS confidence, 'high' AS severity
    FROM withdrawals WHERE stock > 0 AND depletion_rate > 0.8),
location AS (
    SELECT partition_no, offset_no, item_id, location_id, sum(seen)::BIGINT AS peer_count,
           sum(seen) FILTER (place = location_id) / sum(seen) AS location_share,
           list(place ORDER BY seen DESC, first_seen)[:3] AS common_locations,
           1 - location_share AS confidence, 'medium' AS severity
    FROM (
        SELECT e.partition_no, e.offset_no, e.item_id, e.location_id, h.location_id AS place,
               count(*) AS seen, min(h.offset_no) AS first_seen
        FROM events e JOIN events h ON {_HISTORY_JOIN_CONDITION} AND h.item_id = e.item_id
        WHERE e.item_id <> '' AND e.location_id <> '' AND h.location_id <> '' GROUP BY ALL)
    GROUP BY 1, 2, 3, 4 HAVING peer_count >= 5 AND location_share <= 0.05),
high_value AS (
    SELECT partition_no, offset_no, item_id, unit_cost, value AS total_value,
           0.8::DOUBLE AS confidence, 'high' AS severity
    FROM events JOIN item_catalog USING (item_id)
    WHERE is_high_value AND size >= 1000 AND NOT {is_business_hours("event_time")}),
deliveries AS (
    SELECT partition_no, offset_no, item_id, supplier_id, isodow(event_time) > 5 AS on_weekend
    FROM events JOIN item_catalog USING (item_id) WHERE action = 'stock_in'),
supplier_weekend AS (
    SELECT e.partition_no, e.offset_no, e.item_id, e.supplier_id, count(*) AS earlier_deliveries,
           0.7::DOUBLE AS confidence, 'low' AS severity
    FROM deliveries e JOIN deliveries h
      ON {_HISTORY_JOIN_CONDITION} AND h.offset_no < e.offset_no AND h.supplier_id = e.supplier_id
    WHERE e.on_weekend GROUP BY ALL
    HAVING count(*) >= 3 AND NOT list_bool_or(list(h.on_weekend ORDER BY h.offset_no DESC)[:10]))"""

_ANOMALY_TYPES_BY_PRECEDENCE = {
    "volume": "volume_anomaly",
    "after_hours": "unusual_timing",
    "frequency": "frequency_anomaly",
    "negative_stock": "negative_stock_risk",
    "depletion": "rapid_stock_depletion",
    "location": "unusual_location",
    "high_value": "high_value_risk_combination",
    "supplier_weekend": "unusual_supplier_delivery_timing",
}
_FINDINGS_UNION = " UNION ALL ".join(
    f"SELECT partition_no, offset_no, {rule_no} AS rule_no, '{anomaly_type}' AS kind, confidence, severity FROM {rule_cte}"
    for rule_no, (rule_cte, anomaly_type) in enumerate(
        _ANOMALY_TYPES_BY_PRECEDENCE.items()
    )
)
DETECTION_CTES = f"""{RULE_CTES},
verdicts AS (
    SELECT partition_no, offset_no, count(kind) > 0 AS anomaly_detected, count(kind)::INT AS rules_fired,
           coalesce(first(kind ORDER BY f.confidence DESC, rule_no), 'none') AS anomaly_type,
           coalesce(max(f.confidence), 0) AS confidence,
           coalesce(first(f.severity ORDER BY f.confidence DESC, rule_no), 'medium') AS severity
    FROM events LEFT JOIN ({_FINDINGS_UNION}) f USING (partition_no, offset_no) GROUP BY 1, 2)"""

ANOMALY_DETECTION_BACKFILL = f"""
WITH {EVENTS_CTE}, {DETECTION_CTES}
SELECT * FROM (SELECT partition_no, offset_no, item_id FROM events) JOIN verdicts USING (partition_no, offset_no)"""

VOLUME_ANOMALIES = f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM volume"
AFTER_HOURS_ANOMALIES = f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM after_hours"
FREQUENCY_ANOMALIES = f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM frequency"
UNUSUAL_LOCATION_ANOMALIES = f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM location"
HIGH_VALUE_ANOMALIES = f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM high_value"
SUPPLIER_WEEKEND_ANOMALIES = (
    f"WITH {EVENTS_CTE}, {RULE_CTES} SELECT * FROM supplier_weekend"
)

NEGATIVE_STOCK_ANOMALIES = f"""
WITH {EVENTS_CTE}, {RULE_CTES}
SELECT * REPLACE (stock_before::BIGINT AS stock_before, projected_stock::BIGINT AS projected_stock)
FROM negative_stock"""

RAPID_DEPLETION_ANOMALIES = f"""
WITH {EVENTS_CTE}, {RULE_CTES}
SELECT * REPLACE (current_stock::BIGINT AS current_stock, depleted::BIGINT AS depleted) FROM depletion"""

QUANTITY_IQR_OUTLIERS = f"""
WITH {EVENTS_CTE}, quartiles AS (
    SELECT e.partition_no, e.offset_no, e.item_id, e.action, e.size AS quantity_abs,
           quantile_cont(h.size, 0.25) AS q1, quantile_cont(h.size, 0.75) AS q3
    FROM {_ITEM_ACTION_HISTORY_JOIN} GROUP BY ALL HAVING count(*) >= 4)
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM quartiles WHERE quantity_abs < lower_bound OR quantity_abs > upper_bound"""

FREQUENCY_BASELINE_ANOMALIES = f"""
WITH {EVENTS_CTE}, hours AS (
    SELECT item_id, action, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count
    FROM events GROUP BY ALL),
baselines AS (
    SELECT *, count(*) OVER earlier AS baseline_hours, avg(event_count) OVER earlier AS baseline_mean,
           stddev_pop(event_count) OVER earlier AS baseline_stddev
    FROM hours
    WINDOW earlier AS (PARTITION BY item_id, action ORDER BY hour_start ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
SELECT *, abs(event_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines WHERE baseline_hours >= 5 AND round(z_score, 10) > 3"""

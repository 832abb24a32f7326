"""DuckDB SQL reference queries for the alert jobs. A recursive CTE replays the lifecycle one action at a time."""

from stockyard.plans.common_sql import AS_OF, MESSAGES_CTE, number, text

_STANDARD_RULES = (
    ("critical_anomaly_score", "critical", f"{number('anomaly_score')} > 0.95"),
    (
        "negative_stock_risk",
        "error",
        f"{number('quantity')} < 5 OR {text('action')} = 'stock_out'",
    ),
    ("processing_errors", "error", f"{text('level')} = 'error'"),
    ("system_health_degradation", "error", f"{number('success_rate')} < 0.95"),
    ("high_anomaly_score", "warning", f"{number('anomaly_score')} > 0.8"),
    ("large_quantity_movement", "warning", f"{number('quantity')} > 1000"),
    (
        "after_hours_activity",
        "warning",
        f"contains({text('business_context')}, 'after_hours')",
    ),
    ("high_processing_latency", "warning", f"{number('processing_time_ms')} > 5000"),
    (
        "rapid_stock_depletion",
        "warning",
        f"contains({text('trend_analysis')}, 'rapid_depletion')",
    ),
    ("suspicious_user_activity", "warning", f"{number('user_activity_score')} > 0.8"),
    ("kafka_consumer_lag", "warning", f"{number('consumer_lag')} > 1000"),
    ("data_quality_issues", "warning", f"{number('data_quality_score')} < 0.8"),
)
_RULE_MATCHES_SQL = " UNION ALL ".join(
    f"SELECT *, '{name}' AS rule_name, '{severity}' AS severity FROM messages WHERE {condition}"
    for name, severity, condition in _STANDARD_RULES
)

ALERT_RULE_MATCHES = f"WITH {MESSAGES_CTE} SELECT topic, partition_no, offset_no, rule_name, severity FROM ({_RULE_MATCHES_SQL})"

ALERT_MANAGER_STREAM = f"""
WITH {MESSAGES_CTE}
SELECT rule_name || '_' || coalesce({text("correlation_id")}, 'unknown') AS alert_id, rule_name, severity,
       min(broker_time) AS opened_at,
       first(coalesce({text("source")}, 'unknown') ORDER BY broker_time, topic, partition_no, offset_no)
           AS triggered_by,
       count(*) - 1 AS suppressed_count
FROM ({_RULE_MATCHES_SQL}) GROUP BY ALL"""

CUSTOM_ALERT_RULE_MATCHES = """
WITH matches AS (
    SELECT *, 'slow_failure' AS rule_name FROM log_documents WHERE level = 'error' AND processing_time_ms > 1000
    UNION ALL SELECT *, 'device_jam' FROM log_documents
    WHERE regexp_matches(message, '#[0-9]+ jam') OR regexp_matches(title, '#[0-9]+ jam')
    UNION ALL SELECT *, 'cold_chain' FROM log_documents WHERE contains(message, 'Kühlraum') OR processing_time_ms < 3)
SELECT index_name, doc_id, rule_name, rule_name || '_' || coalesce(correlation_id, 'unknown') AS alert_id,
       if(rule_name = 'slow_failure', 'error', 'warning') AS severity,
       if(rule_name = 'slow_failure', 'Slow failure', 'Alert: ' || rule_name) AS alert_title,
       coalesce(source, 'unknown') AS triggered_by
FROM matches"""

_ALERT_CTES = """RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY acted_at, action_id) AS step FROM alert_actions),
states(alert_id, step, found, current_alert, is_active) AS (
    SELECT DISTINCT alert_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, false FROM alert_actions
    UNION ALL
    SELECT a.alert_id, a.step, current_alert,
           CASE WHEN action = 'raise' AND NOT is_active THEN action_id WHEN action <> 'resolve' THEN current_alert END,
           action = 'raise' OR (is_active AND action NOT IN ('acknowledge', 'resolve'))
    FROM states s JOIN numbered a ON a.alert_id = s.alert_id AND a.step = s.step + 1),
steps AS (SELECT * FROM numbered JOIN states USING (alert_id, step)),
fates AS (
    SELECT found AS action_id, count(*) FILTER (action = 'raise' AND current_alert = found) AS suppressed,
           bool_or(current_alert <> found) AS replaced,
           max(acted_at) FILTER (action = 'acknowledge') AS acknowledged_at,
           last(user_name ORDER BY step) FILTER (action = 'acknowledge') AS acknowledged_by,
           max(acted_at) FILTER (action = 'resolve') AS resolved_at,
           min(acted_at) FILTER (action IN ('acknowledge', 'resolve')) AS handled_at
    FROM steps GROUP BY 1),
alerts AS (
    SELECT *, acted_at AS raised_at,
           CASE WHEN resolved_at IS NOT NULL THEN 'resolved' WHEN replaced THEN 'replaced'
                WHEN acknowledged_at IS NOT NULL THEN 'acknowledged' ELSE 'active' END AS status
    FROM steps LEFT JOIN fates USING (action_id) WHERE current_alert = action_id),
unresolved AS (SELECT * FROM alerts WHERE status IN ('active', 'acknowledged'))"""

ALERT_LIFECYCLE_REPLAY = f"""
WITH {_ALERT_CTES}
SELECT action_id, alert_id, severity, raised_at, status, coalesce(suppressed, 0) AS suppressed_count, acknowledged_at,
       acknowledged_by, resolved_at, (epoch_us(resolved_at) - epoch_us(raised_at)) / 60e6 AS resolution_minutes
FROM alerts"""

OPEN_ALERTS_STREAM = f"""
WITH {_ALERT_CTES}
SELECT alert_id,
       row_number() OVER (ORDER BY list_position(['critical', 'error', 'warning', 'info'], severity) NULLS LAST,
                                   raised_at, action_id) AS rank_no,
       action_id, severity, status, raised_at, acknowledged_by
FROM unresolved"""

OPEN_ALERT_STATISTICS = f"""
WITH {_ALERT_CTES}, bands AS (SELECT unnest(['info', 'warning', 'error', 'critical', 'other']) AS band)
SELECT band AS severity, count(action_id) AS open_alerts,
       count(*) FILTER (status = 'acknowledged') AS acknowledged_alerts,
       (SELECT count(*) FROM unresolved) AS total_open
FROM bands LEFT JOIN unresolved ON band = if(severity IN ('info', 'warning', 'error', 'critical'), severity, 'other')
GROUP BY band"""

ALERT_NOTIFICATION_OUTBOX = f"""
WITH {_ALERT_CTES}, judged AS (
    SELECT *, coalesce(severity IN ('warning', 'error', 'critical'), false) AS eligible FROM alerts),
decided AS (
    SELECT *, eligible AND count(*) OVER same_minute > 50 AS in_burst,
           CASE WHEN NOT eligible THEN 'below_threshold'
                WHEN row_number() OVER (same_minute ORDER BY raised_at, action_id) <= 10 THEN 'send'
                ELSE 'rate_limited' END AS decision
    FROM judged WINDOW same_minute AS (PARTITION BY eligible, date_trunc('minute', raised_at)))
SELECT action_id, alert_id, decision, in_burst,
       if(decision = 'send', '[' || upper(severity) || '] Warehouse Alert: ' || coalesce(title, ''), NULL) AS subject,
       if(decision = 'send', json_merge_patch('{{}}', to_json(struct_pack(
           action_id, alert_id, alert_type, severity, source, title, item_id, warehouse_zone,
           raised_at := strftime(raised_at, '%Y-%m-%dT%H:%M:%S.%gZ'))))::VARCHAR, NULL) AS payload
FROM decided"""

ALERT_ESCALATIONS = f"""
WITH {_ALERT_CTES}
SELECT action_id, alert_id, raised_at, raised_at + INTERVAL 30 MINUTE AS escalated_at, severity AS old_severity,
       'critical' AS new_severity
FROM alerts WHERE escalated_at <= {AS_OF} AND coalesce(handled_at > escalated_at, true)"""

TOP_UNRESOLVED_ALERTS = f"""
WITH {_ALERT_CTES}, listed AS (
    SELECT 'severe' AS list_name, * FROM unresolved WHERE severity IN ('high', 'critical', 'error')
    UNION ALL SELECT 'recent', * FROM unresolved WHERE raised_at >= {AS_OF} - INTERVAL 24 HOUR)
SELECT list_name, (row_number() OVER (
           PARTITION BY list_name ORDER BY raised_at DESC, confidence_score DESC NULLS LAST, action_id))::INT
               AS rank_no,
       alert_id, raised_at, alert_type, severity, title, confidence_score, item_id, warehouse_zone
FROM listed QUALIFY rank_no <= 10"""

ANOMALY_RISK_LEVELS = """
SELECT coalesce(alert_type, 'unknown') AS alert_type,
       CASE WHEN anomaly_score >= 80 THEN 'critical' WHEN anomaly_score >= 60 THEN 'high'
            WHEN anomaly_score >= 40 THEN 'medium' ELSE 'low' END AS risk_level,
       count(*) AS detections, count(is_confirmed) AS reviewed, count(*) FILTER (is_confirmed) AS confirmed,
       confirmed / nullif(reviewed, 0) AS confirmed_share
FROM alert_actions WHERE action = 'raise' AND anomaly_score IS NOT NULL GROUP BY 1, 2"""

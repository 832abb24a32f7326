"""Daily per-user activity report for security monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from stockyard.functions import clock
from stockyard.functions.payload import coalesce_text, parse_records
from stockyard.operators import alert_rules
from stockyard.operators import inventory_messages as messages
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.joins import union_by_name

_USER_DAY_KEY = ("activity_date", "user_id")


def build_daily_user_report(
    message_log: DataFrame, suspicious_rule: alert_rules.Rule
) -> DataFrame:
    """Count deduplicated inventory and audit messages per UTC arrival date and user ('' if unknown).

    Each message is a stock operation, an invalid message or an audit event. Any of them may also match `suspicious_rule`.
    """
    rule_keys = alert_rules.fields_of(suspicious_rule)
    is_suspicious = alert_rules.holds(suspicious_rule).alias("is_suspicious")
    validated = messages.normalize(
        messages.validate_messages(message_log, *rule_keys).select("*", is_suspicious)
    )
    inventory = validated.select(
        *(*POSITION_COLUMNS, "broker_time", "user_id", "is_suspicious"),
        isnull("reject_reason").alias("is_accepted"),
        clock.is_business_hours_event("event_time").alias("in_hours"),
    )
    audit = parse_records(
        message_log.filter("topic = 'audit'"),
        "payload",
        ["user_id", "action", *rule_keys],
    ).select(
        *(*POSITION_COLUMNS, "broker_time", is_suspicious),
        *[coalesce_text(key, default="").alias(key) for key in ("user_id", "action")],
    )
    count_conditions = {
        "stock_operations": "is_accepted",
        "after_hours_operations": "is_accepted AND NOT in_hours",
        "invalid_messages": "NOT is_accepted",
        "audit_events": "action IS NOT NULL",
        "suspicious_events": "is_suspicious",
    }
    deduplicated = union_by_name(inventory, audit).fillna({"user_id": ""}).distinct()
    per_action = deduplicated.groupBy(
        clock.utc_date("broker_time").alias("activity_date"), "user_id", "action"
    ).agg(
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    action_struct = when(
        isnotnull("action"), struct("action", col("audit_events").alias("events"))
    )
    *counts, suspicious_count = [F.sum(name).alias(name) for name in count_conditions]
    audit_actions = sort_array(collect_list(action_struct)).alias("audit_actions")
    return per_action.groupBy(*_USER_DAY_KEY).agg(
        *counts, audit_actions, suspicious_count
    )

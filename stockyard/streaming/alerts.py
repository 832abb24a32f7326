"""Streaming jobs that raise rule-based alerts and maintain the table of unresolved alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
)

from stockyard.operators import alert_lifecycle, alert_rules, notifications
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.joins import skew_safe_join, union_by_name
from stockyard.operators.redeliveries import deduplicate_stream
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.outputs import Output
from stockyard.streaming.batches import run_batches
from stockyard.streaming.tables import (
    MergeOnReadTable,
    read_by_sort_key,
    read_from_earliest,
    hash_partitioned_table,
    time_partitioned_table,
)

_ALERT_DETAILS = (
    "rule_name",
    "severity",
    "triggered_by",
    "alert_title",
    "description",
    "alert_source",
)
_MAX_ACTION_ID = 2**63 - 1


def manage_alerts(
    source_df: DataFrame,
    rule_pack: alert_rules.RulePack,
    output: Output,
    min_severity: str = notifications.MIN_SEVERITY,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one active alert per rule and correlation ID, and append each to the outbox when it is first seen.

    The earliest trigger opens the alert, even if it arrives late; a late trigger sends no second notification.
    Alerts are a stateful aggregation, so each micro-batch writes only the alerts that changed.
    """
    active_alerts = MergeOnReadTable(
        hash_partitioned_table(output, "active_alerts", "alert_id", key=["alert_id"])
    )
    outbox = output.table("outbox", rebalance=True)
    triggers_df = alert_rules.match_messages(
        deduplicate_stream(source_df, POSITION_COLUMNS), rule_pack
    )
    alerts_df = (
        triggers_df.withColumn("seen", current_timestamp())
        .groupBy("alert_id")
        .agg(
            F.min(
                struct(
                    col("broker_time").alias("opened_at"),
                    *POSITION_COLUMNS,
                    *_ALERT_DETAILS,
                )
            ).alias("opening"),
            (count("*") - 1).alias("suppressed_count"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        outbound_columns = notifications.outbound_record(
            "alert_title", ["alert_id", "opened_at", *_ALERT_DETAILS]
        )
        notifiable_df = updates_df.filter(
            expr("first_seen = last_seen") & notifications.is_notifiable(min_severity)
        )
        notifications_df = notifiable_df.withColumns(outbound_columns).select(
            "alert_id", *outbound_columns
        )
        run_concurrently(
            output.spark,
            lambda: active_alerts.update(updates_df),
            lambda: outbox.append(notifications_df),
        )

    flattened_df = alerts_df.select(
        "alert_id", "opening.*", "suppressed_count", "first_seen", "last_seen"
    )
    run_batches(flattened_df, process_batch, output, interval, "update")
    return active_alerts.read()


def track_open_alerts(
    source_df: DataFrame, output: Output, interval: str | None = None
) -> DataFrame:
    """Maintain a table of unresolved alerts.

    Each micro-batch replays only the affected alert IDs, starting from each ID's earliest new action.
    """
    history = time_partitioned_table(output, "actions", "acted_at")
    open_alerts = MergeOnReadTable(
        hash_partitioned_table(output, "open_alerts", "alert_id", key=["alert_id"])
    )

    def get_actions_to_replay(batch_df: DataFrame) -> DataFrame:
        replay_starts_df = batch_df.groupBy("alert_id").agg(
            F.min("acted_at").alias("rewind_to")
        )
        stored_actions_df = _to_alert_actions(
            read_by_sort_key(open_alerts, batch_df, "alert_id")
        )
        prior_actions_df = skew_safe_join(
            stored_actions_df, replay_starts_df, "alert_id"
        ).filter("acted_at < rewind_to")
        subsequent_actions_df = skew_safe_join(
            read_from_earliest(history, batch_df, "acted_at"),
            replay_starts_df,
            "alert_id",
        ).filter("acted_at >= rewind_to")
        return checkpoint(
            union_by_name(batch_df, prior_actions_df, subsequent_actions_df).drop(
                "rewind_to"
            )
        )

    def update_open_alerts(batch_df: DataFrame) -> None:
        alerts_df = alert_lifecycle.replay(
            get_actions_to_replay(batch_df) if history.exists() else batch_df
        )
        unresolved_df = alert_lifecycle.unresolved(alerts_df).drop(
            "suppressed_count", "resolved_at", "resolution_minutes"
        )
        open_alerts.update(unresolved_df, instead_of=batch_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            output.spark,
            lambda: history.append(batch_df),
            lambda: update_open_alerts(batch_df),
        )

    run_batches(
        deduplicate_stream(source_df, ["action_id"]), process_batch, output, interval
    )
    return open_alerts.read()


def _to_alert_actions(open_alerts_df: DataFrame) -> DataFrame:
    """Reconstruct the raise action and the first and last acknowledgements of each open alert.

    These can replace an alert ID's full history, because a late action never reopens a closed alert.
    """
    raises_df = open_alerts_df.withColumns(
        {"action": lit("raise"), "acted_at": col("raised_at")}
    )
    acknowledgements_df = open_alerts_df.filter(col("status") == "acknowledged").select(
        "alert_id",
        lit(_MAX_ACTION_ID).alias("action_id"),
        lit("acknowledge").alias("action"),
        explode(array_distinct(array("first_handled_at", "acknowledged_at"))).alias(
            "acted_at"
        ),
        col("acknowledged_by").alias("user_name"),
    )
    return union_by_name(
        raises_df.select(
            "alert_id",
            "action_id",
            "action",
            "acted_at",
            *alert_lifecycle.RAISE_DETAILS,
        ),
        acknowledgements_df,
    )

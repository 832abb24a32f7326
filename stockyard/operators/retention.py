"""Per-dataset retention policies and detection of expired rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from stockyard.functions import clock
from stockyard.functions.classify import translate
from stockyard.functions.text import any_of


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention period in days for each dataset in a table. Unlisted datasets are retained indefinitely.

    A table without a `dataset_column` is treated as a single dataset named 'all'. Set `by_date` if `time_column` is
    a date.
    """

    time_column: str
    days: Mapping[str, int]
    dataset_column: str | None = None
    by_date: bool = False

    def dataset(self) -> Column:
        return col(self.dataset_column) if self.dataset_column else lit("all")

    def cutoffs(self, as_of: clock.TimestampLike) -> dict[str, datetime]:
        return {
            name: clock.instant(as_of) - timedelta(days=days)
            for name, days in self.days.items()
        }

    def is_expired(self, as_of: clock.TimestampLike) -> Column:
        """Check whether a row is older than its dataset's cutoff.

        Uses plain comparisons so that predicate pushdown can skip fully expired files when scanning for retained rows.
        """
        row_time = col(self.time_column)
        return any_of(
            self.dataset().eqNullSafe(name)
            & (row_time < (cutoff.date() if self.by_date else cutoff))
            for name, cutoff in self.cutoffs(as_of).items()
        )


DEFAULT_RETENTION_POLICIES = {
    "topic_messages": RetentionPolicy(
        "broker_time",
        {
            "inventory": 7,
            "orders": 30,
            "shipments": 30,
            "alerts": 14,
            "audit": 90,
            "metrics": 3,
        },
        "topic",
    ),
    "raw_events": RetentionPolicy("event_time", {"all": 730}),
    "log_documents": RetentionPolicy(
        "logged_at", {"logs": 30, "alerts": 90, "audit": 730}, "index_name"
    ),
    "metric_points": RetentionPolicy(
        "point_time",
        {"metrics": 30, "alerts": 90, "performance": 7, "aggregates": 365},
        "bucket_name",
    ),
}
# Policies for the warehouse tables written by jobs.
WAREHOUSE_RETENTION_POLICIES = {
    "raw_events": DEFAULT_RETENTION_POLICIES["raw_events"],
    "hourly_metrics": RetentionPolicy("event_date", {"all": 365}, by_date=True),
    "inventory_metrics": RetentionPolicy("event_time", {"all": 365}),
    "daily_kpis": RetentionPolicy("event_date", {"all": 1095}, by_date=True),
    "alert_events": RetentionPolicy("event_time", {"all": 183}),
    "performance_metrics": RetentionPolicy("event_time", {"all": 30}),
}


def resolve_retention_policies(
    overrides: Mapping[str, Mapping[str, int]] | None = None,
) -> dict[str, RetentionPolicy]:
    """Return the default policies with retention days overridden, e.g. by {"topic_messages": {"logs": 14}}."""
    policies = dict(DEFAULT_RETENTION_POLICIES)
    for table, days_by_dataset in (overrides or {}).items():
        policies[table] = replace(
            policies[table], days={**policies[table].days, **days_by_dataset}
        )
    return policies


def kept_rows(
    df: DataFrame, policy: RetentionPolicy, as_of: clock.TimestampLike
) -> DataFrame:
    return df.filter(~policy.is_expired(as_of))


def build_expiry_report(
    df: DataFrame, policy: RetentionPolicy, as_of: clock.TimestampLike
) -> DataFrame:
    """Report each dataset's cutoff, expired and retained row counts, and the time of its oldest retained row."""
    is_expired = policy.is_expired(as_of)
    counts = df.groupBy(policy.dataset().alias("dataset")).agg(
        count_if(is_expired).alias("expired_rows"),
        count_if(~is_expired).alias("kept_rows"),
        F.min(when(~is_expired, col(policy.time_column))).alias("oldest_kept"),
    )
    cutoff = (
        translate("dataset", policy.cutoffs(as_of)).cast("timestamp").alias("cutoff")
    )
    return counts.select("dataset", cutoff, "expired_rows", "kept_rows", "oldest_kept")

"""Anomaly detection rules that evaluate each inventory event against its recent history.

The input has one row per event with `partition_no`, `offset_no` and whichever of these a rule reads:
`item_id`, `location_id`, `action`, `event_time`, `size`, `total_value`, and the columns that
`with_item_attributes` adds. Sizes may be integers, which are summed exactly, or doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
)

from stockyard.functions import clock, stats
from stockyard.functions.classify import BULK_QUANTITY_THRESHOLD
from stockyard.functions.evaluation import evaluate_once
from stockyard.operators import history, history_scans
from stockyard.operators.joins import skew_safe_join, union_by_name

Z_THRESHOLD = 3.0
Z_SEVERE = 5.0
MIN_PEERS = 5

_PEER_KEYS = ("item_id", "action")
_CATALOG_COLUMNS = ("supplier_id", "is_high_value", "unit_cost")


@dataclass(frozen=True)
class Rule:
    """An anomaly detection rule.

    `measures` defines window columns and `scans` defines columns computed by scanning peer events.
    The other expressions reference both by name.
    """

    anomaly_type: str
    measures: Mapping[str, Column]
    fires: Column
    evidence: Mapping[str, Column]
    confidence: Column | float
    severity: Column | str
    scans: Mapping[str, history.PeerScan] = field(default_factory=dict)


RuleFactory = Callable[[DataFrame], Rule]


def volume_rule(events: DataFrame, threshold: float = Z_THRESHOLD) -> Rule:
    """Flag events whose size is a z-score outlier for the same item and action."""
    size = col("size")
    peer_count = col("peers")
    peer_sum = col("peer_sum")
    measures = {
        "peers": history.peer_count(*_PEER_KEYS),
        "peer_sum": _history_sum(events, size, *_PEER_KEYS),
    }
    if _has_integral_sizes(events):
        measures["square_sum"] = history.sum_over_peers(
            stats.exact(size) * stats.exact(size), *_PEER_KEYS
        )
        stddev = stats.stddev_from_sums(peer_count, peer_sum, col("square_sum"))
    else:
        measures["spread"] = stddev_pop(size).over(history.peers(*_PEER_KEYS))
        stddev = col("spread")
    z_score = nanvl(
        try_divide(
            F.abs(stats.deviation_from_mean(size, peer_count, peer_sum)), stddev
        ),
        lit(None),
    )
    return Rule(
        "volume_anomaly",
        measures,
        fires=(peer_count >= MIN_PEERS) & stats.exceeds_threshold(z_score, threshold),
        evidence={
            "peer_count": peer_count,
            "peer_mean": peer_sum / peer_count,
            "peer_stddev": stddev,
            "z_score": z_score,
        },
        confidence=1.0,
        severity=when(stats.exceeds_threshold(z_score, Z_SEVERE), "high").otherwise(
            "medium"
        ),
    )


def after_hours_rule(events: DataFrame, usual_share: float = 0.1) -> Rule:
    """Flag after-hours events for actions that rarely occur outside business hours."""
    is_after_hours = ~clock.is_business_hours_event("event_time")
    after_hours_share = col("share")
    return Rule(
        "unusual_timing",
        {
            "share": history.peer_count("action", where=is_after_hours)
            / history.peer_count("action")
        },
        fires=is_after_hours & (after_hours_share < usual_share),
        evidence={
            "hour_of_day": clock.utc_hour("event_time"),
            "after_hours_share": after_hours_share,
        },
        confidence=0.7,
        severity="medium",
    )


def frequency_rule(
    events: DataFrame, hourly_mean: float = 5.7, hourly_stddev: float = 2.1
) -> Rule:
    """Flag events when the last hour's count for the same item and action is far above the expected rate."""
    recent_count = col("recent")
    z_score = (recent_count - hourly_mean) / hourly_stddev
    return Rule(
        "frequency_anomaly",
        {},
        scans={"recent": _last_hour_total(lit(1), LongType(), wanted=lit(True))},
        fires=stats.exceeds_threshold(z_score, Z_THRESHOLD),
        evidence={"recent_count": recent_count, "z_score": z_score},
        confidence=1.0,
        severity="medium",
    )


def negative_stock_rule(events: DataFrame, floor: int = -10) -> Rule:
    """Flag withdrawals that would take the item's estimated stock below `floor`."""
    stock_before = greatest(col("stock_after") + col("size"), lit(0))
    projected_stock = stock_before - col("size")
    return Rule(
        "negative_stock_risk",
        {"stock_after": _estimated_stock(events)},
        fires=_is_withdrawal() & (projected_stock < floor),
        evidence={"stock_before": stock_before, "projected_stock": projected_stock},
        confidence=0.9,
        severity="high",
    )


def rapid_depletion_rule(events: DataFrame, max_rate: float = 0.8) -> Rule:
    """Flag withdrawals when the ratio of units withdrawn in the last hour to remaining stock exceeds `max_rate`."""
    stock = col("stock_after")
    withdrawn = col("withdrawn")
    is_applicable = _is_withdrawal() & (stock > 0)
    depletion_rate = try_divide(withdrawn, stock)
    return Rule(
        "rapid_stock_depletion",
        {"stock_after": _estimated_stock(events)},
        scans={
            "withdrawn": _last_hour_total(
                col("size"), events.schema["size"].dataType, wanted=is_applicable
            )
        },
        fires=is_applicable & (depletion_rate > max_rate),
        evidence={
            "current_stock": stock,
            "depleted": withdrawn,
            "depletion_rate": depletion_rate,
        },
        confidence=least(depletion_rate, lit(1.0)),
        severity="high",
    )


def unusual_location_rule(events: DataFrame, rare_share: float = 0.05) -> Rule:
    """Flag events at a location that accounts for a small share of the item's recent events."""
    peer_count = col("located_peers")
    has_location = col("location_id") != ""
    location_share = try_divide("peers_here", peer_count)
    is_anomaly = (
        (col("item_id") != "")
        & has_location
        & (peer_count >= MIN_PEERS)
        & (location_share <= rare_share)
    )
    top_three = partial(history_scans.commonest, limit=3)
    top_locations_scan = history.PeerScan(
        ["item_id"],
        {"text": col("location_id")},
        is_anomaly,
        top_three,
        ArrayType(StringType()),
    )
    return Rule(
        "unusual_location",
        {
            "located_peers": history.peer_count("item_id", where=has_location),
            "peers_here": history.peer_count("item_id", "location_id"),
        },
        scans={"usual": top_locations_scan},
        fires=is_anomaly,
        evidence={
            "peer_count": peer_count,
            "location_share": location_share,
            "common_locations": col("usual"),
        },
        confidence=1 - location_share,
        severity="medium",
    )


def high_value_rule(events: DataFrame) -> Rule:
    """Flag bulk movements of high-value items outside business hours."""
    is_after_hours = ~clock.is_business_hours_event("event_time")
    return Rule(
        "high_value_risk_combination",
        {},
        fires=col("is_high_value")
        & (col("size") >= BULK_QUANTITY_THRESHOLD)
        & is_after_hours,
        evidence={
            "unit_cost": col("unit_cost"),
            "total_value": coalesce("total_value", lit(0)),
        },
        confidence=0.8,
        severity="high",
    )


def supplier_weekend_rule(
    events: DataFrame, min_deliveries: int = 3, look_back: int = 10
) -> Rule:
    """Flag weekend deliveries from suppliers whose recent deliveries were all on weekdays."""
    keys = ("supplier_id", "action")
    offset = col("offset_no")
    is_weekend = clock.is_weekend("event_time")
    lookback_window = history.in_order(*keys).rowsBetween(-look_back, -1)
    is_delivery = (col("action") == "stock_in") & col("supplier_id").isNotNull()
    has_recent_weekend_delivery = (
        col("last_weekend") > offset - history.HISTORY_OFFSETS
    ).eqNullSafe(True)
    return Rule(
        "unusual_supplier_delivery_timing",
        {
            "earlier": history.peer_count(*keys) - 1,
            "last_weekend": F.max(when(is_weekend, offset)).over(lookback_window),
        },
        fires=is_delivery
        & is_weekend
        & (col("earlier") >= min_deliveries)
        & ~has_recent_weekend_delivery,
        evidence={
            "supplier_id": col("supplier_id"),
            "earlier_deliveries": col("earlier"),
        },
        confidence=0.7,
        severity="low",
    )


# Order matters: the earlier rule wins when findings have equal confidence.
STANDARD_RULES: Sequence[RuleFactory] = (
    volume_rule,
    after_hours_rule,
    frequency_rule,
    negative_stock_rule,
    rapid_depletion_rule,
    unusual_location_rule,
    high_value_rule,
    supplier_weekend_rule,
)
DETECTION_COLUMNS = (
    "anomaly_detected",
    "rules_fired",
    "anomaly_type",
    "confidence",
    "severity",
    "details",
)


def with_item_attributes(
    events: DataFrame,
    items: DataFrame | None = None,
    stock_levels: DataFrame | None = None,
) -> DataFrame:
    """Enrich events with the catalog attributes and/or total stock that the rules need, using a single join."""
    sources, agg_exprs = [], []
    if items is not None:
        sources.append(items.select("item_id", *_CATALOG_COLUMNS))
        agg_exprs += [F.max(name).alias(name) for name in _CATALOG_COLUMNS]
    if stock_levels is not None:
        sources.append(stock_levels.select("item_id", "quantity"))
        agg_exprs.append(F.sum("quantity").alias("total_stock"))
    return skew_safe_join(
        events, union_by_name(*sources).groupBy("item_id").agg(*agg_exprs), "item_id"
    )


def apply_rule(
    events: DataFrame, rule_factory: RuleFactory, *columns: str
) -> DataFrame:
    """Return the events a rule flags, with partition, offset, `columns`, evidence, confidence and severity."""
    rule = rule_factory(events)
    with_measures = (
        _with_rule_measures(events, [rule]) if rule.measures or rule.scans else events
    )
    return with_measures.filter(rule.fires).select(
        "partition_no",
        "offset_no",
        *columns,
        *_evidence_columns(rule),
        lit(rule.confidence).alias("confidence"),
        lit(rule.severity).alias("severity"),
    )


def detect_anomalies(
    events: DataFrame,
    rule_factories: Sequence[RuleFactory] = STANDARD_RULES,
    min_confidence: float | None = None,
) -> DataFrame:
    """Add `DETECTION_COLUMNS` to every event, reporting its highest-confidence finding.

    `details` holds the evidence for that finding as JSON.
    """
    rules = [rule_factory(events) for rule_factory in rule_factories]

    def build_finding(rule_index: int, rule: Rule) -> Column:
        confidence = lit(rule.confidence)
        finding = struct(
            confidence.alias("confidence"),
            lit(-rule_index).alias("precedence"),
            lit(rule.anomaly_type).alias("anomaly_type"),
            lit(rule.severity).alias("severity"),
            to_json(struct(*_evidence_columns(rule))).alias("details"),
        )
        return when(
            (
                rule.fires
                if min_confidence is None
                else rule.fires & (confidence >= min_confidence)
            ),
            finding,
        )

    findings = array_compact(
        array(
            *[build_finding(rule_index, rule) for rule_index, rule in enumerate(rules)]
        )
    )
    top_finding = array_max("findings")
    return (
        _with_rule_measures(events, rules)
        .withColumn("findings", evaluate_once(findings))
        .select(
            *events.columns,
            (F.size("findings") > 0).alias("anomaly_detected"),
            F.size("findings").alias("rules_fired"),
            coalesce(top_finding.anomaly_type, lit("none")).alias("anomaly_type"),
            coalesce(top_finding.confidence, lit(0.0)).alias("confidence"),
            coalesce(top_finding.severity, lit("medium")).alias("severity"),
            top_finding.details.alias("details"),
        )
    )


def detect_message_anomalies(
    events: DataFrame, items: DataFrame, stock_levels: DataFrame
) -> DataFrame:
    """Run `detect_anomalies` on normalized messages. The rules treat null IDs as empty strings."""
    id_columns = ("item_id", "location_id")
    prepared = events.withColumns(
        {
            "size": col("quantity_abs"),
            **{f"_no_{name}": isnull(name) for name in id_columns},
        }
    )
    scored = detect_anomalies(
        with_item_attributes(prepared.fillna("", [*id_columns]), items, stock_levels)
    )
    restored = scored.withColumns(
        {name: when(~col(f"_no_{name}"), col(name)) for name in id_columns}
    )
    return restored.select(*events.columns, *DETECTION_COLUMNS)


def to_alerts(scored: DataFrame, *columns: str) -> DataFrame:
    """Project scored events to the alert schema. Alerts for the same item share a key, and therefore a partition."""
    return scored.select(
        "partition_no",
        "offset_no",
        concat_ws("", lit("anomaly_"), "item_id").alias("alert_key"),
        lit("inventory_anomaly").alias("alert_type"),
        "item_id",
        "event_time",
        "anomaly_type",
        "confidence",
        "severity",
        "details",
        *columns,
    )


def find_iqr_outliers(
    events: DataFrame, iqr_multiplier: float = 1.5, min_peers: int = 4
) -> DataFrame:
    """Return events whose size is outside the interquartile range (IQR) bounds for the same item and action."""

    def build_quantile_scan(fraction: float) -> history.PeerScan:
        quantile_fn = partial(
            history_scans.quantile, fraction=fraction, min_peers=min_peers
        )
        return history.PeerScan(
            _PEER_KEYS, {"amount": col("size")}, lit(True), quantile_fn, DoubleType()
        )

    with_quartiles = history.with_scans(
        history.partition_into_blocks(events),
        {"q1": build_quantile_scan(0.25), "q3": build_quantile_scan(0.75)},
    )
    q1, q3 = col("q1"), col("q3")
    return (
        history.drop_overlap_rows(with_quartiles)
        .select(
            "partition_no",
            "offset_no",
            *_PEER_KEYS,
            col("size").alias("quantity_abs"),
            q1,
            q3,
        )
        .withColumns(
            {
                "lower_bound": q1 - iqr_multiplier * (q3 - q1),
                "upper_bound": q3 + iqr_multiplier * (q3 - q1),
            }
        )
        .filter(~col("quantity_abs").between(col("lower_bound"), col("upper_bound")))
    )


def find_hourly_outliers(events: DataFrame, baseline_hours: int = 100) -> DataFrame:
    """Return hours in which an item and action's event count is a z-score outlier against its prior active hours.

    Events are pre-aggregated by hour, so a window holds at most one row per hour of history.
    """
    hourly_counts = events.groupBy(
        *_PEER_KEYS, clock.floor_time("event_time", clock.HOUR).alias("hour_start")
    ).agg(count("*").alias("event_count"))
    window = Window.partitionBy(*_PEER_KEYS).orderBy("hour_start")

    def sum_over_baseline(value: Column) -> Column:
        preceding_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        expired_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1 - baseline_hours)
        )
        return preceding_sum - coalesce(expired_sum, lit(0))

    event_count = col("event_count")
    num_hours = col("baseline_hours")
    count_sum = col("count_sum")
    stddev = stats.stddev_from_sums(num_hours, count_sum, col("square_sum"))
    baseline_sums = {
        "baseline_hours": sum_over_baseline(lit(1)),
        "count_sum": sum_over_baseline(event_count),
        "square_sum": sum_over_baseline(
            stats.exact(event_count) * stats.exact(event_count)
        ),
    }
    return (
        hourly_counts.withColumns(baseline_sums)
        .select(
            *hourly_counts.columns,
            num_hours,
            (count_sum / num_hours).alias("baseline_mean"),
            stddev.alias("baseline_stddev"),
            try_divide(
                F.abs(stats.deviation_from_mean(event_count, num_hours, count_sum)),
                stddev,
            ).alias("z_score"),
        )
        .filter(
            (num_hours >= MIN_PEERS)
            & stats.exceeds_threshold(col("z_score"), Z_THRESHOLD)
        )
    )


def _with_rule_measures(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the rules' measure and scan columns. Measures with the same name are computed once and shared."""
    measures = {
        name: column for rule in rules for name, column in rule.measures.items()
    }
    scans = {name: scan for rule in rules for name, scan in rule.scans.items()}
    return history.drop_overlap_rows(
        history.with_scans(
            history.partition_into_blocks(events).withColumns(measures), scans
        )
    )


def _has_integral_sizes(events: DataFrame) -> bool:
    return isinstance(events.schema["size"].dataType, IntegralType)


def _history_sum(events: DataFrame, amount: Column, *keys: str) -> Column:
    """Sum `amount` over each event's history window, partitioned by `keys`.

    Doubles are summed directly over the window so that older events cannot affect floating-point rounding.
    """
    if _has_integral_sizes(events):
        return history.sum_over_peers(amount, *keys)
    return F.sum(amount).over(history.peers(*keys))


def _is_withdrawal() -> Column:
    return col("action") == "stock_out"


def _estimated_stock(events: DataFrame) -> Column:
    """Return the recorded stock plus the item's net movement in the history window, including the current event."""
    stock_delta = when(_is_withdrawal(), -col("size")).otherwise(col("size"))
    return coalesce("total_stock", lit(0)) + _history_sum(
        events, stock_delta, "item_id"
    )


def _last_hour_total(
    amount: Column, data_type: DataType, wanted: Column
) -> history.PeerScan:
    """Build a scan that sums `amount` for the same item and action, starting one hour before the event.

    For a late-arriving event, the sum also includes events with later timestamps.
    """
    inputs = {"amount": amount.cast(data_type), "micros": unix_micros("event_time")}
    return history.PeerScan(
        _PEER_KEYS,
        inputs,
        wanted,
        partial(history_scans.recent_total, seconds=clock.HOUR),
        data_type,
    )


def _evidence_columns(rule: Rule) -> list[Column]:
    return [column.alias(name) for name, column in rule.evidence.items()]

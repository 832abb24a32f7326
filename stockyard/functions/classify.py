"""Business classifications, risk scores and helpers for validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    create_map,
    lit,
    try_element_at,
    when,
)

STOCK_ACTIONS = ("stock_in", "stock_out", "adjustment", "transfer")
INBOUND_ACTIONS = ("stock_in", "received", "restocked")
OUTBOUND_ACTIONS = ("stock_out", "picked", "shipped")

BULK_QUANTITY_THRESHOLD = 1000
# Points that each risk factor adds to an event's score. Key order determines the order of the factors.
RISK_POINTS = {
    "high_value_item": 3,
    "bulk_transaction": 2,
    "after_hours": 1,
    "perishable_item": 1,
}
LARGE_MOVEMENT_THRESHOLD = 100
HIGH_MOVEMENT_RISK_THRESHOLD = 4


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def translate(value: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Look up a string in a small literal map, returning null if the key is missing."""
    if not mapping:
        return lit(None)
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return try_element_at(lookup_map, value)


def volume_category(size: Column) -> Column:
    return first_matching_label(
        {
            "low": size < 10,
            "medium": size < 100,
            "high": size < BULK_QUANTITY_THRESHOLD,
        },
        "bulk",
    )


def value_category(value: Column) -> Column:
    is_unknown = value.isNull() | (value == 0)
    buckets = {
        "unknown": is_unknown,
        "low": value < 100,
        "medium": value < 1000,
        "high": value < 10000,
    }
    return first_matching_label(buckets, "critical")


def urgency(action: Column, is_perishable: Column, is_high_value: Column) -> Column:
    return first_matching_label(
        {"high": is_perishable | is_high_value, "medium": action == "stock_out"}, "low"
    )


def risk_factors(
    is_high_value: Column,
    is_bulk: Column,
    is_business_hours: Column,
    is_perishable: Column,
) -> dict[str, Column]:
    return dict(
        zip(
            RISK_POINTS,
            (is_high_value, is_bulk, ~is_business_hours, is_perishable),
            strict=True,
        )
    )


def risk_score(factors: Mapping[str, Column]) -> Column:
    return sum(
        when(condition, RISK_POINTS[factor]).otherwise(0)
        for factor, condition in factors.items()
    )


def event_risk_level(score: Column) -> Column:
    return first_matching_label({"high": score >= 5, "medium": score >= 3}, "low")


def anomaly_risk_level(score: Column) -> Column:
    """Map an anomaly score (0 to 100) to a risk level."""
    return first_matching_label(
        {"critical": score >= 80, "high": score >= 60, "medium": score >= 40}, "low"
    )


def seasonal_demand(season: Column, category: Column) -> Column:
    peak_category = translate(season, {"winter": "Clothing", "summer": "Electronics"})
    return first_matching_label({"high": category == peak_category}, "normal")

"""Statistics computed from sums, which allows partial aggregation before a shuffle and exact handling of ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}
TREND_SLOPE_THRESHOLD = 0.1
TREND_MIN_POINTS = 3

_FLOAT_TOLERANCE = 1e-12


def exact(integer_col: Column | str) -> Column:
    """Cast an integer to a decimal to avoid long overflow in multiplication."""
    column = col(integer_col) if isinstance(integer_col, str) else integer_col
    return column.cast("decimal(18,0)")


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """Return `scale * numerator / denominator` as a double, or 0 for a zero denominator or null input."""
    return coalesce(try_divide(numerator.cast("double") * scale, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    return safe_ratio(numerator, denominator, 100.0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def to_money(amount: Column) -> Column:
    return amount.cast("decimal(38,2)")


def stddev_from_sums(count: Column, value_sum: Column, square_sum: Column) -> Column:
    """Compute the population standard deviation of integers without catastrophic cancellation.

    `square_sum` must be a decimal.
    """
    scaled_variance = exact(count) * square_sum - exact(value_sum) * exact(value_sum)
    return try_divide(sqrt(scaled_variance.cast("double")), count)


def deviation_from_mean(value: Column, count: Column, value_sum: Column) -> Column:
    """Return `value` minus the mean, subtracting before dividing so that equal values give exactly 0."""
    return try_divide((value * count - value_sum).cast("double"), count)


def exceeds_threshold(z_score: Column, threshold: float) -> Column:
    """Check whether a z-score is strictly above the threshold, allowing for floating-point error.

    Exact ties do occur: one outlier alongside nine equal values has a z-score of exactly 3.
    """
    return z_score > threshold * (1 + _FLOAT_TOLERANCE)


def least_squares_slope(
    count: Column, value_sum: Column, weighted_sum: Column, scale: int = 1
) -> Column:
    """Compute the least-squares slope of values against positions 0, 1, 2..., or 0 for a single value.

    `weighted_sum` is the decimal sum of position times value. `scale` converts the values to integers (100 for
    cents), so that only the final division is inexact and a slope of exactly 0.1 compares equal to 0.1.
    """
    n = exact(count)
    numerator = (weighted_sum * 2 - (n - 1) * value_sum) * (6 * scale)
    return safe_ratio(numerator, (n * (n * n - 1) * scale).cast("double"))


def trend(count: Column, slope: Column) -> Column:
    return (
        when(count < TREND_MIN_POINTS, "insufficient_data")
        .when(slope > TREND_SLOPE_THRESHOLD, "increasing")
        .when(slope < -TREND_SLOPE_THRESHOLD, "decreasing")
        .otherwise("stable")
    )


def percentile_from_ranks(
    value: Column, rank: Column, count: Column, fraction: float
) -> Column:
    """Aggregate pre-ranked rows into an exact, linearly interpolated percentile.

    `rank` is the number of observations sorted before the row and `count` is the size of its group. Unlike
    the built-in `percentile`, this buffers three numbers per group instead of every distinct value.
    """
    position = (count - 1) * fraction
    lower = F.max(when(rank <= floor(position), value.cast("double")))
    upper = F.max(when(rank <= ceil(position), value.cast("double")))
    return lower + (upper - lower) * (((F.max(count) - 1) * fraction) % 1)

"""Helpers for array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_append, array_position, lit, zip_with


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")

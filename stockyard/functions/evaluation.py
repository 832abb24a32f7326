"""Keeping a costly expression from being evaluated once per mention."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """`value` as a generated column. A later filter reads it instead of being rewritten to repeat it."""
    return explode(array(value))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` evaluated a single time."""
    return transform(array(value), use)[0]

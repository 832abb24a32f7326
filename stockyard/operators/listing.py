"""Convert plain-data filters and sort orders into column expressions for listings and searches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from stockyard.functions.text import all_of

Filters = Mapping[str, Any] | None


def build_filter_condition(filters: Filters) -> Column:
    """Build a predicate requiring each column to equal its value, or be in its list of values. None values are ignored."""
    return all_of(
        (
            col(name).isin(*value)
            if isinstance(value, list | tuple | set)
            else col(name) == value
        )
        for name, value in (filters or {}).items()
        if value is not None
    )


def parse_sort_order(fields: Sequence[str]) -> list[Column]:
    """Parse column names into sort expressions. A '-' prefix means descending; nulls always sort last."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in fields
    ]

"""Terms, date histogram and range aggregations over log documents. All counts are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    make_dt_interval,
    month,
    posexplode_outer,
    sequence,
    timestamp_seconds,
    unix_date,
    year,
)
from pyspark.sql.types import ArrayType

from stockyard.functions import clock
from stockyard.functions.classify import all_matching_labels
from stockyard.functions.text import all_of
from stockyard.operators.joins import skew_safe_join
from stockyard.operators.ordering import get_top_rows
from stockyard.session import checkpoint

_SECONDS_PER_INTERVAL = {"minute": clock.MINUTE, "hour": clock.HOUR}
_DAYS_PER_INTERVAL = {"day": 1, "week": 7}
_MONTHS_PER_INTERVAL = {"month": 1, "quarter": 3, "year": 12}
# Weeks start on Monday, and the Unix epoch falls three days after a Monday.
_EPOCH_DAYS_SINCE_MONDAY = 3
COUNT_FUNCTIONS = {"count": count, "cardinality": count_distinct}
AGGREGATE_FUNCTIONS = {
    **COUNT_FUNCTIONS,
    "sum": F.sum,
    "avg": avg,
    "min": F.min,
    "max": F.max,
}
_MAX_STEPS_PER_ARRAY = 10_000


@dataclass(frozen=True)
class Terms:
    """Buckets for the `size` most frequent values of a field per parent bucket, or all values if `size` is None.

    Ties are broken by ascending value.
    """

    field: str
    name: str
    size: int | None = 10
    count_as: str | None = None

    def keys(self, documents: DataFrame) -> Column:
        return _distinct_terms(documents, self.field)

    def buckets(self, counts: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
        if self.size is None:
            return counts
        return get_top_rows(
            counts, [desc("count"), self.name], self.size, parent_keys
        ).drop("rank_no")

    def label(self) -> Column:
        return col(self.name)

    def text(self) -> Column:
        return self.label().cast("string")


@dataclass(frozen=True)
class DateHistogram:
    """Buckets for each UTC minute, hour, day, week, month, quarter or year.

    Empty intervals between a parent bucket's first and last document are zero-filled.
    """

    field: str
    name: str
    interval: str = "hour"
    count_as: str | None = None

    def keys(self, documents: DataFrame) -> Column:
        """Return the interval index as a single-element array. Consecutive intervals have consecutive indices."""
        day = clock.utc_date(self.field)
        if self.interval in _MONTHS_PER_INTERVAL:
            return array(
                floor(
                    (year(day) * 12 + month(day) - 1)
                    / _MONTHS_PER_INTERVAL[self.interval]
                )
            )
        if self.interval in _DAYS_PER_INTERVAL:
            return array(
                floor(
                    (unix_date(day) + _EPOCH_DAYS_SINCE_MONDAY)
                    / _DAYS_PER_INTERVAL[self.interval]
                )
            )
        return array(
            clock.epoch_units(self.field, _SECONDS_PER_INTERVAL[self.interval])
        )

    def buckets(self, counts: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
        bounds = counts.groupBy(*parent_keys).agg(
            F.min(self.name).alias("_first"), F.max(self.name).alias("_last")
        )
        # Generate the sequence in chunks so that an outlier timestamp cannot create an array with millions of elements.
        chunks = bounds.withColumn(
            "_first", explode(sequence("_first", "_last", lit(_MAX_STEPS_PER_ARRAY)))
        )
        interval_indices = sequence(
            "_first", least("_last", col("_first") + (_MAX_STEPS_PER_ARRAY - 1))
        )
        zero_counts = chunks.select(
            *parent_keys,
            explode(interval_indices).alias(self.name),
            lit(0).alias("count"),
        )
        return (
            counts.unionByName(zero_counts)
            .groupBy(*parent_keys, self.name)
            .agg(F.sum("count").alias("count"))
        )

    def label(self) -> Column:
        interval_index = col(self.name)
        if self.interval in _MONTHS_PER_INTERVAL:
            start = add_months(
                expr("make_date(0, 1, 1)"),
                (interval_index * _MONTHS_PER_INTERVAL[self.interval]).cast("int"),
            )
        elif self.interval in _DAYS_PER_INTERVAL:
            start = date_from_unix_date(
                (
                    interval_index * _DAYS_PER_INTERVAL[self.interval]
                    - _EPOCH_DAYS_SINCE_MONDAY
                ).cast("int")
            )
        else:
            start = timestamp_seconds(
                interval_index * _SECONDS_PER_INTERVAL[self.interval]
            )
        return start.alias(self.name)

    def text(self) -> Column:
        if self.interval in _SECONDS_PER_INTERVAL:
            since_epoch = make_dt_interval(
                secs=col(self.name) * _SECONDS_PER_INTERVAL[self.interval]
            )
            return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
                "string"
            )
        return self.label().cast("string")


@dataclass(frozen=True)
class Ranges:
    """Buckets for half-open numeric ranges [low, high). A bound of None means unbounded.

    Ranges may overlap, and every range produces a bucket even if it is empty.
    """

    field: str
    name: str
    ranges: Sequence[Sequence[float | None]]
    count_as: str | None = None

    def keys(self, documents: DataFrame) -> Column:
        value = col(self.field)
        is_not_null = isnotnull(self.field)
        return all_matching_labels(
            {
                label: (is_not_null if low is None else value >= low)
                & (is_not_null if high is None else value < high)
                for label, (low, high) in self._by_label().items()
            }
        )

    def buckets(self, counts: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
        return (
            self.within(counts.select(*parent_keys).distinct())
            .join(counts, [*parent_keys, self.name], "left")
            .fillna(0)
        )

    def within(self, parent_buckets: DataFrame) -> DataFrame:
        return parent_buckets.withColumn(self.name, explode(lit([*self._by_label()])))

    def label(self) -> Column:
        return col(self.name)

    text = label

    def _by_label(self) -> dict[str, Sequence[float | None]]:
        return {
            "-".join("*" if bound is None else str(bound) for bound in bounds): bounds
            for bounds in self.ranges
        }


Level = Terms | DateHistogram | Ranges


def parse_level(spec: Mapping[str, Any]) -> Level:
    """Parse an aggregation level from a spec such as {"kind": "terms", "field": "source", "size": 5}."""
    options = {"name": spec["field"], **spec}
    return {"terms": Terms, "date_histogram": DateHistogram, "range": Ranges}[
        options.pop("kind")
    ](**options)


def aggregate_nested(
    documents: DataFrame,
    levels: Sequence[Level],
    statistics: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per innermost bucket, with each level's key, the requested counts and the statistics.

    `statistics` maps an output column name to a function and a field, such as ("avg", "processing_time_ms").
    """
    statistics, keys, buckets = statistics or {}, [], None
    aggregated = checkpoint(_aggregate_by_keys(documents, levels, statistics))
    for depth, level in enumerate(levels):
        aggregated = aggregated.filter(col(level.name).isNotNull())
        level_buckets = level.buckets(
            aggregated.groupBy(*keys, level.name).agg(
                F.sum(f"_count_{depth}").alias("count")
            ),
            keys,
        )
        level_buckets = (
            level_buckets.withColumnRenamed("count", level.count_as)
            if level.count_as
            else level_buckets.drop("count")
        )
        buckets = (
            level_buckets
            if buckets is None
            else skew_safe_join(level_buckets, buckets, keys, "inner")
        )
        keys.append(level.name)
    if statistics:
        count_statistics = [
            name
            for name, (function, _) in statistics.items()
            if function in COUNT_FUNCTIONS
        ]
        buckets = buckets.join(aggregated, keys, "left").fillna(0, count_statistics)
    count_columns = [level.count_as for level in levels if level.count_as]
    return buckets.select(
        *[level.label() for level in levels], *count_columns, *statistics
    )


def get_top_terms(
    documents: DataFrame, fields: Sequence[str], size: int = 20
) -> DataFrame:
    """Return the `size` most frequent values of each field, counted in a single pass."""
    term_arrays = documents.select(
        *[
            _distinct_terms(documents, name).cast("array<string>").alias(name)
            for name in fields
        ]
    )
    counts = (
        term_arrays.unpivot([], [*fields], "field_name", "terms")
        .select("field_name", explode("terms").alias("term"))
        .filter(col("term").isNotNull())
        .groupBy("field_name", "term")
        .agg(count("*").alias("doc_count"))
    )
    ranked = get_top_rows(counts, [desc("doc_count"), "term"], size, ["field_name"])
    return ranked.select("field_name", "rank_no", "term", "doc_count")


def _aggregate_by_keys(
    documents: DataFrame,
    levels: Sequence[Level],
    statistics: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute the statistics and per-level counts for every key combination. This is the only scan of the documents."""
    exploded, counts = documents, []
    for depth, level in enumerate(levels):
        exploded = exploded.select(
            "*",
            posexplode_outer(level.keys(documents)).alias(
                f"_place_{depth}", f"_key_{depth}"
            ),
        )
        # Exploding an array at a deeper level duplicates the document, so count only its first row at this level.
        is_first = all_of(
            coalesce(f"_place_{inner_depth}", lit(0)) == 0
            for inner_depth in range(depth + 1, len(levels))
        )
        counts.append(count_if(is_first).alias(f"_count_{depth}"))
    keys = [
        col(f"_key_{depth}").alias(level.name) for depth, level in enumerate(levels)
    ]
    aggregates = [
        AGGREGATE_FUNCTIONS[function](field).alias(name)
        for name, (function, field) in statistics.items()
    ]
    return exploded.groupBy(*keys).agg(*counts, *aggregates)


def _distinct_terms(documents: DataFrame, field: str) -> Column:
    """Return a field's distinct values as an array, wrapping a scalar in a single-element array."""
    return (
        array_distinct(field)
        if isinstance(documents.schema[field].dataType, ArrayType)
        else array(field)
    )

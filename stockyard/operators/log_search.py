"""Search log documents with a predicate and sort the hits by field. See `log_relevance` for relevance ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, lower, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from stockyard.functions import clock
from stockyard.functions.text import all_of, any_of, has_any_token, null_if_empty
from stockyard.operators.events import deduplicate_messages, size
from stockyard.operators.joins import (
    skew_safe_join,
    filter_by_matching_keys,
    union_by_name,
)
from stockyard.operators.listing import (
    Filters,
    build_filter_condition,
    parse_sort_order,
)
from stockyard.operators.ordering import get_top_rows

TEXT_FIELDS = ("message", "description", "title")
FUZZY_FIELDS = (*TEXT_FIELDS, "logger")
NEWEST_FIRST = ("-logged_at",)
MAX_PAGE_SIZE = 1000
MAX_EXPORT_ROWS = 10_000

_TIE_BREAK_COLUMNS = ("index_name", "doc_id")

Condition = Column | str


def union_indices(indices: Mapping[str, DataFrame]) -> DataFrame:
    """Union indices with different schemas, recording each row's source index in `index_name`."""
    return union_by_name(
        *[
            documents.withColumn("index_name", lit(name))
            for name, documents in indices.items()
        ]
    )


def build_text_query(
    text: str | None = None,
    *,
    fuzzy: bool = False,
    indices: Sequence[str] | None = None,
    filters: Filters = None,
    start: clock.TimestampLike | None = None,
    end: clock.TimestampLike | None = None,
) -> Column:
    """Build a predicate for documents that contain any token of `text` and pass the filters.

    Without `text`, only the filters apply.
    """
    condition = (
        build_filter_condition({"index_name": indices})
        & build_filter_condition(filters)
        & clock.in_time_range("logged_at", start, end)
    )
    return (
        condition & has_any_token(FUZZY_FIELDS if fuzzy else TEXT_FIELDS, text, fuzzy)
        if text
        else condition
    )


def build_boolean_query(
    must: Sequence[Condition] = (),
    should: Sequence[Condition] = (),
    must_not: Sequence[Condition] = (),
) -> Column:
    """Build a predicate requiring all of `must`, at least one of `should` (if given) and none of `must_not`.

    Each condition is a Column or a SQL expression string. One that evaluates to null is treated as false, so it
    fails a `must` and passes a `must_not`.
    """
    required, optional, forbidden = (
        [
            expr(condition) if isinstance(condition, str) else condition
            for condition in clause
        ]
        for clause in (must, should, must_not)
    )
    return (
        all_of(required)
        & (any_of(optional) if optional else lit(True))
        & ~any_of(forbidden).eqNullSafe(True)
    )


def search(
    documents: DataFrame,
    query: Column,
    sort: Sequence[str] = NEWEST_FIRST,
    size: int = 100,
) -> DataFrame:
    """Return the first `size` hits with their `rank_no` and `total_hits`."""
    hits = documents.filter(query)
    page = get_top_rows(hits, parse_sort_order([*sort, *_TIE_BREAK_COLUMNS]), size)
    return page.withColumn("total_hits", hits.select(count("*")).scalar())


def export_hits(
    documents: DataFrame, query: Column, size: int = MAX_EXPORT_ROWS
) -> DataFrame:
    """Return the newest hits, capped at `MAX_EXPORT_ROWS`, in one sorted partition so they are written as one file."""
    return (
        documents.filter(query)
        .orderBy(*parse_sort_order([*NEWEST_FIRST, *_TIE_BREAK_COLUMNS]))
        .limit(min(size, MAX_EXPORT_ROWS))
    )


def flatten_for_csv(documents: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON and order the columns alphabetically for CSV output."""
    nested_columns = [
        f.name
        for f in documents.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    return documents.withColumns(
        {name: to_json(name) for name in nested_columns}
    ).select(*sorted(documents.columns))


def trace_errors(documents: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Return each error or critical log entry with a summary of the events that share its correlation id."""
    errors = documents.filter(lower("level").isin("error", "critical"))
    related_events = filter_by_matching_keys(
        raw_events.filter(col("correlation_id") != ""), errors, ["correlation_id"]
    )
    summaries = (
        deduplicate_messages(
            related_events, "correlation_id", "item_id", "event_time", size()
        )
        .groupBy("correlation_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct(null_if_empty("item_id")).alias("item_count"),
            F.sum("size").alias("total_volume"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    traced = skew_safe_join(errors, summaries, "correlation_id").select(
        "index_name", "doc_id", *summaries.columns
    )
    return traced.fillna(0, ["event_count", "item_count", "total_volume"])

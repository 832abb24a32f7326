"""Jobs that search, aggregate and export log documents. The default arguments are example queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from stockyard.functions import clock
from stockyard.functions.clock import TimestampLike
from stockyard.operators import (
    aggregation_tree,
    log_aggregations,
    log_relevance,
    log_search,
)
from stockyard.operators.listing import Filters
from stockyard.operators.log_search import Condition
from stockyard.plans import DEFAULT_AS_OF
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources.inputs import read_table, read_tables
from stockyard.sources.outputs import Output

_PROBLEMS = {"level": ("warning", "error", "critical")}
_INTAKE_PROBLEMS = {**_PROBLEMS, "source": "intake"}
_BUSIEST_SOURCES_BY_DAY = (
    {"kind": "terms", "field": "source", "size": 5, "count_as": "source_docs"},
    {
        "kind": "date_histogram",
        "field": "logged_at",
        "name": "log_date",
        "interval": "day",
        "count_as": "doc_count",
    },
)
_USERS_AND_TIMES = {
    "distinct_users": ("cardinality", "user_id"),
    "avg_time_ms": ("avg", "processing_time_ms"),
    "max_time_ms": ("max", "processing_time_ms"),
}
_LATENCY = {
    "kind": "range",
    "field": "processing_time_ms",
    "ranges": [*pairwise([None, 100, 1000, 5000, None])],
}
_WEEK, _MONTH = (
    {"kind": "date_histogram", "field": "logged_at", "interval": interval}
    for interval in ("week", "month")
)
_OVERVIEW = {
    "level": {
        "kind": "terms",
        "field": "level",
        "size": 5,
        "children": {"week": _WEEK, "latency": _LATENCY},
    },
    "month": {
        **_MONTH,
        "children": {"tags": {"kind": "terms", "field": "tags", "size": 3}},
    },
    "latency": _LATENCY,
}
_HIT = ("rank_no", "index_name", "doc_id", "logged_at", "level")


def log_text_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = "Timeout refused",
    indices: Sequence[str] | None = None,
    filters: Filters = _INTAKE_PROBLEMS,
    start: TimestampLike | None = "2023-12-01T00:00:00Z",
    end: TimestampLike | None = DEFAULT_AS_OF,
    sort: Sequence[str] = log_search.NEWEST_FIRST,
    size: int = 100,
) -> DataFrame:
    """Return the first page of documents (max 1000) matching the filters and any search term, with the hit count."""
    query = log_search.build_text_query(
        text, indices=indices, filters=filters, start=start, end=end
    )
    return _get_search_page(spark, data_dir, query, sort, size)


def log_fuzzy_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "timeout jam",
    indices: Sequence[str] | None = None,
    filters: Filters = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    sort: Sequence[str] = log_search.NEWEST_FIRST,
    size: int = log_search.MAX_PAGE_SIZE,
) -> DataFrame:
    """Return the first page of documents (max 1000) that fuzzy-match any search term."""
    query = log_search.build_text_query(
        text, fuzzy=True, indices=indices, filters=filters, start=start, end=end
    )
    return _get_search_page(spark, data_dir, query, sort, size)


def log_relevance_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "conveyor timeout refused",
    fields: Sequence[str] = log_search.FUZZY_FIELDS,
    indices: Sequence[str] | None = None,
    filters: Filters = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    size: int = log_search.MAX_PAGE_SIZE,
) -> DataFrame:
    """Return the top fuzzy matches with their relevance scores, ranking each document by its best-matching field."""
    filter_condition = log_search.build_text_query(
        indices=indices, filters=filters, start=start, end=end
    )
    hits = log_relevance.search(
        _read_documents(spark, data_dir), text, fields, filter_condition, size
    )
    return hits.select(*_HIT, "message", "score", "total_hits")


def log_boolean_search(
    spark: SparkSession,
    data_dir: str,
    *,
    must: Sequence[Condition] = (
        "index_name IN ('logs', 'alerts')",
        "processing_time_ms >= 100",
    ),
    should: Sequence[Condition] = (
        "level IN ('warning', 'error')",
        "array_contains(tags, 'retry')",
    ),
    must_not: Sequence[Condition] = ("source = 'gateway'",),
    sort: Sequence[str] = ("-processing_time_ms", "-logged_at"),
    size: int = 100,
) -> DataFrame:
    """Return the first `size` documents matching a `must`/`should`/`must_not` boolean query, ordered by `sort`."""
    hits = log_search.search(
        _read_documents(spark, data_dir),
        log_search.build_boolean_query(must, should, must_not),
        sort,
        size,
    )
    return hits.select(*_HIT, "source", "processing_time_ms", "total_hits")


def log_search_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    text: str | None = None,
    fuzzy: bool = False,
    filters: Filters = _PROBLEMS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    size: int = log_search.MAX_EXPORT_ROWS,
) -> DataFrame:
    """Export the most recent search hits to CSV and JSON, and return the rows read back from the CSV."""
    sink = Output(spark, output)
    query = log_search.build_text_query(
        text, fuzzy=fuzzy, filters=filters, start=start, end=end
    )
    hits = checkpoint(
        log_search.export_hits(_read_documents(spark, data_dir), query, size)
    )
    csv_df, _ = run_concurrently(
        spark,
        lambda: sink.table("csv", file_format="csv").replace(
            log_search.flatten_for_csv(hits)
        ),
        lambda: sink.table("json", file_format="json").replace(hits),
    )
    result_df = csv_df.select(
        "index_name",
        "doc_id",
        "logged_at",
        "level",
        "logger",
        "message",
        "title",
        "tags",
    )
    return result_df.withColumnRenamed("tags", "tags_json").fillna("")


def log_field_top_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("level", "logger", "user_id", "tags"),
    size: int = 20,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return the most frequent values of each field in `fields`."""
    return log_aggregations.get_top_terms(
        _read_documents(spark, data_dir, start, end), fields, size
    )


def log_hourly_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Count documents per index and hour, filling empty hours with zero."""
    levels = [
        log_aggregations.Terms("index_name", "index_name", size=None),
        log_aggregations.DateHistogram(
            "logged_at", "hour_start", "hour", count_as="doc_count"
        ),
    ]
    return log_aggregations.aggregate_nested(
        _read_documents(spark, data_dir, start, end), levels
    )


def log_nested_aggregation(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Sequence[Mapping[str, Any]] = _BUSIEST_SOURCES_BY_DAY,
    statistics: Mapping[str, Sequence[str]] = _USERS_AND_TIMES,
    text: str | None = None,
    filters: Filters = None,
) -> DataFrame:
    """Compute the nested terms and date histogram aggregations defined by `levels`, with per-bucket statistics."""
    documents = _read_documents(spark, data_dir).filter(
        log_search.build_text_query(text, filters=filters)
    )
    return log_aggregations.aggregate_nested(
        documents, [log_aggregations.parse_level(level) for level in levels], statistics
    )


def log_aggregation_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    tree: aggregation_tree.AggregationSpec = _OVERVIEW,
    statistics: aggregation_tree.StatisticsSpec = _USERS_AND_TIMES,
    text: str | None = None,
    filters: Filters = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Compute sibling and nested terms, range and date histogram aggregations, with statistics, in a single scan."""
    documents = _read_documents(spark, data_dir, start, end).filter(
        log_search.build_text_query(text, filters=filters)
    )
    return aggregation_tree.aggregate(documents, tree, statistics)


def error_event_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error log entry to a summary of the business events with the same correlation ID."""
    return log_search.trace_errors(
        *read_tables(spark, data_dir, "log_documents", "raw_events")
    )


def _get_search_page(
    spark: SparkSession, data_dir: str, query: Column, sort: Sequence[str], size: int
) -> DataFrame:
    hits = log_search.search(
        _read_documents(spark, data_dir),
        query,
        sort,
        min(size, log_search.MAX_PAGE_SIZE),
    )
    return hits.select(*_HIT, "message", "total_hits")


def _read_documents(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    return read_table(spark, data_dir, "log_documents").filter(
        clock.in_time_range("logged_at", start, end)
    )

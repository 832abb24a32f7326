"""Transform routed records to the schemas of the warehouse tables, the time series and the search indices."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    expr,
    inline,
    lit,
    map_entries,
    map_filter,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from stockyard.functions import clock
from stockyard.functions.payload import (
    JsonField,
    json_to_string_map,
    field,
    coalesce_text,
    may_contain_any,
)
from stockyard.functions.text import null_if_empty
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.ordering import get_top_rows
from stockyard.operators.routing import route


@dataclass(frozen=True)
class SinkTarget:
    """A destination table, the payload keys it reads and the transform that produces its rows.

    `telltales` are prefilter substrings: every record routed here contains one, so other payloads need not be parsed.
    A target without a `name` matches every record routed to its store.
    """

    store: str
    name: str | None
    keys: Sequence[str]
    shape: Callable[[DataFrame], DataFrame]
    sort_by: Sequence[str]
    telltales: Sequence[str] = ()

    def takes(self) -> Column:
        return (
            col(self.store).isNotNull()
            if self.name is None
            else col(self.store) == self.name
        )

    def records(self, messages: DataFrame) -> DataFrame:
        """Return the parsed records routed to this target, including redelivered duplicates."""
        candidates = (
            messages.filter(may_contain_any("payload", *self.telltales))
            if self.telltales
            else messages
        )
        return route(candidates, self.keys).filter(self.takes())


# Payload keys that are copied to the event table's column of the same name.
_EVENT_ORIGIN_KEYS = (
    "source",
    "correlation_id",
    "user_id",
    "session_id",
    "item_id",
    "action",
)
_EVENT_SUBJECT_KEYS = (
    "location_id",
    "warehouse_zone",
    "item_category",
    "order_id",
    "order_status",
    "customer_id",
)
_EVENT_SHIPMENT_KEYS = (
    "shipment_id",
    "carrier",
    "tracking_number",
    "destination_country",
)

# Text columns mapped to their source payload keys, in order of precedence.
_ALERT_TEXT_SOURCES = {
    "alert_id": ("alert_id", "correlation_id"),
    "alert_type": ("alert_type", "event_type"),
    "severity": ("severity",),
    "source": ("source",),
    "title": ("title", "message"),
    "description": ("description",),
    "affected_item_id": ("item_id",),
    "affected_location": ("location_id",),
    "warehouse_zone": ("warehouse_zone",),
    "assignee": ("assignee",),
    "source_event_id": ("source_event_id",),
    "source_correlation_id": ("correlation_id",),
}
_SAMPLE_TEXT_SOURCES = {
    "metric_name": ("metric_name", "name"),
    "metric_type": ("metric_type",),
    "service_name": ("service_name", "source"),
    "error_message": ("error_message",),
}
_AGGREGATE_TEXT_KEYS = ("warehouse_zone", "item_category", "location_id")
_AGGREGATE_COUNT_KEYS = (
    *("total_transactions", "inbound_transactions", "outbound_transactions"),
    *(
        "total_quantity",
        "inbound_quantity",
        "outbound_quantity",
        "error_count",
        "anomaly_count",
    ),
)

# Top-level keys that become a point's tags and fields.
POINT_TAGS = (
    "event_type",
    "topic",
    "source",
    "warehouse_zone",
    "location_id",
    "item_category",
    "action",
    "severity",
    "alert_type",
)
POINT_FIELDS = (
    "quantity",
    "processing_time_ms",
    "anomaly_score",
    "confidence_score",
    "value",
    "count",
    "duration_ms",
    "error_count",
    "success_rate",
    "throughput",
    "latency_p95",
    "latency_p99",
)

DOCUMENT_KEY = ("index_name", "doc_key")
_DOCUMENT_TEXT_KEYS = (
    "level",
    "logger",
    "source",
    "message",
    "title",
    "description",
    "user_id",
    "item_id",
    "warehouse_zone",
    "correlation_id",
)


def event_rows(records: DataFrame) -> DataFrame:
    """Build event rows from inventory, order and shipment records. Defaults are '' or 0; only `unit_price` is nullable."""
    return records.withColumn("event_time", _record_time(field("timestamp"))).select(
        *POSITION_COLUMNS,
        coalesce_text("event_id", "correlation_id", default="").alias("event_id"),
        "event_time",
        _year_month("event_time"),
        coalesce_text("event_type", default="unknown").alias("event_type"),
        *_passthrough_columns(_EVENT_ORIGIN_KEYS),
        coalesce(field("quantity").whole("int"), lit(0)).alias("quantity"),
        field("unit_price").cents("decimal(10,2)").alias("unit_price"),
        *_passthrough_columns(_EVENT_SUBJECT_KEYS),
        coalesce(field("order_value").cents("decimal(18,2)"), lit(0)).alias(
            "order_value"
        ),
        *_passthrough_columns(_EVENT_SHIPMENT_KEYS),
        col("payload").alias("raw_data"),
    )


def alert_rows(records: DataFrame) -> DataFrame:
    text_cols = _build_text_columns(_ALERT_TEXT_SOURCES, severity="info")
    return records.select(
        *POSITION_COLUMNS,
        text_cols["alert_id"],
        _record_time(field("timestamp")).alias("event_time"),
        *[
            text_cols[name]
            for name in ("alert_type", "severity", "source", "title", "description")
        ],
        coalesce(field("confidence_score").numeric, lit(0.0)).alias("confidence_score"),
        *[
            text_cols[name]
            for name in ("affected_item_id", "affected_location", "warehouse_zone")
        ],
        lit(False).alias("resolved"),
        *[
            text_cols[name]
            for name in ("assignee", "source_event_id", "source_correlation_id")
        ],
    ).select("*", _year_month("event_time"))


def performance_rows(records: DataFrame) -> DataFrame:
    text_cols = _build_text_columns(_SAMPLE_TEXT_SOURCES, metric_type="gauge")
    return records.select(
        *POSITION_COLUMNS,
        _record_time(field("timestamp")).alias("event_time"),
        *[text_cols[name] for name in ("metric_name", "metric_type", "service_name")],
        coalesce(field("value").numeric, lit(0.0)).alias("metric_value"),
        coalesce(field("count").whole("bigint"), lit(1)).alias("sample_count"),
        _to_sorted_pairs(field("labels").entries).alias("labels"),
        field("duration_ms").numeric.alias("duration_ms"),
        field("status_code").whole("int").alias("status_code"),
        text_cols["error_message"],
    ).select("*", _year_month("event_time"))


def aggregate_rows(records: DataFrame) -> DataFrame:
    """Extract metrics pre-aggregated by the producer, defaulting to 0. Other fields remain in `raw_data`."""
    return records.select(
        *POSITION_COLUMNS,
        _record_time(field("timestamp")).alias("event_time"),
        *_passthrough_columns(_AGGREGATE_TEXT_KEYS),
        *[
            coalesce(field(key).whole("bigint"), lit(0)).alias(key)
            for key in _AGGREGATE_COUNT_KEYS
        ],
        coalesce(field("success_rate").numeric, lit(0.0)).alias("success_rate"),
        col("payload").alias("raw_data"),
    ).select("*", _year_month("event_time"))


def points(records: DataFrame) -> DataFrame:
    """Build one time series point per record, with all its fields. `point_time` is null if the timestamp is unparseable."""
    timestamp_field = field("timestamp")
    measurement = coalesce(
        null_if_empty(field("measurement").text),
        coalesce_text("event_type", "metric_name", default="warehouse_metric"),
    )
    field_entries = map_entries(_merge_top_level_keys(field("fields"), POINT_FIELDS))
    field_structs = transform(
        field_entries,
        lambda entry: _build_field_struct(entry.key, JsonField(entry.value).numeric),
    )
    return records.select(
        *POSITION_COLUMNS,
        measurement.alias("measurement"),
        when(timestamp_field.is_set, timestamp_field.time)
        .otherwise(col("broker_time"))
        .alias("point_time"),
        timestamp_field.text.alias("stated_time"),
        _to_sorted_pairs(_merge_top_level_keys(field("tags"), POINT_TAGS)).alias(
            "tags"
        ),
        field_structs.alias("fields"),
    )


def explode_point_fields(all_points: DataFrame) -> DataFrame:
    """Explode points with a valid time into one row per field. A point without fields gets an `event_count` of 1."""
    default_fields = array(_build_field_struct(lit("event_count"), lit(1.0)))
    return all_points.filter(col("point_time").isNotNull()).select(
        *POSITION_COLUMNS,
        "measurement",
        "point_time",
        "tags",
        inline(when(size("fields") > 0, col("fields")).otherwise(default_fields)),
        _year_month("point_time"),
    )


def find_points_without_time(all_points: DataFrame) -> DataFrame:
    return all_points.filter(col("point_time").isNull()).select(
        *POSITION_COLUMNS, "measurement", "stated_time"
    )


def documents(records: DataFrame) -> DataFrame:
    """Build search documents, keeping the latest per index and id. Records without an id are keyed by log position."""
    timestamp_field = JsonField(
        coalesce(field("@timestamp").value, field("timestamp").value)
    )
    doc_id = coalesce(
        null_if_empty(field("id").text), null_if_empty(field("correlation_id").text)
    )
    other_fields = map_filter(
        json_to_string_map("payload"),
        lambda key, text: (text != "") & ~key.isin("id", *_DOCUMENT_TEXT_KEYS),
    )
    docs = records.select(
        doc_id.alias("doc_id"),
        col("search").alias("index_name"),
        _record_time(timestamp_field).alias("logged_at"),
        *[null_if_empty(field(key).text).alias(key) for key in _DOCUMENT_TEXT_KEYS],
        field("processing_time_ms").numeric.alias("processing_time_ms"),
        field("tags").texts.alias("tags"),
        other_fields.alias("other_fields"),
        struct("broker_time", *POSITION_COLUMNS).alias("written"),
    )
    position_key = concat_ws(
        "/", lit("at"), *[f"written.{name}" for name in POSITION_COLUMNS]
    )
    keyed_docs = docs.withColumn("doc_key", coalesce(_doc_key_from_id(), position_key))
    return get_top_rows(keyed_docs, [desc("written")], 1, DOCUMENT_KEY).drop("rank_no")


def filter_newer_documents(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Keep incoming documents that are new or newer than the stored version, so arrival order does not matter."""
    if stored is None:
        return incoming
    stored_versions = stored.filter(col("written").isNotNull()).select(
        *DOCUMENT_KEY, col("written").alias("stored")
    )
    is_newer = col("stored").isNull() | (col("written") > col("stored"))
    return (
        incoming.join(stored_versions, [*DOCUMENT_KEY], "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )


def normalize_stored_documents(log_documents: DataFrame) -> DataFrame:
    """Convert existing documents to the `documents` schema. `written` is null because they have no source message."""
    return log_documents.withColumns(
        {
            "processing_time_ms": col("processing_time_ms").cast("double"),
            "other_fields": create_map().cast("map<string,string>"),
            "written": lit(None).cast(
                "struct<broker_time:timestamp,topic:string,partition_no:int,offset_no:bigint>"
            ),
            "doc_key": coalesce(_doc_key_from_id(), expr("uuid()")),
        }
    )


def _doc_key_from_id() -> Column:
    return concat(lit("id/"), "doc_id")


def _record_time(timestamp_field: JsonField) -> Column:
    """Parse the timestamp, falling back to the broker time, and truncate it to the stores' millisecond precision."""
    return clock.floor_millis(coalesce(timestamp_field.time, col("broker_time")))


def _year_month(time_col: str) -> Column:
    return clock.year_month(clock.utc_date(time_col)).alias("year_month")


def _passthrough_columns(keys: Sequence[str]) -> list[Column]:
    return [coalesce_text(key, default="").alias(key) for key in keys]


def _build_text_columns(
    sources: Mapping[str, Sequence[str]], **defaults: str
) -> dict[str, Column]:
    return {
        name: coalesce_text(*keys, default=defaults.get(name, "")).alias(name)
        for name, keys in sources.items()
    }


def _flatten_source_keys(sources: Mapping[str, Sequence[str]]) -> list[str]:
    return [key for keys in sources.values() for key in keys]


def _build_field_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("field_name"), value.alias("field_value"))


def _to_sorted_pairs(entries: Column) -> Column:
    pairs = transform_values(
        entries, lambda key, value: concat(key, lit("="), JsonField(value).text)
    )
    return sort_array(map_values(pairs))


def _merge_top_level_keys(nested: JsonField, keys: Sequence[str]) -> Column:
    """Merge a nested object's entries with the given top-level keys, which take precedence when present."""
    top_level = map_filter(
        create_map(
            *[column for key in keys for column in (lit(key), field(key).value)]
        ),
        lambda _, value: JsonField(value).is_present,
    )
    return map_zip_with(
        top_level,
        nested.entries,
        lambda _, top_value, nested_value: coalesce(top_value, nested_value),
    )


RAW_EVENTS = SinkTarget(
    "warehouse",
    "raw_events",
    ("event_id", "event_type", "timestamp", "quantity", "unit_price", "order_value")
    + (*_EVENT_ORIGIN_KEYS, *_EVENT_SUBJECT_KEYS, *_EVENT_SHIPMENT_KEYS),
    event_rows,
    sort_by=("event_type", "event_time", "item_id"),
)
ALERT_EVENTS = SinkTarget(
    "warehouse",
    "alert_events",
    ("timestamp", "confidence_score", *_flatten_source_keys(_ALERT_TEXT_SOURCES)),
    alert_rows,
    sort_by=("alert_type", "severity", "event_time"),
    telltales=("alert", "severity"),
)
PERFORMANCE_METRICS = SinkTarget(
    "warehouse",
    "performance_metrics",
    (
        "timestamp",
        "value",
        "count",
        "labels",
        "duration_ms",
        "status_code",
        *_flatten_source_keys(_SAMPLE_TEXT_SOURCES),
    ),
    performance_rows,
    sort_by=("metric_name", "service_name", "event_time"),
    telltales=("metric",),
)
INVENTORY_METRICS = SinkTarget(
    "warehouse",
    "inventory_metrics",
    ("timestamp", "success_rate", *_AGGREGATE_TEXT_KEYS, *_AGGREGATE_COUNT_KEYS),
    aggregate_rows,
    sort_by=("event_time", "warehouse_zone", "item_category"),
    telltales=("aggregated",),
)
POINTS = SinkTarget(
    "timeseries",
    "points",
    (
        "timestamp",
        "measurement",
        "metric_name",
        "tags",
        "fields",
        *POINT_TAGS,
        *POINT_FIELDS,
    ),
    lambda records: explode_point_fields(points(records)),
    sort_by=("measurement", "field_name", "point_time"),
    telltales=("metric_name", "measurement", "performance"),
)
SEARCH = SinkTarget(
    "search",
    None,
    (
        "id",
        "@timestamp",
        "timestamp",
        "processing_time_ms",
        "tags",
        *_DOCUMENT_TEXT_KEYS,
    ),
    documents,
    sort_by=("logged_at",),
    telltales=("alert", "severity", "level", "message"),
)
SEARCH_INDICES = tuple(
    replace(SEARCH, name=name) for name in ("logs", "alerts", "audit")
)
TARGETS = (
    POINTS,
    *SEARCH_INDICES,
    RAW_EVENTS,
    ALERT_EVENTS,
    PERFORMANCE_METRICS,
    INVENTORY_METRICS,
)

"""Input tables and their declared schemas.

A table is either `NAME.parquet` (a file or a directory) or another job's output table `NAME`.
`data_dir` may be a comma-separated list of directories; each table is read from the first one that contains it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import suppress
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockyard.session import create_local_df
from stockyard.sources import changes, files
from stockyard.sources.outputs import read_stored_schema

FILES_PER_BATCH = 1000

# Matches semicolons, plus quoted text and comments so that semicolons inside them are not treated as terminators.
_SQL_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;""", re.DOTALL
)
_SQL_TAIL = re.compile(r"(?:[\s;]|--[^\n]*|/\*.*?\*/)*+", re.DOTALL)

SCHEMAS = {
    "topic_messages": """
        topic string, partition_no int, offset_no bigint, broker_time timestamp, message_key string,
        payload string""",
    "raw_events": """
        event_id string, event_time timestamp, event_type string, topic string, partition_no int,
        offset_no bigint, source string, correlation_id string, user_id string, session_id string,
        item_id string, action string, quantity int, unit_price decimal(10,2), location_id string,
        warehouse_zone string, item_category string, order_id string, order_status string,
        customer_id string, order_value decimal(18,2), shipment_id string, carrier string,
        tracking_number string, destination_country string, raw_data string""",
    "item_catalog": """
        item_id string, item_name string, category string, supplier_id bigint, supplier_name string,
        supplier_country string, supplier_active boolean, unit_cost decimal(10,2), weight decimal(8,3),
        dimensions string, is_perishable boolean, is_high_value boolean, reorder_point int,
        max_stock_level int, is_active boolean""",
    "storage_locations": """
        location_id string, warehouse_zone string, location_type string, capacity int,
        current_utilization int, temperature_controlled boolean, automated boolean, is_active boolean""",
    "stock_levels": """
        stock_id bigint, item_id string, location_id string, quantity int, last_updated timestamp""",
    "movement_requests": """
        request_id bigint, bulk_id bigint, requested_at timestamp, user_name string, action string,
        item_id string, location_id string, destination_id string, quantity int, reference_id string,
        notes string""",
    "customer_orders": """
        order_id string, customer_id string, customer_name string, customer_country string,
        customer_active boolean, status string, priority string, created_at timestamp,
        required_date timestamp, shipped_date timestamp, total_value decimal(12,2), currency string,
        notes string,
        order_lines array<struct<item_id: string, quantity: int, unit_price: decimal(10,2),
            picked_quantity: int, packed_quantity: int>>,
        picking_tasks array<struct<task_id: string, item_id: string, location_id: string,
            quantity_to_pick: int, quantity_picked: int, status: string, assigned_to: string,
            created_at: timestamp>>,
        status_history array<struct<from_status: string, to_status: string, changed_by: string,
            changed_at: timestamp>>""",
    "order_requests": """
        request_id bigint, requested_at timestamp, kind string, user_name string, order_id string,
        new_status string, task_id string, assigned_to string, quantity_picked int, customer_id string,
        priority string, required_date timestamp,
        request_lines array<struct<item_id: string, quantity: int, unit_price: decimal(10,2)>>""",
    "order_followups": """
        request_id bigint, requested_at timestamp, kind string, user_name string, create_request_id bigint,
        order_id string, new_status string, item_id string, pick_no int, assigned_to string, quantity_picked int""",
    "shipments": """
        shipment_id string, order_id string, carrier_code string, carrier_name string,
        tracking_url_template string, tracking_number string, status string, priority string,
        shipping_cost decimal(10,2), weight decimal(8,3), destination_country string,
        special_instructions string, created_at timestamp, shipped_date timestamp,
        estimated_delivery_date timestamp, actual_delivery_date timestamp,
        delivery_attempts array<struct<attempt_number: int, attempt_date: timestamp, outcome: string>>""",
    "log_documents": """
        doc_id string, index_name string, logged_at timestamp, level string, logger string, source string,
        message string, title string, description string, user_id string, item_id string,
        warehouse_zone string, correlation_id string, processing_time_ms int, tags array<string>""",
    "metric_points": """
        point_time timestamp, bucket_name string, measurement string, field_name string,
        field_value double, source string, node string, warehouse_zone string, severity string""",
    "alert_actions": """
        action_id bigint, acted_at timestamp, alert_id string, action string, user_name string,
        alert_type string, severity string, source string, title string, item_id string,
        warehouse_zone string, confidence_score double, anomaly_score decimal(5,2), is_confirmed boolean""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema. Missing columns and values that fail to cast become null."""
    df, declared_schema = read_with_stored_schema(
        spark, data_dir, name
    ), StructType.fromDDL(SCHEMAS[name])
    if df.schema == declared_schema:
        return df
    df = df.withColumns(
        {
            column: lit(None)
            for column in declared_schema.names
            if column not in df.columns
        }
    )
    return df.select(
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in declared_schema
        ]
    )


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read another job's output with its full schema and pending changes. Other tables use the declared schema."""
    path = _find_table_path(spark, data_dir, name)
    if (
        path.endswith(".parquet")
        or (stored_schema := read_stored_schema(spark, path)) is None
    ):
        return _select_declared_columns(
            spark.read.schema(SCHEMAS[name]).parquet(path), name
        )
    return changes.apply_pending_changes(
        spark.read.schema(stored_schema).parquet(path), path
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        return read_table(spark, data_dir, name)
    except FileNotFoundError:
        return create_local_df(spark, [], SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, oldest files first, including files that are added later."""
    path = _find_table_path(spark, data_dir, name)
    # The batch reader discovers partition columns missing from the declared schema; a stream needs them up front.
    schema = spark.read.schema(SCHEMAS[name]).parquet(path).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob pattern; the braces turn the path into a glob.
    return _select_declared_columns(
        reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path)), name
    )


def estimate_batch_rows(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> int:
    """Estimate the row count of a `stream_table` micro-batch from the table's current files."""
    df = read_table(spark, data_dir, name)
    return df.count() * files_per_batch // max(len(df.inputFiles()), files_per_batch)


def run_select(
    spark: SparkSession, data_dir: str, statement: str, extra_tables: Mapping[str, str]
) -> DataFrame:
    """Run a SQL query over the input tables and the Parquet directories in `extra_tables`.

    The statement is wrapped in a subquery, so commands fail to parse.
    Duplicate column names get a numeric suffix: item_id, item_id_2, and so on.
    """
    for name in SCHEMAS.keys() & set(re.findall(r"\w+", statement.lower())):
        # The match may be a column name or part of a comment. If it does refer to a missing table, Spark raises.
        with suppress(FileNotFoundError):
            spark.catalog.dropTempView(name)
            read_table(spark, data_dir, name).createTempView(name)
    for name, path in extra_tables.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    semicolon_positions = (
        token.start() for token in _SQL_TOKEN.finditer(statement) if token[0] == ";"
    )
    end = next(
        (pos for pos in semicolon_positions if _SQL_TAIL.fullmatch(statement, pos)),
        len(statement),
    )
    result_df = spark.sql(f"SELECT * FROM (\n{statement[:end]}\n)")
    column_names = {}
    for name in result_df.columns:
        suffixed_names = (f"{name}_{suffix}" for suffix in count(2))
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed_names)
            if candidate.lower() not in column_names
        )
        column_names[unique_name.lower()] = unique_name
    return result_df.toDF(*column_names.values())


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for directory in str(data_dir).split(","):
        for path in (f"{directory}/{name}.parquet", f"{directory}/{name}"):
            if files.exists(spark, path):
                return path
    raise FileNotFoundError(f"There is no {name}.parquet in {data_dir}")


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in order, since Spark puts partition columns last and adds undeclared ones."""
    return df.selectExpr(*StructType.fromDDL(SCHEMAS[name]).names)

"""Jobs that load the data stores from the message log, archive history and apply retention policies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, shiftright

from stockyard.functions import clock
from stockyard.operators import metrics, retention, shaping, warehouse
from stockyard.operators.events import POSITION_COLUMNS
from stockyard.operators.joins import union_by_name
from stockyard.plans import DEFAULT_AS_OF
from stockyard.session import checkpoint, run_concurrently
from stockyard.sources import files
from stockyard.sources.inputs import (
    FILES_PER_BATCH,
    read_with_stored_schema,
    read_table,
    stream_table,
)
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.storage import Fanout, land_messages, track_offsets
from stockyard.streaming.tables import MergeOnReadTable


def message_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest all topics, deduplicating redeliveries so that each message is stored once."""
    return land_messages(
        stream_table(spark, data_dir, "topic_messages", files_per_batch),
        Output(spark, output),
    )


def offset_coverage_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest deduplicated messages and track consumed offset ranges, redelivery counts and offset gaps."""
    return track_offsets(
        stream_table(spark, data_dir, "topic_messages", files_per_batch),
        Output(spark, output),
    )


def storage_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route each record to the time-series, search and warehouse tables based on its content."""
    messages_df = stream_table(spark, data_dir, "topic_messages", files_per_batch)
    return Fanout(Output(spark, output)).run(messages_df)


def raw_events_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load inventory, order and shipment records into the warehouse's event table."""
    return _load(spark, data_dir, shaping.RAW_EVENTS, output).drop("unit_price")


def alert_events_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load alert records into the warehouse's alert history."""
    return _load(spark, data_dir, shaping.ALERT_EVENTS, output).drop("year_month")


def performance_metrics_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load service performance samples into the warehouse's performance table."""
    return _load(spark, data_dir, shaping.PERFORMANCE_METRICS, output).drop(
        "year_month"
    )


def aggregated_records_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load inventory metrics pre-aggregated by producers into the warehouse."""
    return _load(spark, data_dir, shaping.INVENTORY_METRICS, output).drop("year_month")


def metric_points_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load metric records as tagged points, one row per field, into a table that the metric jobs can read."""
    points_table, non_numeric_table = _load_points(
        spark, data_dir, Output(spark, output)
    )
    columns = (
        *POSITION_COLUMNS,
        "measurement",
        "point_time",
        "tags",
        "field_name",
        "field_value",
    )
    return (
        points_table.read()
        .filter(isnotnull("topic"))
        .select(*columns)
        .union(non_numeric_table.read().select(*columns))
    )


def metric_store_downsample(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: int = clock.HOUR,
) -> DataFrame:
    """Load metric messages into a copy of the time-series store and downsample every series in it."""
    existing_df = metrics.with_tag_list(
        read_table(spark, data_dir, "metric_points").distinct()
    )
    points_table, _ = _load_points(spark, data_dir, Output(spark, output), existing_df)
    return metrics.downsample_series(points_table.read(), every_seconds)


def log_index_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert log, alert and audit records into a copy of the search indices, keeping the latest write per ID.

    The first run writes the full merged copy. Later runs against the same directory write only changed documents.
    """
    out = Output(spark, output)
    index_table = _get_search_index_table(out)
    incoming_df = checkpoint(
        shaping.documents(
            shaping.SEARCH.records(read_table(spark, data_dir, "topic_messages"))
        )
    )
    with out.together():
        if index_table.exists():
            index_table.update(
                shaping.filter_newer_documents(incoming_df, index_table.read())
            )
        else:
            existing_df = shaping.normalize_stored_documents(
                read_table(spark, data_dir, "log_documents")
            )
            index_table.overwrite(
                incoming_df.unionByName(
                    existing_df.join(incoming_df, [*shaping.DOCUMENT_KEY], "left_anti")
                )
            )
    return index_table.read().select(
        "index_name",
        "doc_id",
        "logged_at",
        "level",
        "logger",
        "source",
        "message",
        "title",
        "user_id",
        "processing_time_ms",
        col("written").isNotNull().alias("from_message"),
    )


def log_retention_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: clock.TimestampLike = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Purge expired application logs from a copy of the search indices and report the purged row count.

    The cutoff is midnight `days` days before `as_of`.
    """
    out = Output(spark, output)
    index_table = _get_search_index_table(out)
    documents_df = (
        index_table.read()
        if index_table.exists()
        else read_table(spark, data_dir, "log_documents")
    )
    midnight = clock.instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    policy = retention.RetentionPolicy("logged_at", {"logs": days}, "index_name")
    with out.together():
        run_concurrently(
            spark,
            lambda: index_table.overwrite(
                retention.kept_rows(documents_df, policy, midnight)
            ),
            lambda: out.table("purge_report").overwrite(
                retention.build_expiry_report(documents_df, policy, midnight)
            ),
        )
    return index_table.read().select(
        "index_name", "doc_id", "logged_at", "level", "message"
    )


def store_retention_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: clock.TimestampLike = DEFAULT_AS_OF,
    days: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Rewrite each table without its expired rows. `days` overrides the retention periods by table and dataset.

    A table maintained by another job can be purged in place. Its schema and partitioning are preserved, so that job
    can keep writing to it.
    """
    out = Output(spark, output)
    write_tasks = []
    report_dfs = []
    for name, policy in retention.resolve_retention_policies(days).items():
        df = read_with_stored_schema(spark, data_dir, name)
        partition_columns = [
            column
            for column in files.list_partition_columns(spark, out.table(name).path)
            if column in df.columns
        ]
        table = MergeOnReadTable(out.table(name, partition_by=partition_columns))
        write_tasks.append(
            partial(table.overwrite, retention.kept_rows(df, policy, as_of))
        )
        report_dfs.append(
            retention.build_expiry_report(df, policy, as_of).select(
                lit(name).alias("table_name"), "*"
            )
        )
    # Materialize the report before the writes are committed, since the output tables may also be the inputs.
    with out.together():
        report_df, *_ = run_concurrently(
            spark, lambda: checkpoint(union_by_name(*report_dfs)), *write_tasks
        )
    return report_df


def raw_events_monthly_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Archive the deduplicated event history in monthly partitions and summarize the resulting archive."""
    sort_columns = shaping.RAW_EVENTS.sort_by
    archive_table = Output(spark, output).monthly_table(
        "raw_events", sort_by=sort_columns
    )
    events_df = warehouse.build_monthly_archive(
        read_table(spark, data_dir, "raw_events"), months
    )
    # Repartition by range instead of by month, so a large month is written by many tasks to non-overlapping files.
    archive_table.replace_partitions(
        events_df.repartitionByRange("year_month", *sort_columns, *POSITION_COLUMNS)
    )
    return warehouse.summarize_archive(archive_table.read())


def _get_search_index_table(out: Output) -> MergeOnReadTable:
    return MergeOnReadTable(
        out.table(
            "log_documents", key=shaping.DOCUMENT_KEY, partition_by=["index_name"]
        )
    )


def _load(
    spark: SparkSession, data_dir: str, target: shaping.SinkTarget, output: str | None
) -> DataFrame:
    """Insert records missing from the target table with a load timestamp, and return the table's contents."""
    table = Output(spark, output).monthly_table(
        target.name, key=POSITION_COLUMNS, sort_by=target.sort_by
    )
    records_df = target.shape(
        target.records(read_table(spark, data_dir, "topic_messages"))
    )
    # A single shuffle colocates duplicates and limits the months each task writes; offset buckets split skewed months.
    bucketed_df = records_df.withColumn("stretch", shiftright("offset_no", 16))
    deduplicated_df = (
        bucketed_df.repartition("year_month", "topic", "partition_no", "stretch")
        .distinct()
        .drop("stretch")
    )
    table.insert_missing(deduplicated_df.withColumn("loaded_at", current_timestamp()))
    return table.read().drop("loaded_at")


def _load_points(
    spark: SparkSession,
    data_dir: str,
    out: Output,
    first_points: DataFrame | None = None,
) -> tuple[Table, Table]:
    """Load metric points and return the points table and the table of rejected non-numeric fields.

    A new points table is seeded with `first_points`. Records with an unparseable timestamp are reported in
    `dropped_records`.
    """
    target = shaping.POINTS
    points_df = checkpoint(
        shaping.points(
            target.records(read_table(spark, data_dir, "topic_messages"))
        ).distinct()
    )
    fields_df = shaping.explode_point_fields(points_df).drop("year_month")
    is_numeric = isnotnull("field_value")
    derived_columns = {"year_month": clock.year_month(clock.utc_date("point_time"))}
    points_table = out.table(
        "metric_points",
        key=POSITION_COLUMNS,
        derived=derived_columns,
        sort_by=target.sort_by,
        rebalance=True,
    )
    non_numeric_table = out.table("non_numeric_fields", key=POSITION_COLUMNS)
    numeric_df = metrics.with_tag_columns(fields_df.filter(is_numeric), "metrics")
    if first_points is not None and not points_table.exists():
        numeric_df = union_by_name(numeric_df, first_points)
    run_concurrently(
        spark,
        lambda: points_table.insert_missing(numeric_df),
        lambda: non_numeric_table.insert_missing(fields_df.filter(~is_numeric)),
        lambda: out.table("dropped_records", key=POSITION_COLUMNS).insert_missing(
            shaping.find_points_without_time(points_df)
        ),
    )
    return points_table, non_numeric_table

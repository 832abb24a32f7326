"""Tests that streaming state size and per-batch I/O do not grow with the number of messages processed."""

import random
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_seconds, xxhash64

from stockyard.catalog import JOBS
from stockyard.operators import offset_ranges
from stockyard.operators.redeliveries import BLOCK_BITS, deduplicate_stream
from stockyard.session import create_local_df
from stockyard.sources.inputs import read_table
from stockyard.sources.outputs import Output
from stockyard.streaming import tables
from stockyard.streaming.batches import run_batches
from tests.builders import (
    make_alert_action,
    make_event,
    make_inventory_payload,
    item,
    location,
    message,
    movement,
)
from tests.support import (
    add_file,
    assert_same_rows,
    index_by,
    run_sql,
    get_reference_sql,
    stored,
    when,
    write_tables,
)


class FakeGroupState:
    getOption = None

    def update(self, value):
        self.getOption = value


def test_offset_ranges_detect_the_same_duplicates_as_a_set():
    rng = random.Random(1)
    state = FakeGroupState()
    seen = set()
    for _ in range(60):
        chunks = [
            [rng.randrange(300) for _ in range(rng.randint(1, 40))] for _ in range(3)
        ]
        flagged_pdfs = offset_ranges.mark_copies(
            (), [pd.DataFrame({offset_ranges.PLACE: chunk}) for chunk in chunks], state
        )
        expected = [
            offset in seen or bool(seen.add(offset))
            for chunk in chunks
            for offset in chunk
        ]
        assert pd.concat(flagged_pdfs)["is_copy"].tolist() == expected
        assert state.getOption == tuple(
            sorted(offset for offset in seen if offset + step not in seen)
            for step in (-1, 1)
        )
    assert state.getOption == ([0], [299])


def test_state_grows_per_offset_block_and_late_message_merges_adjacent_ranges(
    spark, tmp_path
):
    block_size = 1 << BLOCK_BITS
    output_dir = tmp_path / "out"
    for offsets in (
        [*range(-1, 99), 0],
        range(100, 2 * block_size),
        [0, 99, 99, block_size, 2 * block_size + 5],
    ):
        add_file(
            tmp_path, "topic_messages", [message(offset, None) for offset in offsets]
        )
    ranges_df = JOBS["offset_coverage_stream"](
        spark, tmp_path, output=output_dir, files_per_batch=1
    )
    assert index_by(
        ranges_df, "first_offset", "message_count", "redeliveries", "missing_before"
    ) == {
        -1: (2 * block_size + 1, 4, None),
        2 * block_size + 5: (1, 0, 5),
    }
    assert index_by(
        stored(spark, output_dir, "batch_progress"), "batch_no", "state_rows"
    ) == {1: 2, 2: 3, 3: 4}
    assert index_by(
        stored(spark, output_dir, "topic_messages"), "offset_no"
    ).keys() == {*range(-1, 2 * block_size), 2 * block_size + 5}


def test_stream_deduplication_preserves_values_of_all_types(spark, tmp_path):
    values_sql = """(1, 9007199254740993, timestamp_micros(1699156800000001), 0.1D, 1.50, DATE'0001-01-01', true, 'é'),
        (2, NULL, NULL, NULL, NULL, NULL, NULL, NULL),
        (3, -1, timestamp_seconds(253402300799), 1E-300, 0.00, DATE'2024-02-29', false, string(X'FF'))"""
    df = spark.sql(f"SELECT * FROM VALUES {values_sql}")
    df.union(df).write.parquet(f"{tmp_path}/in")
    sink = Output(spark).table("passed")
    stream_df = deduplicate_stream(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"), ["col1"]
    )
    run_batches(stream_df, lambda batch_df, _: sink.append(batch_df), sink.output)
    assert sink.read().count() == sink.read().intersect(df).count() == 3


def test_watermark_emits_each_window_once_counts_late_rows_and_bounds_state(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    on_time_events = [
        make_event(n, event_time=when(minutes=2 * n), quantity=n) for n in range(600)
    ]
    output_dir = tmp_path / "out"
    for batch_no in range(20):
        late_events = [
            make_event(1000 + batch_no, event_time=when(hours=batch_no - 3))
        ] * (batch_no >= 15)
        add_file(
            tmp_path / "in",
            "raw_events",
            on_time_events[max(30 * batch_no - 2, 0) : 30 * batch_no + 30]
            + late_events,
        )
        if batch_no in (9, 19):
            closed_windows_df = JOBS["watermarked_window_stream"](
                spark, tmp_path / "in", output=output_dir, files_per_batch=1
            )
    expected = run_sql(
        write_tables(tmp_path, raw_events=on_time_events),
        get_reference_sql("watermarked_window_stream"),
    )
    assert_same_rows(closed_windows_df, expected)
    progress = sorted(
        stored(spark, output_dir, "batch_progress"), key=lambda row: row["batch_no"]
    )
    assert sum(row["dropped_as_late"] for row in progress) == 5
    assert max(row["state_rows"] for row in progress) == progress[2]["state_rows"] < 100


def test_merge_on_read_table_appends_changes_until_compaction(
    spark, tmp_path, configure
):
    configure({tables.REFRESH_BATCHES: 3})
    output, expected = Output(spark, tmp_path), {str(i): 0 for i in range(100)}
    table = tables.MergeOnReadTable(
        tables.hash_partitioned_table(output, "totals", "name", key=["name"])
    )
    table.update(create_local_df(spark, [*expected.items()], "name string, total int"))
    for batch_no, (upserted_key, deleted_key) in enumerate(
        [("1", "2"), ("2", "1"), ("new", "3")], start=1
    ):
        affected_keys_df = create_local_df(
            spark, [(upserted_key,), (deleted_key,)], "name string"
        )
        with output.together():
            table.update(
                create_local_df(
                    spark, [(upserted_key, batch_no)], "name string, total int"
                ),
                instead_of=affected_keys_df,
            )
        expected = {
            name: total
            for name, total in (expected | {upserted_key: batch_no}).items()
            if name != deleted_key
        }
        assert index_by(table.read(), "name", "total") == expected
        assert len(stored(spark, tmp_path, "totals_changes")) == 2 * (batch_no % 3)
    assert index_by(stored(spark, tmp_path, "totals"), "name", "total") == expected


def test_lookup_scan_size_stays_bounded_as_table_grows(spark):
    def count_scanned_rows(query_df):
        assert query_df.collect()
        scan = query_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    for num_rows in (20_000, 200_000):
        output = Output(spark)
        df = spark.range(num_rows).select(
            timestamp_seconds("id").alias("time"), F.hex(xxhash64("id")).alias("name")
        )
        time_table = tables.time_partitioned_table(output, "a", "time")
        hash_table = tables.hash_partitioned_table(output, "b", "name")
        time_table.append(df)
        hash_table.append(df)
        latest_df = df.where(unix_seconds("time") == num_rows - 1)
        lookups = [
            tables.read_by_sort_key(time_table, latest_df, "time"),
            tables.read_by_sort_key(hash_table, latest_df, "name"),
        ]
        assert (
            max(
                map(
                    count_scanned_rows,
                    [
                        *lookups,
                        tables.read_from_earliest(time_table, latest_df, "time"),
                    ],
                )
            )
            <= 1000
        )


ROW_FACTORIES = {
    "raw_events": lambda n: make_event(n, event_time=when(minutes=20 * n)),
    "orders": lambda n: make_event(n, topic="orders", order_id=f"order {n}"),
    "inventory": lambda n: message(
        n,
        make_inventory_payload(event_type="inventory", timestamp=1705312800 + 1200 * n),
    ),
    "logs": lambda n: message(
        n, {"level": "error", "message": "jam", "correlation_id": f"c{n}"}, topic="logs"
    ),
    "alert_actions": lambda n: make_alert_action(n, "raise", alert_id=f"alert {n}"),
    "movement_requests": lambda n: movement(n, "stock_in", 1, item_id=f"item {n}"),
}


@pytest.mark.parametrize(
    ("job", "source", "kind"),
    [
        ("tumbling_window_summary_stream", "raw_events", "raw_events"),
        ("aggregator_snapshot_stream", "raw_events", "raw_events"),
        ("hourly_inventory_metrics_stream", "raw_events", "raw_events"),
        ("order_tracking_stream", "raw_events", "orders"),
        ("warehouse_ingest_stream", "topic_messages", "inventory"),
        ("storage_fanout_stream", "topic_messages", "logs"),
        ("stock_levels_upsert_stream", "movement_requests", "movement_requests"),
    ],
)
def test_single_row_batch_writes_few_rows_without_rewriting_files(
    spark, tmp_path, job, source, kind
):
    def get_file_row_counts():
        return Counter(
            {
                file: pq.read_metadata(file).num_rows
                for file in output_dir.rglob("part-*.parquet")
            }
        )

    *initial_rows, new_row = map(ROW_FACTORIES[kind], range(400))
    lookup_tables = {
        "item_catalog": [item(f"item {n}") for n in range(400)],
        "storage_locations": [location("A")],
    }
    input_dir = write_tables(
        tmp_path / "in", **lookup_tables, stock_levels=[], raw_events=[]
    )
    output_dir = tmp_path / "out"
    add_file(input_dir, source, initial_rows)
    JOBS[job](spark, input_dir, output=output_dir)
    counts_before = get_file_row_counts()
    add_file(input_dir, source, [new_row])
    result_df = JOBS[job](spark, input_dir, output=output_dir)
    assert (
        get_file_row_counts().keys() >= counts_before.keys()
        and 0 < (get_file_row_counts() - counts_before).total() <= 5
    )
    if get_reference_sql(job):
        assert_same_rows(result_df, run_sql(input_dir, get_reference_sql(job)))
    else:
        assert (
            result_df.count()
            == read_table(spark, output_dir, "stock_levels").count()
            == 400
        )

"""Test that streaming jobs match batch results regardless of input order or interruptions."""

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from stockyard.catalog import JOBS
from stockyard.plans.messages_sql import INVENTORY_CONSUMER_STREAM
from stockyard.sources.outputs import Output, Table
from stockyard.streaming.storage import DeliveryError
from stockyard.streaming.tables import MergeOnReadTable
from tests import loops
from tests.builders import (
    make_event,
    make_inventory_payload,
    item,
    location,
    message,
    movement,
    stock,
)
from tests.support import (
    add_file,
    assert_same_rows,
    index_by,
    inject_commit_failure,
    load_rows,
    collect_rows,
    run_sql,
    get_reference_sql,
    stored,
    when,
    write_tables,
)

LOOKUP_TABLES = ("item_catalog", "storage_locations", "stock_levels")


def read_published_messages(spark, output, table_name):
    return [
        json.loads(row["value"]) | {"key": row["key"]}
        for row in stored(spark, output, table_name)
    ]


@pytest.fixture
def run_roughly(spark, tiny_data_dir, tmp_path, monkeypatch):
    """Run a job on three micro-batches of shuffled, partly duplicated rows, restarting after a stop and a failed commit."""

    def run(job, source, last_table):
        rng = random.Random(11)
        rows = load_rows(tiny_data_dir, source)
        rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        input_dir = write_tables(
            tmp_path / "in",
            **{name: load_rows(tiny_data_dir, name) for name in LOOKUP_TABLES},
        )
        options = {"output": tmp_path / "out", "files_per_batch": 1}

        add_file(input_dir, source, rows[0::3])
        JOBS[job](spark, input_dir, **options)
        add_file(input_dir, source, rows[1::3])
        add_file(input_dir, source, rows[2::3])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_commit_failure(patch, last_table)
            JOBS[job](spark, input_dir, **options)
        return collect_rows(JOBS[job](spark, input_dir, **options))

    return run


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        ("message_dedup_stream", "topic_messages", "topic_messages"),
        ("aggregator_snapshot_stream", "raw_events", "snapshots"),
        ("tumbling_window_summary_stream", "raw_events", "aggregated_metrics"),
        ("sliding_throughput_stream", "raw_events", "sliding_throughput"),
        ("hourly_inventory_metrics_stream", "raw_events", "hourly_metrics"),
        ("order_tracking_stream", "raw_events", "order_tracking"),
    ],
)
def test_stream_matches_batch_result(
    run_roughly, tiny_data_dir, job, source, last_table
):
    assert_same_rows(
        run_roughly(job, source, last_table),
        run_sql(tiny_data_dir, get_reference_sql(job)),
    )


def test_offset_coverage_counts_redeliveries_and_deduplicates_messages(
    spark, run_roughly, tmp_path
):
    ranges = run_roughly("offset_coverage_stream", "topic_messages", "offset_ranges")
    assert_same_rows(
        ranges, run_sql(tmp_path / "in", get_reference_sql("offset_coverage_stream"))
    )
    assert len(stored(spark, tmp_path / "out", "topic_messages")) == sum(
        row["message_count"] for row in ranges
    )


def test_consumer_matches_batch_result_and_publishes_exactly_once(
    spark, run_roughly, tiny_data_dir, tmp_path
):
    result = run_roughly(
        "inventory_consumer_stream", "topic_messages", "processed_events"
    )
    assert_same_rows(result, run_sql(tiny_data_dir, INVENTORY_CONSUMER_STREAM))

    def get_anomaly_results(rows):
        return sorted(
            (row["partition_no"], row["offset_no"], row["anomaly_type"]) for row in rows
        )

    events, alerts = (
        read_published_messages(spark, tmp_path / "out", name)
        for name in ("processed_events", "anomaly_alerts")
    )
    assert all(
        event["key"] == event["item_id"] and event["processing"]["processed_at"]
        for event in events
    )
    assert get_anomaly_results(
        event | event["processing"] for event in events
    ) == get_anomaly_results(result)
    assert get_anomaly_results(alerts) == get_anomaly_results(
        row for row in result if row["anomaly_detected"]
    )

    validation_results = run_sql(
        tiny_data_dir, get_reference_sql("inventory_message_validation")
    )
    quarantine_counts = Counter(
        row["reject_reason"] for row in stored(spark, tmp_path / "out", "quarantine")
    )
    assert quarantine_counts == Counter(
        row["reject_reason"] for row in validation_results if not row["accepted"]
    )


def test_batch_counters_sum_to_totals_despite_reclassification(
    spark, run_roughly, tiny_data_dir, tmp_path
):
    hourly_health = run_roughly(
        "consumer_health_stream", "topic_messages", "batch_counters"
    )
    assert_same_rows(
        hourly_health,
        run_sql(tiny_data_dir, get_reference_sql("consumer_health_stream")),
    )
    counters = stored(spark, tmp_path / "out", "batch_counters")
    totals = Counter()
    for row in counters:
        totals[row["label"]] += row["total"]
    assert totals == Counter(
        index_by(
            run_sql(tiny_data_dir, get_reference_sql("consumer_counters")),
            "label",
            "total",
        )
    )
    durations = index_by(
        stored(spark, tmp_path / "out", "batch_progress"), "batch_no", "processing_ms"
    )
    assert (
        durations.keys() == {row["batch_no"] for row in counters} == {1, 2, 3}
        and min(durations.values()) > 0
    )


def test_late_stock_in_retracts_negative_stock_alert(spark, tmp_path):
    stock_out = message(2998, make_inventory_payload(action="stock_out", quantity=50))
    input_dir = write_tables(
        tmp_path,
        topic_messages=[stock_out],
        item_catalog=[item("bolt")],
        stock_levels=[],
    )
    (alert,) = collect_rows(
        JOBS["anomaly_alert_stream"](spark, input_dir, output=tmp_path / "out")
    )
    assert (alert["alert_key"], alert["alert_type"]) == (
        "anomaly_bolt",
        "inventory_anomaly",
    )
    assert json.loads(alert["details"]) == {"stock_before": 0, "projected_stock": -50}

    add_file(
        input_dir,
        "topic_messages",
        [message(1999, make_inventory_payload(quantity=500)), stock_out],
    )
    assert (
        collect_rows(
            JOBS["anomaly_alert_stream"](spark, input_dir, output=tmp_path / "out")
        )
        == []
    )
    assert read_published_messages(spark, tmp_path / "out", "anomaly_alerts") == []
    assert index_by(
        read_published_messages(spark, tmp_path / "out", "withdrawn_alerts"),
        "offset_no",
        "revision",
    ) == {2998: 2}


def test_alert_is_not_republished_when_late_event_changes_only_details(spark, tmp_path):
    stock_out = message(5, make_inventory_payload(action="stock_out", quantity=50))
    input_dir = write_tables(
        tmp_path,
        topic_messages=[stock_out],
        item_catalog=[item("bolt")],
        stock_levels=[],
    )
    add_file(
        input_dir, "topic_messages", [message(1, make_inventory_payload(quantity=1))]
    )
    (alert,) = collect_rows(
        JOBS["anomaly_alert_stream"](
            spark, input_dir, output=tmp_path / "out", files_per_batch=1
        )
    )
    assert json.loads(alert["details"])["projected_stock"] == -49
    assert index_by(
        read_published_messages(spark, tmp_path / "out", "anomaly_alerts"),
        "offset_no",
        "revision",
    ) == {5: 1}


def test_processed_events_contain_payload_and_derived_fields(
    run_roughly, tiny_data_dir
):
    def get_reference_by_offset(job):
        rows = run_sql(tiny_data_dir, get_reference_sql(job))
        return {
            (r["partition_no"], r["offset_no"]): r
            for r in rows
            if r.get("topic", "inventory") == "inventory"
        }

    jobs = (
        "message_dedup_stream",
        "inventory_event_normalization",
        "inventory_event_enrichment",
    )
    (messages, events, enriched), risks = map(
        get_reference_by_offset, jobs
    ), get_reference_by_offset("inventory_risk_assessment")
    required_keys = """processing normalized_action quantity_abs quantity_direction quantity_normalized timestamp_parsed
        business_context classification risk_assessment seasonal_context""".split()
    result = run_roughly("processed_event_stream", "topic_messages", "processed_events")
    assert sorted((row["partition_no"], row["offset_no"]) for row in result) == sorted(
        events
    )
    for row in result:
        position = row["partition_no"], row["offset_no"]
        expected, payload = events[position] | enriched[position] | risks[
            position
        ], json.loads(messages[position]["payload"])
        optional_keys = {
            "total_value": "total_value",
            "item_details": "item_name",
            "location_details": "warehouse_zone",
        }
        derived_keys = {
            *required_keys,
            *[
                key
                for key, column in optional_keys.items()
                if expected[column] is not None
            ],
        }
        assert (
            row["record_keys"] == sorted(derived_keys | payload.keys())
            and row["message_key"] == expected["item_id"]
        )
        assert all(
            json.loads(row["record"])[key] == payload[key]
            for key in payload.keys() - derived_keys
        )
        assert all(
            row[name] == expected[name]
            for name in ("item_name", "warehouse_zone", "risk_level")
        )


def test_derived_keys_override_payload_and_catalog_reloads_each_batch(
    spark, tmp_path, monkeypatch
):
    payload_prefix = '{"classification": 1, "user_id": 1.50, "x": null, "deep": {"n": [1e400, 0.10]}, '
    messages = [
        message(offset, payload_prefix + json.dumps(make_inventory_payload())[1:])
        for offset in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path, topic_messages=messages[:1], item_catalog=[], storage_locations=[]
    )
    add_file(input_dir, "topic_messages", messages[1:])
    original_set_note = Output.set_note

    def add_item_after_first_batch(output, name, text):
        if (name, text) == ("last_batch", "1"):
            add_file(input_dir, "item_catalog", [item("bolt")])
        original_set_note(output, name, text)

    monkeypatch.setattr(Output, "set_note", add_item_after_first_batch)
    rows = collect_rows(
        JOBS["processed_event_stream"](spark, input_dir, files_per_batch=1)
    )
    assert index_by(rows, "offset_no", "item_name", "user_id") == {
        1: (None, "1.50"),
        2: ("Bolt", "1.50"),
    }
    record = json.loads(rows[0]["record"], parse_float=Decimal)
    assert (
        rows[0]["record"].count('"classification"') == 1
        and record["classification"]["urgency"] == "low"
    )
    assert (record["x"], record["deep"]) == (
        None,
        {"n": [Decimal("1e400"), Decimal("0.10")]},
    )


def test_enrichment_ignores_payload_details_and_resolves_conflicts_despite_duplicate_nested_keys(
    spark, tmp_path
):
    # The producer-supplied details in this payload mimic the consumer's enrichment fields.
    producer_fields = '"item_details":{"item_name":"FAKE"},"location_details":{"warehouse_zone":"FAKE"},"n":{"a":1,"a":["},\\""]}'
    payload = (
        '{"classification":"mine",'
        + producer_fields
        + ',"classific\\u0061tion":[1,2],'
        + json.dumps(make_inventory_payload())[1:]
    )
    input_dir = write_tables(
        tmp_path,
        topic_messages=[message(1, payload)],
        item_catalog=[],
        storage_locations=[],
    )
    (row,) = collect_rows(JOBS["processed_event_stream"](spark, input_dir))
    assert (row["item_name"], row["warehouse_zone"], row["risk_level"]) == (
        None,
        None,
        "low",
    )
    keys = [key for key, _ in json.loads(row["record"], object_pairs_hook=list)]
    assert (
        producer_fields in row["record"]
        and keys.count("classification") == 1
        and "mine" not in row["record"]
    )


def test_ingest_merges_messages_with_historical_events(
    spark, run_roughly, tiny_data_dir, tmp_path
):
    write_tables(tmp_path / "in", raw_events=load_rows(tiny_data_dir, "raw_events"))
    summary = run_roughly(
        "warehouse_ingest_stream", "topic_messages", "hourly_metrics_changes"
    )
    assert_same_rows(
        summary, run_sql(tiny_data_dir, get_reference_sql("warehouse_ingest_stream"))
    )
    incremental_df = (
        MergeOnReadTable(Output(spark, tmp_path / "out").table("hourly_metrics"))
        .read()
        .filter("origin = 'events'")
    )
    batch_df = JOBS["hourly_inventory_metrics"](spark, tmp_path / "out")
    assert_same_rows(incremental_df.select(*batch_df.columns), batch_df)


@pytest.mark.parametrize(
    "job", ["aggregator_snapshot_stream", "tumbling_window_summary_stream"]
)
def test_files_scanned_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job
):
    batches = [[make_event(week, event_time=when(weeks=week))] for week in range(6)]
    old_and_recent_events = [
        make_event(98, event_time=when(weeks=-500)),
        make_event(99, event_time=when(weeks=5)),
    ]
    batches += [[make_event(1, topic="orders")], old_and_recent_events]
    for rows in batches:
        add_file(tmp_path, "raw_events", rows)
    original_scan = Table._scan
    original_stage = Table._stage
    scanned_dfs = []
    staged_tables = []
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda *args: scanned_dfs.append(df := original_scan(*args)) or df,
    )
    monkeypatch.setattr(
        Table,
        "_stage",
        lambda table, df: staged_tables.append(table.name) or original_stage(table, df),
    )

    assert_same_rows(
        JOBS[job](spark, tmp_path, files_per_batch=1),
        run_sql(tmp_path, get_reference_sql(job)),
    )
    *batch_file_counts, result_file_count = [len(df.inputFiles()) for df in scanned_dfs]
    assert (sum(batch_file_counts), result_file_count) == (2, 7)
    assert set(Counter(staged_tables).values()) == {len(batches) - 1}


def test_late_event_updates_nearby_snapshots_and_later_running_counts(spark, tmp_path):
    seconds = (-20000, -3610, -3600, 3590, 3600, 3659, 3660, 20000)
    input_dir = write_tables(
        tmp_path,
        raw_events=[
            make_event(i, event_time=when(seconds=s)) for i, s in enumerate(seconds)
        ],
    )
    add_file(input_dir, "raw_events", [make_event(99, item_id="nut")])
    result_df = JOBS["aggregator_snapshot_stream"](spark, input_dir, files_per_batch=1)
    assert_same_rows(
        result_df, run_sql(input_dir, get_reference_sql("aggregator_snapshot_stream"))
    )


def test_stock_levels_match_ledger_replay(run_roughly, tiny_data_dir):
    levels = run_roughly(
        "stock_levels_upsert_stream", "movement_requests", "stock_levels"
    )
    assert_same_rows(levels, loops.stock_levels(tiny_data_dir))


def test_late_invalid_row_rolls_back_applied_bulk_request(spark, tmp_path):
    requests = [
        movement(1, "stock_in", 5, bulk_id=7),
        movement(2, "transfer", 6, destination_id="B"),
    ]
    input_dir = write_tables(
        tmp_path,
        movement_requests=requests,
        stock_levels=stock(("bolt", "A", 1)),
        item_catalog=[item("bolt")],
        storage_locations=[location("A"), location("B")],
    )
    job = JOBS["stock_levels_upsert_stream"]
    output = tmp_path / "out"
    assert index_by(
        job(spark, input_dir, output=output), "location_id", "quantity"
    ) == {"A": 0, "B": 6}
    add_file(
        input_dir,
        "movement_requests",
        [movement(3, "stock_in", 5, bulk_id=7, item_id=None)],
    )
    assert index_by(
        job(spark, input_dir, output=output), "location_id", "quantity", "last_updated"
    ) == {"A": (1, when(days=-9))}


def split_into_jittered_batches(rows, num_batches, rng):
    """Split rows into batches, delaying some by one or two batches to simulate late-arriving data."""
    batch_size = len(rows) // num_batches
    jittered_rows = [
        row
        for _, row in sorted(
            enumerate(rows),
            key=lambda e: e[0] + rng.choice([0, 0, 0, 1.5 * batch_size]),
        )
    ]
    return [
        jittered_rows[start : start + batch_size]
        for start in range(0, len(rows), batch_size)
    ]


def test_stock_levels_roll_back_only_movements_affected_by_late_requests(
    spark, tmp_path
):
    rng = random.Random(13)
    item_ids = [f"item {n}" for n in range(40)]
    requests = [
        movement(
            i,
            rng.choice(["stock_in", "stock_out", "transfer"]),
            rng.randint(0, 9),
            item_id=rng.choice(item_ids),
            location_id=rng.choice("AB"),
            destination_id=rng.choice("BCD"),
            bulk_id=rng.choice([None, i // 6]),
            requested_at=when(minutes=i // 3),
        )
        for i in range(800)
    ]
    lookups = {
        "item_catalog": [*map(item, item_ids)],
        "storage_locations": [*map(location, "ABCD")],
    }
    input_dir = write_tables(
        tmp_path,
        stock_levels=stock(*[(item_id, "A", 5) for item_id in item_ids[::2]]),
        **lookups,
    )
    for rows in split_into_jittered_batches(requests, 4, rng):
        add_file(input_dir, "movement_requests", rows)
    assert_same_rows(
        JOBS["stock_levels_upsert_stream"](spark, input_dir, files_per_batch=1),
        loops.stock_levels(input_dir),
    )


def test_approx_distinct_counts_are_within_tolerance(run_roughly, tiny_data_dir):
    groups = defaultdict(list)
    for row in load_rows(tiny_data_dir, "raw_events"):
        if row["topic"] == "inventory":
            groups[row["event_time"].date(), row["warehouse_zone"]].append(row)
    estimates = run_roughly(
        "approx_distinct_activity_stream", "raw_events", "daily_activity"
    )
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["event_date"], estimate["warehouse_zone"]]
        assert estimate["last_time"] == max(row["event_time"] for row in rows)
        for entity in ("item", "location", "user"):
            exact_count = len({row[f"{entity}_id"] for row in rows} - {""})
            assert abs(estimate[f"approx_{entity}s"] - exact_count) <= max(
                2, exact_count / 10
            )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, raw_events=[make_event(i, item_id=f"item {i}") for i in range(60_000)]
    )
    (estimate,) = collect_rows(
        JOBS["approx_distinct_activity_stream"](spark, input_dir)
    )
    assert estimate["approx_items"] == pytest.approx(60_000, rel=0.03)
    assert (estimate["approx_locations"], estimate["approx_users"]) == (1, 0)


def test_closed_window_counts_and_late_events_sum_to_totals(
    spark, run_roughly, tiny_data_dir, tmp_path
):
    windows = run_roughly("closed_window_counts_stream", "raw_events", "open_windows")
    JOBS["closed_window_counts_stream"](
        spark, tmp_path / "in", output=tmp_path / "out", input_ends=True
    )
    totals = run_sql(tiny_data_dir, get_reference_sql("throughput_rate_of_change"))
    assert index_by(windows, "window_start", "total_events") == index_by(
        totals, "window_start", "transaction_count"
    )
    published_counts = index_by(
        stored(spark, tmp_path / "out", "closed_windows"),
        "window_start",
        "counted_events",
    )
    assert published_counts == {
        row["window_start"]: row["counted_events"]
        for row in windows
        if row["counted_events"]
    }
    assert (
        len(stored(spark, tmp_path / "out", "late_events"))
        == sum(row["late_events"] for row in windows)
        > 0
    )


def test_window_closes_exactly_ten_minutes_after_window_end(spark, tmp_path):
    for batch_index, seconds in enumerate([(0, 899), (1, 900), (2, 301)]):
        add_file(
            tmp_path,
            "raw_events",
            [
                make_event(10 * batch_index + i, event_time=when(seconds=s))
                for i, s in enumerate(seconds)
            ],
        )
    job = JOBS["closed_window_counts_stream"]
    options = {"output": tmp_path / "out", "files_per_batch": 1}
    counts = index_by(
        job(spark, str(tmp_path), **options),
        "window_start",
        "counted_events",
        "late_events",
    )
    assert counts == {
        when(): (2, 1),
        when(minutes=5): (1, 0),
        when(minutes=10): (1, 0),
        when(minutes=15): (1, 0),
    }
    assert len(stored(spark, tmp_path / "out", "closed_windows")) == 1
    job(spark, str(tmp_path), input_ends=True, **options)
    assert len(stored(spark, tmp_path / "out", "closed_windows")) == 4


def test_failed_sink_does_not_block_others_and_recovers_on_restart(
    spark, tiny_data_dir, tmp_path, monkeypatch
):
    rows = load_rows(tiny_data_dir, "topic_messages")
    input_dir = write_tables(tmp_path, topic_messages=rows[1::2])
    output = tmp_path / "out"
    add_file(input_dir, "topic_messages", rows[0::2] + rows[1::10])
    job = JOBS["storage_fanout_stream"]
    expected = run_sql(input_dir, get_reference_sql("storage_fanout_stream"))

    with monkeypatch.context() as patch, pytest.raises(
        DeliveryError, match="timeseries"
    ):
        inject_commit_failure(patch, "timeseries")
        job(spark, input_dir, output=output, files_per_batch=1)
    events_df = (
        Output(spark, output / "warehouse")
        .table("raw_events")
        .read()
        .drop("unit_price")
    )
    assert_same_rows(
        events_df, run_sql(input_dir, get_reference_sql("raw_events_load"))
    )
    outcomes = {
        (row["store"], row["succeeded"])
        for row in stored(spark, output, "delivery_report")
    }
    assert outcomes == {("timeseries", False), ("search", True), ("warehouse", True)}

    assert_same_rows(job(spark, input_dir, output=output), expected)
    assert len(stored(spark, output, "timeseries/points")) == len(
        run_sql(input_dir, get_reference_sql("metric_points_load"))
    )
    delivered_offsets = {
        (row["topic"], row["partition_no"], row["offset_no"]) for row in expected
    }
    assert len(stored(spark, output, "quarantine")) == len(
        run_sql(input_dir, get_reference_sql("message_dedup_stream"))
    ) - len(delivered_offsets)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "topic_messages.parquet").mkdir()
    job = JOBS["message_dedup_stream"]
    output = tmp_path / "out"
    assert collect_rows(job(spark, str(tmp_path), output=output)) == []
    add_file(
        tmp_path,
        "topic_messages",
        [message(1, None, topic=topic) for topic in ("", "007", "a/b")],
    )
    assert {
        row["topic"] for row in collect_rows(job(spark, str(tmp_path), output=output))
    } == {"", "007", "a/b"}
    assert (output / "topic_messages" / "topic=007").is_dir()

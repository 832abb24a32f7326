from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stockyard.plans import messages as message_jobs
from stockyard.plans import metrics as metric_jobs
from stockyard.plans import storage as jobs
from stockyard.session import create_local_df
from stockyard.sources import kafka
from stockyard.sources.inputs import read_table
from tests.builders import (
    make_document,
    make_inventory_payload,
    item,
    message,
    make_metric_point,
)
from tests.support import (
    MONDAY,
    add_file,
    index_by,
    collect_rows,
    stored,
    when,
    write_tables,
)


def test_invalid_messages_report_first_validation_error_and_are_quarantined_once(
    spark, tmp_path
):
    # Synthetic test data: one truncated payload and several with invalid fields.
    cases = [
        ('{"item_id": "bolt"', "malformed"),
        ({"item_id": "bolt", "device": make_inventory_payload()}, "missing_field"),
        (make_inventory_payload(action=None, quantity="many"), "invalid_action"),
        (make_inventory_payload(action="stock_out "), "invalid_action"),
        (make_inventory_payload(quantity=None), "invalid_quantity"),
        (
            make_inventory_payload(quantity="-0.5", unit_price="n/a"),
            "negative_stock_in",
        ),
        (make_inventory_payload(unit_price=None), "invalid_price"),
        (make_inventory_payload(item_id=None, timestamp=None, quantity=" 5 "), None),
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=[message(i, payload) for i, (payload, _) in enumerate(cases)]
        * 2,
    )
    for _ in range(2):
        result_df = message_jobs.inventory_message_validation(
            spark, input_dir, output=tmp_path / "out"
        )
    assert index_by(result_df, "offset_no", "reject_reason") == {
        i: reason for i, (_, reason) in enumerate(cases)
    }
    quarantined = index_by(
        stored(spark, tmp_path / "out", "quarantine"), "offset_no", "payload"
    )
    assert (len(quarantined), quarantined[0]) == (7, cases[0][0])


def test_derives_business_hours_shift_and_risk(spark, tmp_path):
    times = [
        when(hours=-4, seconds=-1),
        when(hours=-2),
        when(hours=8, minutes=59),
        when(hours=9),
        when(days=5),
    ]
    messages = [
        message(i, make_inventory_payload(timestamp=time.isoformat(), quantity=1000))
        for i, time in enumerate(times)
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=messages,
        item_catalog=[item("bolt", is_perishable=True, category="Clothing")],
    )
    time_attributes = index_by(
        message_jobs.inventory_event_normalization(spark, input_dir),
        "offset_no",
        "is_business_hours",
        "shift",
    )
    assert [time_attributes[i] for i in range(5)] == [
        (False, "night"),
        (True, "morning"),
        (True, "afternoon"),
        (False, "afternoon"),
        (False, "morning"),
    ]
    risk = index_by(
        message_jobs.inventory_risk_assessment(spark, input_dir),
        "offset_no",
        "risk_factors",
        "risk_level",
        "seasonal_demand",
    )
    assert risk[0] == (
        ["bulk_transaction", "after_hours", "perishable_item"],
        "medium",
        "high",
    )


def test_event_load_applies_defaults_and_appends_only_new_events(spark, tmp_path):
    first = message(
        1,
        '{"correlation_id": 1.50, "quantity": "-7.9", "order_value": 0.299, "timestamp": 1705312800.0019}',
    )
    second = message(
        2,
        {
            "event_id": "",
            "correlation_id": "c",
            "quantity": 2**31,
            "timestamp": "1705000000",
        },
    )
    input_dir = write_tables(tmp_path, topic_messages=[first])
    output_dir = tmp_path / "out"
    jobs.raw_events_load(spark, input_dir, output=output_dir)
    add_file(input_dir, "topic_messages", [first, second])

    columns = ("event_id", "event_type", "quantity", "order_value", "event_time")
    assert index_by(
        jobs.raw_events_load(spark, input_dir, output=output_dir), "offset_no", *columns
    ) == {
        1: ("1.50", "unknown", -7, Decimal("0.29"), when(milliseconds=1)),
        2: ("", "unknown", 0, 0, MONDAY),
    }
    loaded_at = index_by(
        stored(spark, output_dir, "raw_events"), "offset_no", "loaded_at"
    )
    assert loaded_at[1] < loaded_at[2]


def test_record_routing_decodes_json_escapes(spark, tmp_path):
    payloads = [
        r'{"event_type": "\u0041LERT"}',
        {"severity": "", "message": "alert"},
        {"severity": 3, "title": ""},
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=[message(i, payload) for i, payload in enumerate(payloads)],
    )
    alerts = index_by(
        jobs.alert_events_load(spark, input_dir), "offset_no", "alert_type", "severity"
    )
    assert alerts == {0: ("ALERT", "info"), 2: ("", "3")}


def test_top_level_keys_override_nested_metric_tags_and_fields(spark, tmp_path):
    nested = {
        "tags": {"source": "probe", "lane": 2, "gone": None},
        "fields": {"value": 1, "state": "open", "void": None},
    }
    messages = [
        message(
            1,
            {
                "measurement": "",
                "metric_name": "belt",
                "source": "dock",
                "value": "2.5",
                **nested,
            },
        ),
        message(
            2,
            {
                "measurement": "bare",
                "tags": ["not", "an", "object"],
                "fields": '{"text": 1}',
            },
        ),
        message(3, {"measurement": "lost", "timestamp": "soon"}),
    ]
    points_df = jobs.metric_points_load(
        spark, write_tables(tmp_path, topic_messages=messages), output=tmp_path / "out"
    )
    assert index_by(points_df, "field_name", "measurement", "tags", "field_value") == {
        "value": ("belt", ["lane=2", "source=dock"], 2.5),
        "state": ("belt", ["lane=2", "source=dock"], None),
        "event_count": ("bare", [], 1),
    }
    assert index_by(
        stored(spark, tmp_path / "out", "dropped_records"), "offset_no", "stated_time"
    ) == {3: "soon"}


def test_metric_point_load_is_idempotent_and_feeds_downstream_jobs(spark, tmp_path):
    payload = {
        "measurement": "inventory_throughput",
        "source": "dock",
        "fields": {"total_transactions": 2, "state": "on"},
    }
    messages = [message(1, payload), message(2, payload)]
    existing_points = [
        make_metric_point(5, source="dock"),
        make_metric_point(5, source="dock"),
        make_metric_point(7),
    ]
    input_dir = write_tables(
        tmp_path, topic_messages=messages * 2, metric_points=existing_points
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        hourly_df = jobs.metric_store_downsample(spark, input_dir, output=output_dir)
        assert index_by(hourly_df, "series", "point_count", "sum_value") == {
            "source=dock": (3, 9),
            "": (1, 7),
        }
    assert len(stored(spark, output_dir, "non_numeric_fields")) == 2
    jobs.metric_points_load(spark, input_dir, output=tmp_path / "loaded")
    assert index_by(
        metric_jobs.metric_dashboard_panels(spark, tmp_path / "loaded"),
        "source",
        "panel_value",
    ) == {"dock": 2}


def test_log_upsert_keeps_latest_document_and_is_idempotent(spark, tmp_path):
    messages = [
        message(
            1,
            {"id": "a", "message": "newest", "shelf": 7, "empty": ""},
            broker_time=when(seconds=1),
        ),
        message(2, {"id": "a", "message": "older"}),
        message(3, {"id": "", "message": "anonymous"}),
        message(4, {"id": "", "message": "anonymous"}),
        message(5, {"correlation_id": "a", "level": "ERROR"}),
    ]
    existing_docs = [
        make_document("a", message="replaced", level="info"),
        make_document("b", message="untouched"),
    ]
    input_dir = write_tables(
        tmp_path, topic_messages=messages * 2, log_documents=existing_docs
    )
    output_dir = tmp_path / "out"
    jobs.log_index_upsert(spark, input_dir, output=output_dir)
    merged = collect_rows(jobs.log_index_upsert(spark, input_dir, output=output_dir))
    actual = [
        (
            d["index_name"],
            d["doc_id"] or "",
            d["message"],
            d["level"],
            d["from_message"],
        )
        for d in merged
    ]
    assert sorted(actual) == [
        ("alerts", "a", None, "ERROR", True),
        ("logs", "", "anonymous", None, True),
        ("logs", "", "anonymous", None, True),
        ("logs", "a", "newest", None, True),
        ("logs", "b", "untouched", None, False),
    ]
    other_fields = [
        d["other_fields"]
        for d in stored(spark, output_dir, "log_documents")
        if d["message"] == "newest"
    ]
    assert other_fields == [[("shelf", "7")]]


@pytest.mark.parametrize(
    "purge", [jobs.log_retention_purge, jobs.store_retention_sweep]
)
def test_incremental_upsert_writes_only_changes_and_purge_applies_them(
    spark, tmp_path, purge
):
    def get_file_row_counts():
        return {
            file: pq.read_metadata(file).num_rows
            for file in output_dir.rglob("part-*.parquet")
        }

    existing_docs = [
        make_document(str(i), message="stored", logged_at=when()) for i in range(100)
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=[],
        raw_events=[],
        metric_points=[],
        log_documents=existing_docs,
    )
    jobs.log_index_upsert(spark, input_dir, output=(output_dir := tmp_path / "out"))
    counts_before = get_file_row_counts()
    expired = {"id": "1", "message": "expired", "timestamp": "2020-01-01T00:00:00Z"}
    write_tables(
        input_dir,
        topic_messages=[
            message(1, expired),
            message(2, {"id": "2", "message": "changed"}),
        ],
    )
    expected = {str(i): "stored" for i in range(100)} | {"1": "expired", "2": "changed"}
    for _ in ("merge", "merge again"):
        assert (
            index_by(
                jobs.log_index_upsert(spark, input_dir, output=output_dir),
                "doc_id",
                "message",
            )
            == expected
        )
        assert (
            get_file_row_counts().items() >= counts_before.items()
            and sum(get_file_row_counts().values()) == 102
        )
    assert (
        index_by(read_table(spark, output_dir, "log_documents"), "doc_id", "message")
        == expected
    )

    purge(spark, f"{output_dir},{input_dir}", output=output_dir, as_of=when())
    del expected["1"]
    assert (
        index_by(read_table(spark, output_dir, "log_documents"), "doc_id", "message")
        == expected
    )
    assert (
        index_by(stored(spark, output_dir, "log_documents"), "doc_id", "message")
        == expected
    )
    assert "doc_key" in stored(spark, output_dir, "log_documents/index_name=logs")[0]


def test_purge_uses_midnight_cutoff_and_preserves_other_indices(spark, tmp_path):
    cutoff = when(days=-2, hours=-10)
    documents = [
        make_document("at the cut", logged_at=cutoff),
        make_document(
            "just before", logged_at=when(days=-2, hours=-10, microseconds=-1)
        ),
        make_document("audit", logged_at=when(days=-99), index_name="audit"),
    ]
    input_dir = write_tables(tmp_path, log_documents=documents)
    options = {
        "output": tmp_path / "out",
        "as_of": MONDAY,
        "days": 2,
    }
    for expired_count in (1, 0):
        retained_ids = {
            row["doc_id"]
            for row in collect_rows(
                jobs.log_retention_purge(spark, input_dir, **options)
            )
        }
        assert (
            retained_ids == {"at the cut", "audit"}
            and len(stored(spark, tmp_path / "out", "log_documents")) == 2
        )
        report = stored(spark, tmp_path / "out", "purge_report")
        assert index_by(report, "dataset", "expired_rows") == {
            "logs": expired_count,
            "audit": 0,
        }


def test_retention_sweep_report_matches_written_row_counts(
    spark, tiny_data_dir, tmp_path
):
    report = collect_rows(
        jobs.store_retention_sweep(
            spark, tiny_data_dir, output=tmp_path, days={"raw_events": {"all": 10}}
        )
    )
    for name in ("topic_messages", "raw_events", "log_documents", "metric_points"):
        datasets = [row for row in report if row["table_name"] == name]
        assert sum(row["expired_rows"] for row in datasets) > 0
        assert len(stored(spark, tmp_path, name)) == sum(
            row["kept_rows"] for row in datasets
        )


def test_converts_kafka_records_to_topic_messages(spark):
    # Synthetic test data: the second value is not valid UTF-8.
    records = [
        ("warehouse.inventory", 1, offset, MONDAY, b"bolt", value)
        for offset, value in enumerate([b"{}", b"\xff"])
    ]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    messages_df = kafka.to_topic_messages(
        create_local_df(spark, records, schema), prefix="warehouse."
    )
    assert index_by(messages_df, "offset_no", "topic", "message_key", "payload") == {
        0: ("inventory", "bolt", "{}"),
        1: ("inventory", "bolt", None),
    }

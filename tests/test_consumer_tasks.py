"""Tests that the consumer scores events in tasks of bounded size, regardless of micro-batch size."""

import re

import pytest

from stockyard.operators import history
from stockyard.plans import messages as jobs
from stockyard.session import ROWS_PER_TASK
from stockyard.streaming import consumer
from tests.builders import make_inventory_payload, item, location, message, stock
from tests.support import collect_rows, write_tables

N_BLOCKS, BURST = 6, 13


@pytest.fixture
def bursts(tmp_path):
    """Write one micro-batch in which each block starts with a burst whose last message is an anomaly."""
    offsets = [
        block * history.BLOCK_OFFSETS + n
        for block in range(N_BLOCKS)
        for n in range(BURST)
    ]
    return write_tables(
        tmp_path,
        topic_messages=[
            message(offset, make_inventory_payload()) for offset in offsets
        ],
        item_catalog=[item("bolt")],
        storage_locations=[location("A")],
        stock_levels=stock(("bolt", "A", 50)),
    )


@pytest.fixture
def scoring_tasks(configure, monkeypatch):
    """Record the number of scoring tasks per micro-batch, with each task sized to hold one block."""
    task_counts = []
    original_with_scans = history.with_scans
    configure({ROWS_PER_TASK: 10_000})

    def record_task_count(blocks_df, scans):
        task_counts.append(blocks_df.select("offset_no").rdd.getNumPartitions())
        return original_with_scans(blocks_df, scans)

    monkeypatch.setattr(history, "with_scans", record_task_count)
    return task_counts


def test_alert_stream_uses_one_task_per_block(spark, bursts, scoring_tasks):
    alerts = collect_rows(jobs.anomaly_alert_stream(spark, bursts))
    assert [row["anomaly_type"] for row in alerts] == [
        "frequency_anomaly"
    ] * N_BLOCKS and scoring_tasks == [N_BLOCKS]


def test_consumer_health_stream_uses_one_task_per_block(spark, bursts, scoring_tasks):
    (metrics,) = collect_rows(jobs.consumer_health_stream(spark, bursts))
    assert (metrics["accepted"], metrics["anomalies"], scoring_tasks) == (
        N_BLOCKS * BURST,
        N_BLOCKS,
        [N_BLOCKS],
    )


def test_inventory_consumer_uses_one_task_per_block(spark, bursts, scoring_tasks):
    anomaly_flags = [
        row["anomaly_detected"]
        for row in collect_rows(jobs.inventory_consumer_stream(spark, bursts))
    ]
    assert (len(anomaly_flags), sum(anomaly_flags), scoring_tasks) == (
        N_BLOCKS * BURST,
        N_BLOCKS,
        [N_BLOCKS],
    )


@pytest.mark.parametrize(
    "job", [jobs.inventory_consumer_stream, jobs.consumer_health_stream]
)
def test_uses_shuffled_hash_joins_scaled_to_batch_size(
    spark, bursts, configure, monkeypatch, capsys, job
):
    configure({ROWS_PER_TASK: BURST, "spark.sql.autoBroadcastJoinThreshold": -1})
    original_checkpoint = consumer.checkpoint

    def checkpoint_and_explain(events):
        checkpointed_df = original_checkpoint(events)
        events.explain()
        return checkpointed_df

    monkeypatch.setattr(consumer, "checkpoint", checkpoint_and_explain)
    job(spark, bursts)
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("ShuffledHashJoin") == 3 and "SortMergeJoin" not in plan
    assert (
        re.findall(r"hashpartitioning\(location_id#\d+, (\d+)\)", plan)
        == [str(N_BLOCKS)] * 2
    )


def test_state_partition_count_scales_with_backlog(spark, bursts, configure, tmp_path):
    configure({ROWS_PER_TASK: BURST, "spark.sql.shuffle.partitions": 2})
    (metrics,) = collect_rows(
        jobs.consumer_health_stream(spark, bursts, output=str(tmp_path / "out"))
    )
    assert len([*tmp_path.glob("out/_progress/state/0/[0-9]*")]) == N_BLOCKS
    assert (metrics["accepted"], metrics["anomalies"]) == (N_BLOCKS * BURST, N_BLOCKS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"

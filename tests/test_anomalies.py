import json
import random
from decimal import Decimal

import pytest

from stockyard.operators.history import (
    BLOCK_OFFSETS,
    partition_into_blocks,
    drop_overlap_rows,
    peer_count,
)
from stockyard.plans import anomalies as jobs
from stockyard.session import ROWS_PER_TASK
from tests.builders import make_event, item, stock
from tests.support import (
    assert_same_rows,
    index_by,
    collect_rows,
    run_sql,
    get_reference_sql,
    stored,
    when,
    write_tables,
)

BLOCK_BOUNDARY = 5 * BLOCK_OFFSETS


def make_event_histories(**histories):
    """Build events from lists of column overrides keyed by item ID, with one partition per item."""
    return [
        make_event(offset, partition_no=partition, item_id=item_id) | overrides
        for partition, (item_id, history) in enumerate(histories.items())
        for offset, overrides in enumerate(history)
    ]


def test_single_volume_outlier_requires_11_peers_and_27_for_high_severity(
    spark, tmp_path
):
    def make_history(n_peers, baseline=7):
        return [{"quantity": baseline}] * (n_peers - 1) + [{"quantity": -baseline - 3}]

    events = make_event_histories(
        ten=make_history(10),
        huge=make_history(10, 2**31 - 9),
        eleven=make_history(11),
        many=make_history(26),
        more=make_history(27),
    )
    anomalies = index_by(
        jobs.volume_anomalies(spark, write_tables(tmp_path, raw_events=events)),
        "item_id",
        "severity",
    )
    assert anomalies == {"eleven": "medium", "many": "medium", "more": "high"}


def test_frequency_anomaly_requires_13_events_within_an_hour(spark, tmp_path):
    events = make_event_histories(
        twelve=[{}] * 12,
        thirteen=[{}] * 13,
        an_hour_ago=[{"event_time": when(hours=-1)}] + [{}] * 12,
        overtaken=[{"event_time": when(days=1)}] * 12 + [{}],
    )
    anomalies = index_by(
        jobs.frequency_anomalies(spark, write_tables(tmp_path, raw_events=events)),
        "item_id",
        "recent_count",
    )
    assert anomalies == {"thirteen": 13, "overtaken": 13}


def test_unusual_location_flags_5_percent_share_and_breaks_ties_by_first_seen(
    spark, tmp_path
):
    def make_history(locations):
        return [{"location_id": location.strip()} for location in locations]

    events = make_event_histories(
        twenty=make_history("CCCCBBBB  AAAADDDDDDDX"),
        nineteen=make_history("A" * 18 + "X"),
    )
    anomalies = jobs.unusual_location_anomalies(
        spark, write_tables(tmp_path, raw_events=events)
    )
    assert index_by(anomalies, "item_id", "location_share", "common_locations") == {
        "twenty": (0.05, ["D", "C", "B"])
    }


def test_lookback_covers_999_offsets_across_block_boundary(spark, tmp_path):
    def make_history(offset_gap):
        return [
            {"offset_no": BLOCK_BOUNDARY - offset_gap, "quantity": 100},
            {"offset_no": BLOCK_BOUNDARY, "action": "stock_out", "quantity": 20},
        ]

    input_dir = write_tables(
        tmp_path,
        raw_events=make_event_histories(
            remembered=make_history(999), forgotten=make_history(1000)
        ),
        stock_levels=[],
    )
    assert index_by(
        jobs.negative_stock_anomalies(spark, input_dir), "item_id", "projected_stock"
    ) == {"forgotten": -20}


@pytest.fixture
def crowded(spark, tmp_path):
    """Write hot-key events spanning a block boundary, with gaps, duplicates, late arrivals and extreme quantities."""
    rng = random.Random(4)
    events = [
        make_event(
            offset,
            event_time=when(
                minutes=(offset - BLOCK_BOUNDARY) * 3 - rng.choice([0] * 9 + [500])
            ),
            item_id=rng.choice(["bolt"] * 8 + ["gem", ""]),
            action=rng.choice(["stock_out"] * 6 + ["stock_in"] * 3 + [""]),
            location_id=rng.choice([*"AAAAAAAAAAAABBBBBBBBCDE", ""]),
            quantity=rng.choice([*range(-20, 60), 1500, -(2**31)]),
            unit_price=rng.choice([None, Decimal("99999999.99")]),
        )
        for offset in rng.sample(
            range(BLOCK_BOUNDARY - 1500, BLOCK_BOUNDARY + 1500), 2500
        )
    ]
    items = [item("bolt"), item("gem", is_high_value=True, supplier_id=2)]
    return write_tables(
        tmp_path,
        raw_events=events + events[::7],
        item_catalog=items,
        stock_levels=stock(("bolt", "A", 900)),
    )


@pytest.mark.parametrize(
    "job",
    [
        "anomaly_detection_backfill",
        "unusual_location_anomalies",
        "quantity_iqr_outliers",
    ],
)
def test_rules_match_reference_sql_on_skewed_partition(spark, crowded, job):
    assert_same_rows(
        getattr(jobs, job)(spark, crowded), run_sql(crowded, get_reference_sql(job))
    )


def test_backfill_writes_finding_details_and_applies_min_confidence(
    spark, crowded, tmp_path
):
    result = collect_rows(
        jobs.anomaly_detection_backfill(
            spark, crowded, output=tmp_path / "out", min_confidence=0.95
        )
    )
    assert min(row["confidence"] for row in result if row["anomaly_detected"]) >= 0.95
    volume_findings = [
        row
        for row in stored(spark, tmp_path / "out", "findings")
        if row["anomaly_type"] == "volume_anomaly"
    ]
    assert volume_findings and all(
        json.loads(row["details"])["z_score"] > 3 for row in volume_findings
    )


def test_after_hours_share_of_exactly_10_percent_is_not_flagged(spark, tmp_path):
    def make_history(length, hours):
        return [{}] * (length - 1) + [{"event_time": when(hours=hours)}]

    events = make_event_histories(
        tenth=make_history(10, 9),
        less=make_history(11, 9),
        at_six=make_history(11, 8),
        saturday=make_history(11, 5 * 24),
    )
    anomalies = jobs.after_hours_anomalies(
        spark, write_tables(tmp_path, raw_events=events)
    )
    assert index_by(anomalies, "partition_no", "hour_of_day", "after_hours_share") == {
        1: (19, 1 / 11),
        3: (10, 1 / 11),
    }


def test_depletion_rate_threshold_and_one_hour_lookback_are_exclusive(spark, tmp_path):
    def stock_out(units, **offset):
        return {"action": "stock_out", "quantity": units, "event_time": when(**offset)}

    histories = {
        "exact": [stock_out(80)],
        "above": [stock_out(81)],
        "empty": [stock_out(180)],
    }
    histories |= {
        "hour": [stock_out(80, hours=-1), stock_out(1)],
        "less": [stock_out(80, minutes=-59), stock_out(60)],
    }
    input_dir = write_tables(
        tmp_path,
        raw_events=make_event_histories(**histories),
        stock_levels=stock(*[(i, "A", 180) for i in histories]),
    )
    anomalies = index_by(
        jobs.rapid_depletion_anomalies(spark, input_dir),
        "item_id",
        "depletion_rate",
        "confidence",
    )
    assert anomalies == {"above": (81 / 99, 81 / 99), "less": (3.5, 1)}


def test_weekend_anomaly_is_suppressed_only_by_weekend_delivery_in_previous_10(
    spark, tmp_path
):
    weekend = [{"event_time": when(days=5)}]
    histories = {"two": [{}] * 2 + weekend, "three": [{}] * 3 + weekend}
    histories |= {
        "tenth": weekend + [{}] * 9 + weekend,
        "eleventh": weekend + [{}] * 10 + weekend,
    }
    input_dir = write_tables(
        tmp_path,
        raw_events=make_event_histories(**histories),
        item_catalog=[*map(item, histories)],
    )
    anomalies = index_by(
        jobs.supplier_weekend_anomalies(spark, input_dir),
        "item_id",
        "earlier_deliveries",
    )
    assert anomalies == {"three": 3, "eleventh": 11}


def test_hourly_count_with_z_score_of_exactly_3_is_not_flagged(spark, tmp_path):
    def make_history(*counts):
        return [
            {"event_time": when(hours=2 * hour)}
            for hour, count in enumerate(counts)
            for _ in range(count)
        ]

    events = make_event_histories(
        exact=make_history(*[1, 3] * 3, 5),
        more=make_history(*[1, 3] * 3, 6),
        young=make_history(1, 3, 1, 3, 9),
    )
    anomalies = jobs.frequency_baseline_anomalies(
        spark, write_tables(tmp_path, raw_events=events)
    )
    assert index_by(
        anomalies, "item_id", "baseline_hours", "baseline_mean", "z_score"
    ) == {"more": (6, 2, 4)}


def test_high_value_anomaly_requires_1000_units_after_hours(spark, tmp_path):
    after_hours = {"event_time": when(hours=9)}
    events = make_event_histories(
        gold=[
            {"quantity": 999, **after_hours},
            {"quantity": -1000, **after_hours},
            {"quantity": 1000},
        ]
    )
    events.append(make_event(9, item_id="unknown", quantity=1000, **after_hours))
    input_dir = write_tables(
        tmp_path, raw_events=events, item_catalog=[item("gold", is_high_value=True)]
    )
    assert index_by(
        jobs.high_value_anomalies(spark, input_dir), "offset_no", "total_value"
    ) == {1: 0}


def test_quantity_on_iqr_bound_is_not_an_outlier(spark, tmp_path):
    quantities = {
        "on": (1, 2, 3, 4, 7),
        "beyond": (1, 2, 3, 4, 8),
        "few": (1, 1, 99),
        "between": (2, 2, 2, 10),
    }
    events = make_event_histories(
        **{
            item_id: [{"quantity": qty} for qty in history]
            for item_id, history in quantities.items()
        }
    )
    outliers = jobs.quantity_iqr_outliers(
        spark, write_tables(tmp_path, raw_events=events)
    )
    assert index_by(outliers, "item_id", "q1", "q3", "upper_bound") == {
        "beyond": (2, 4, 7),
        "between": (2, 4, 7),
    }


def test_partition_count_scales_with_log_size(spark, configure):
    def count_partitions(n_blocks):
        events = spark.range(n_blocks * BLOCK_OFFSETS).selectExpr(
            "0 AS partition_no", "id AS offset_no"
        )
        return partition_into_blocks(events).rdd.getNumPartitions()

    configure({ROWS_PER_TASK: 20_000})
    assert (count_partitions(12), count_partitions(48)) == (12, 48)


def test_blocks_are_partitioned_evenly_and_windows_share_one_shuffle(
    spark, configure, capsys
):
    configure({ROWS_PER_TASK: 66_000})
    events = spark.range(48 * BLOCK_OFFSETS).selectExpr(
        "0 AS partition_no", "id AS offset_no"
    )
    result = drop_overlap_rows(
        partition_into_blocks(events).withColumn("peers", peer_count())
    )
    partition_sizes = (
        result.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert index_by(partition_sizes, "task", "count") == dict.fromkeys(
        range(12), 4 * BLOCK_OFFSETS
    )
    result.explain()
    assert capsys.readouterr().out.count("Exchange") == 1 and result.columns == [
        *events.columns,
        "peers",
    ]

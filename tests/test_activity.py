import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from stockyard.catalog import JOBS
from stockyard.functions.stats import PERCENTILES
from stockyard.operators.warehouse import filter_partitioned_time_range
from tests.builders import make_event, item
from tests.support import (
    assert_same_rows,
    index_by,
    load_rows,
    collect_rows,
    run_sql,
    get_reference_sql,
    stored,
    when,
    write_tables,
)


@pytest.fixture
def bursty(spark, tmp_path):
    """Write skewed events: a third share one timestamp, and the rest fall on or next to window boundaries."""
    rng = random.Random(6)
    # Synthetic producer payloads, including truncated JSON, wrong types and non-object values.
    raw_data = [
        '{"status": "error"',
        "[1]",
        "",
        '{"anomaly_detected": "true"}',
        '{"anomaly_detected": true, "anomaly_score": 0.70}',
    ]
    events = [
        make_event(
            i * 997,
            partition_no=i % 2,
            event_time=(
                when()
                if i % 3 == 0
                else when(
                    minutes=rng.randrange(-70, 70),
                    microseconds=rng.choice([-1, 0, 0, 1]),
                )
            ),
            item_id=rng.choice(["bolt", "nut", "ghost", ""]),
            location_id=rng.choice(["A", "B", "bolt", ""]),
            action=rng.choice(["stock_in", "picked", ""]),
            quantity=rng.choice([0, 1, 2, -3, 40, 2**31 - 1, -(2**31)]),
            unit_price=rng.choice(
                [None, Decimal(0), Decimal("0.07"), Decimal("12.30")]
            ),
            raw_data=rng.choice(raw_data),
        )
        for i in range(450)
    ]
    events += [make_event(-5, event_time=when(days=-400)), *events[::9]]
    return write_tables(
        tmp_path,
        raw_events=events,
        item_catalog=[item("bolt"), item("nut")],
        stock_levels=[],
    )


@pytest.mark.parametrize(
    "job",
    [
        "trailing_window_throughput",
        "running_inventory_totals",
        "aggregator_snapshot_stream",
        "tumbling_window_summary_stream",
        "volume_window_statistics",
        "value_window_statistics",
        "quality_window_scores",
        "throughput_rate_of_change",
        "late_event_audit",
        "hourly_inventory_metrics",
    ],
)
def test_matches_reference_sql_on_ties_boundaries_and_extreme_values(
    spark, bursty, small_tasks, job
):
    assert_same_rows(JOBS[job](spark, bursty), run_sql(bursty, get_reference_sql(job)))


@pytest.mark.parametrize("job", ["volume_window_statistics", "value_window_statistics"])
def test_shuffles_once_when_windows_fit_in_one_task(spark, bursty, capsys, job):
    result = JOBS[job](spark, bursty)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert_same_rows(result, run_sql(bursty, get_reference_sql(job)))


def test_slope_and_high_value_thresholds_are_exclusive(spark, tmp_path):
    windows = [(1, 2, 3), (1, 2, 4), (3, 3, 3, 3, 11), (3, 3, 3, 3, 3, 11), (9, 1)]
    events = [
        make_event(
            10 * w + i,
            event_time=when(minutes=5 * w),
            quantity=quantity,
            unit_price=Decimal("0.10"),
        )
        for w, quantities in enumerate(windows)
        for i, quantity in enumerate(quantities)
    ]
    stats_by_window = index_by(
        JOBS["value_window_statistics"](
            spark, write_tables(tmp_path, raw_events=events)
        ),
        "window_start",
        "trend",
        "high_count",
    )
    assert [stats_by_window[start] for start in sorted(stats_by_window)] == [
        ("stable", 0),
        ("increasing", 0),
        ("increasing", 0),
        ("increasing", 1),
        ("insufficient_data", 0),
    ]


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    events = [
        make_event(
            day, event_time=when(days=day), action="shipped", quantity=10 + 2 * day
        )
        for day in range(4)
    ]
    (forecast,) = collect_rows(
        JOBS["item_demand_trend_forecast"](
            spark, write_tables(tmp_path, raw_events=events, stock_levels=[])
        )
    )
    assert (forecast["daily_slope"], forecast["forecast_7d"]) == (
        2,
        sum(10 + 2 * day for day in range(4, 11)),
    )


def test_sliding_window_length_and_slide_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_events=[make_event(1, event_time=when(minutes=7), quantity=30)]
    )
    windows = JOBS["sliding_throughput_stream"](
        spark, input_dir, length_minutes=10, slide_minutes=5
    )
    assert index_by(windows, "window_start", "volume_per_minute") == {
        when(): 3,
        when(minutes=5): 3,
    }


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    quantities = defaultdict(list)
    for row in load_rows(data_dir, "raw_events"):
        if row["event_type"] == "inventory":
            quantities[row["warehouse_zone"], row["item_category"]].append(
                abs(row["quantity"])
            )
    estimates = collect_rows(JOBS["approx_quantity_percentiles"](spark, data_dir))
    assert len(estimates) == len(quantities)
    for estimate in estimates:
        sorted_values = sorted(
            quantities[estimate["warehouse_zone"], estimate["item_category"]]
        )
        count = estimate["event_count"]
        assert count == len(sorted_values)
        for name, fraction in PERCENTILES.items():
            assert estimate[name] in [
                value
                for rank, value in enumerate(sorted_values, 1)
                if abs(rank - fraction * count) <= count / 1000 + 1
            ]


def test_rerun_overwrites_hourly_metrics(spark, tiny_data_dir, tmp_path):
    first_run = collect_rows(
        JOBS["hourly_inventory_metrics"](spark, tiny_data_dir, output=tmp_path)
    )
    JOBS["hourly_inventory_metrics"](spark, tiny_data_dir, output=tmp_path)
    assert len(stored(spark, tmp_path, "hourly_metrics")) == len(first_run)
    assert (tmp_path / "hourly_metrics" / "year_month=202401").is_dir()


def test_archive_partition_overwrite_preserves_other_months(spark, tmp_path):
    job = JOBS["raw_events_monthly_archive"]
    output = tmp_path / "out"
    job(
        spark,
        write_tables(
            tmp_path / "a",
            raw_events=[make_event(1), make_event(2, event_time=when(days=-30))],
        ),
        output=output,
    )
    corrected_dir = write_tables(
        tmp_path / "b",
        raw_events=[
            make_event(3),
            make_event(4),
            make_event(5, event_time=when(days=30)),
        ],
    )
    summary = job(spark, corrected_dir, output=output, months=[202401])
    assert index_by(summary, "year_month", "row_count") == {202312: 1, 202401: 2}
    archive = spark.read.parquet(f"{output}/raw_events")
    december = filter_partitioned_time_range(
        archive, "event_time", when(days=-30), when(days=-1)
    )
    assert index_by(december, "offset_no", "year_month") == {2: 202312}


def test_ad_hoc_sql_runs_queries_only(spark, tiny_data_dir):
    job = JOBS["adhoc_sql_json_rows"]
    statement = "WITH s AS (SELECT * FROM Shipments) SELECT count(*) AS parcels, '{x}' AS note FROM s -- all of them\n;"
    assert collect_rows(job(spark, tiny_data_dir, statement=statement)) == [
        {"parcels": len(load_rows(tiny_data_dir, "shipments")), "note": "{x}"}
    ]
    with pytest.raises(ParseException):
        job(spark, tiny_data_dir, statement="DROP VIEW shipments")


def test_ad_hoc_sql_supports_duplicate_columns_trailing_comments_and_complex_types(
    spark, tiny_data_dir, tmp_path
):
    job = JOBS["adhoc_sql_json_rows"]
    join_query = "SELECT * FROM stock_levels s JOIN item_catalog i ON s.item_id = i.item_id; -- with names; all"
    rows = collect_rows(job(spark, tiny_data_dir, statement=join_query))
    assert rows and all(row["item_id"] == row["item_id_2"] for row in rows)
    result = job(
        spark,
        tiny_data_dir,
        statement="SELECT map(1, '; --') AS m; /* done */",
        output=tmp_path,
    )
    assert collect_rows(result) == [{"m": [(1, "; --")]}]
    assert stored(spark, tmp_path, "result") == [{"m": {"1": "; --"}}]

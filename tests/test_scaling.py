"""Tests for query plan properties that determine whether jobs scale to much larger datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockyard.catalog import JOBS
from stockyard.operators.joins import skew_safe_join, salted_join
from stockyard.operators.ordering import get_top_rows
from stockyard.operators.warehouse import build_monthly_archive
from stockyard.sources.inputs import read_table
from tests.support import assert_same_rows, collect_rows, run_sql, get_reference_sql


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_panel_query_prunes_columns_and_pushes_down_filters(spark, data_dir, plan):
    plan_text = plan(JOBS["zone_quantity_last_day"](spark, data_dir))
    assert (
        "ReadSchema: struct<event_time:timestamp,event_type:string,quantity:int,warehouse_zone:string>"
        in plan_text
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,inventory\).*GreaterThanOrEqual\(event_time",
        plan_text,
    )


def test_payloads_are_parsed_once_and_before_the_shuffle(spark, data_dir, plan):
    plan_text = plan(JOBS["inventory_event_normalization"](spark, data_dir), "simple")
    assert plan_text.count("from_json") == plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("from_json")


def test_monthly_archive_pushes_down_month_filter(spark, data_dir, plan):
    plan_text = plan(
        build_monthly_archive(read_table(spark, data_dir, "raw_events"), [202312])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time",
        plan_text,
    )


def test_history_windows_share_the_shuffle_after_deduplication(spark, data_dir, plan):
    assert (
        plan(JOBS["unusual_location_anomalies"](spark, data_dir), "simple").count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize("job", ["running_inventory_totals", "order_status_replay"])
def test_result_is_recoverable_after_executor_loss(spark, tiny_data_dir, job):
    result_df = JOBS[job](spark, tiny_data_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, run_sql(tiny_data_dir, get_reference_sql(job)))


def test_top_rows_applies_partial_limit_before_the_shuffle(spark, plan):
    top_df = get_top_rows(
        spark.range(100).withColumn("key", col("id") % 2), ["id"], 3, ["key"]
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan(top_df, "simple"), re.DOTALL
    )


def test_skew_safe_join_splits_hot_key_between_aggregations_on_the_join_key(
    spark, configure, plan
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).when(
        col("id") % 1000 != 1, col("id") % 1000
    )
    df = spark.range(90_000).select(skewed_key.alias("key"), "id")
    result_df = (
        skew_safe_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("count"), F.sum("id"))
    )
    counts = {row[0]: row[1] for row in result_df.collect()}
    assert (counts[0], counts[None]) == (30_060, None)
    assert "skew=true" in plan(result_df, "simple")


def test_salted_join_distributes_hot_key_across_partitions_and_matches_plain_join(
    spark, small_tasks
):
    left_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(-1, 6000).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS value"
    )
    for how in ("inner", "left"):
        assert_same_rows(
            salted_join(left_df, right_df, "key", "id", how),
            left_df.join(right_df, "key", how),
        )
    partition_ids_df = salted_join(left_df, right_df, "key", "id").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    assert (
        len({row["task"] for row in collect_rows(partition_ids_df) if row["key"] == -1})
        > 2
    )

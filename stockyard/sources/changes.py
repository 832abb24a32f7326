"""Merge-on-read support: combine a table with the changes that a stream has logged since its last refresh.

`NAME_changes` has a `key` struct, a `row` struct of the non-key columns (null for a delete) and an increasing `version`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from stockyard.sources import files

CHANGES_SUFFIX = "_changes"


def apply_pending_changes(base_df: DataFrame, table_path: str) -> DataFrame:
    """Apply any pending changes to `base_df`, read from `table_path`. Key filters are pushed down to both scans."""
    spark = base_df.sparkSession
    if not files.exists(spark, table_path + CHANGES_SUFFIX):
        return base_df
    latest_df = get_latest_changes(spark.read.parquet(table_path + CHANGES_SUFFIX))
    join_condition = [
        base_df[name].eqNullSafe(latest_df[name])
        for name in latest_df.drop("row").columns
    ]
    return base_df.join(latest_df, join_condition, "left_anti").union(
        get_upserted_rows(latest_df).to(base_df.schema.toNullable())
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the key columns and the latest `row` for each changed key."""
    flattened_df = changes_df.select("key.*", "row", "version")
    return flattened_df.groupBy(*flattened_df.columns[:-2]).agg(
        max_by("row", "version").alias("row")
    )


def get_upserted_rows(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter("row IS NOT NULL").select(*latest_df.columns[:-1], "row.*")

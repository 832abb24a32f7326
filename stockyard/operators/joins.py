"""Join helpers for skewed keys.

No input table is force-broadcast: Spark broadcasts a side that is under its size threshold, and otherwise
adaptive query execution (AQE) splits the skewed partitions of a shuffle join at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256
_MAX_SALTS = 4096


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on a potentially skewed key that an upstream or downstream step also groups or joins by.

    Spark would reuse one partitioning across those steps, which prevents both skew splitting and partial
    aggregation of the hot key. A null-safe comparison partitions by an expression instead, giving the
    join its own shuffle. Null keys still never match.
    """
    key_aliases = {key: f"_key_{key}" for key in ([on] if isinstance(on, str) else on)}
    aliased_right = right_df.dropna(subset=list(key_aliases)).withColumnsRenamed(
        key_aliases
    )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(aliased_right, join_conditions, how).drop(*key_aliases.values())


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys with a hash of `spread_by` to distribute their rows across tasks.

    Spark splits skewed partitions by input size, so salting also helps when narrow rows are joined to wide values.
    `left_df` is read twice. Only the list of the `_HOT_KEYS` most frequent keys is broadcast.
    """
    key_counts = left_df.groupBy(key).count().filter(col("count") > _ROWS_PER_SALT)
    salts_per_key = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), key)
        .limit(_HOT_KEYS)
        .select(col(key).alias("_hot"), salts_per_key)
    )
    left_df, right_df = (
        df.join(hot_keys, col(key).eqNullSafe(col("_hot")), "left").drop("_hot")
        for df in (left_df, right_df)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_left = left_df.withColumn("_salts", pmod(xxhash64(spread_by), num_salts))
    replicated_right = right_df.withColumn(
        "_salts", explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_left.join(replicated_right, [key, "_salts"], how).drop("_salts")


def filter_by_matching_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key also appears in `right_df` (left semi join)."""
    return skew_safe_join(left_df, right_df.select(*keys).distinct(), keys, "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

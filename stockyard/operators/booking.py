"""Book transactions that may be rejected, with the same result as serial execution.

A posting changes one `account` by `change`. `stored` is the account's balance before all postings. If a
balance would fall below a posting's `floor` or rise above its `ceiling`, that posting is marked `failed` and its
whole transaction is not `booked`. With `clamp`, a negative balance is set to 0 instead.

Whether a transaction is rejected depends on which earlier ones were, so some sequential work is unavoidable.
It is reduced in three steps:

1. An account that stays within its limits regardless of which transactions are booked never causes a rejection.
   Its balances are computed as running sums.
2. The remaining (contested) accounts are grouped into connected components, linked by transactions that can be
   rejected. Groups are booked in parallel.
3. No task books more than one slice of bounded size. A group that spans several slices is solved by fixed-point
   iteration: book each slice from estimated opening balances, correct the estimates using the results of earlier
   slices, and reprocess the slices whose opening balances changed. Once none change, the result is exact. Each
   iteration finalizes at least one more slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    last,
    least,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockyard.operators import booking_fold
from stockyard.operators.components import connected_components, relabel_nodes
from stockyard.operators.joins import skew_safe_join, union_by_name
from stockyard.operators.ordering import OrderedGroups, sum_before
from stockyard.session import checkpoint, create_local_df, get_rows_per_task

# Serialize `booking_fold` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(booking_fold)

POSTING_COLUMNS = ("account", "stored", "change", "floor", "ceiling", "clamp")

# Posting rows are narrow and each extra slice can add an iteration, so slices hold more rows than a regular task.
_TASKS_PER_SLICE = 4
# Number of tasks per range partition of postings. Each task books a different set of groups.
_NUM_LANES = 8
_BALANCES_SCHEMA = "slice int, account string, stored bigint, opening bigint, closing bigint, at_limit boolean"
_RESULTS_SCHEMA = "booked boolean, failed boolean, balance_before bigint"


def build_posting_columns(
    account_key_parts: Sequence[Column | str],
    stored_balance: Column,
    change: Column,
    floor: Column | int | None = None,
    ceiling: Column | None = None,
    clamp: bool = False,
) -> list[Column]:
    """Build the columns of a posting. The account key is a concatenation of length-prefixed string parts."""
    return [
        concat_ws(
            ":",
            *[token for part in account_key_parts for token in (length(part), part)],
        ).alias("account"),
        stored_balance.cast("long").alias("stored"),
        change.cast("long").alias("change"),
        lit(floor).cast("long").alias("floor"),
        lit(ceiling).cast("long").alias("ceiling"),
        lit(clamp).alias("clamp"),
    ]


def book(
    postings: DataFrame,
    transaction: Sequence[str],
    order_by: Sequence[str],
    independent_by: str | None = None,
) -> DataFrame:
    """Add `booked`, `failed` and `balance_before` (null unless booked) to each posting.

    The `transaction` columns identify and order the transactions; `order_by` orders the postings within each one.
    `independent_by` optionally names a column such that no account or transaction spans more than one of its
    values. Setting it skips the connected components computation.
    """
    postings = checkpoint(postings)
    flagged = checkpoint(
        skew_safe_join(
            postings,
            find_contested_accounts(postings).withColumn("_at_risk", lit(True)),
            "account",
        )
    )
    contested, uncontested = (
        flagged.filter(f"_at_risk IS {flag_value}").drop("_at_risk")
        for flag_value in ("TRUE", "NULL")
    )
    if independent_by:
        grouped = contested.withColumn("_group", xxhash64(independent_by))
    else:
        grouped = _with_connected_components(contested, transaction)
    contested_results = checkpoint(
        _SliceFold(transaction, order_by)
        .decide(grouped, contested.count())
        .drop("_group")
    )
    rejected = contested_results.filter("failed").select(
        *transaction, lit(True).alias("_refused")
    )
    return contested_results.unionByName(
        _book_with_running_sums(
            skew_safe_join(uncontested, rejected, transaction),
            [*transaction, *order_by],
        )
    )


def find_contested_accounts(postings: DataFrame) -> DataFrame:
    """Return the accounts that would breach a limit if only their debits, or only their credits, were booked."""
    min_balance = F.min("stored") + F.sum(least("change", lit(0)))
    max_balance = F.max("stored") + F.sum(greatest("change", lit(0)))
    at_risk = (
        (min_balance < F.max("floor"))
        | (max_balance > F.min("ceiling"))
        | (bool_or("clamp") & (min_balance < 0))
    )
    return (
        postings.groupBy("account")
        .agg(at_risk.alias("at_risk"))
        .filter("at_risk")
        .select("account")
    )


def _with_connected_components(
    contested: DataFrame, transaction: Sequence[str]
) -> DataFrame:
    """Add a `_group` component ID. Two accounts are connected if a transaction that can be rejected posts to both."""
    contested = contested.withColumn("_group", xxhash64("account"))
    rejectable = (
        contested.groupBy(*transaction)
        .agg(
            collect_set("_group").alias("accounts"),
            count(coalesce("floor", "ceiling")).alias("limits"),
        )
        .filter("limits > 0")
    )
    edges = rejectable.select(
        array_min("accounts").alias("a"), explode("accounts").alias("b")
    )
    return relabel_nodes(contested, "_group", connected_components(edges))


def _book_with_running_sums(
    uncontested: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    is_booked = isnull("_refused")
    running_sums = OrderedGroups.of(uncontested, ["account"], order_by).with_running(
        _moved=sum_before(when(is_booked, col("change")))
    )
    result_columns = {
        "booked": is_booked,
        "failed": lit(False),
        "balance_before": when(is_booked, expr("stored + _moved")),
    }
    return running_sums.rows.withColumns(result_columns).drop("_refused", "_moved")


@dataclass(frozen=True)
class _SliceFold:
    """Books each `slice` of postings from the given opening balances, falling back to the stored balances."""

    transaction: Sequence[str]
    order: Sequence[str]

    def decide(self, grouped: DataFrame, row_count: int) -> DataFrame:
        num_ranges = max(
            math.ceil(
                row_count / (get_rows_per_task(grouped.sparkSession) * _TASKS_PER_SLICE)
            ),
            1,
        )
        lane = pmod("_group", lit(_NUM_LANES)).cast("int")
        if num_ranges > 1:
            range_partitioned = grouped.repartitionByRange(
                num_ranges, "_group", *self.transaction
            )
            sliced = checkpoint(
                range_partitioned.withColumn(
                    "slice", spark_partition_id() * _NUM_LANES + lane
                )
            )
            openings = self._true_openings(sliced)
        else:
            # A single range has no sampled boundaries to checkpoint, and every account opens at its stored balance.
            sliced = grouped.withColumn("slice", lane)
            openings = create_local_df(grouped.sparkSession, [], _BALANCES_SCHEMA)
        sorted_df = self._in_order(sliced, openings)
        schema = StructType(
            [*sorted_df.schema, *StructType.fromDDL(_RESULTS_SCHEMA)]
        ).toNullable()
        results = sorted_df.mapInArrow(
            partial(booking_fold.results, transaction=self.transaction), schema
        )
        return results.filter("opening IS NULL").drop("slice", "opening")

    def _true_openings(self, sliced: DataFrame) -> DataFrame:
        """Compute the opening balance of every account in every slice, iterating until convergence."""
        balances = self._balances(
            sliced, create_local_df(sliced.sparkSession, [], _BALANCES_SCHEMA)
        )
        while True:
            balances = checkpoint(_with_corrected_openings(balances))
            corrected = balances.withColumn("opening", col("corrected"))
            unconverged = balances.filter("opening != corrected")
            if unconverged.isEmpty():
                return corrected
            # Always small enough to broadcast: one row per slice, and `_NUM_LANES` slices per partition.
            unconverged = broadcast(unconverged.select("slice").distinct())
            recomputed = self._balances(
                *[
                    df.join(unconverged, "slice", "left_semi")
                    for df in (sliced, corrected)
                ]
            )
            balances = recomputed.unionByName(
                balances.join(unconverged, "slice", "left_anti").drop("corrected")
            )

    def _balances(self, sliced: DataFrame, openings: DataFrame) -> DataFrame:
        projected = sliced.select(
            "slice", *POSTING_COLUMNS, *self.transaction, *self.order
        )
        sorted_df = self._in_order(projected, openings)
        return sorted_df.mapInArrow(
            partial(booking_fold.balances, transaction=self.transaction),
            _BALANCES_SCHEMA,
        )

    def _in_order(self, sliced: DataFrame, openings: DataFrame) -> DataFrame:
        """Union postings with opening balances, then repartition by slice and sort within partitions.

        Opening balance rows have null transaction keys, so they sort first in their slice.
        """
        combined = union_by_name(
            sliced, openings.select("slice", "account", "stored", "opening")
        )
        return combined.repartition("slice").sortWithinPartitions(
            "slice", *self.transaction, *self.order
        )


def _with_corrected_openings(balances: DataFrame) -> DataFrame:
    """Add `corrected`, an improved estimate of each opening balance.

    The estimate assumes that a slice that hit an account's limit closes near the same balance regardless of its
    opening balance, and that any other slice has the same net change regardless of its opening balance.
    """
    account_window = Window.partitionBy("account").orderBy("slice")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = col("closing") - col("opening")
    base_balance = last(
        when(col("at_limit"), col("closing") - col("moved")), ignorenulls=True
    ).over(preceding_window)
    return (
        balances.withColumn("moved", F.sum(net_change).over(account_window))
        .withColumn(
            "corrected", coalesce(base_balance, "stored") + col("moved") - net_change
        )
        .drop("moved")
    )

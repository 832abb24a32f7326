"""Table layouts and access helpers that keep a batch's cost proportional to its changes rather than to table size."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from stockyard.functions import clock
from stockyard.functions.packing import packed, unpack_field_sql
from stockyard.operators.joins import union_by_name
from stockyard.session import checkpoint
from stockyard.sources import changes
from stockyard.sources.outputs import Output, Table

# Session config keys and their defaults. Tune them to the data volume so that partitions stay at a few GB.
# Each output directory is pinned to the values it was first run with.
PARTITION_HOURS = "spark.stockyard.partitionHours"
KEY_BUCKETS = "spark.stockyard.keyBuckets"
# Number of state rows that keys are hashed into. A batch rewrites those it touches, so keep each under 1000 keys.
STATE_BUCKETS = "spark.stockyard.stateBuckets"
_DEFAULTS = {PARTITION_HOURS: 7 * 24, KEY_BUCKETS: 8, STATE_BUCKETS: 2**14}

# A table is compacted after this many batches with changes, or sooner if the changes reach 10% of its row count.
REFRESH_BATCHES = "spark.stockyard.refreshBatches"
_DEFAULT_REFRESH_BATCHES = 100
_REFRESH_SHARE = 0.1

_MAX_IN_LIST_SIZE = 1000


class MergeOnReadTable:
    """A keyed table that batches update by appending to a change log, `NAME_changes`.

    Rewriting even one partition per batch would get more expensive the longer the stream runs. Instead, changes are
    merged on read and only periodically compacted into the base table.
    """

    def __init__(self, table: Table):
        self.output, self._table = table.output, table
        self._changes = table.output.table(
            table.name + changes.CHANGES_SUFFIX, sort_by=["key"], rebalance=True
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return changes.apply_pending_changes(self._table.read(), self._table.path)

    def near(self, df: DataFrame) -> DataFrame:
        """Return the current rows of the partitions that `df` maps to, plus changed rows from other partitions."""
        return changes.apply_pending_changes(self._table.near(df), self._table.path)

    def onward_from(self, df: DataFrame) -> DataFrame:
        """Like `near`, but read all partitions starting from the lowest one that `df` maps to."""
        return changes.apply_pending_changes(
            self._table.onward_from(df), self._table.path
        )

    def update(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Upsert `df` by key, and delete keys that appear in `instead_of` but not in `df`."""
        if not self.exists():
            self._table.append(df := checkpoint(df))
            return self._note(merged=df.count(), waiting=0, batches=0)
        merged_count, pending_count, pending_batches = json.loads(
            self.output.note(self._changes.name) or "[0, 0, 0]"
        )
        key = struct(*self._table.key).alias("key")
        changes_df = df.select(
            key, struct(*df.drop(*self._table.key).columns).alias("row")
        )
        if instead_of is not None:
            changes_df = (
                union_by_name(changes_df, instead_of.select(key))
                .groupBy("key")
                .agg(first("row", True).alias("row"))
            )
        changes_df = checkpoint(
            changes_df.withColumn("version", lit(pending_batches + 1))
        )
        if not (change_count := changes_df.count()):
            return None
        max_batches = int(
            self.output.spark.conf.get(REFRESH_BATCHES, str(_DEFAULT_REFRESH_BATCHES))
        )
        if (
            pending_count + change_count < _REFRESH_SHARE * merged_count
            and pending_batches + 1 < max_batches
        ):
            self._changes.append(changes_df)
            return self._note(
                merged_count, pending_count + change_count, pending_batches + 1
            )
        latest_df = changes.get_latest_changes(
            changes_df.unionByName(self._changes.read())
            if pending_count
            else changes_df
        )
        self._table.upsert(
            changes.get_upserted_rows(latest_df).select(*df.columns),
            instead_of=latest_df,
        )
        if pending_count:
            self._changes.overwrite(changes_df.limit(0))
        return self._note(
            merged_count + pending_count + change_count, waiting=0, batches=0
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. Pending changes are discarded so that they cannot restore deleted rows."""
        written_df = self._table.replace(df)
        if self._changes.exists():
            self._changes.overwrite(self._changes.read().limit(0))
        self._note(merged=written_df.count(), waiting=0, batches=0)

    def _note(self, merged: int, waiting: int, batches: int) -> None:
        self.output.set_note(self._changes.name, json.dumps([merged, waiting, batches]))


def time_partitioned_table(
    output: Output, name: str, time_col: Column | str, **table_options
) -> Table:
    """Return a table partitioned into `PARTITION_HOURS` intervals of `time_col` and, by default, sorted by it."""
    time_bucket = clock.epoch_units(
        time_col, _get_pinned_setting(output, PARTITION_HOURS) * clock.HOUR
    )
    return output.table(
        name,
        derived={"time_span": time_bucket},
        rebalance=True,
        **{"sort_by": [time_col], **table_options},
    )


def hash_partitioned_table(
    output: Output, name: str, key_col: str, **table_options
) -> Table:
    """Return a table hash-partitioned on `key_col` into `KEY_BUCKETS` partitions, each sorted by that column."""
    bucket = pmod(xxhash64(key_col), lit(_get_pinned_setting(output, KEY_BUCKETS)))
    return output.table(
        name,
        derived={"key_bucket": bucket},
        rebalance=True,
        sort_by=[key_col],
        **table_options,
    )


def state_bucket(output: Output, key_col: str) -> Column:
    """Hash `key_col` into one of `STATE_BUCKETS` buckets."""
    return pmod(xxhash64(key_col), lit(_get_pinned_setting(output, STATE_BUCKETS)))


def read_by_sort_key(
    table: Table | MergeOnReadTable, keys_df: DataFrame, *key_cols: str
) -> DataFrame | None:
    """Read the rows that match `keys_df` on the table's sort columns. The result may include non-matching rows."""
    return (
        push_down_key_filter(table.near(keys_df), keys_df, *key_cols)
        if table.exists()
        else None
    )


def push_down_key_filter(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Push the key values down as IN filters, so that a scan of sorted files can skip non-matching pages.

    The filters are omitted if there are too many keys, since such a batch has to read most pages anyway. Callers must
    therefore still join to get exact matches.
    """
    key_schema = keys_df.select(*key_cols).schema
    key_rows = (
        keys_df.selectExpr(*map(packed, key_schema))
        .dropna()
        .distinct()
        .take(_MAX_IN_LIST_SIZE + 1)
    )
    if len(key_rows) > _MAX_IN_LIST_SIZE:
        return df
    for index, field in enumerate(key_schema):
        in_list = sorted(
            {unpack_field_sql(field, f"X'{row[index].hex()}'") for row in key_rows}
        )
        df = df.filter(f"`{field.name}` IN ({', '.join(in_list) or 'NULL'})")
    return df


def read_from_earliest(
    table: Table | MergeOnReadTable, times_df: DataFrame, time_col: str
) -> DataFrame:
    """Read the rows of a `time_partitioned_table` at or after the earliest timestamp in `times_df`."""
    earliest_micros = times_df.select(F.min(unix_micros(time_col))).first()[0]
    return table.onward_from(times_df).filter(
        col(time_col) >= timestamp_micros(lit(earliest_micros).cast("long"))
    )


def _get_pinned_setting(output: Output, name: str) -> int:
    if (value := output.note(name)) is None:
        output.set_note(
            name, value := output.spark.conf.get(name, str(_DEFAULTS[name]))
        )
    return int(value)

"""Session configuration and the shared checkpoint directory that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockyard.sources import files

ROWS_PER_TASK = "spark.stockyard.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
_COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Spark measures compressed partition sizes; a task that sorts JSON needs about ten times as much memory.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods; above this limit Spark generates many small ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch generates more classes than the default cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # RocksDB keeps streaming state off-heap and checkpoints only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Writes a DataFrame to a scratch table and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. Job results do not depend on the tuning."""
    builder = SparkSession.builder.appName("stockyard").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may process before the group is split."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task (and file) count for a narrow table. It may be far below the shuffle partition count."""
    return max(-(-n_rows // get_rows_per_task(spark)), 1)


def spread(rows: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, forcing `num_tasks` partitions only if that exceeds Spark's default.

    By default, Spark caps the count at the session's shuffle partitions and coalesces partitions by compressed
    size. Both would make a task that sorts its rows hold more of them as the data grows.
    """
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > get_default_num_tasks(rows.sparkSession)
        else rows.repartition(*keys)
    )


def get_default_num_tasks(spark: SparkSession) -> int:
    """Return the number of tasks Spark uses by default for a moderately sized shuffle."""
    return min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(checkpoint_dir := tempfile.mkdtemp(prefix="stockyard-"))
    files.delete_on_exit(spark, checkpoint_dir)
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stockyard-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table in the checkpoint directory that is deleted when the application exits.

    Downstream steps get column pruning, and the planner gets accurate size statistics. Joins broadcast the table
    if it is small enough; otherwise Spark can split skewed partitions.
    """
    scratch_dir = new_temp_path(rows.sparkSession, "scratch")
    materialized_df = _materialize_to_disk(rows, scratch_dir)
    files.delete_on_exit(rows.sparkSession, scratch_dir)
    return materialized_df


@contextmanager
def scratch_tables(
    spark: SparkSession, compression: str = _COMPRESSION
) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    scratch_dir = new_temp_path(spark, "scratch")
    try:
        yield lambda rows: _materialize_to_disk(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", compression
        )
    finally:
        files.delete_dir(spark, scratch_dir)


def _materialize_to_disk(
    rows: DataFrame, path: str, compression: str = _COMPRESSION
) -> DataFrame:
    """Write `rows` to Parquet and read them back, letting Spark clean up the now redundant shuffle files at once."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def bounded_shuffles(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily bound shuffle partition sizes, so that task count rather than task size grows with the data.

    Shuffles start with enough partitions for `n_rows`, which AQE coalesces or splits to a small size. A table too
    large to broadcast gets a shuffled hash join, so the rows of a hot key are streamed instead of sorted.
    """
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    with ExitStack() as stack:
        for name, value in {
            **_SMALL_PARTITION_SETTINGS,
            _INITIAL_PARTITIONS_KEY: str(
                max(num_partitions, estimate_num_tasks(spark, n_rows))
            ),
        }.items():
            stack.enter_context(setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising any error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty local DataFrame. Unlike a parallelized list, it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

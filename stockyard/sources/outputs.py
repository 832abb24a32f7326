"""Output tables: plain, optionally partitioned Parquet, JSON or CSV directories that contain only current rows.

As with Spark's dynamic partition overwrite, writes go to a staging directory and are then moved into place. There
are two differences. Several writes can be committed together, which lets a stream retry a failed batch. And files
from earlier runs are never deleted: they are moved to `_superseded`, which can be purged at any time.

An output directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockyard.session import checkpoint, create_local_df, new_temp_path
from stockyard.sources import files

# Data files alone cannot supply the schema of an empty table or the types of partition columns.
_SCHEMA_FILE = "_schema"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_FORMAT_OPTIONS = {
    # Small pages let a filter on the sort columns skip nearly all of a file.
    "parquet": {"parquet.page.row.count.limit": "1000"},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# (staged path, target path), both relative to the output directory.
FileMove = tuple[str, str]


class Output:
    """The output directory for one job's tables. Defaults to a new path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_temp_path(spark, "output"))
        self._waiting: list[FileMove] | None = None
        self._made_here: set[str] = set()
        for pending_manifest in files.glob(spark, self.path, "_staging/*/moves"):
            self._move(
                json.loads(files.read_text(spark, f"{self.path}/{pending_manifest}"))
            )

    def table(self, name: str, **layout) -> Table:
        return Table(self, name, **layout)

    def monthly_table(self, name: str, **layout) -> Table:
        """Return a table partitioned by `year_month`."""
        return self.table(name, partition_by=["year_month"], **layout)

    def note(self, name: str) -> str | None:
        note_path = f"{self.path}/_notes/{name}"
        return (
            files.read_text(self.spark, note_path)
            if files.exists(self.spark, note_path)
            else None
        )

    def set_note(self, name: str, text: str) -> None:
        """Store a small metadata value, such as a stream's last batch ID, alongside the tables."""
        staged_path = f"{self.new_stage()}/{name}"
        files.write_text(self.spark, f"{self.path}/{staged_path}", text)
        self.publish([(staged_path, f"_notes/{name}")])

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all writes in the context (at most one per table) on exit. Until then, reads see the old data."""
        self._waiting = moves = []
        try:
            yield
        finally:
            self._waiting = None
        self.publish(moves)

    def new_stage(self) -> str:
        return f"_staging/{uuid.uuid4().hex}"

    def publish(self, moves: list[FileMove]) -> bool:
        """Commit the moves and return True, or, inside `together`, defer them and return False.

        A manifest is written first so that the next run can complete an interrupted commit.
        """
        if self._waiting is not None:
            self._waiting.extend(moves)
            return False
        manifest_dir = self.new_stage()
        files.write_text(
            self.spark, f"{self.path}/{manifest_dir}/moves", json.dumps(moves)
        )
        self._move(moves)
        self._made_here.update(target for _, target in moves if "/part-" not in target)
        for staging_dir in {
            manifest_dir,
            *["/".join(staged_path.split("/")[:2]) for staged_path, _ in moves],
        }:
            files.delete_dir(self.spark, f"{self.path}/{staging_dir}")
        return True

    def _move(self, moves: Iterable[FileMove]) -> None:
        spark, output_dir = self.spark, self.path
        for staged_path, target in moves:
            if not files.exists(spark, f"{output_dir}/{staged_path}"):
                continue
            if files.exists(spark, f"{output_dir}/{target}"):
                written_this_run = self._made_here & {target, target.partition("/")[0]}
                staging_id = staged_path.split("/")[1]
                backup_dir = (
                    f"_staging/{staging_id}/replaced"
                    if written_this_run
                    else f"_superseded/{staging_id}"
                )
                files.rename(
                    spark,
                    f"{output_dir}/{target}",
                    f"{output_dir}/{backup_dir}/{target}",
                )
            files.rename(spark, f"{output_dir}/{staged_path}", f"{output_dir}/{target}")


@dataclass(frozen=True)
class Table:
    """An output table and its storage layout.

    `derived` defines integer partition columns that are computed on write and dropped on read. With `rebalance`,
    rows are first shuffled by the partition columns, so that tasks do not each write to every partition.
    Lookup methods scan only the relevant partitions, whose values must be numbers or strings that need no escaping.
    """

    output: Output
    name: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    derived: Mapping[str, Column] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    rebalance: bool = False

    @property
    def path(self) -> str:
        return f"{self.output.path}/{self.name}"

    def exists(self) -> bool:
        return files.exists(self.output.spark, f"{self.path}/{_SCHEMA_FILE}")

    def read(self) -> DataFrame | None:
        """Read the table, or return None if it has never been written."""
        return self._scan(self.path, [""]) if self.exists() else None

    def near(self, rows: DataFrame) -> DataFrame | None:
        """Read only the partitions that `rows` would be written to."""
        return (
            self._scan(self.path, self._partitions_of(rows)) if self.exists() else None
        )

    def onward_from(self, rows: DataFrame) -> DataFrame:
        """Read all partitions at or above the lowest one in `rows`. Requires a single integer partition column."""
        min_partition = min(
            map(_parse_partition_value, self._partitions_of(rows)), default=float("inf")
        )
        return self._scan(
            self.path,
            [
                name
                for name in self._partitions_in(self.path)
                if _parse_partition_value(name) >= min_partition
            ],
        )

    def overwrite(self, rows: DataFrame) -> None:
        self._publish(self._stage(rows), [""])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read the written rows back."""
        return self._scan(self._publish(self._stage(rows), [""]), [""])

    def replace_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `rows` and read the written rows back."""
        staged_path = self._stage(rows)
        partitions = self._partitions_in(f"{self.output.path}/{staged_path}")
        return self._scan(
            self._publish(staged_path, partitions if self.exists() else [""]),
            partitions,
        )

    def append(self, rows: DataFrame) -> None:
        staged_path = self._stage(rows)
        pattern = "*=*/" * len(self._partition_columns) + "part-*"
        new_paths = (
            files.glob(self.output.spark, f"{self.output.path}/{staged_path}", pattern)
            if self.exists()
            else [""]
        )
        self._publish(staged_path, new_paths)

    def insert_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key does not already exist in the target partitions."""
        if self.exists():
            rows = checkpoint(rows)
            rows = rows.join(self.near(rows), [*self.key], "left_anti").select(
                *rows.columns
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Upsert `rows` by key, rewriting the affected partitions. Keys found only in `instead_of` are deleted."""
        if not self.exists():
            return self.append(rows)
        rows = checkpoint(rows)
        affected_df = (
            rows
            if instead_of is None
            else rows.unionByName(instead_of.select(*self.key), True)
        )
        if partitions := self._partitions_of(affected_df):
            unchanged_df = self._scan(self.path, partitions).join(
                affected_df.select(*self.key).distinct(), [*self.key], "anti"
            )
            staged_path = self._stage(rows.unionByName(unchanged_df))
            for partition in partitions:
                files.make_dir(
                    self.output.spark, f"{self.output.path}/{staged_path}/{partition}"
                )
            self._publish(staged_path, partitions)

    @property
    def _partition_columns(self) -> list[str]:
        return [*self.partition_by, *self.derived]

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        partition_values = (
            rows.withColumns(dict(self.derived))
            .select(*self._partition_columns)
            .distinct()
            .collect()
        )
        return [
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in partition_values
        ]

    def _partitions_in(self, table_dir: str) -> list[str]:
        return files.glob(
            self.output.spark,
            table_dir,
            "/".join(f"{name}=*" for name in self._partition_columns),
        )

    def _stage(self, rows: DataFrame) -> str:
        staged_path = f"{self.output.new_stage()}/table"
        partition_columns = self._partition_columns
        table_dir = f"{self.output.path}/{staged_path}"
        rows = rows.withColumns(dict(self.derived))
        if self.rebalance:
            rows = rows.hint("rebalance", *partition_columns)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.sort_by)
        rows.write.save(
            table_dir,
            self.file_format,
            "error",
            partition_columns,
            **_FORMAT_OPTIONS[self.file_format],
        )
        files.write_text(
            self.output.spark,
            f"{table_dir}/{_SCHEMA_FILE}",
            rows.schema.toNullable().json(),
        )
        return staged_path

    def _publish(self, staged_path: str, subpaths: list[str]) -> str:
        """Publish the staged subpaths and return the directory that now holds them. '' means the whole table."""
        moves = [
            (
                f"{staged_path}/{subpath}".rstrip("/"),
                f"{self.name}/{subpath}".rstrip("/"),
            )
            for subpath in subpaths
        ]
        return (
            self.path
            if self.output.publish(moves)
            else f"{self.output.path}/{staged_path}"
        )

    def _scan(self, table_dir: str, partitions: list[str]) -> DataFrame:
        spark = self.output.spark
        schema = read_stored_schema(self.output.spark, table_dir)
        existing_paths = [
            path
            for name in partitions
            if files.exists(spark, path := f"{table_dir}/{name}")
        ]
        if not existing_paths:
            return create_local_df(spark, [], schema).drop(*self.derived)
        reader = spark.read.options(
            basePath=table_dir, **_FORMAT_OPTIONS[self.file_format]
        )
        return (
            reader.load(existing_paths, self.file_format, schema)
            .to(schema)
            .drop(*self.derived)
        )


def read_stored_schema(spark: SparkSession, table_dir: str) -> StructType | None:
    """Return the schema that the output table in `table_dir` was written with, or None if there is no such table."""
    schema_path = f"{table_dir}/{_SCHEMA_FILE}"
    return (
        StructType.fromJson(json.loads(files.read_text(spark, schema_path)))
        if files.exists(spark, schema_path)
        else None
    )


def _parse_partition_value(partition: str) -> int:
    return int(partition.partition("=")[2])

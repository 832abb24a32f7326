"""Test helpers for building input tables and comparing results."""

import importlib
import math
import os
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockyard.catalog import JOBS
from stockyard.sources import files
from stockyard.sources.inputs import SCHEMAS

MONDAY = datetime(2024, 1, 15, 10, tzinfo=UTC)


def when(**offset):
    """Return a timestamp at the given offset from Monday 2024-01-15 10:00 UTC."""
    return MONDAY + timedelta(**offset)


def get_reference_sql(job):
    return getattr(
        importlib.import_module(f"{JOBS[job].__module__}_sql"), job.upper(), None
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement)).to_pylist()


def load_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def add_file(data_dir, table, rows):
    """Append a Parquet file to an input table. Streams read files in append order; missing columns are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    file = table_dir / f"part-{part_no:03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        file,
    )
    os.utime(file, (MONDAY.timestamp() + part_no,) * 2)


def write_tables(data_dir, **tables):
    for table, rows in tables.items():
        add_file(data_dir, table, rows)
    return str(data_dir)


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def stored(spark, output, table):
    """Read an output table's rows directly from its directory, as an external reader would."""
    table_dir = Path(output, table)
    formats = {file.suffix[1:] for file in table_dir.rglob("part-*")}
    assert table_dir.is_dir()
    return (
        collect_rows(spark.read.load(str(table_dir), formats.pop())) if formats else []
    )


def inject_commit_failure(monkeypatch, table):
    """Make a write fail mid-commit, when the given table's files are renamed into place."""
    original_rename = files.rename

    def failing_rename(spark, source, target):
        if f"/{table}/" in f"{target}/" and "/_s" not in target:
            raise OSError("the store is down")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", failing_rename)


def index_by(result, key, *columns):
    """Map each row's unique key to a column value, or to a tuple of values if several columns are given."""
    rows = collect_rows(result)
    indexed = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(indexed) == len(rows), f"{key} is not unique"
    return indexed


def assert_same_rows(actual, expected):
    """Assert that rows and columns match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        diffs = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not diffs, f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row):
    exact_values = [
        repr(v.normalize() if isinstance(v, Decimal) else v)
        for v in row.values()
        if _is_exact(v)
    ]
    timestamps = [
        value.timestamp() for value in row.values() if isinstance(value, datetime)
    ]
    return (
        exact_values,
        timestamps,
        [round(value, 6) for value in row.values() if isinstance(value, float)],
    )


def _is_exact(value):
    return not isinstance(value, float | datetime | dict)

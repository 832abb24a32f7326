from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor, lit

from stockyard.session import create_local_df, get_checkpoint_dir
from stockyard.sources.outputs import Output
from tests.support import index_by, inject_commit_failure, collect_rows, stored


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(
        spark, values, "id int, month int, note string"
    )


def test_upsert_updates_and_deletes_by_key_in_affected_partitions_only(
    spark, tmp_path, rows
):
    table = Output(spark, tmp_path).table(
        "notes", key=["id"], derived={"tens": floor(col("id") / 10)}
    )
    assert table.read() is None
    table.upsert(
        rows((1, 1, "old"), (2, 1, "kept"), (10, 1, "gone"), (20, 1, "untouched"))
    )
    untouched_files = set((tmp_path / "notes" / "tens=2").iterdir())
    table.upsert(rows((1, 1, "new")), instead_of=rows((1, 0, ""), (10, 0, "")))
    assert index_by(stored(spark, tmp_path, "notes"), "id", "note") == {
        1: "new",
        2: "kept",
        20: "untouched",
    }
    assert set((tmp_path / "notes" / "tens=2").iterdir()) == untouched_files
    assert index_by(table.near(rows((29, 0, ""), (30, 0, ""))), "id", "note") == {
        20: "untouched"
    }


def test_replace_partitions_preserves_other_partitions(spark, tmp_path, rows):
    table = Output(spark, tmp_path).table("notes", partition_by=["month"])
    table.replace_partitions(rows((1, 1, "a"), (2, 2, "b"), (3, 2, "c")))
    assert index_by(table.replace_partitions(rows((4, 2, "d"))), "id", "month") == {
        4: 2
    }
    assert index_by(pq.read_table(tmp_path / "notes").to_pylist(), "id", "month") == {
        1: 1,
        4: 2,
    }
    assert collect_rows(table.replace(rows())) == collect_rows(table.read()) == []


def test_overwrite_deletes_only_files_owned_by_the_table(spark, tmp_path, rows):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "letter.txt").write_text("not the table's")
    table = Output(spark, tmp_path).table("notes")
    for note in "abc":
        table.overwrite(rows((1, 1, note)))
    assert index_by(stored(spark, tmp_path, "notes"), "id", "note") == {1: "c"}
    assert [file.name for file in (tmp_path / "_superseded").rglob("*.*")] == [
        "letter.txt"
    ]
    assert not any((tmp_path / "_staging").iterdir())


def test_multi_table_writes_are_atomic(spark, tmp_path, rows, monkeypatch):
    def write_both_tables(note, should_fail=False):
        output = Output(spark, tmp_path)
        with output.together():
            output.table("first").append(rows((1, 1, note)))
            output.table("second").overwrite(
                rows((1, 1, note)).filter(assert_true(lit(not should_fail)).isNull())
            )

    def read_notes():
        return [
            sorted(row["note"] for row in stored(spark, tmp_path, name))
            for name in ("first", "second")
        ]

    write_both_tables("a")
    with pytest.raises(PySparkException):
        write_both_tables("b", should_fail=True)
    assert read_notes() == [["a"], ["a"]]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_commit_failure(patch, "second")
        write_both_tables("c")
    Output(spark, tmp_path)
    assert read_notes() == [["a", "c"], ["c"]]


@pytest.mark.parametrize("partition_by", [(), ("month",), ("kind", "constant")])
def test_rows_are_sorted_within_files(spark, tmp_path, partition_by):
    columns = {
        "month": col("id") % 2,
        "kind": (col("id") % 3).cast("string"),
        "constant": lit(1),
        "rank": F.hash("id"),
    }
    table = Output(spark, tmp_path).table(
        "ranks", partition_by=partition_by, sort_by=["rank"]
    )
    table.append(spark.range(500).withColumns(columns))
    ranks_per_file = [
        pq.ParquetFile(file).read()["rank"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, ranks_per_file)) == 500
    assert all(ranks == sorted(ranks) for ranks in ranks_per_file)


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert Output(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )
    assert Output(spark).path != Output(spark).path


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

import pyarrow.parquet as pq
import pytest

from stockyard import cli
from stockyard.catalog import JOBS
from tests.builders import make_document, make_inventory_payload, message
from tests.support import collect_rows, write_tables

DAYS = ["2023-01-14", "2023-01-15"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_accepts_string_and_json_options(tmp_path):
    input_dir = write_tables(
        tmp_path,
        log_documents=[
            make_document(1, message="error 404"),
            make_document(2, message="error 500"),
        ],
    )
    options = [
        "--set",
        "text=404",
        "--set",
        'filters={"index_name": "logs"}',
        "--set",
        "start=2024-01-01",
    ]
    cli.main(
        [
            "run",
            "log_text_search",
            "--data",
            input_dir,
            *options,
            "--save",
            str(tmp_path / "hits"),
        ]
    )
    assert pq.read_table(tmp_path / "hits")["doc_id"].to_pylist() == ["1"]


def test_unknown_option_error_lists_valid_options():
    with pytest.raises(SystemExit, match="has no option output; it has: limit"):
        cli.main(
            [
                "run",
                "top_items_by_transactions",
                "--data",
                "anywhere",
                "--output",
                "somewhere",
            ]
        )


def test_chains_jobs_and_expires_old_output(spark, tmp_path):
    payloads = [
        make_inventory_payload(event_type="inventory", unit_price=2.5, timestamp=day)
        for day in DAYS
    ]
    input_dir = write_tables(
        tmp_path,
        topic_messages=[message(i, payload) for i, payload in enumerate(payloads)],
    )
    events_dir = tmp_path / "loaded"
    metrics_dir = tmp_path / "derived"
    cli.main(
        ["run", "raw_events_load", "--data", input_dir, "--output", str(events_dir)]
    )
    cli.main(
        [
            "run",
            "hourly_inventory_metrics",
            "--data",
            f"{input_dir},{events_dir}",
            "--output",
            str(metrics_dir),
        ]
    )
    assert [
        row["total_value"]
        for row in collect_rows(JOBS["value_window_statistics"](spark, events_dir))
    ] == [12.5, 12.5]
    stream_rows = collect_rows(
        JOBS["hourly_inventory_metrics_stream"](spark, events_dir)
    )
    assert sorted(str(row["event_date"]) for row in stream_rows) == DAYS

    cli.main(
        [
            "expire",
            "hourly_metrics",
            "--output",
            str(metrics_dir),
            "--as-of",
            "2024-01-15T12:00",
        ]
    )
    options = {
        "statement": "SELECT event_date FROM hourly",
        "tables": {"hourly": f"{metrics_dir}/hourly_metrics"},
    }
    assert [
        str(row["event_date"])
        for row in collect_rows(
            JOBS["adhoc_sql_json_rows"](spark, input_dir, **options)
        )
    ] == DAYS[1:]

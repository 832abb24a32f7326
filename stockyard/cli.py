"""Command-line interface to list and run jobs, consume Kafka topics, and delete expired warehouse rows."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from functools import partial
from typing import Any

from stockyard.catalog import JOBS
from stockyard.operators.alert_rules import RulePack
from stockyard.operators.retention import WAREHOUSE_RETENTION_POLICIES
from stockyard.session import build_session
from stockyard.sources import kafka
from stockyard.sources.inputs import read_table, stream_table
from stockyard.sources.outputs import Output
from stockyard.streaming.alert_service import AlertService, rule_calls, staff_calls
from stockyard.streaming.alerts import manage_alerts
from stockyard.streaming.consumer import (
    ALERT_FEED,
    PROCESSED_FEED,
    WITHDRAWAL_FEED,
    InventoryConsumer,
)
from stockyard.streaming.health import HealthMonitor
from stockyard.streaming.storage import Fanout, land_messages

TOPICS = ("inventory", "orders", "shipments", "alerts", "audit", "metrics", "logs")
FEED_TOPICS = {
    PROCESSED_FEED: "processed.inventory",
    ALERT_FEED: "alerts",
    WITHDRAWAL_FEED: "alerts.withdrawn",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockyard", description="Warehouse analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="show all jobs and their options").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job and show its first rows")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or several separated by commas",
    )
    run.add_argument("--output", help="folder for the tables that the job writes")
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="text or JSON",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.set_defaults(command=_run_job)

    follow = subparsers.add_parser(
        "follow", help="run a message stream on Kafka topics until it is stopped"
    )
    follow.add_argument(
        "stream", choices=("consumer", "landing", "fanout", "alerts", "service")
    )
    follow.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    follow.add_argument(
        "--prefix", default="warehouse.", help="what comes before each topic's name"
    )
    follow.add_argument("--output", required=True)
    follow.add_argument(
        "--data",
        help="folder of the consumer's lookup tables or the service's alert actions",
    )
    follow.add_argument("--rules", help="JSON rule file, for alerts and the service")
    follow.add_argument("--batch-size", type=int, default=kafka.MESSAGES_PER_BATCH)
    follow.add_argument("--interval", default="1 minute")
    follow.add_argument(
        "--lateness",
        default="2 minutes",
        help="how long the service waits for calls out of order",
    )
    follow.set_defaults(command=_run_stream)

    expire = subparsers.add_parser(
        "expire", help="rewrite a monthly warehouse table without its expired rows"
    )
    expire.add_argument("table", choices=WAREHOUSE_RETENTION_POLICIES)
    expire.add_argument(
        "--output", required=True, help="the folder that holds the table"
    )
    expire.add_argument("--as-of", required=True, metavar="TIME")
    expire.set_defaults(command=_delete_expired_rows)
    return parser


def _parse_option(assignment: str) -> tuple[str, str]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{assignment!r} is not NAME=VALUE")
    return name, value


def _get_job_options(job: str) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(JOBS[job]).parameters.items())[2:])


def _value(text: str, parameter: inspect.Parameter) -> Any:
    """Parse an option value as JSON, falling back to the raw string. String-typed options are never parsed."""
    if parameter.annotation in ("str", "str | None"):
        return text
    try:
        return json.loads(text)
    except ValueError:
        return text


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_get_job_options(name))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run_job(arguments: argparse.Namespace) -> None:
    raw_options = dict(arguments.set)
    job_params = _get_job_options(arguments.job)
    if arguments.output:
        raw_options["output"] = arguments.output
    if unknown := raw_options.keys() - job_params.keys():
        raise SystemExit(
            f"{arguments.job} has no option {', '.join(unknown)}; it has: {', '.join(job_params) or 'none'}"
        )
    options = {
        name: _value(text, job_params[name]) for name, text in raw_options.items()
    }
    result_df = JOBS[arguments.job](build_session(), arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=60)


def _run_stream(arguments: argparse.Namespace) -> None:
    if arguments.stream in ("consumer", "service") and not arguments.data:
        raise SystemExit(f"The {arguments.stream} needs --data.")
    spark = build_session()
    output = Output(spark, arguments.output)
    interval = arguments.interval
    topics = ["inventory"] if arguments.stream == "consumer" else TOPICS
    source_df = kafka.stream_topics(
        spark,
        arguments.servers,
        topics,
        prefix=arguments.prefix,
        messages_per_batch=arguments.batch_size,
    )
    match arguments.stream:
        case "consumer":
            table_reader = partial(read_table, spark, arguments.data)
            feed_topics = {
                feed: arguments.prefix + topic for feed, topic in FEED_TOPICS.items()
            }
            publisher = kafka.TopicPublisher(arguments.servers, feed_topics)
            InventoryConsumer(
                output, table_reader, publish=publisher, monitor=HealthMonitor(output)
            ).run(source_df, interval)
        case "landing":
            land_messages(source_df, output, interval)
        case "fanout":
            Fanout(output).run(source_df, interval)
        case "alerts":
            manage_alerts(
                source_df,
                RulePack.load(spark, arguments.rules),
                output,
                interval=interval,
            )
        case "service":
            staff_calls_df = staff_calls(
                stream_table(spark, arguments.data, "alert_actions"), arguments.lateness
            )
            rule_calls_df = rule_calls(
                source_df, RulePack.load(spark, arguments.rules), arguments.lateness
            )
            AlertService(output).run([staff_calls_df, rule_calls_df], interval)


def _delete_expired_rows(arguments: argparse.Namespace) -> None:
    table = Output(build_session(), arguments.output).monthly_table(arguments.table)
    if (df := table.read()) is None or "year_month" not in df.columns:
        raise SystemExit(
            f"There is no monthly table {arguments.table} in {arguments.output}"
        )
    table.overwrite(
        df.filter(
            ~WAREHOUSE_RETENTION_POLICIES[arguments.table].is_expired(arguments.as_of)
        )
    )

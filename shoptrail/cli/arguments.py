"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

from shoptrail.cli import commands
from shoptrail.plans import available_queries

_REPEATED_PAIR = {"nargs": 2, "action": "append", "default": []}

# Type and help text of each option that is forwarded to the job parameter of the same name.
_JOB_OPTIONS = {
    "budget": (int, "the most sessions that a task's sample may hold"),
    "seed": (int, "the seed that the sample is drawn with"),
    "k": (int, "how many leaders a ranking keeps"),
    "threshold": (int, "how many clicks or actions count as abuse"),
    "max_lateness": (
        str,
        'drop rows that are later than this, such as "2 days", to bound the state',
    ),
    "interval": (
        str,
        'keep running with this trigger interval, such as "30 seconds"; by default, catch up and stop',
    ),
    "task_id": (int, "the task to run, instead of the query's standard one"),
    "cutoff": (
        datetime.fromisoformat,
        "the UTC time that a model learns up to and predicts from",
    ),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shoptrail", description="Clickstream analytics for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[commands.CommandContext], None], *settings: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, settings=settings)
        for setting in settings:
            arg_type, help_text = _JOB_OPTIONS[setting]
            subparser.add_argument(
                f"--{setting.replace('_', '-')}", type=arg_type, help=help_text
            )
        return subparser

    task = _add_location_args(
        add_command("task", commands.run_task, "budget", "seed", "k")
    )
    task.add_argument("job", choices=commands.TASK_JOBS)
    task.add_argument("task_id", type=int)

    _add_location_args(add_command("backlog", commands.run_backlog, "budget", "seed"))

    load = _add_location_args(add_command("load", commands.run_load))
    load.add_argument("table", choices=commands.LOADS)
    date_group = load.add_mutually_exclusive_group()
    date_group.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        help="days to take from the action log",
    )
    date_group.add_argument(
        "--undated",
        action="store_true",
        help="take the rows that no choice of days would",
    )

    _add_location_args(add_command("erase", commands.run_erasure))

    stream = _add_location_args(
        add_command(
            "stream", commands.run_stream, "interval", "max_lateness", "threshold", "k"
        )
    )
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--kafka",
        nargs=2,
        metavar=("BROKERS", "TOPIC"),
        help="take ad clicks from a topic",
    )
    stream.add_argument(
        "--source-option",
        metavar=("KEY", "VALUE"),
        help="such as maxFilesPerTrigger 100",
        **_REPEATED_PAIR,
    )
    stream.add_argument(
        "--progress",
        metavar="FOLDER",
        help="where a stream into a database keeps its progress",
    )
    stream.add_argument(
        "--task-id", type=int, help="the task whose flow page-conversion follows"
    )

    add_command("queries", commands.list_queries)

    query = _add_output_arg(
        add_command("query", commands.run_query, "task_id", "threshold", "cutoff")
    )
    query.add_argument(
        "name",
        choices=available_queries(),
        metavar="NAME",
        help="see: shoptrail queries",
    )
    query.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="folder that holds <table>.parquet",
    )

    _add_output_arg(_add_stored_table_args(add_command("show", commands.show_table)))
    _add_stored_table_args(add_command("compact", commands.compact_table))

    publish = _add_database_args(
        _add_stored_table_args(add_command("publish", commands.publish_table))
    )
    publish.add_argument(
        "--to", required=True, metavar="PLACE", help="a catalog namespace or a JDBC URL"
    )
    publish.add_argument(
        "--partitions",
        nargs="+",
        help="days or task ids to copy to a database; by default, all",
    )
    return parser


def _add_location_args(parser: ArgumentParser) -> ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", metavar="FOLDER", help="folder that holds <table>.parquet"
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="catalog namespace that holds the tables"
    )
    parser.add_argument(
        "--source",
        metavar=("TABLE", "PLACE"),
        help="a table's own path, name or JDBC URL",
        **_REPEATED_PAIR,
    )
    parser.add_argument(
        "--target",
        required=True,
        help="result folder, or a JDBC URL for task results and ad totals",
    )
    return _add_database_args(parser)


def _add_database_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--database-options",
        type=Path,
        metavar="FILE",
        help="JSON object of JDBC options",
    )
    return parser


def _add_stored_table_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("table")
    parser.add_argument(
        "--target", required=True, metavar="FOLDER", help="result folder"
    )
    return parser


def _add_output_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write a new Parquet folder instead of printing some rows",
    )
    return parser

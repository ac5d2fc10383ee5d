"""Land, clean, flag, warehouse and analyse bank transactions."""

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from inspect import signature

from pyspark.sql import SparkSession

from tillwatch.cli import commands
from tillwatch.plans.corrections import DEFAULT_REPAIRS
from tillwatch.plans.end_to_end import STAGES
from tillwatch.registry import discover_queries
from tillwatch.session import build_session
from tillwatch.sources.workspace import discard_workspace
from tillwatch.transactions.rules import RuleLimits

Command = Callable[[SparkSession, Namespace], None]

FOLDER_HELP = {
    "feed": "Parquet files of raw transactions, with landed_at",
    "landing": "landing zone of CSV files",
    "clean": "folder of clean transactions",
    "flagged": "folder of transactions with their flags",
    "quarantine": "folder of rejected transactions",
    "tables": "folder of input tables, each named <table>.parquet",
    "model": "folder of a fraud model",
    "root": "folder under which the job keeps its output and its progress",
    "output": "folder to write",
}

# How an option of each type is read.
OPTION_TYPES = {
    bool: {"action": BooleanOptionalAction},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "N"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and then free the working folders that it made."""
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = build_session(f"tillwatch {args.command}")
    try:
        args.run(spark, args)
    finally:
        discard_workspace(spark)


def build_parser() -> ArgumentParser:
    """One subcommand for each function of ``commands``."""
    parser = ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log each step and its counts"
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="command")
    choices.add_parser("list", help="List the named queries.")

    def add(run: Command, *folders: str, dates: Sequence[str] = ()) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        for day in dates:
            command.add_argument(f"--{day}", required=True, **OPTION_TYPES[date])
        return command

    add(commands.land, "feed", "landing")
    clean = add(commands.clean, "clean")
    flag = add(commands.flag, "clean", "flagged")
    warehouse = add(commands.warehouse, "flagged", "tables", "root")
    pipeline = add(commands.run, "feed", "root")
    hourly = add(commands.hourly, "root")
    add(commands.merge, "feed", "root")
    backfill = add(commands.backfill, "flagged", dates=["first", "last"])
    compact = add(commands.compact, "clean")
    add(commands.validate, "feed", "output")
    add(commands.quarantine, "feed", "output")
    replay = add(commands.replay, "quarantine", "clean", "flagged")
    withdraw = add(commands.withdraw, "tables", "clean", "flagged")
    erase = add(commands.erase, "tables", "clean", "flagged", "root")
    report = add(commands.report, "flagged")
    add(commands.publish_weekly, "flagged", "output")
    export_alerts = add(commands.export_alerts, "flagged", "output")
    add(commands.sync_profiles, "flagged", "root")
    add(commands.train, "tables", "model", dates=["before"])
    add(commands.score, "tables", "model", "output", dates=["since"])
    stream_clean = add(commands.stream_clean, "landing", "root")
    stream_alerts = add(commands.stream_alerts, "feed", "tables", "root")
    stream_flags = add(commands.stream_flags, "feed", "root")
    stream = add(commands.stream, "feed", "root")
    _add_query_subcommands(add(commands.query))

    for command in (clean, hourly):
        source = command.add_mutually_exclusive_group(required=True)
        for folder in ("landing", "feed"):
            source.add_argument(f"--{folder}", help=FOLDER_HELP[folder])
    flagging = (
        flag,
        pipeline,
        hourly,
        backfill,
        replay,
        withdraw,
        stream_alerts,
        stream_flags,
    )
    for command in flagging:
        for limit in fields(RuleLimits):
            _add_option(command, limit.name, limit.type, limit.default)
    for command in (warehouse, pipeline, hourly, erase):
        command.add_argument(
            "--database", default="tillwatch", help="name in the catalog"
        )
    for command in (stream_clean, stream_alerts, stream_flags, stream):
        command.add_argument(
            "--every", help='keep running, e.g. "10 minutes"; else catch up'
        )

    reading = clean.add_mutually_exclusive_group()
    reading.add_argument(
        "--check-headers", action="store_true", help="fail on a wrong CSV header"
    )
    reading.add_argument(
        "--traced", action="store_true", help="keep each row's file_path"
    )
    clean.add_argument(
        "--preview", action="store_true", help="show the schema and five rows"
    )
    pipeline.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    hourly.add_argument(
        "--cut", type=datetime.fromisoformat, help="UTC time; by default now"
    )
    hourly.add_argument(
        "--tables", help="input tables; if given, the warehouse is loaded too"
    )
    hourly.add_argument(
        "--allow-strays", action="store_true", help="only report misplaced files"
    )
    replay.add_argument(
        "--repairs",
        type=json.loads,
        default=json.dumps(DEFAULT_REPAIRS),
        help="default %(default)s",
    )
    report.add_argument("name", choices=commands.FLAG_REPORTS)
    report.add_argument("--output", help="new Parquet folder for the whole result")
    compact.add_argument(
        "--megabytes", type=int, default=128, help="target size of a file"
    )
    _add_option(export_alerts, "since", date, date.min)
    stream.add_argument("job", choices=commands.FEED_STREAMS)
    return parser


def _add_query_subcommands(command: ArgumentParser) -> None:
    """One subcommand per query, with an option for each of its numbers and dates."""
    choices = command.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        named = choices.add_parser(name, description=query.__doc__)
        named.add_argument("--tables", required=True, help=FOLDER_HELP["tables"])
        named.add_argument("--output", help="new Parquet folder for the whole result")
        parameters = signature(query).parameters.values()
        options = [
            parameter
            for parameter in parameters
            if parameter.annotation in OPTION_TYPES
        ]
        for option in options:
            _add_option(named, option.name, option.annotation, option.default)
        named.set_defaults(query=query, options=[option.name for option in options])


def _add_option(
    command: ArgumentParser, name: str, kind: type, default: object
) -> None:
    option = f"--{name.replace('_', '-')}"
    command.add_argument(
        option, default=default, help="default %(default)s", **OPTION_TYPES[kind]
    )

"""Read-only subcommands for inspecting and querying data."""

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream import plans
from tillstream.batch.incremental import open_minute_table
from tillstream.cli.common import (
    Commands,
    add_command,
    configured_store,
    require_existing_path,
    moment,
)
from tillstream.cli.streams import TRACKED_TABLES
from tillstream.operators.messages import preview_messages
from tillstream.operators.revisions import register_views
from tillstream.sources.stores import open_archive, open_quarantine
from tillstream.sources.topics import open_topic
from tillstream.streaming.rollups import open_rollups
from tillstream.streaming.screening import open_scored_purchases

_TABLE_OPENERS = {
    "archive": open_archive,
    "quarantine": open_quarantine,
    "minutes": open_minute_table,
    "rollups": open_rollups,
    "scored": open_scored_purchases,
    **{kind: open_table for kind, (open_table, _) in TRACKED_TABLES.items()},
}
# argparse options for plan parameters, keyed by type annotation.
_PARAMETER_TYPES = {
    datetime: {"type": moment},
    date: {"type": date.fromisoformat},
    int: {"type": int},
    float: {"type": float},
    Sequence[datetime]: {"type": moment, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in plans, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def add_commands(commands: Commands) -> None:
    """Register the subcommands for inspecting topics and tables and for running plans."""
    parser = add_command(commands, "preview", _preview, topic="any topic")
    parser.add_argument("--rows", type=int, default=5, help="how many messages to show")

    _add_result_options(
        add_command(commands, "sql", _sql, store="the store", statement="a query")
    )

    parser = add_command(commands, "show", _show, table="the table's folder")
    parser.add_argument("--kind", required=True, choices=_TABLE_OPENERS)
    _add_result_options(parser)

    report_commands = add_command(commands, "report", _report).add_subparsers(
        required=True, metavar="plan"
    )
    for name, plan in available_plans().items():
        parser = report_commands.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        parser.set_defaults(plan=plan)
        parser.add_argument(
            "data_dir", help="the folder with the shop's Parquet tables"
        )
        _add_result_options(parser)
        for parameter in _get_plan_parameters(plan):
            if parameter.name != "rows":
                parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="by default %(default)s",
                    **_PARAMETER_TYPES.get(parameter.annotation, {}),
                )


def _get_plan_parameters(plan: Callable) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--save", help="write the whole result to this new folder instead"
    )
    parser.add_argument("--format", default="parquet", help="the format to save in")


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.save(args.save, args.format, header=True)
    else:
        df.show(args.rows, truncate=False)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a few messages without scanning the whole topic."""
    topic = open_topic(spark, require_existing_path(spark, args.topic))
    preview_messages(topic.read(), args.rows).show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the store through the stored_minutes and current_minutes views."""
    register_views(
        configured_store(spark, require_existing_path(spark, args.store)).read()
    )
    _save_or_show(spark.sql(args.statement), args)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a job's output table."""
    _save_or_show(
        _TABLE_OPENERS[args.kind](
            spark, require_existing_path(spark, args.table)
        ).read(),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in plan against a data directory."""
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_plan_parameters(args.plan)
    }
    _save_or_show(args.plan(spark, args.data_dir, **kwargs), args)

"""Shared helpers for CLI subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import SparkSession

from tillstream.schemas import ACCEPTED_PAYMENT_TYPES
from tillstream.sources.files import Folder
from tillstream.sources.stores import Store, open_store

_STORE_CONFIG_PREFIX = "spark.tillstream.store."


class Commands(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **options: str | None) -> ArgumentParser: ...


def add_command(
    subparsers: Commands,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **positional_args: str,
) -> ArgumentParser:
    """Register a subcommand, using the docstring of ``run`` as its help text.

    ``positional_args`` maps each positional argument's name to its help text.
    """
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for arg_name, help_text in positional_args.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def add_payment_types_option(parser: ArgumentParser) -> None:
    """Add the ``--accepted`` option, which selects the payment types that count as sales."""
    parser.add_argument(
        "--accepted",
        nargs="+",
        default=ACCEPTED_PAYMENT_TYPES,
        help="payment types to count",
    )


def add_window_options(parser: ArgumentParser, length: str = "1 minute") -> None:
    """Add options for the aggregation window length and the accepted payment types."""
    parser.add_argument("--length", default=length, help="the length of a window")
    add_payment_types_option(parser)


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def require_existing_path(spark: SparkSession, location: str) -> str:
    """Return ``location``, or exit if it is a missing path, which would silently read as empty."""
    is_path = not location.startswith(("kafka:", "jdbc:", "table:"))
    if is_path and not Folder(spark, location).exists():
        raise SystemExit(f"there is nothing at {location}")
    return location


def configured_store(spark: SparkSession, location: str) -> Store:
    """Open a store with options from the Spark config, keeping passwords off the command line."""
    options = {
        key.removeprefix(_STORE_CONFIG_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_STORE_CONFIG_PREFIX)
    }
    return open_store(spark, location, options)

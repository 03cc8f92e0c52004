"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from tillstream.cli import batch, inspection, streams
from tillstream.session import build_session

_LOCATIONS_HELP = """
A topic is kafka://brokers/name?option=value, a Parquet export named *.parquet, or a folder.
A store is a folder, table:name in Spark's catalog, or a jdbc: URL. Its options, such as
credentials, are the Spark settings spark.tillstream.store.*.
"""


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``run(spark, args)`` handler."""
    parser = argparse.ArgumentParser(
        "tillstream",
        description="Sales analytics over a shop's purchase feed.",
        epilog=_LOCATIONS_HELP,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (streams, batch, inspection):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active Spark session or creating a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    args.run(build_session(f"tillstream {args.command}"), args)

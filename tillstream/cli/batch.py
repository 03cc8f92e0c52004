"""Subcommands for batch jobs: publishing, backfills and maintenance."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch import incremental, publishing, summaries, upkeep
from tillstream.cli.common import (
    Commands,
    add_command,
    add_window_options,
    configured_store,
    require_existing_path,
    moment,
)
from tillstream.operators.messages import get_latest_by_key
from tillstream.operators.purchases import filter_valid_purchases
from tillstream.schemas import MINUTE_TOTALS_SCHEMA, ORDER_LINE_SCHEMA
from tillstream.sources.stores import (
    open_archive,
    open_quarantine,
    open_parquet_store,
    read_archive,
)
from tillstream.sources.topics import open_topic
from tillstream.streaming.watermark import report_late_rows

_ARCHIVE_HELP = "the archive's folder, or a table of purchases named *.parquet"
_RAW_TOPIC_HELP = "the topic of purchase messages"
_STORE_HELP = "the store's folder"
_LABEL_HELP = "a name for this send; a folder topic takes each name only once"


def add_commands(subparsers: Commands) -> None:
    """Register one subcommand per batch job."""
    date_kwargs = {"type": date.fromisoformat, "help": "a UTC date, as YYYY-MM-DD"}

    parser = add_command(
        subparsers,
        "publish",
        _publish,
        lines="a table of order lines",
        topic=_RAW_TOPIC_HELP,
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument("--label", help=_LABEL_HELP)

    parser = add_command(
        subparsers, "send", _send, files="text files", topic="any topic"
    )
    parser.add_argument("--label", help=_LABEL_HELP)

    parser = add_command(
        subparsers,
        "backfill",
        _backfill,
        source=_RAW_TOPIC_HELP,
        output="the topic of totals",
    )
    parser.add_argument("--label", help=_LABEL_HELP)
    add_window_options(parser)

    add_command(
        subparsers, "restore", _restore, checkpoint="the main job's", output="a topic"
    )

    parser = add_command(
        subparsers, "resend", _resend, quarantine="its folder", topic=_RAW_TOPIC_HELP
    )
    parser.add_argument("day", **date_kwargs)
    parser.add_argument(
        "--archive", required=True, help=f"{_ARCHIVE_HELP}, to find retried ones in"
    )

    parser = add_command(
        subparsers, "reload", _reload, quarantine="its folder", store="the store"
    )
    parser.add_argument("day", **date_kwargs)

    parser = add_command(
        subparsers, "rebuild", _rebuild, store=_STORE_HELP, archive=_ARCHIVE_HELP
    )
    parser.add_argument("first_day", **date_kwargs)
    parser.add_argument("last_day", **date_kwargs)
    add_window_options(parser)

    parser = add_command(
        subparsers, "expire", _expire, store=_STORE_HELP, hourly="the folder for hours"
    )
    parser.add_argument("first_kept_day", **date_kwargs)

    add_command(
        subparsers, "sketch", _sketch, archive=_ARCHIVE_HELP, output="a new folder"
    )
    parser = add_command(
        subparsers, "sample", _sample, archive=_ARCHIVE_HELP, output="a new folder"
    )
    parser.add_argument(
        "--fraction", type=float, default=0.1, help="the share of sales to take"
    )

    add_command(subparsers, "compact", _compact, store=_STORE_HELP)
    add_command(
        subparsers,
        "compact-archive",
        _compact_archive_files,
        archive="the archive's folder",
    )
    add_command(
        subparsers,
        "merge",
        _merge,
        source=_RAW_TOPIC_HELP,
        archive="the archive's folder",
    )

    parser = add_command(
        subparsers,
        "extend",
        _merge_incremental,
        archive=_ARCHIVE_HELP,
        table="the table's folder",
    )
    parser.add_argument(
        "--before", type=moment, help="a time up to which arrivals are complete"
    )

    parser = add_command(
        subparsers,
        "late",
        _report_late_sales,
        archive=_ARCHIVE_HELP,
        totals="the topic of totals",
    )
    parser.add_argument("report", help="a new folder for the losses of each minute")


def _read_rejects_for_day(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.day >= datetime.now(UTC).date():
        raise SystemExit(f"{args.day} is not over yet, and each day is taken only once")
    return open_quarantine(
        spark, require_existing_path(spark, args.quarantine)
    ).read_days([str(args.day)])


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Price order lines and publish them as purchase messages."""
    order_lines = spark.read.load(
        args.lines, args.format, ORDER_LINE_SCHEMA, header=True, mode="FAILFAST"
    )
    publishing.publish_order_lines(
        order_lines, open_topic(spark, args.topic), args.label
    )


def _send(spark: SparkSession, args: Namespace) -> None:
    """Publish each line of some text files as one message, unchanged."""
    open_topic(spark, args.topic).publish(spark.read.text(args.files), args.label)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a whole raw topic and publish one final message per minute."""
    source = open_topic(spark, require_existing_path(spark, args.source))
    output = open_topic(spark, args.output)
    publishing.backfill_totals(source, output, args.label, args.length, args.accepted)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Publish every minute's totals again from the main job's checkpoint."""
    publishing.republish_totals_from_checkpoint(
        spark, args.checkpoint, open_topic(spark, args.output)
    )


def _resend(spark: SparkSession, args: Namespace) -> None:
    """Correct and resend the purchases quarantined on a past day for a misspelt payment type."""
    rejected_df = _read_rejects_for_day(spark, args)
    sales = read_archive(spark, args.archive)
    topic = open_topic(spark, args.topic)
    publishing.resend_corrected_purchases(
        rejected_df, sales, topic, f"corrected-{args.day}"
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Store the totals quarantined on a past day only for the spelling of their time."""
    rejected_df = _read_rejects_for_day(spark, args)
    store = configured_store(spark, args.store)
    upkeep.reload_rejected_totals(rejected_df, store, f"reloaded-{args.day}")


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of days of the store from the archive."""
    store = open_parquet_store(spark, args.store)
    date_bounds = (args.first_day, args.last_day)
    purchases = read_archive(spark, args.archive, upkeep.day_range(*date_bounds))
    upkeep.rebuild_days(store, purchases, *date_bounds, args.length, args.accepted)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Replace old minutes by hourly totals, and print the folders that may then be removed."""
    store = open_parquet_store(spark, require_existing_path(spark, args.store))
    skipped_days = upkeep.expire_minutes(
        store, open_parquet_store(spark, args.hourly), args.first_kept_day
    )
    print(*store.superseded(), sep="\n")
    if skipped_days:
        raise SystemExit(
            f"revised after they expired, so rebuild them: {', '.join(skipped_days)}"
        )


def _sketch(spark: SparkSession, args: Namespace) -> None:
    """Write hourly sketches of buyers, from which any period's distinct buyers can be estimated."""
    summaries.write_buyer_sketches(
        filter_valid_purchases(read_archive(spark, args.archive)), args.output
    )


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a repeatable sample of the archived sales."""
    sales = filter_valid_purchases(read_archive(spark, args.archive))
    summaries.write_sample(sales, args.output, args.fraction)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only current revisions in the store, and print the folders that may then be removed."""
    store = open_parquet_store(spark, require_existing_path(spark, args.store))
    upkeep.drop_superseded_revisions(store)
    print(*store.superseded(), sep="\n")


def _compact_archive_files(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the archive into few sorted files, and print the folders that may then be removed."""
    archive = open_archive(spark, require_existing_path(spark, args.archive))
    archive.compact()
    print(*archive.superseded(), sep="\n")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Insert the sales of a raw topic that the archive lacks."""
    messages = open_topic(spark, require_existing_path(spark, args.source)).read()
    inserted_df = upkeep.merge_into_archive(messages, open_archive(spark, args.archive))
    print(f"{inserted_df.count()} sales inserted")


def _merge_incremental(spark: SparkSession, args: Namespace) -> None:
    """Add the sales that arrived since the last run to a table of minute totals."""
    table = incremental.open_minute_table(spark, args.table)
    incremental.merge_new_arrivals(
        read_archive(spark, args.archive), table, args.before
    )


def _report_late_sales(spark: SparkSession, args: Namespace) -> None:
    """Report exactly which sales a job with a limit on lateness has dropped."""
    published_df = open_topic(spark, require_existing_path(spark, args.totals)).read()
    latest_totals_df = get_latest_by_key(
        published_df, MINUTE_TOTALS_SCHEMA, ["window_start"]
    )
    dropped_count = report_late_rows(
        read_archive(spark, args.archive), latest_totals_df, args.report
    )
    print(f"{dropped_count} sales dropped")

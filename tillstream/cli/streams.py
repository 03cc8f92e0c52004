"""Subcommands that run streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.cli.common import (
    Commands,
    add_payment_types_option,
    add_command,
    add_window_options,
    configured_store,
    require_existing_path,
)
from tillstream.models.anomalies import BuyingHabits
from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.schemas import ORDER_LINE_SCHEMA
from tillstream.sources.stores import (
    open_archive,
    open_quarantine,
    open_parquet_store,
    read_archive,
)
from tillstream.sources.tables import ParquetTable
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming import (
    buyers,
    loader,
    retries,
    screening,
    sessions,
    totals,
    velocity,
)
from tillstream.streaming.flow import SalesFlow
from tillstream.streaming.leaders import start_top_product_totals
from tillstream.streaming.monitoring import logging_progress, start_feed_health
from tillstream.streaming.publisher import start_publisher
from tillstream.streaming.rollups import open_rollups, start_rolling_up_loader
from tillstream.streaming.spikes import open_spikes, start_spike_alerts
from tillstream.streaming.watermark import start_bounded_totals

# Tables that ``track`` can maintain, as (open function, stream start function) pairs.
TRACKED_TABLES = {
    "buyers": (buyers.open_buyer_totals, buyers.start_buyer_totals),
    "sessions": (sessions.open_sessions, sessions.start_sessions),
    "alerts": (velocity.open_alerts, velocity.start_velocity_alerts),
    "retries": (retries.open_refusals, retries.start_retry_matching),
    "spikes": (open_spikes, start_spike_alerts),
}

_RAW_TOPIC_HELP = "the topic of purchase messages"
_TOTALS_TOPIC_HELP = "the topic of totals"
_ORDER_LINES_HELP = "a folder in which Parquet files of order lines arrive"
_FILES_PER_BATCH_HELP = (
    "work off a folder's backlog in steps; jobs that forget their past take whole sends"
)


def add_commands(commands: Commands) -> None:
    """Register one subcommand per streaming job."""
    add_stream = partial(_add_stream_command, commands)
    add_publisher = partial(
        add_stream, source=_RAW_TOPIC_HELP, output="the topic to publish to"
    )
    only_new_kwargs = {
        "action": "store_true",
        "help": "start at the end of the raw topic",
    }

    parser = add_command(
        commands,
        "flow",
        _with_logging(_run_pipeline),
        folder="for topics, tables and progress",
    )
    parser.add_argument(
        "--order-lines", help=f"{_ORDER_LINES_HELP}, to publish them too"
    )
    parser.add_argument(
        "--raw", help=f"{_RAW_TOPIC_HELP}, if it lies outside the folder"
    )
    parser.add_argument(
        "--totals", help=f"{_TOTALS_TOPIC_HELP}, if it lies outside the folder"
    )
    parser.add_argument("--store", help="the store, if it lies outside the folder")
    start_group = parser.add_mutually_exclusive_group()
    start_group.add_argument("--only-new", **only_new_kwargs)
    start_group.add_argument(
        "--backfill", action="store_true", help="total the backlog in one batch"
    )
    add_window_options(parser)
    _add_trigger_options(parser)

    add_stream(
        "publish-new", _publish_new, lines=_ORDER_LINES_HELP, topic=_RAW_TOPIC_HELP
    )

    parser = add_publisher("totals", _totals)
    parser.add_argument("--only-new", **only_new_kwargs)
    add_window_options(parser)
    parser.add_argument(
        "--extra", nargs="+", default=[], help="such as 'sum(quantity) AS units'"
    )

    add_parquet_loader = partial(
        add_stream, source=_TOTALS_TOPIC_HELP, store="the store's folder"
    )
    archive_parser = add_stream(
        "archive", _archive, source=_RAW_TOPIC_HELP, archive="the archive's folder"
    )
    add_payment_types_option(archive_parser)
    for parser in (
        archive_parser,
        add_stream(
            "migrate",
            _migrate,
            old_store="the store to copy",
            source=_TOTALS_TOPIC_HELP,
            store="the new",
        ),
        add_stream("load", _load, source=_TOTALS_TOPIC_HELP, store="the store"),
        add_parquet_loader("upsert", _upsert),
        add_parquet_loader(
            "roll-up", _roll_up, rollups="the folder for hourly, daily and weekly sales"
        ),
    ):
        parser.add_argument(
            "--quarantine", required=True, help="the folder for refused messages"
        )

    parser = add_publisher("bounded-totals", _bounded_totals)
    parser.add_argument(
        "--lateness", default="2 minutes", help="how long a minute stays open"
    )
    parser.add_argument(
        "--final-only", action="store_true", help="publish each minute just once"
    )

    parser = add_publisher("sliding-totals", _sliding_totals)
    add_window_options(parser, "5 minutes")
    parser.add_argument(
        "--step", default="1 minute", help="the time between two windows"
    )

    parser = add_publisher("distinct-totals", _distinct_totals)
    parser.add_argument(
        "--horizon", help="forget a purchase this long after it arrived"
    )

    add_payment_types_option(add_publisher("top-product", _top_product))
    add_publisher("buyer-estimates", _buyer_estimates)
    add_publisher("feed-health", _feed_health)

    parser = add_stream(
        "track", _track, source=_RAW_TOPIC_HELP, table="the table's folder"
    )
    parser.add_argument("--kind", required=True, choices=TRACKED_TABLES)
    parser = add_stream(
        "screen",
        _score_sales,
        source=_RAW_TOPIC_HELP,
        table="the folder for scored sales",
    )
    parser.add_argument("--archive", required=True, help="the purchases to learn from")


def _add_stream_command(
    commands: Commands, name: str, run: Callable, **places: str
) -> ArgumentParser:
    parser = add_command(commands, name, _with_logging(run), **places)
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the progress"
    )
    parser.add_argument("--files-per-batch", type=int, help=_FILES_PER_BATCH_HELP)
    _add_trigger_options(parser)
    return parser


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running, such as every '5 seconds'; else catch up"
    )


def _with_logging(run: Callable) -> Callable:
    @wraps(run)
    def wrapper(spark: SparkSession, args: Namespace) -> None:
        with logging_progress(spark):
            run(spark, args)

    return wrapper


def _stream_order_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return ParquetTable(spark, path, ORDER_LINE_SCHEMA, files_per_batch).stream()


def _open_source_topic(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.source, args.files_per_batch)


def _stream_purchases(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_purchases(_open_source_topic(spark, args).stream())


def _run_stream(
    start: Callable, args: Namespace, *sources_and_sinks: object, **options: object
) -> None:
    start(
        *sources_and_sinks, args.checkpoint, every=args.every, **options
    ).awaitTermination()


def _run_publisher(
    start: Callable, spark: SparkSession, args: Namespace, **options: object
) -> None:
    _run_stream(
        start,
        args,
        _stream_purchases(spark, args),
        open_topic(spark, args.output),
        **options,
    )


def _without_file_limit(args: Namespace) -> Namespace:
    """Return a copy of ``args`` with no limit on files per micro-batch.

    Files published together overlap in time, so a watermark would drop rows if they were split
    across micro-batches.
    """
    return Namespace(**vars(args) | {"files_per_batch": None})


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the main job and the loader together, from raw messages to the store."""
    openers = {
        "order_lines": _stream_order_lines,
        "raw": open_topic,
        "totals": open_topic,
        "store": configured_store,
    }
    locations = {name: getattr(args, name) for name in openers}
    overrides = {
        name: openers[name](spark, location)
        for name, location in locations.items()
        if location
    }
    options = {
        name: getattr(args, name)
        for name in ("accepted", "length", "only_new", "backfill")
    }
    flow = SalesFlow.in_folder(spark, args.folder, **overrides, **options)
    if args.every:
        flow.run(args.every)
    else:
        flow.catch_up()


def _publish_new(spark: SparkSession, args: Namespace) -> None:
    """Publish order lines as purchase messages, processing each file once as it arrives."""
    order_lines_df = _stream_order_lines(spark, args.lines, args.files_per_batch)
    _run_stream(start_publisher, args, order_lines_df, open_topic(spark, args.topic))


def _totals(spark: SparkSession, args: Namespace) -> None:
    """Run the main job, which publishes running sales totals per minute."""
    topics = _open_source_topic(spark, args), open_topic(spark, args.output)
    options = {
        "only_new": args.only_new,
        "length": args.length,
        "accepted": args.accepted,
    }
    _run_stream(
        totals.start_minute_totals,
        args,
        *topics,
        extra=[*map(expr, args.extra)],
        **options,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Run the loader, which appends minute totals from a topic to the store."""
    tables = configured_store(spark, args.store), open_quarantine(
        spark, args.quarantine
    )
    _run_stream(loader.start_loader, args, _open_source_topic(spark, args), *tables)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy a store into a new one, such as table:shop.minutes, and go on loading that."""
    old_store_df = configured_store(
        spark, require_existing_path(spark, args.old_store)
    ).read()
    tables = configured_store(spark, args.store), open_quarantine(
        spark, args.quarantine
    )
    _run_stream(
        loader.start_migrated_loader,
        args,
        old_store_df,
        _open_source_topic(spark, args),
        *tables,
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert minute totals into the store, keeping one row per minute."""
    tables = open_parquet_store(spark, args.store), open_quarantine(
        spark, args.quarantine
    )
    _run_stream(
        loader.start_upserting_loader, args, _open_source_topic(spark, args), *tables
    )


def _roll_up(spark: SparkSession, args: Namespace) -> None:
    """Load minute totals and maintain hourly, daily and weekly sales rollups."""
    tables = open_parquet_store(spark, args.store), open_quarantine(
        spark, args.quarantine
    )
    rollups = open_rollups(spark, args.rollups)
    _run_stream(
        start_rolling_up_loader,
        args,
        _open_source_topic(spark, args),
        *tables,
        rollups=rollups,
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive valid sales from the raw topic and quarantine rejected messages."""
    tables = open_archive(spark, args.archive), open_quarantine(spark, args.quarantine)
    _run_stream(
        loader.start_archiver,
        args,
        _open_source_topic(spark, args),
        *tables,
        accepted=args.accepted,
    )


def _bounded_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish minute totals, using a watermark to limit late data."""
    options = {"lateness": args.lateness, "final_only": args.final_only}
    _run_publisher(start_bounded_totals, spark, _without_file_limit(args), **options)


def _sliding_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish sliding-window totals per payment type."""
    options = {"length": args.length, "step": args.step, "accepted": args.accepted}
    _run_publisher(totals.start_sliding_totals, spark, args, **options)


def _distinct_totals(spark: SparkSession, args: Namespace) -> None:
    """Publish minute totals over deduplicated purchases."""
    args = _without_file_limit(args) if args.horizon else args
    _run_publisher(totals.start_deduplicated_totals, spark, args, horizon=args.horizon)


def _top_product(spark: SparkSession, args: Namespace) -> None:
    """Publish minute totals with each minute's most ordered product."""
    _run_publisher(start_top_product_totals, spark, args, accepted=args.accepted)


def _buyer_estimates(spark: SparkSession, args: Namespace) -> None:
    """Publish approximate distinct buyer counts per hour."""
    _run_publisher(totals.start_buyer_estimates, spark, args)


def _feed_health(spark: SparkSession, args: Namespace) -> None:
    """Publish hourly message volume and validation failures for the raw topic."""
    _run_stream(
        start_feed_health,
        args,
        _open_source_topic(spark, args),
        open_topic(spark, args.output),
    )


def _track(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of buyer totals, sessions, velocity alerts, payment retries or spikes."""
    open_table, start = TRACKED_TABLES[args.kind]
    _run_stream(
        start, args, _stream_purchases(spark, args), open_table(spark, args.table)
    )


def _score_sales(spark: SparkSession, args: Namespace) -> None:
    """Score streaming sales for anomalies with a model fitted on the archive."""
    model = BuyingHabits.learn(
        filter_valid_purchases(read_archive(spark, args.archive))
    )
    table = screening.open_scored_purchases(spark, args.table)
    _run_stream(
        screening.start_screening, args, _open_source_topic(spark, args), model, table
    )

"""Backfill totals from a topic's backlog in one batch run, then stream new messages."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import encode_rows
from tillstream.operators.totals import to_store_schema, feed_totals
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, MINUTE_TOTALS_SCHEMA
from tillstream.session import cached
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.stores import Store
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import small_state_conf, start_writing


def start_backfilled_totals(
    source: Topic,
    output: Topic,
    store: Store,
    checkpoint: str,
    *,
    every: str | None = None,
    length: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> StreamingQuery:
    """Aggregate the backlog directly into the store, then run the totals job on new messages.

    The cutover position and backlog totals are persisted in the checkpoint. Restarts do not
    reprocess old messages, and late-arriving sales still update backfilled windows.
    """
    messages = source.read_backlog(checkpoint)
    backlog = open_backlog(messages.sparkSession, checkpoint)
    if not backlog.exists():
        backlog.append(
            feed_totals(messages, length, accepted), f"backfill-{uuid4().hex}"
        )
    store.create()
    store.append(to_store_schema(backlog.read()), backlog.last_label())

    def publish_batch(updates_df: DataFrame, label: str) -> bool:
        with cached(updates_df):
            return output.publish(
                encode_rows(add_backlog_totals(updates_df, backlog)), label
            )

    live_df = feed_totals(source.stream_new(checkpoint), length, accepted)
    with small_state_conf(messages.sparkSession):
        return start_writing(live_df, publish_batch, checkpoint, every)


def open_backlog(spark: SparkSession, checkpoint: str) -> DatePartitionedTable:
    """Open the totals table for messages predating the first run of the job at ``checkpoint``."""
    return DatePartitionedTable(
        spark, f"{checkpoint}/backlog", MINUTE_TOTALS_SCHEMA, "window_start"
    )


def add_backlog_totals(live_df: DataFrame, backlog: DatePartitionedTable) -> DataFrame:
    """Add backlog totals to each window's live totals, reading only matching date partitions."""
    backlog_df = backlog.read_days(backlog.days_of(live_df))
    backlog_df = backlog_df.select("window_start", struct("*").alias("earlier"))
    joined_df = live_df.join(backlog_df, "window_start", "left")
    sales = col("total_sales") + zeroifnull("earlier.total_sales")
    orders = col("total_orders") + zeroifnull("earlier.total_orders")
    product_id = least("top_product_id", "earlier.top_product_id")
    totals_df = joined_df.select(
        "window_start", sales, orders, sales / orders, product_id
    )
    return totals_df.toDF(*MINUTE_TOTALS_SCHEMA.names)

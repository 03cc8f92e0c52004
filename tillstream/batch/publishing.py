"""Batch jobs that publish messages to a topic."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.messages import encode_rows
from tillstream.operators.purchases import (
    decode_purchases,
    encode_purchases,
    price_order_lines,
)
from tillstream.operators.quality import correct_payment_types
from tillstream.operators.retries import exclude_retried
from tillstream.operators.totals import feed_totals
from tillstream.schemas import (
    ACCEPTED_PAYMENT_TYPES,
    ARCHIVED_PURCHASE_SCHEMA,
    MINUTE_TOTALS_SCHEMA,
    PURCHASE_FIELDS,
    record,
)
from tillstream.session import cached
from tillstream.sources.topics import Topic
from tillstream.streaming.backfill import open_backlog, add_backlog_totals

# Prefix of the main job's state schema: the window key, then its three built-in aggregates.
_MAIN_JOB_STATE = re.compile(
    r"struct<key:struct<window:struct<start:timestamp,end:timestamp>>,"
    r"value:struct<sum:double,count:bigint,min:int[,>]"
)


def publish_order_lines(
    order_lines: DataFrame, topic: Topic, label: str | None = None
) -> None:
    """Publish one purchase message per order line, valid or not, from the executors."""
    topic.publish(encode_purchases(price_order_lines(order_lines)), label)


def backfill_totals(
    source: Topic,
    output: Topic,
    label: str | None = None,
    length: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> None:
    """Reprocess an entire raw topic and publish one final totals message per window."""
    output.publish(encode_rows(feed_totals(source.read(), length, accepted)), label)


def republish_totals_from_checkpoint(
    spark: SparkSession, checkpoint: str, output: Topic, label: str | None = None
) -> None:
    """Publish each minute's running totals from the main job's checkpoint without modifying it.

    This recovers a lost totals topic or store even after the raw messages have expired.
    """
    state_df = spark.read.load(checkpoint, "statestore")
    if not _MAIN_JOB_STATE.match(state_df.schema.simpleString()):
        raise ValueError(f"{checkpoint} is not a checkpoint of the main job")
    # Select state fields by position, since extra aggregates may also be named "sum".
    positional_schema = record(
        **{
            f"at_{n}": f.dataType
            for n, f in enumerate(state_df.schema["value"].dataType)
        }
    )
    sales, orders, product = (
        col("value").cast(positional_schema)[name]
        for name in positional_schema.names[:3]
    )
    totals_df = state_df.select(
        "key.window.start", sales, orders, sales / orders, product
    )
    totals_df = totals_df.toDF(*MINUTE_TOTALS_SCHEMA.names)
    backlog = open_backlog(spark, checkpoint)
    totals_df = (
        add_backlog_totals(totals_df, backlog) if backlog.exists() else totals_df
    )
    output.publish(encode_rows(totals_df), label)


def resend_corrected_purchases(
    rejected_df: DataFrame, purchases: DataFrame, topic: Topic, label: str | None = None
) -> None:
    """Correct and republish purchases quarantined only for a misspelt payment type.

    Rejected purchases are deduplicated, and those with a successful retry in ``purchases`` are
    skipped. To avoid publishing duplicates, process each range of the quarantine only once or
    reuse the same ``label``.
    """
    decoded_df = decode_purchases(rejected_df.filter(col("reason") == "bad_payment"))
    with cached(decoded_df.select(*ARCHIVED_PURCHASE_SCHEMA.names)) as bad_payment_df:
        unretried_df = exclude_retried(bad_payment_df, purchases).select(
            *PURCHASE_FIELDS
        )
        topic.publish(
            encode_purchases(correct_payment_types(unretried_df).distinct()), label
        )

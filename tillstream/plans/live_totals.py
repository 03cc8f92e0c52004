"""Streaming aggregations. Each processes its entire input and returns its published output."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.functions.clock import DAY
from tillstream.operators.messages import get_latest_by_key, parse_json_messages
from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.operators.quality import feed_health
from tillstream.operators.totals import compute_window_totals
from tillstream.plans import inputs
from tillstream.schemas import MINUTE_TOTALS_SCHEMA
from tillstream.sources.scratch import create_scratch_folder
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import totals, watermark
from tillstream.streaming.leaders import start_top_product_totals
from tillstream.streaming.monitoring import start_feed_health
from tillstream.streaming.replay import (
    IMMEDIATE_TRIGGER,
    Replay,
    assign_deliveries_by_cutoffs,
    assign_deliveries_by_interval,
)
from tillstream.streaming.runner import running, start_publishing

WEEKLY_DELIVERIES = (
    datetime(2024, 2, 23, 20, 1, 30, tzinfo=UTC),
    datetime(2024, 3, 1, 20, 1, 30, tzinfo=UTC),
    datetime(2024, 3, 8, 20, 1, 30, tzinfo=UTC),
)

_MEASURES_DDL = "total_sales DOUBLE, total_orders BIGINT, avg_order_value DOUBLE"
_MINUTE_TOTALS_DDL = f"window_start TIMESTAMP, {_MEASURES_DDL}"


def _output_and_checkpoint(spark: SparkSession) -> tuple[FolderTopic, str]:
    scratch_dir = create_scratch_folder(spark, "totals")
    return FolderTopic(spark, f"{scratch_dir}/topic"), f"{scratch_dir}/checkpoint"


def _build_replay(purchases: DataFrame, delivery_no: Column) -> Replay:
    required_columns = [
        "received_at",
        "transaction_time",
        "price",
        "total_amount",
        "payment_type",
    ]
    scratch_dir = create_scratch_folder(purchases.sparkSession, "replay")
    return Replay(purchases.select(*required_columns), delivery_no, scratch_dir)


def _replay_with_watermark(
    purchases: DataFrame, seconds: int, final_only: bool
) -> DataFrame:
    output, checkpoint = _output_and_checkpoint(purchases.sparkSession)
    replay = _build_replay(purchases, assign_deliveries_by_interval(seconds))
    options = {"every": IMMEDIATE_TRIGGER, "final_only": final_only}
    replay.feed(
        watermark.start_bounded_totals(replay.stream(), output, checkpoint, **options)
    )
    return output.read()


def stream_minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw topic by minute and return the latest published totals per window."""
    output, checkpoint = _output_and_checkpoint(spark)
    source = inputs.raw_topic(spark, data_dir)
    totals.start_minute_totals(source, output, checkpoint).awaitTermination()
    return get_latest_by_key(output.read(), MINUTE_TOTALS_SCHEMA, ["window_start"])


def stream_new_messages_only(
    spark: SparkSession, data_dir: str, started_at: datetime = inputs.SECOND_RUN_STARTS
) -> DataFrame:
    """Compute per-minute totals starting from the end of the topic, skipping its backlog."""
    output, checkpoint = _output_and_checkpoint(spark)
    messages = inputs.raw_topic(spark, data_dir).read()
    source = FolderTopic(spark, create_scratch_folder(spark, "raw-topic"))
    source.publish(messages.filter(col("received_at") < started_at))
    query = totals.start_minute_totals(
        source, output, checkpoint, every=IMMEDIATE_TRIGGER, only_new=True
    )
    with running(query):
        source.publish(messages.filter(col("received_at") >= started_at))
        query.processAllAvailable()
    return get_latest_by_key(output.read(), MINUTE_TOTALS_SCHEMA, ["window_start"])


NEW_MESSAGE_TOTALS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL},
    min(product_id) AS top_product_id
FROM feed_sales WHERE received_at >= TIMESTAMP '2024-03-01 20:01:30' GROUP BY 1
"""


def stream_revision_log(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = WEEKLY_DELIVERIES
) -> DataFrame:
    """Replay the archive in batches split at ``cuts`` and return each batch's revisions."""
    output, checkpoint = _output_and_checkpoint(spark)
    replay = _build_replay(
        inputs.read_archived_purchases(spark, data_dir),
        assign_deliveries_by_cutoffs(cuts),
    )
    max_delivery_no = F.max("delivery_no").alias("delivery_no")
    revisions = compute_window_totals(
        filter_valid_purchases(replay.stream()), extra=[max_delivery_no]
    )
    replay.feed(start_publishing(revisions, output, checkpoint, IMMEDIATE_TRIGGER))
    return parse_json_messages(
        output.read().select("value"), f"delivery_no INT, {_MINUTE_TOTALS_DDL}"
    ).drop("value")


REVISION_LOG_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
changes AS (
    SELECT 1 + (received_at >= TIMESTAMP '2024-02-23 20:01:30')::INT
            + (received_at >= TIMESTAMP '2024-03-01 20:01:30')::INT
            + (received_at >= TIMESTAMP '2024-03-08 20:01:30')::INT AS delivery_no,
        date_trunc('minute', transaction_time) AS window_start,
        sum(total_amount) AS amount, count(*) AS orders
    FROM sales GROUP BY 1, 2
)
SELECT delivery_no, window_start, sum(amount) OVER so_far AS total_sales,
    (sum(orders) OVER so_far)::BIGINT AS total_orders,
    total_sales / total_orders AS avg_order_value
FROM changes WINDOW so_far AS (PARTITION BY window_start ORDER BY delivery_no)
"""


def stream_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's totals and most ordered product from the raw topic."""
    output, checkpoint = _output_and_checkpoint(spark)
    purchases = decode_purchases(inputs.raw_topic(spark, data_dir).stream())
    start_top_product_totals(purchases, output, checkpoint).awaitTermination()
    return get_latest_by_key(output.read(), MINUTE_TOTALS_SCHEMA, ["window_start"])


TOP_PRODUCT_TOTALS_SQL = f"""
WITH {inputs.FEED_SQL},
counted AS (
    SELECT *, date_trunc('minute', transaction_time) AS window_start,
        count(product_id) OVER (PARTITION BY window_start, product_id) AS product_orders
    FROM feed_sales
)
SELECT window_start, {inputs.SALES_MEASURES_SQL},
    first(product_id ORDER BY product_orders DESC, product_id) AS top_product_id
FROM counted GROUP BY 1
"""


def stream_watermarked_sales(
    spark: SparkSession,
    data_dir: str,
    delivery_seconds: int = DAY,
    report: str | None = None,
) -> DataFrame:
    """Replay the archive by arrival interval with a two-minute watermark; report dropped rows."""
    purchases = inputs.read_archived_purchases(spark, data_dir)
    published = _replay_with_watermark(purchases, delivery_seconds, final_only=False)
    minute_totals = get_latest_by_key(published, _MINUTE_TOTALS_DDL, ["window_start"])
    report_dir = report or create_scratch_folder(spark, "report")
    watermark.report_late_rows(purchases, minute_totals, f"{report_dir}/late")
    return minute_totals


# Lower and upper bounds on the totals under a two-minute watermark, regardless of batching.
WATERMARK_BOUNDS_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
eligible AS (
    SELECT total_amount, date_trunc('minute', transaction_time) AS window_start,
        coalesce(max(transaction_time) OVER earlier >= window_start + INTERVAL 3 MINUTE, false)
            AS late
    FROM sales WHERE transaction_time <= received_at
    WINDOW earlier AS (
        ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, count(*) FILTER (NOT late) AS least_orders, count(*) AS most_orders,
    coalesce(sum(total_amount) FILTER (NOT late), 0) AS least_sales,
    sum(total_amount) AS most_sales
FROM eligible GROUP BY 1
"""


def stream_final_minute_sales(
    spark: SparkSession,
    data_dir: str,
    delivery_seconds: int = DAY,
    report: str | None = None,
) -> DataFrame:
    """Publish each window once, when the watermark passes; report late sales and open windows."""
    purchases = inputs.read_archived_purchases(spark, data_dir)
    published = _replay_with_watermark(purchases, delivery_seconds, final_only=True)
    minute_totals = parse_json_messages(
        published.select("value"), _MINUTE_TOTALS_DDL
    ).drop("value")
    watermark.report_unpublished(
        purchases, minute_totals, report or create_scratch_folder(spark, "report")
    )
    return minute_totals


# With daily batches, a sale is late if the watermark from earlier days has closed its window.
CLOSED_MINUTES_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
delivered AS (
    SELECT total_amount, date_trunc('minute', transaction_time) AS window_start,
        window_start + INTERVAL 3 MINUTE AS closing_time, max(transaction_time) OVER () AS newest,
        max(transaction_time) OVER earlier_days AS newest_before
    FROM sales WHERE transaction_time <= received_at
    WINDOW earlier_days AS (
        ORDER BY received_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT window_start, {inputs.SALES_MEASURES_SQL}
FROM delivered WHERE closing_time <= newest AND (closing_time <= newest_before) IS NOT TRUE
GROUP BY 1
"""


def stream_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by payment type over five-minute windows that slide every minute."""
    output, checkpoint = _output_and_checkpoint(spark)
    purchases = inputs.read_purchase_stream(spark, data_dir)
    totals.start_sliding_totals(purchases, output, checkpoint).awaitTermination()
    schema = f"window_start TIMESTAMP, window_end TIMESTAMP, payment_type STRING, {_MEASURES_DDL}"
    return get_latest_by_key(output.read(), schema, ["window_start", "payment_type"])


SLIDING_TOTALS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT date_trunc('minute', transaction_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, payment_type, {inputs.SALES_MEASURES_SQL}
FROM (SELECT *, unnest(range(5)) AS back FROM sales) GROUP BY 1, 3
"""


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent purchases and compute per-minute totals."""
    output, checkpoint = _output_and_checkpoint(spark)
    purchases = inputs.read_purchase_stream(spark, data_dir)
    totals.start_deduplicated_totals(purchases, output, checkpoint).awaitTermination()
    return get_latest_by_key(output.read(), _MINUTE_TOTALS_DDL, ["window_start"])


DEDUPLICATED_TOTALS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL}
FROM (SELECT DISTINCT {inputs.PURCHASE_FIELDS_SQL} FROM sales) GROUP BY 1
"""


def stream_approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order counts and approximate distinct buyer counts from the raw topic."""
    output, checkpoint = _output_and_checkpoint(spark)
    purchases = decode_purchases(inputs.raw_topic(spark, data_dir).stream())
    totals.start_buyer_estimates(purchases, output, checkpoint).awaitTermination()
    schema = "hour_start TIMESTAMP, total_orders BIGINT, buyers BIGINT"
    return get_latest_by_key(output.read(), schema, ["hour_start"])


EXACT_HOURLY_BUYERS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('hour', transaction_time) AS hour_start, count(*) AS total_orders,
    count(DISTINCT user_id) AS buyers
FROM feed_sales GROUP BY 1
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the raw topic's messages and validation failures per hour."""
    output, checkpoint = _output_and_checkpoint(spark)
    source = inputs.raw_topic(spark, data_dir)
    start_feed_health(source, output, checkpoint).awaitTermination()
    return get_latest_by_key(
        output.read(), feed_health(source.read()).schema, ["hour_start"]
    )

"""Streaming ingestion jobs. Each consumes an entire topic and returns the stored results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstream.functions.clock import utc_date
from tillstream.operators.revisions import current_minutes, classify_upsert_outcomes
from tillstream.plans import inputs
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES
from tillstream.sources.scratch import create_scratch_folder
from tillstream.sources.stores import open_archive, open_quarantine, open_parquet_store
from tillstream.streaming.flow import SalesFlow
from tillstream.streaming.loader import (
    start_archiver,
    start_loader,
    start_upserting_loader,
)
from tillstream.streaming.rollups import open_rollups, start_rolling_up_loader


def stream_load_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals topic into the store and return all stored revisions."""
    scratch_dir = create_scratch_folder(spark, "loader")
    store = open_parquet_store(spark, f"{scratch_dir}/store")
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    source = inputs.totals_topic(spark, data_dir)
    start_loader(
        source, store, quarantine, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return store.read()


LOADED_REVISIONS_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}
SELECT * EXCLUDE (message_id, received_at) FROM loadable
"""


def stream_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw topic, load the totals and return each minute's current revision."""
    source = inputs.raw_topic(spark, data_dir)
    pipeline = SalesFlow.in_folder(
        spark, create_scratch_folder(spark, "flow"), raw=source
    )
    pipeline.catch_up()
    return pipeline.current_minutes()


STORED_FEED_TOTALS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('minute', transaction_time) AS order_date, {inputs.SALES_MEASURES_SQL},
    min(product_id)::VARCHAR AS top_product
FROM feed_sales GROUP BY 1
"""


def backfill_then_go_live(
    spark: SparkSession,
    data_dir: str,
    live_from: datetime = inputs.SECOND_RUN_STARTS,
    length: str = "5 minutes",
    accepted: Sequence[str] = (*ACCEPTED_PAYMENT_TYPES, "voucher"),
) -> DataFrame:
    """Backfill the store, stream later messages and return totals with backfilled order counts."""
    options = {"length": length, "accepted": accepted, "backfill": True}
    pipeline = SalesFlow.in_folder(
        spark, create_scratch_folder(spark, "flow"), **options
    )
    messages = inputs.raw_topic(spark, data_dir).read()
    for arrival_filter in (
        col("received_at") < live_from,
        col("received_at") >= live_from,
    ):
        pipeline.raw.publish(messages.filter(arrival_filter))
        pipeline.catch_up()
    backlog = pipeline.backlog_totals(spark).select("window_start", "total_orders")
    backlog = backlog.toDF("order_date", "backlog_orders")
    return (
        pipeline.current_minutes()
        .join(backlog, "order_date", "left")
        .fillna({"backlog_orders": 0})
    )


BACKFILLED_WINDOWS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT time_bucket(INTERVAL 5 MINUTE, transaction_time) AS order_date, {inputs.SALES_MEASURES_SQL},
    min(product_id)::VARCHAR AS top_product,
    count(*) FILTER (received_at < TIMESTAMP '2024-03-01 20:01:30') AS backlog_orders
FROM feed WHERE price_ok AND total_ok AND time_ok AND (payment_ok OR payment_type = 'voucher')
GROUP BY 1
"""


def order_lines_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, aggregate and load the order lines, then return each minute's current revision."""
    order_lines = inputs.order_lines(spark, data_dir).stream()
    pipeline = SalesFlow.in_folder(
        spark, create_scratch_folder(spark, "flow"), order_lines=order_lines
    )
    pipeline.catch_up()
    return pipeline.current_minutes()


STORED_LINE_TOTALS_SQL = f"""
WITH {inputs.ORDER_LINES_SQL}
SELECT date_trunc('minute', transaction_time) AS order_date, {inputs.SALES_MEASURES_SQL},
    min(product_id)::VARCHAR AS top_product
FROM line_sales GROUP BY 1
"""


def stream_upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the totals topic into a store keyed by minute and return each row with its outcome."""
    scratch_dir = create_scratch_folder(spark, "upsert")
    store = open_parquet_store(spark, f"{scratch_dir}/store")
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    store.append(current_minutes(inputs.read_stored_revisions(spark, data_dir)))
    initial_snapshot = store.read()
    source = inputs.totals_topic(spark, data_dir)
    start_upserting_loader(
        source, store, quarantine, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return classify_upsert_outcomes(initial_snapshot, store.read())


UPSERTED_STORE_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}, {inputs.STORE_SQL},
offers AS (
    SELECT *, true AS was_stored FROM current_store
    UNION ALL SELECT * EXCLUDE (message_id, received_at), false FROM loadable
)
SELECT * EXCLUDE (was_stored), CASE
    WHEN was_stored THEN 'unchanged'
    WHEN bool_or(was_stored) OVER (PARTITION BY order_date) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM offers
QUALIFY row_number() OVER ({inputs.REVISION_WINDOW_SQL}, was_stored DESC) = 1
"""


def stream_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly, daily and weekly sales rollups while loading the totals topic."""
    scratch_dir = create_scratch_folder(spark, "rollups")
    store = open_parquet_store(spark, f"{scratch_dir}/store")
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    rollups = open_rollups(spark, f"{scratch_dir}/rollups")
    source = inputs.totals_topic(spark, data_dir)
    checkpoint = f"{scratch_dir}/checkpoint"
    query = start_rolling_up_loader(
        source, store, quarantine, checkpoint, rollups=rollups
    )
    query.awaitTermination()
    return rollups.read()


LOADED_ROLLUP_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL},
minutes AS (SELECT * FROM loadable QUALIFY row_number() OVER ({inputs.REVISION_WINDOW_SQL}) = 1)
SELECT grain, date_trunc(grain, order_date) AS period_start, count(*) AS minute_count,
    sum(total_sales) AS total_sales, try_cast(sum(total_orders) AS BIGINT) AS total_orders,
    sum(total_sales) / nullif(sum(total_orders), 0) AS avg_order_value
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM minutes) GROUP BY 1, 2
"""


def stream_archive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw messages to the archive or quarantine and return daily totals per destination."""
    scratch_dir = create_scratch_folder(spark, "archiver")
    archive = open_archive(spark, f"{scratch_dir}/archive")
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    source = inputs.raw_topic(spark, data_dir)
    start_archiver(
        source, archive, quarantine, f"{scratch_dir}/checkpoint"
    ).awaitTermination()

    archived, quarantined = (
        table.read().withColumns(
            {"destination": lit(name), "day_date": utc_date(table.time_column)}
        )
        for name, table in (("archive", archive), ("quarantine", quarantine))
    )
    return (
        archived.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("destination", "day_date")
        .agg(count("*").alias("messages"), F.sum("total_amount").alias("total_sales"))
    )


ARCHIVED_COUNTS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT if(is_sale, 'archive', 'quarantine') AS destination,
    if(is_sale, transaction_time, received_at)::DATE AS day_date,
    count(*) AS messages, sum(total_amount) FILTER (is_sale) AS total_sales
FROM feed GROUP BY 1, 2
"""

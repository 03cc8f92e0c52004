"""Batch jobs for the raw and totals topics: publishing, decoding, backfilling and quarantining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.batch.publishing import (
    backfill_totals,
    publish_order_lines,
    resend_corrected_purchases,
)
from tillstream.batch.upkeep import merge_into_archive, reload_rejected_totals
from tillstream.functions.parsing import decode_utf8
from tillstream.operators.conform import conform_totals
from tillstream.operators.messages import (
    get_earliest_messages,
    filter_valid_messages,
    rejected,
    parse_json_messages,
    clear_valid_payloads,
)
from tillstream.operators.purchases import (
    nullify_overflows,
    classify_messages,
    decode_purchases,
    parse_raw_purchases,
)
from tillstream.plans import inputs
from tillstream.schemas import MINUTE_TOTALS_SCHEMA, PURCHASE_FIELDS
from tillstream.session import cached
from tillstream.sources.scratch import create_scratch_folder
from tillstream.sources.stores import open_archive, open_quarantine, open_parquet_store
from tillstream.sources.topics import FolderTopic


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order lines as purchase messages and return the published messages."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "raw-topic"))
    publish_order_lines(inputs.order_lines(spark, data_dir).read(), topic)
    return parse_raw_purchases(topic.read().select(col("value").cast("string")))


PUBLISHED_FIELDS_SQL = f"""
WITH {inputs.ORDER_LINES_SQL}
SELECT * REPLACE (strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS transaction_time)
FROM priced_lines
"""


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed purchases without validation; unparseable fields are null."""
    purchases = nullify_overflows(
        decode_purchases(inputs.raw_topic(spark, data_dir).read())
    )
    return purchases.select("message_id", *PURCHASE_FIELDS)


DECODED_PURCHASES_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT message_id, {inputs.PURCHASE_FIELDS_SQL} FROM feed
"""


def backfill_aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw topic in one batch and return the published messages, one per minute."""
    output_topic = FolderTopic(spark, create_scratch_folder(spark, "totals-topic"))
    backfill_totals(inputs.raw_topic(spark, data_dir), output_topic)
    published = parse_json_messages(output_topic.read(), MINUTE_TOTALS_SCHEMA)
    return published.select(*MINUTE_TOTALS_SCHEMA.names, col("value").cast("string"))


FEED_TOTALS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL},
    min(product_id) AS top_product_id
FROM feed_sales GROUP BY 1
"""


def topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five messages of each topic to check that data is flowing."""
    raw = get_earliest_messages(inputs.raw_topic(spark, data_dir).read())
    totals = get_earliest_messages(inputs.totals_topic(spark, data_dir).read())
    return raw.select(lit("raw_messages").alias("topic"), "*").union(
        totals.select(lit("agg_messages"), "*")
    )


TOPIC_PREVIEW_SQL = """
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY received_at, message_id))::INT AS arrival_no,
    message_id, octet_length(value)::INT AS byte_count, try(decode(value)) AS value_text
FROM (
    SELECT 'raw_messages' AS topic, * FROM raw_messages
    UNION ALL SELECT 'agg_messages', * FROM agg_messages
)
QUALIFY arrival_no <= 5
"""


def _quarantine_rejects(classified: DataFrame) -> DataFrame:
    spark = classified.sparkSession
    quarantine = open_quarantine(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append(rejected(classified))
    return quarantine.read()


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw messages that fail validation and return their IDs and rejection reasons."""
    classified = classify_messages(inputs.raw_topic(spark, data_dir).read())
    return _quarantine_rejects(classified).select("message_id", "reason")


REJECTED_PURCHASES_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT message_id, CASE
    WHEN NOT is_object THEN 'malformed'
    WHEN NOT price_ok THEN 'bad_price'
    WHEN NOT total_ok THEN 'bad_total'
    WHEN NOT payment_ok THEN 'bad_payment'
    ELSE 'bad_time' END AS reason
FROM feed WHERE NOT is_sale
"""


def resend_corrected_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, republish and return purchases quarantined for a misspelled payment type."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "raw-topic"))
    messages = classify_messages(inputs.raw_topic(spark, data_dir).read())
    with cached(clear_valid_payloads(messages)) as classified:
        resend_corrected_purchases(
            _quarantine_rejects(classified), filter_valid_messages(classified), topic
        )
    return decode_purchases(topic.read()).select(*PURCHASE_FIELDS)


# Purchases that failed only the payment type check and were not successfully retried.
LOST_PAYMENTS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT {inputs.PURCHASE_FIELDS_SQL}
FROM feed ANTI JOIN feed_sales AS retry
    ON retry.user_id = feed.user_id AND retry.product_id = feed.product_id
    AND retry.transaction_time > feed.transaction_time
    AND retry.transaction_time <= feed.transaction_time + INTERVAL 300 SECOND
WHERE price_ok AND total_ok AND time_ok AND NOT payment_ok
"""


def aggregate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid totals messages and return their IDs, rejection reasons and payloads."""
    classified = conform_totals(inputs.totals_topic(spark, data_dir).read())
    payload = decode_utf8(col("value")).alias("payload")
    return _quarantine_rejects(classified).select("message_id", "reason", payload)


REJECTED_TOTALS_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}
SELECT message_id, reason, payload FROM judged_totals WHERE reason IS NOT NULL
"""


def reload_mistimed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess totals quarantined for their timestamp format and return the stored rows."""
    rejects = _quarantine_rejects(
        conform_totals(inputs.totals_topic(spark, data_dir).read())
    )
    store = open_parquet_store(spark, create_scratch_folder(spark, "store"))
    reload_rejected_totals(rejects, store, "reloaded")
    return store.read()


RELOADED_TOTALS_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL},
mistimed AS (
    SELECT *, sent_start AS sent_time, {inputs.TIME_PARTS_SQL}
    FROM judged_totals WHERE reason = 'bad_timestamp' AND sent_start LIKE '%:%'
),
retimed AS (
    SELECT date_trunc('second', {inputs.EVENT_TIME_SQL}) AS order_date,
        total_sales, total_orders, avg_order_value, top_product
    FROM mistimed
)
SELECT * FROM retimed
WHERE order_date IS NOT NULL AND total_orders >= 0
    AND isfinite(total_sales) AND isfinite(avg_order_value)
"""


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw topic into a copy of the archive and return the newly inserted sales."""
    archive = open_archive(spark, create_scratch_folder(spark, "archive"))
    archive.append(inputs.read_archived_purchases(spark, data_dir))
    return merge_into_archive(inputs.raw_topic(spark, data_dir).read(), archive)


UNARCHIVED_SALES_SQL = f"""
WITH {inputs.FEED_SQL}, {inputs.ARCHIVE_SQL},
offered AS (SELECT *, struct_pack({inputs.PURCHASE_FIELDS_SQL}) AS purchase FROM feed_sales),
held AS (SELECT struct_pack({inputs.PURCHASE_FIELDS_SQL}) AS purchase FROM purchases)
SELECT message_id, received_at, {inputs.PURCHASE_FIELDS_SQL}
FROM offered ANTI JOIN held ON offered.purchase IS NOT DISTINCT FROM held.purchase
QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY received_at, message_id) = 1
"""

"""Input readers for a data directory, and the SQL fragments shared by the plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.purchases import filter_valid_purchases
from tillstream.schemas import (
    ARCHIVED_PURCHASE_SCHEMA,
    ORDER_LINE_SCHEMA,
    STORED_MINUTE_SCHEMA,
)
from tillstream.sources.tables import ParquetTable
from tillstream.sources.topics import ExportedTopic

# Cutoff for plans that split the feed into two runs. It falls mid-minute so one window spans both.
SECOND_RUN_STARTS = datetime(2024, 3, 1, 20, 1, 30, tzinfo=UTC)


def _archive_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{data_dir}/transactions.parquet", ARCHIVED_PURCHASE_SCHEMA
    )


def read_archived_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded, unvalidated purchases."""
    return _archive_table(spark, data_dir).read()


def read_archived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived sales, i.e. the purchases that pass validation."""
    return filter_valid_purchases(read_archived_purchases(spark, data_dir))


def read_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase archive as a streaming DataFrame."""
    return _archive_table(spark, data_dir).stream()


def order_lines(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Return the table of order lines, i.e. purchases that have not been published yet."""
    return ParquetTable(spark, f"{data_dir}/order_lines.parquet", ORDER_LINE_SCHEMA)


def read_stored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all revisions from the append-only store of per-minute totals."""
    return ParquetTable(
        spark, f"{data_dir}/stored_minutes.parquet", STORED_MINUTE_SCHEMA
    ).read()


def read_historical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid purchases from the historical archive."""
    path = f"{data_dir}/past_transactions.parquet"
    return filter_valid_purchases(
        ParquetTable(spark, path, ARCHIVED_PURCHASE_SCHEMA).read()
    )


def read_historical_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored revisions loaded from the same feed as the historical archive."""
    return ParquetTable(
        spark, f"{data_dir}/past_minutes.parquet", STORED_MINUTE_SCHEMA
    ).read()


def raw_topic(spark: SparkSession, data_dir: str) -> ExportedTopic:
    """Return the exported topic of raw purchase messages."""
    return ExportedTopic(spark, f"{data_dir}/raw_messages.parquet")


def totals_topic(spark: SparkSession, data_dir: str) -> ExportedTopic:
    """Return the exported topic of per-minute totals."""
    return ExportedTopic(spark, f"{data_dir}/agg_messages.parquet")


PURCHASE_CHECKS_SQL = """
    coalesce(isfinite(price) AND price >= 0, false) AS price_ok,
    coalesce(isfinite(total_amount) AND total_amount >= 0, false) AS total_ok,
    coalesce(payment_type IN ('کارت اعتباری', 'اینترنت', 'POS'), false) AS payment_ok,
    transaction_time IS NOT NULL AS time_ok,
    price_ok AND total_ok AND payment_ok AND time_ok AS is_sale
"""

PURCHASE_FIELDS_SQL = """
    order_id, user_id, product_id, quantity, price, total_amount, payment_type, transaction_time
"""

# Defines the `purchases` and `sales` CTEs over the archive.
ARCHIVE_SQL = f"""
archive AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(received_at)) AS received_at,
        make_timestamp(epoch_us(transaction_time)) AS transaction_time)
    FROM transactions
),
purchases AS (SELECT *, {PURCHASE_CHECKS_SQL} FROM archive),
sales AS (SELECT *, transaction_time::DATE AS sale_date FROM purchases WHERE is_sale)
"""

# Parses the `sent_time` string into `time_parts`, which EVENT_TIME_SQL converts to a timestamp.
TIME_PARTS_SQL = r"""
regexp_extract(
    sent_time,
    '^(\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):(\d\d))?$',
    ['clock', 'sign', 'hours', 'minutes']) AS time_parts
"""

EVENT_TIME_SQL = """
try_cast(time_parts.clock AS TIMESTAMP) - to_minutes(coalesce(
    try_cast(time_parts.sign || time_parts.hours AS INTEGER) * 60
        + try_cast(time_parts.sign || time_parts.minutes AS INTEGER),
    0))
"""

# Defines the `feed` and `feed_sales` CTEs over the raw topic.
FEED_SQL = rf"""
raw_objects AS (
    SELECT *, CASE WHEN json_valid(sent) AND regexp_matches(sent, '^\s*\{{') THEN sent END AS body,
        body ->> 'transaction_time' AS sent_time
    FROM (SELECT *, try(decode(value)) AS sent FROM raw_messages)
),
raw_times AS (SELECT *, {TIME_PARTS_SQL} FROM raw_objects),
decoded AS (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, value,
        body IS NOT NULL AS is_object,
        CASE WHEN json_type(body, 'order_id') LIKE '%INT'
            THEN try_cast(body ->> 'order_id' AS BIGINT) END AS order_id,
        CASE WHEN json_type(body, 'user_id') LIKE '%INT'
            THEN try_cast(body ->> 'user_id' AS INTEGER) END AS user_id,
        CASE WHEN json_type(body, 'product_id') LIKE '%INT'
            THEN try_cast(body ->> 'product_id' AS INTEGER) END AS product_id,
        CASE WHEN json_type(body, 'quantity') LIKE '%INT'
            THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(body, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'price' AS DOUBLE) END AS price,
        CASE WHEN json_type(body, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'total_amount' AS DOUBLE) END AS total_amount,
        body ->> 'payment_type' AS payment_type,
        {EVENT_TIME_SQL} AS transaction_time
    FROM raw_times
),
feed AS (SELECT *, {PURCHASE_CHECKS_SQL} FROM decoded),
feed_sales AS (SELECT * FROM feed WHERE is_sale)
"""

# Defines the `judged_totals` and `loadable` CTEs over the totals topic.
TOTALS_TOPIC_SQL = r"""
total_texts AS (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at,
        try(decode(value)) AS payload, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM agg_messages
),
sent_totals AS (
    SELECT *, body ->> '$.window_start' AS sent_start, body ->> '$.total_sales' AS sent_sales,
        body ->> '$.total_orders' AS sent_orders, body ->> '$.avg_order_value' AS sent_average,
        '-?\d+(\.\d+)?([eE][+-]?\d+)?' AS a_number
    FROM total_texts
),
typed_totals AS (
    SELECT *,
        CASE WHEN regexp_full_match(sent_start,
            '\d{4}-\d\d?-\d\d?(T\d\d?:\d\d?:\d\d?\.\d{1,6}Z| \d\d?:\d\d?:\d\d?)')
            THEN try_strptime(replace(split_part(sent_start, '.', 1), 'T', ' '),
                '%Y-%m-%d %H:%M:%S') END AS order_date,
        CASE WHEN regexp_full_match(sent_sales, a_number)
            THEN try_cast(sent_sales AS DOUBLE) END AS total_sales,
        CASE WHEN regexp_full_match(sent_orders, '-?\d+') THEN try_cast(sent_orders AS BIGINT)
            WHEN json_type(body, '$.total_orders') = 'DOUBLE'
            THEN try_cast(floor(try_cast(sent_orders AS DOUBLE)) AS BIGINT) END AS total_orders,
        CASE WHEN regexp_full_match(sent_average, a_number)
            THEN try_cast(sent_average AS DOUBLE) END AS avg_order_value,
        coalesce(body ->> '$.top_product', body ->> '$.top_product_id') AS top_product
    FROM sent_totals
),
judged_totals AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'malformed_json'
        WHEN sent_start || sent_sales || sent_orders || sent_average IS NULL THEN 'missing_field'
        WHEN order_date IS NULL THEN 'bad_timestamp'
        WHEN (isfinite(total_sales) AND isfinite(avg_order_value) AND total_orders >= 0)
            IS NOT TRUE THEN 'bad_number' END AS reason
    FROM typed_totals
),
loadable AS (
    SELECT message_id, received_at,
        order_date, total_sales, total_orders, avg_order_value, top_product
    FROM judged_totals WHERE reason IS NULL
)
"""

REVISION_WINDOW_SQL = """
    PARTITION BY order_date
    ORDER BY total_orders DESC, total_sales DESC, avg_order_value DESC, top_product DESC NULLS LAST
"""

# Defines the `store` and `current_store` CTEs.
STORE_SQL = f"""
store AS (
    SELECT * REPLACE (make_timestamp(epoch_us(order_date)) AS order_date) FROM stored_minutes
),
current_store AS (SELECT * FROM store QUALIFY row_number() OVER ({REVISION_WINDOW_SQL}) = 1)
"""

# Defines the `priced_lines` and `line_sales` CTEs over the order lines.
ORDER_LINES_SQL = f"""
priced_lines AS (
    SELECT order_id, user_id, product_id, quantity, cents::DOUBLE AS price,
        (quantity * cents)::DOUBLE AS total_amount, payment_type,
        date_trunc('second', make_timestamp(epoch_us(created_at))) AS transaction_time
    FROM (SELECT *, try_cast(price::VARCHAR AS DECIMAL(26, 2)) AS cents FROM order_lines)
),
line_sales AS (SELECT *, {PURCHASE_CHECKS_SQL} FROM priced_lines WHERE is_sale)
"""

SALES_MEASURES_SQL = """
    sum(total_amount) AS total_sales, count(*) AS total_orders,
    sum(total_amount) / count(*) AS avg_order_value
"""

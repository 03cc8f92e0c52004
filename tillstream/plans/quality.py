"""Data quality reports for the feed: invalid fields, duplicates, schema drift and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators import duplicates, lateness, quality
from tillstream.plans import inputs


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw topic's hourly volume, failures per check and share of valid messages."""
    return quality.feed_health(inputs.raw_topic(spark, data_dir).read())


FEED_HEALTH_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    count(*) FILTER (NOT is_object) AS malformed,
    count(*) FILTER (is_object AND NOT price_ok) AS bad_price,
    count(*) FILTER (is_object AND NOT total_ok) AS bad_total,
    count(*) FILTER (is_object AND NOT payment_ok) AS bad_payment,
    count(*) FILTER (is_object AND NOT time_ok) AS bad_time,
    count(*) FILTER (is_sale) AS valid_messages, valid_messages / messages AS valid_share
FROM feed GROUP BY 1
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types seen on each topic to detect drift, such as renamed fields."""
    raw_fields = quality.build_field_inventory(inputs.raw_topic(spark, data_dir).read())
    totals_fields = quality.build_field_inventory(
        inputs.totals_topic(spark, data_dir).read()
    )
    return raw_fields.select(lit("raw_messages").alias("topic"), "*").union(
        totals_fields.select(lit("agg_messages"), "*")
    )


FIELD_INVENTORY_SQL = r"""
WITH objects AS (
    SELECT topic, make_timestamp(epoch_us(received_at)) AS received_at,
        try(decode(value)) AS sent,
        CASE WHEN json_valid(sent) AND regexp_matches(sent, '^\s*\{') THEN sent END AS body
    FROM (
        SELECT 'raw_messages' AS topic, * FROM raw_messages
        UNION ALL SELECT 'agg_messages', * FROM agg_messages
    )
),
members AS (
    SELECT topic, received_at, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM objects
)
SELECT topic, field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY 1, 2, 3
"""


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive field: null, non-finite and distinct counts, plus min and max."""
    return quality.profile_fields(inputs.read_archived_purchases(spark, data_dir))


_PROFILE_MEASURES = {
    "order_id": "order_id",
    "user_id": "user_id",
    "product_id": "product_id",
    "quantity": "quantity",
    "price": "price",
    "total_amount": "total_amount",
    "payment_type": "length(payment_type)",
    "transaction_time": "floor(epoch_us(transaction_time) / 1e6)",
}

FIELD_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS field_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER (NOT isfinite(measure)) AS non_finite_count,
        count(DISTINCT {name}) FILTER (isfinite(measure)) AS distinct_count,
        min(measure) FILTER (isfinite(measure)) AS min_value,
        max(measure) FILTER (isfinite(measure)) AS max_value
    FROM (SELECT {name}, ({measure})::DOUBLE AS measure FROM transactions)
    """ for name, measure in _PROFILE_MEASURES.items())


def payment_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lost sales per unaccepted payment type and identify misspelled types."""
    return quality.summarize_unaccepted_payment_types(
        inputs.read_archived_purchases(spark, data_dir)
    )


UNACCEPTED_PAYMENT_LOSSES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT payment_type, count(*) AS row_count,
    coalesce(sum(total_amount) FILTER (price_ok AND total_ok AND time_ok), 0) AS lost_sales
FROM purchases WHERE NOT payment_ok GROUP BY 1
"""


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose total differs from quantity * price, which the main job does not check."""
    return quality.find_line_total_mismatches(
        inputs.read_archived_sales(spark, data_dir)
    )


LINE_TOTAL_MISMATCHES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT message_id, order_id, quantity, price, total_amount, quantity * price AS expected_total
FROM sales WHERE abs(total_amount - expected_total) > 0.005
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, for example due to unit errors."""
    return quality.find_price_outliers(inputs.read_archived_sales(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT message_id, product_id, price,
    quantile_disc(price, 0.5) OVER (PARTITION BY product_id) AS median_price,
    CASE WHEN price > median_price * 5 THEN 'high' WHEN price < median_price / 5 THEN 'low' END
        AS direction
FROM sales WHERE product_id IS NOT NULL AND price > 0 QUALIFY direction IS NOT NULL
"""


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping distinct purchases that share an order ID."""
    return duplicates.deduplicate_purchases(
        inputs.read_archived_purchases(spark, data_dir)
    )


DEDUPLICATED_PURCHASES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT *, count(*) OVER (PARTITION BY {inputs.PURCHASE_FIELDS_SQL}) AS copies
FROM archive
QUALIFY row_number() OVER (
    PARTITION BY {inputs.PURCHASE_FIELDS_SQL} ORDER BY received_at, message_id) = 1
"""


def resend_horizon_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates streaming deduplication could miss at six state retention horizons."""
    return duplicates.count_duplicates_beyond_horizons(
        inputs.read_archived_sales(spark, data_dir)
    )


DUPLICATES_BEYOND_HORIZON_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
waits AS (
    SELECT total_amount,
        received_at - min(received_at) OVER (PARTITION BY {inputs.PURCHASE_FIELDS_SQL}) AS waited
    FROM sales
)
SELECT horizon_seconds, count(waited) AS missed_copies,
    coalesce(sum(total_amount), 0) AS overcounted_sales
FROM (SELECT unnest([1, 10, 60, 600, 3600, 86400]) AS horizon_seconds)
LEFT JOIN waits ON waited > to_seconds(horizon_seconds)
GROUP BY 1
"""


def order_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs shared by multiple purchases because a producer's counter was reset."""
    return duplicates.find_reused_order_ids(
        inputs.read_archived_purchases(spark, data_dir)
    )


REUSED_ORDER_IDS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT order_id, count(*) AS messages, count(DISTINCT ({inputs.PURCHASE_FIELDS_SQL})) AS purchases,
    count(DISTINCT user_id) AS buyers,
    min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM archive WHERE order_id IS NOT NULL GROUP BY 1 HAVING purchases > 1
"""


def arrival_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and counts of late and early purchases."""
    return lateness.compute_daily_delays(
        inputs.read_archived_purchases(spark, data_dir)
    )


DAILY_DELAYS_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
delays AS (
    SELECT received_at::DATE AS arrival_date,
        floor((epoch_us(received_at) - epoch_us(transaction_time)) / 1000)::BIGINT AS delay
    FROM purchases WHERE time_ok
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (delay < 0) AS early_messages,
    count(*) FILTER (delay > 120000) AS late_messages,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM delays GROUP BY 1
"""


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orders and sales that would be dropped at each of six watermark thresholds."""
    return lateness.compute_loss_by_threshold(
        inputs.read_archived_sales(spark, data_dir)
    )


LOSS_BY_THRESHOLD_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
clocked AS (
    SELECT total_amount, date_trunc('minute', transaction_time) AS minute_start,
        max(transaction_time) OVER (
            ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
    FROM sales WHERE transaction_time <= received_at
)
SELECT limit_seconds, count(minute_start) AS lost_orders,
    coalesce(sum(total_amount), 0) AS lost_sales, count(DISTINCT minute_start) AS minutes_affected
FROM (SELECT unnest([0, 60, 120, 600, 3600, 86400]) AS limit_seconds)
LEFT JOIN clocked ON epoch_us(clock) - epoch_us(minute_start) >= (60 + limit_seconds) * 1e6
GROUP BY 1
"""

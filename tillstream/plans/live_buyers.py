"""Per-buyer streaming jobs. Each processes its entire input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.anomalies import BuyingHabits
from tillstream.plans import inputs
from tillstream.sources.scratch import create_scratch_folder
from tillstream.streaming.buyers import open_buyer_totals, start_buyer_totals
from tillstream.streaming.retries import open_refusals, start_retry_matching
from tillstream.streaming.screening import open_scored_purchases, start_screening
from tillstream.streaming.sessions import open_sessions, start_sessions
from tillstream.streaming.velocity import open_alerts, start_velocity_alerts


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals and the latest purchase for each buyer."""
    scratch_dir = create_scratch_folder(spark, "buyer-totals")
    table = open_buyer_totals(spark, f"{scratch_dir}/table")
    purchases = inputs.read_purchase_stream(spark, data_dir)
    start_buyer_totals(purchases, table, f"{scratch_dir}/checkpoint").awaitTermination()
    return table.read()


BUYER_TOTALS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT user_id, count(*) AS total_orders, sum(total_amount) AS total_sales,
    min(transaction_time) AS first_time, max(transaction_time) AS last_time,
    last(product_id ORDER BY transaction_time, message_id) AS last_product_id,
    last(payment_type ORDER BY transaction_time, message_id) AS last_payment_type
FROM sales WHERE user_id IS NOT NULL GROUP BY 1
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each buyer's purchases using a 30-minute inactivity gap."""
    scratch_dir = create_scratch_folder(spark, "sessions")
    table = open_sessions(spark, f"{scratch_dir}/table")
    purchases = inputs.read_purchase_stream(spark, data_dir)
    start_sessions(purchases, table, f"{scratch_dir}/checkpoint").awaitTermination()
    return table.read()


SESSIONS_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
marked AS (
    SELECT *, transaction_time - lag(transaction_time) OVER (
        PARTITION BY user_id ORDER BY transaction_time) > INTERVAL 30 MINUTE AS opens
    FROM sales WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY transaction_time) AS n
    FROM marked
)
SELECT user_id, min(transaction_time) AS session_start, max(transaction_time) AS session_end,
    count(*) AS total_orders, sum(total_amount) AS total_sales
FROM numbered GROUP BY user_id, n
"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a buyer makes at least five purchases within 60 seconds."""
    scratch_dir = create_scratch_folder(spark, "alerts")
    table = open_alerts(spark, f"{scratch_dir}/table")
    purchases = inputs.read_purchase_stream(spark, data_dir)
    start_velocity_alerts(
        purchases, table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read()


VELOCITY_ALERTS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT DISTINCT ON (user_id, alert_time) user_id, transaction_time AS alert_time,
    count(*) OVER recent AS recent_orders, sum(total_amount) OVER recent AS recent_sales
FROM sales WHERE user_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY user_id ORDER BY epoch_us(transaction_time)
    RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
QUALIFY recent_orders >= 5
"""


def stream_payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase rejected for its payment type to its successful retry, if any."""
    scratch_dir = create_scratch_folder(spark, "retries")
    table = open_refusals(spark, f"{scratch_dir}/table")
    purchases = inputs.read_purchase_stream(spark, data_dir)
    start_retry_matching(
        purchases, table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read().drop("received_at", "transaction_time")


PAYMENT_RETRIES_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
refused AS (
    SELECT * FROM purchases
    WHERE price_ok AND total_ok AND time_ok AND NOT payment_ok
        AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT r.message_id, r.user_id, r.product_id, r.total_amount,
    s.message_id AS retry_message_id, s.transaction_time AS retry_time
FROM refused r LEFT JOIN sales s
    ON s.user_id = r.user_id AND s.product_id = r.product_id
    AND s.transaction_time > r.transaction_time
    AND s.transaction_time <= r.transaction_time + INTERVAL 300 SECOND
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY s.transaction_time, s.message_id) = 1
"""


def stream_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly detection model on the archive, then score every sale on the raw topic."""
    scratch_dir = create_scratch_folder(spark, "screening")
    table = open_scored_purchases(spark, f"{scratch_dir}/table")
    model = BuyingHabits.learn(inputs.read_archived_sales(spark, data_dir))
    source = inputs.raw_topic(spark, data_dir)
    start_screening(
        source, model, table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return table.read()

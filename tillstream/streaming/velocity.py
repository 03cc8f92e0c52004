"""Velocity alerts for buyers who make many purchases in a short time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from tillstream.operators.purchases import filter_valid_purchases, filter_with_buyer
from tillstream.operators.velocity import detect_bursts
from tillstream.schemas import record
from tillstream.sources.keyed import KeyedTable
from tillstream.streaming.history import BatchHistory
from tillstream.streaming.runner import start_writing

ALERT_SCHEMA = record(
    user_id=IntegerType(),
    alert_time=TimestampType(),
    recent_orders=LongType(),
    recent_sales=DoubleType(),
)


def open_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``start_velocity_alerts``."""
    return KeyedTable(spark, path, ALERT_SCHEMA, ["user_id", "alert_time"])


def start_velocity_alerts(
    purchases: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    every: str | None = None,
    min_orders: int = 5,
    within_seconds: int = 60,
) -> StreamingQuery:
    """Alert on each purchase whose buyer has ``min_orders`` or more in the last ``within_seconds``.

    Each batch upserts its new and updated alerts. Counts only increase, so alerts are never
    retracted.
    """
    valid_df = filter_with_buyer(filter_valid_purchases(purchases))
    valid_df = valid_df.select("user_id", "transaction_time", "total_amount")
    history = BatchHistory(valid_df, checkpoint, ["user_id"], within_seconds)

    def upsert_alerts(batch_df: DataFrame, batch_label: str) -> bool:
        recent_df = history.in_context(batch_df, batch_label)
        return table.upsert(
            detect_bursts(recent_df, min_orders, within_seconds, col("is_new")),
            batch_label,
        )

    return start_writing(valid_df, upsert_alerts, checkpoint, every)

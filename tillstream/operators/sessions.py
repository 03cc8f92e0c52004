"""Sessionize each buyer's sales, starting a new session when a gap exceeds the idle timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillstream.functions.clock import MINUTE, period_number, add_seconds

IDLE_SECONDS = 30 * MINUTE


def build_partial_sessions(
    sales: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Pre-aggregate each buyer's sales into time buckets of ``idle_seconds``.

    Sales in one bucket always share a session. Downstream window functions see one row per buyer
    and bucket, regardless of the buyer's volume.
    """
    bucket = period_number("transaction_time", idle_seconds).alias("slot")
    aggregates = _session_aggregates(
        "transaction_time", "transaction_time", count("*"), "total_amount"
    )
    return sales.groupBy("user_id", bucket).agg(*aggregates).drop("slot")


def merge_sessions(sessions: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Merge each buyer's partial or full sessions that overlap or are within ``idle_seconds``."""
    buyer_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", col("session_start") > add_seconds(max_previous_end, idle_seconds)
        )
        .withColumn("session_no", count_if("opens").over(buyer_window))
        .groupBy("user_id", "session_no")
        .agg(
            *_session_aggregates(
                "session_start", "session_end", F.sum("total_orders"), "total_sales"
            )
        )
        .drop("session_no")
    )


def _session_aggregates(
    start_col: str, end_col: str, order_count: Column, sales_col: str
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
        order_count.alias("total_orders"),
        F.sum(sales_col).alias("total_sales"),
    ]

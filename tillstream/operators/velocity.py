"""Velocity checks that detect bursts of purchases by a single buyer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillstream.functions.clock import period_number, add_seconds

_SPANS_PER_BLOCK = 16


def detect_bursts(
    sales: DataFrame,
    min_orders: int = 5,
    span_seconds: int = 60,
    predicate: Column | None = None,
) -> DataFrame:
    """Find event times when a buyer has at least ``min_orders`` sales in the last ``span_seconds``.

    If ``predicate`` is given, only bursts containing a sale that satisfies it are returned.

    A sliding window frame would re-aggregate the same sales for every row. Instead, time is
    bucketed into slots of one span, so each sale expires in the next slot. The rolling total is the
    sum of the sales made so far in the slot and those that have yet to expire in it.
    """
    is_expiry = col("expires")
    event_time = add_seconds(
        "transaction_time", when(is_expiry, span_seconds).otherwise(0)
    )
    flagged = sales.withColumn(
        "involved", lit(True) if predicate is None else predicate
    )
    events = (
        _candidate_blocks(flagged, min_orders, span_seconds)
        .withColumn("expires", explode(lit([False, True])))
        .withColumns(
            {"alert_time": event_time, "slot": period_number(event_time, span_seconds)}
        )
        .filter(
            period_number("alert_time", _SPANS_PER_BLOCK * span_seconds) == col("block")
        )
    )
    slot_window = Window.partitionBy("user_id", "block", "slot")
    running_window = slot_window.orderBy("alert_time")
    lookahead_window = slot_window.orderBy(desc("alert_time"), "expires")

    def rolling_sum(name: str) -> Column:
        running_sum = F.sum(when(~is_expiry, col(name))).over(running_window)
        return running_sum + zeroifnull(
            F.sum(when(is_expiry, col(name))).over(lookahead_window)
        )

    rolling_totals = {
        f"recent_{name}": rolling_sum(name) for name in ("orders", "sales", "marks")
    }
    return (
        events.withColumns(rolling_totals)
        .filter(
            ~is_expiry
            & (col("recent_orders") >= min_orders)
            & (col("recent_marks") > 0)
        )
        .select("user_id", "alert_time", "recent_orders", "recent_sales")
    )


def _candidate_blocks(
    sales: DataFrame, min_orders: int, span_seconds: int
) -> DataFrame:
    """Aggregate by buyer and event time, keeping time blocks with enough orders for a burst.

    Partitioning by time block spreads a high-volume buyer across tasks. A sale near the end of its
    block is replicated to the next block, where it expires.
    """
    block_seconds = _SPANS_PER_BLOCK * span_seconds
    blocks = sequence(
        period_number("transaction_time", block_seconds),
        period_number(add_seconds("transaction_time", span_seconds), block_seconds),
    )
    return (
        sales.groupBy("user_id", "transaction_time")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("sales"),
            count_if("involved").alias("marks"),
        )
        .withColumn("block", explode(blocks))
        .withColumn(
            "block_orders", F.sum("orders").over(Window.partitionBy("user_id", "block"))
        )
        .filter(col("block_orders") >= min_orders)
    )

"""Sales totals per event-time window, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, STORED_FIELDS


def sales_measures() -> list[Column]:
    """Return aggregate expressions for total sales, order count and average order value."""
    sales = F.sum("total_amount")
    orders = count("*")
    return [
        sales.alias("total_sales"),
        orders.alias("total_orders"),
        (sales / orders).alias("avg_order_value"),
    ]


def compute_window_totals(
    sales: DataFrame,
    length: str = "1 minute",
    step: str | None = None,
    group_by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the sales measures and any ``extra`` aggregates per window and ``group_by`` key.

    Windows are epoch-aligned and tumbling, or sliding if ``step`` is given. Only sliding windows
    include ``window_end``. Each task pre-aggregates, so a high-volume minute causes no skew.
    """
    bounds = [col("window.start").alias("window_start")]
    if step is not None:
        bounds.append(col("window.end").alias("window_end"))
    grouped = sales.groupBy(window("transaction_time", length, step), *group_by)
    return grouped.agg(*sales_measures(), *extra).select(*bounds, "*").drop("window")


def compute_minute_totals(
    sales: DataFrame, length: str = "1 minute", extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the sales measures and an example product per window (one minute by default).

    ``top_product_id`` is the lowest product ID, not the best seller. It is cheap to compute and
    independent of row order, so a replayed batch publishes the same product.
    """
    return compute_window_totals(
        sales, length, extra=[F.min("product_id").alias("top_product_id"), *extra]
    )


def to_store_schema(totals: DataFrame) -> DataFrame:
    """Convert minute totals to the store schema."""
    product = col("top_product_id").cast("string")
    renamed = totals.withColumns(
        {"order_date": col("window_start"), "top_product": product}
    )
    return renamed.select(*STORED_FIELDS)


def feed_totals(
    messages: DataFrame,
    length: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Decode and validate raw messages, then aggregate them into minute totals."""
    return compute_minute_totals(
        filter_valid_purchases(decode_purchases(messages), accepted), length, extra
    )

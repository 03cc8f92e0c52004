"""Sales by date, hour and payment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    get,
    getbit,
    lit,
    nullif,
    posexplode,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tillstream.functions.clock import (
    HOUR,
    WEEK,
    hour_of_day,
    period_start,
    seconds_into_period,
    utc_date,
)
from tillstream.operators.purchases import filter_with_buyer
from tillstream.scaling.percentiles import exact_percentiles
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES

_DIMENSIONS = ("sale_date", "hour_of_day", "payment_type")
# Bit index of the all-hours subtotal; bits 0-23 represent the individual hours.
_ANY_HOUR = 24


def cube(
    sales: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Build a cube of sales and exact distinct buyers by date, hour and payment type."""
    dated_sales = sales.withColumns(
        {
            "sale_date": utc_date("transaction_time"),
            "hour_of_day": hour_of_day("transaction_time"),
        }
    )
    total_sales = F.sum("sales")
    total_orders = F.sum("orders")
    totals = (
        dated_sales.groupBy(*_DIMENSIONS)
        .agg(F.sum("total_amount").alias("sales"), count("*").alias("orders"))
        .cube(*_DIMENSIONS)
        .agg(total_sales.alias("sales"), total_orders.alias("orders"))
    )
    return (
        totals.unionByName(
            _buyer_counts(dated_sales, accepted), allowMissingColumns=True
        )
        .groupBy(*_DIMENSIONS)
        .agg(
            total_sales.alias("total_sales"),
            total_orders.alias("total_orders"),
            (total_sales / total_orders).alias("avg_order_value"),
            zeroifnull(F.sum("buyers")).alias("buyers"),
        )
    )


def _buyer_counts(sales: DataFrame, accepted: Sequence[str]) -> DataFrame:
    """Return partial counts that sum to the distinct ``buyers`` of each cube cell.

    A distinct count inside ``DataFrame.cube`` would shuffle eight copies of nearly every sale.
    Instead, aggregate to one row per buyer and day, with a bitmask of hours per payment type.
    """
    hour_bits = expr(f"shiftleft(1, hour_of_day) | shiftleft(1, {_ANY_HOUR})")
    masks = {
        f"hours_{index}": when(
            col("payment_type") == payment_type, hour_bits
        ).otherwise(0)
        for index, payment_type in enumerate(accepted)
    }
    mask_aggs = [bit_or(name).alias(name) for name in masks]
    daily_masks = (
        filter_with_buyer(sales)
        .withColumns(masks)
        .groupBy("user_id", "sale_date")
        .agg(*mask_aggs)
    )
    overall_masks = daily_masks.groupBy("user_id").agg(*mask_aggs)

    any_type_mask = expr(" | ".join(masks))
    return (
        daily_masks.unionByName(overall_masks, allowMissingColumns=True)
        .select(
            "sale_date",
            posexplode(array(*masks, any_type_mask)).alias("type_no", "hours"),
        )
        .filter(col("hours") != 0)
        .groupBy("sale_date", "type_no", "hours")
        .agg(count("*").alias("buyers"))
        .withColumn("hour", explode(sequence(lit(0), lit(_ANY_HOUR))))
        .filter(getbit("hours", "hour") == 1)
        .select(
            "sale_date",
            nullif("hour", lit(_ANY_HOUR)).alias("hour_of_day"),
            get(lit(list(accepted)), "type_no").alias("payment_type"),
            "buyers",
        )
    )


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Compute each payment type's share of hourly sales and its week-over-week sales ratio."""
    hourly = sales.groupBy(
        period_start("transaction_time", HOUR).alias("hour_start"), "payment_type"
    ).agg(count("*").alias("total_orders"), F.sum("total_amount").alias("total_sales"))
    hour_sales = F.sum("total_sales").over(Window.partitionBy("hour_start"))
    previous_week_window = (
        Window.partitionBy("payment_type", seconds_into_period("hour_start", WEEK))
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-WEEK, -WEEK)
    )
    return (
        hourly.withColumn("sales_share", try_divide("total_sales", hour_sales))
        .withColumn("week_ago_sales", F.max("total_sales").over(previous_week_window))
        .withColumn("week_ratio", try_divide("total_sales", "week_ago_sales"))
    )


def compute_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum order value per day and payment type."""
    dated_sales = sales.withColumn("sale_date", utc_date("transaction_time"))
    percentiles = exact_percentiles(
        dated_sales, ["sale_date", "payment_type"], "total_amount", [50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed(
        {"row_count": "total_orders", "p100": "max_value"}
    )

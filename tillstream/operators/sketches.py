"""Approximate aggregates from sketches and samples, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.clock import HOUR, period_start, reporting_periods, utc_date
from tillstream.operators.purchases import filter_with_product
from tillstream.schemas import ARRIVAL_ORDER

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# The count error is at most about 3 / _TRACKED_PRODUCTS of the total order count.
_TRACKED_PRODUCTS = 3_000


def build_hourly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the exact order count and a mergeable HyperLogLog ``sketch`` of buyers per hour."""
    return sales.groupBy(
        period_start("transaction_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Replace each row's ``sketch`` with its estimated count of distinct ``buyers``."""
    return sketches.withColumn("buyers", hll_sketch_estimate("sketch")).drop("sketch")


def roll_up_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into order counts and estimated buyers per hour, day and week."""
    periods = hourly_sketches.select(
        reporting_periods("hour_start"), "total_orders", "sketch"
    )
    merged = periods.groupBy("grain", "period_start").agg(
        F.sum("total_orders").alias("total_orders"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return estimate_buyers(merged)


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each product's order values."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "total_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_with_product(sales)
        .groupBy("product_id")
        .agg(
            count("*").alias("total_orders"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find products with at least ``min_share`` of a day's orders using frequent-items sketches.

    The threshold is 75% of ``min_share``, so that estimation error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(int(2 / min_share)),
        lit(_TRACKED_PRODUCTS),
    )
    daily_top_products = (
        filter_with_product(sales)
        .groupBy(utc_date("transaction_time").alias("sale_date"))
        .agg(count("*").alias("day_orders"), top_products.alias("leaders"))
    )
    return (
        daily_top_products.select(
            "*", inline("leaders").alias("product_id", "product_orders")
        )
        .filter(col("product_orders") >= threshold * col("day_orders"))
        .select("sale_date", "product_id", "day_orders", "product_orders")
    )


def _in_sample(fraction: float, seed: int) -> Column:
    """Return a hash-based sampling predicate that is independent of row order and partitioning."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), *ARRIVAL_ORDER), 11) / 2**53
    return uniform < fraction


def draw_sample(sales: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return a deterministic sample that includes each sale with probability ``fraction``."""
    return sales.filter(_in_sample(fraction, seed))


def estimate_daily_sales(
    sales: DataFrame, sample: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Return each day's exact and sampled order counts, and sales extrapolated from the sample."""
    sale_date = utc_date("transaction_time").alias("sale_date")
    combined = sales.select(sale_date).unionByName(
        sample.select(sale_date, col("total_amount").alias("sampled")),
        allowMissingColumns=True,
    )
    return combined.groupBy("sale_date").agg(
        count_if(col("sampled").isNull()).alias("total_orders"),
        count("sampled").alias("sample_orders"),
        (zeroifnull(F.sum("sampled")) / fraction).alias("estimated_sales"),
    )

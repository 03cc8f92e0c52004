"""Rankings, prices and demand per product. Sales without a product are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    when,
)

from tillstream.functions.clock import (
    DAY,
    MINUTE,
    period_number,
    period_start,
    time_id_sort_key,
    utc_date,
)
from tillstream.operators.purchases import filter_with_product
from tillstream.scaling.running import total, with_running_aggregates
from tillstream.sources.scratch import materialize


def get_top_products_per_minute(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most ordered products per minute, breaking ties by lowest product id."""
    product_totals = (
        filter_with_product(sales)
        .groupBy(
            period_start("transaction_time", MINUTE).alias("window_start"), "product_id"
        )
        .agg(
            count("*").alias("product_orders"),
            F.sum("total_amount").alias("product_sales"),
        )
    )
    return _top_n_per_period(
        product_totals, "window_start", "product_orders", "product_rank", top_n
    )


def find_trending_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top products by increase in orders over the previous calendar day."""
    daily_orders = (
        filter_with_product(sales)
        .groupBy(utc_date("transaction_time").alias("sale_date"), "product_id")
        .agg(count("*").alias("product_orders"))
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("sale_date"))
    previous_orders = F.max("product_orders").over(product_window.rangeBetween(-1, -1))
    trending = (
        daily_orders.withColumn("previous_orders", coalesce(previous_orders, lit(0)))
        .withColumn("gain", col("product_orders") - col("previous_orders"))
        .filter(col("gain") > 0)
    )
    return _top_n_per_period(trending, "sale_date", "gain", "trend_rank", top_n)


def _top_n_per_period(
    products: DataFrame, period_col: str, score_col: str, rank_col: str, top_n: int
) -> DataFrame:
    """Return the top products per period. Spark applies ``top_n`` per task before the shuffle."""
    rank_window = Window.partitionBy(period_col).orderBy(desc(score_col), "product_id")
    other_cols = [name for name in products.columns if name != period_col]
    ranked = products.select(
        period_col, row_number().over(rank_window).alias(rank_col), *other_cols
    )
    return ranked.filter(col(rank_col) <= top_n)


def rank_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share."""
    products = materialize(
        filter_with_product(sales)
        .groupBy("product_id")
        .agg(
            count("*").alias("product_orders"),
            count_distinct("user_id").alias("buyers"),
            F.round(F.sum("total_amount"), 2).alias("revenue"),
        )
    )
    (total_revenue,) = products.agg(F.sum("revenue")).first()
    ranked = with_running_aggregates(
        products,
        order=[desc("revenue"), "product_id"],
        better=total(lit(1)),
        better_revenue=total(col("revenue")),
    )
    cumulative_revenue = col("better_revenue") + col("revenue")
    return ranked.select(
        *products.columns,
        (col("better") + 1).cast("int").alias("revenue_rank"),
        try_divide(cumulative_revenue, lit(total_revenue).cast("double")).alias(
            "cumulative_share"
        ),
    )


def compute_price_bars(sales: DataFrame) -> DataFrame:
    """Compute open, high, low, close (OHLC) and volume-weighted prices per product and day."""
    sort_key = time_id_sort_key("transaction_time")
    units = F.sum("quantity")
    return (
        filter_with_product(sales)
        .filter(col("quantity") > 0)
        .groupBy("product_id", utc_date("transaction_time").alias("sale_date"))
        .agg(
            min_by("price", sort_key).alias("open_price"),
            max_by("price", sort_key).alias("close_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            units.alias("units"),
            (F.sum(col("quantity") * col("price")) / units).alias("weighted_price"),
        )
    )


def fit_price_elasticity(sales: DataFrame, min_observations: int = 20) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product."""

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    log_quantity = log("quantity")
    log_price = log("price")
    regressions = (
        filter_with_product(sales)
        .filter((col("price") > 0) & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            regr_slope(log_quantity, log_price).alias("slope"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            (has_variance("price") & has_variance("quantity")).alias("informative"),
        )
    )
    has_sufficient_data = col("informative") & (col("observations") >= min_observations)
    return regressions.filter(has_sufficient_data).drop("informative")


def smooth_demand(
    sales: DataFrame, level_rate: float = 0.5, trend_rate: float = 0.25
) -> DataFrame:
    """Apply Holt's linear smoothing to each product's daily orders and forecast the next day.

    The recurrence is linear, so the final level and trend are age-weighted sums of daily counts.
    A single aggregate computes them without building a time series or filling in empty days.
    """
    daily_orders = materialize(
        filter_with_product(sales)
        .groupBy("product_id", period_number("transaction_time", DAY).alias("day"))
        .agg(count("*").alias("orders"))
    )
    first_day, last_day = (
        day or 0 for day in daily_orders.agg(F.min("day"), F.max("day")).first()
    )

    def compute_decay_weights(level: float, trend: float) -> list[tuple[float, float]]:
        """Return the initial state and the state after each zero-order day, until negligible."""
        states = [(level, trend)]
        while (
            len(states) <= last_day - first_day and max(abs(level), abs(trend)) > 1e-300
        ):
            new_level = (1 - level_rate) * (level + trend)
            level, trend = (
                new_level,
                trend_rate * (new_level - level) + (1 - trend_rate) * trend,
            )
            states.append((level, trend))
        return states

    age_days = (last_day - col("day")).cast("int")
    initial_weights = compute_decay_weights(1.0, 0.0)
    update_weights = compute_decay_weights(level_rate, level_rate * trend_rate)

    def sum_weighted_orders(component: int) -> Column:
        update_weight = get(
            lit([state[component] for state in update_weights]), age_days
        )
        weight = when(
            col("day") == first_day, initial_weights[-1][component]
        ).otherwise(update_weight)
        return F.sum(col("orders") * coalesce(weight, lit(0.0)))

    level = sum_weighted_orders(0)
    trend = sum_weighted_orders(1)
    return daily_orders.groupBy("product_id").agg(
        level.alias("demand_level"),
        trend.alias("demand_trend"),
        greatest(level + trend, lit(0.0)).alias("next_day_orders"),
    )

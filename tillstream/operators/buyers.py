"""Buyer scores, cohorts and activity. Sales without a buyer are excluded.

Sales are pre-aggregated to one row per buyer, or per buyer and day, so that a hot key such as a
shared guest account does not skew the downstream window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillstream.functions.clock import DAY, period_number, utc_date
from tillstream.operators.purchases import filter_with_buyer
from tillstream.scaling.percentiles import exact_percentiles
from tillstream.sources.scratch import materialize

_QUINTILES = (20, 40, 60, 80)


def summarize_buyers(sales: DataFrame) -> DataFrame:
    """Compute each buyer's orders, sales and recency in days, as of the latest buyer purchase."""
    buyers = materialize(
        filter_with_buyer(sales)
        .groupBy("user_id")
        .agg(
            period_number(F.max("transaction_time"), DAY).alias("last_day"),
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_sales"),
        )
    )
    (latest_day,) = buyers.agg(F.max("last_day")).first()
    recency = (lit(latest_day) - col("last_day")).cast("int")
    return buyers.select(
        "user_id", recency.alias("recency_days"), "total_orders", "total_sales"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A buyer outranks at least 20% of all buyers exactly when their value exceeds the 20th
    percentile, and so on. Twelve quintile thresholds therefore replace three global sorts.
    """
    buyers = summarize_buyers(sales).withColumn("spend", F.round("total_sales", 2))
    metrics = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("total_orders").cast("double"),
        "spend_score": col("spend"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = exact_percentiles(
        metric_values, ["score"], "merit", _QUINTILES
    ).collect()
    thresholds = {row.score: [row[f"p{n}"] for n in _QUINTILES] for row in quintiles}
    scores = {
        name: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores).drop("total_sales")


def _daily_buyer_sales(sales: DataFrame) -> DataFrame:
    return (
        filter_with_buyer(sales)
        .groupBy("user_id", utc_date("transaction_time").alias("sale_date"))
        .agg(F.sum("total_amount").alias("total_sales"))
    )


def retention(sales: DataFrame) -> DataFrame:
    """Compute daily retention and sales for cohorts defined by first purchase date."""
    cohort_date = F.min("sale_date").over(Window.partitionBy("user_id"))
    cohort_activity = (
        _daily_buyer_sales(sales)
        .withColumn("cohort_date", cohort_date)
        .groupBy(
            "cohort_date", datediff("sale_date", "cohort_date").alias("day_offset")
        )
        .agg(
            count("*").alias("active_users"), F.sum("total_sales").alias("total_sales")
        )
    )
    # Every member is active on the cohort's first day, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_activity.select(
        "cohort_date",
        "day_offset",
        "active_users",
        cohort_size.alias("cohort_users"),
        (col("active_users") / cohort_size).alias("retention"),
        "total_sales",
    )


def compute_daily_activity(sales: DataFrame, rolling_days: int = 7) -> DataFrame:
    """Compute exact daily, first-time and rolling distinct buyer counts for each day with a sale.

    Each active day contributes to the rolling count until it leaves the window or the buyer is
    active again. Each buyer then counts once per day, so sums can replace a distinct count.
    """
    buyer_window = Window.partitionBy("user_id").orderBy("sale_date")
    days_to_next_purchase = datediff(lead("sale_date").over(buyer_window), "sale_date")
    contributions = (
        _daily_buyer_sales(sales)
        .withColumn("is_new", lag("sale_date").over(buyer_window).isNull())
        .withColumn("days_counted", least(days_to_next_purchase, lit(rolling_days)))
        .groupBy("sale_date", "days_counted")
        .agg(count("*").alias("buyers"), count_if("is_new").alias("new_buyers"))
        .withColumn("age", explode(sequence(lit(0), col("days_counted") - 1)))
    )
    is_purchase_day = col("age") == 0
    daily_counts = contributions.groupBy(
        date_add("sale_date", "age").alias("sale_date")
    ).agg(
        F.sum(when(is_purchase_day, col("buyers"))).alias("buyers"),
        F.sum(when(is_purchase_day, col("new_buyers"))).alias("new_buyers"),
        F.sum("buyers").alias(f"buyers_{rolling_days}d"),
    )
    return daily_counts.filter(col("buyers").isNotNull())

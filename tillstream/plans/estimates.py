"""Approximate reports from sketches and samples. The reference SQL computes the exact values."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch.summaries import write_buyer_sketches, write_sample
from tillstream.operators import sketches
from tillstream.plans import inputs
from tillstream.sources.scratch import create_scratch_folder


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, keep: str | None = None
) -> DataFrame:
    """Write hourly buyer sketches and roll them up into hourly, daily and weekly estimates."""
    path = keep or f"{create_scratch_folder(spark, 'sketches')}/hours"
    hourly_sketches = write_buyer_sketches(
        inputs.read_archived_sales(spark, data_dir), path
    )
    return sketches.roll_up_sketches(hourly_sketches)


EXACT_BUYERS_ROLLUP_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT grain, date_trunc(grain, transaction_time) AS period_start, count(*) AS total_orders,
    count(DISTINCT user_id) AS buyers
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM sales WHERE user_id IS NOT NULL)
GROUP BY 1, 2
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values for each product."""
    return sketches.estimate_order_value_quantiles(
        inputs.read_archived_sales(spark, data_dir)
    )


PRODUCT_ORDER_VALUES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT product_id, list_sort(list(total_amount)) AS amounts
FROM sales WHERE product_id IS NOT NULL GROUP BY 1
"""


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 1% of a day's orders, with estimated counts."""
    return sketches.find_heavy_hitters(inputs.read_archived_sales(spark, data_dir))


EXACT_PRODUCT_SHARES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT sale_date, product_id, (sum(count(*)) OVER (PARTITION BY sale_date))::BIGINT AS day_orders,
    count(*) AS product_orders
FROM sales WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def sampled_daily_sales(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, keep: str | None = None
) -> DataFrame:
    """Write a deterministic sample of the sales and estimate daily sales from it."""
    sales = inputs.read_archived_sales(spark, data_dir)
    sample = write_sample(
        sales, keep or f"{create_scratch_folder(spark, 'sample')}/sales", fraction
    )
    return sketches.estimate_daily_sales(sales, sample, fraction)


EXACT_DAILY_SALES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT sale_date, count(*) AS total_orders, sum(total_amount) AS total_sales,
    sum(total_amount * total_amount) AS squared_sales
FROM sales GROUP BY 1
"""

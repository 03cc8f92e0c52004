"""Buyer reports: RFM scores, cohort retention and daily activity."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import buyers
from tillstream.plans import inputs


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(inputs.read_archived_sales(spark, data_dir))


RFM_SCORES_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
buyers AS (
    SELECT user_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
        count(*) AS total_orders, round(sum(total_amount), 2) AS spend, count(*) OVER () AS n
    FROM sales WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM buyers
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for buyer cohorts defined by first purchase date."""
    return buyers.retention(inputs.read_archived_sales(spark, data_dir))


# Defines the `visits` CTE: sales with a non-null buyer, plus that buyer's first purchase date.
VISITS_SQL = f"""
{inputs.ARCHIVE_SQL},
visits AS (
    SELECT user_id, sale_date, total_amount,
        min(sale_date) OVER (PARTITION BY user_id) AS cohort_date
    FROM sales WHERE user_id IS NOT NULL
)
"""

RETENTION_SQL = f"""
WITH {VISITS_SQL},
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY 1)
SELECT cohort_date, (sale_date - cohort_date)::INT AS day_offset,
    count(DISTINCT user_id) AS active_users, cohort_users,
    active_users / cohort_users AS retention, sum(total_amount) AS total_sales
FROM visits JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day_offset, cohort_users
"""


def active_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, first-time and rolling seven-day buyers."""
    return buyers.compute_daily_activity(inputs.read_archived_sales(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {VISITS_SQL}
SELECT d.sale_date, count(DISTINCT user_id) FILTER (v.sale_date = d.sale_date) AS buyers,
    count(DISTINCT user_id) FILTER (cohort_date = d.sale_date) AS new_buyers,
    count(DISTINCT user_id) AS buyers_7d
FROM (SELECT DISTINCT sale_date FROM visits) d
JOIN visits v ON v.sale_date BETWEEN d.sale_date - 6 AND d.sale_date GROUP BY 1
"""

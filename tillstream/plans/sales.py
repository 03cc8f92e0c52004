"""Time-series sales reports computed from the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.batch.incremental import (
    with_order_deltas,
    merge_new_arrivals,
    open_minute_table,
)
from tillstream.operators import breakdowns, series
from tillstream.operators.totals import compute_minute_totals, compute_window_totals
from tillstream.plans import inputs
from tillstream.schemas import PURCHASE_FIELDS
from tillstream.sources.scratch import create_scratch_folder
from tillstream.streaming.spikes import open_spikes, start_spike_alerts


def minute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, order count, average order value and lowest product ID per active minute."""
    return compute_minute_totals(inputs.read_archived_sales(spark, data_dir))


MINUTE_SALES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL},
    min(product_id) AS top_product_id
FROM sales GROUP BY 1
"""


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived purchases that pass the amount, payment and time checks."""
    return inputs.read_archived_sales(spark, data_dir).select(
        "message_id", *PURCHASE_FIELDS
    )


VALID_PURCHASES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT message_id, {inputs.PURCHASE_FIELDS_SQL} FROM sales
"""


def incremental_minute_sales(
    spark: SparkSession,
    data_dir: str,
    second_run_starts: datetime = inputs.SECOND_RUN_STARTS,
) -> DataFrame:
    """Build the minute table in two incremental runs and report the second run's changes."""
    purchases = inputs.read_archived_purchases(spark, data_dir)
    table = open_minute_table(spark, create_scratch_folder(spark, "minutes"))
    merge_new_arrivals(purchases, table, before=second_run_starts)
    first_run_totals = table.read()
    merge_new_arrivals(purchases, table)
    return with_order_deltas(first_run_totals, table.read())


INCREMENTAL_TOTALS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL},
    count(*) FILTER (received_at >= TIMESTAMP '2024-03-01 20:01:30') AS added_orders,
    CASE added_orders WHEN 0 THEN 'unchanged' WHEN total_orders THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM sales GROUP BY 1
"""


def minute_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled minute series for charts, with daily running sales and moving average."""
    return series.build_dense_series(
        compute_window_totals(inputs.read_archived_sales(spark, data_dir))
    )


MINUTE_SERIES_SQL = f"""
WITH busy AS ({MINUTE_SALES_SQL}),
grid AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS window_start
    FROM (SELECT DISTINCT window_start::DATE::TIMESTAMP AS midnight FROM busy)
),
filled AS (
    SELECT window_start, coalesce(total_orders, 0) AS total_orders,
        coalesce(total_sales, 0) AS total_sales
    FROM grid LEFT JOIN busy USING (window_start)
)
SELECT *,
    sum(total_sales) OVER (PARTITION BY window_start::DATE ORDER BY window_start) AS day_sales,
    sum(total_sales) OVER (ORDER BY window_start RANGE INTERVAL 14 MINUTE PRECEDING) / 15
        AS moving_sales
FROM filled
"""


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes whose order count is far above the preceding hour's average."""
    return series.spikes(
        compute_window_totals(inputs.read_archived_sales(spark, data_dir))
    )


def stream_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-minute order count spikes, updating the results as purchases arrive."""
    scratch_dir = create_scratch_folder(spark, "spikes")
    table = open_spikes(spark, f"{scratch_dir}/table")
    purchases = inputs.read_purchase_stream(spark, data_dir)
    start_spike_alerts(purchases, table, f"{scratch_dir}/checkpoint").awaitTermination()
    return table.read()


SPIKES_SQL = f"""
WITH busy AS ({MINUTE_SALES_SQL}),
compared AS (
    SELECT *, coalesce(sum(total_orders) OVER (
        ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS earlier
    FROM busy
)
SELECT window_start, total_orders, total_sales, earlier / 60 AS baseline_orders
FROM compared WHERE total_orders >= 5 AND total_orders * 60 > earlier * 3
"""


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no sales; rejected row counts distinguish outages from invalid data."""
    return series.find_gaps(inputs.read_archived_purchases(spark, data_dir))


GAPS_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
gaps AS (
    SELECT active + INTERVAL 1 MINUTE AS gap_start, lead(active) OVER (ORDER BY active) AS gap_end,
        date_diff('minute', gap_start, gap_end) AS empty_minutes
    FROM (SELECT DISTINCT date_trunc('minute', transaction_time) AS active FROM sales)
    QUALIFY empty_minutes >= 5
)
SELECT gap_start, gap_end, empty_minutes, count(message_id) AS rejected_rows
FROM gaps LEFT JOIN purchases ON transaction_time >= gap_start AND transaction_time < gap_end
GROUP BY 1, 2, 3
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and buyers by date, hour of day and payment type, with all subtotals."""
    return breakdowns.cube(inputs.read_archived_sales(spark, data_dir))


SALES_CUBE_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT sale_date, hour(transaction_time)::INT AS hour_of_day, payment_type,
    {inputs.SALES_MEASURES_SQL}, count(DISTINCT user_id) AS buyers
FROM sales GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""


def payment_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's share of hourly sales, with a week-over-week comparison."""
    return breakdowns.compute_payment_mix(inputs.read_archived_sales(spark, data_dir))


PAYMENT_MIX_SQL = f"""
WITH {inputs.ARCHIVE_SQL},
hourly AS (
    SELECT date_trunc('hour', transaction_time) AS hour_start, payment_type,
        count(*) AS total_orders, sum(total_amount) AS total_sales
    FROM sales GROUP BY 1, 2
)
SELECT h.*,
    h.total_sales / nullif(sum(h.total_sales) OVER (PARTITION BY h.hour_start), 0) AS sales_share,
    earlier.total_sales AS week_ago_sales,
    h.total_sales / nullif(earlier.total_sales, 0) AS week_ratio
FROM hourly h LEFT JOIN hourly earlier
    ON earlier.payment_type = h.payment_type AND earlier.hour_start + INTERVAL 7 DAY = h.hour_start
"""


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles by day and payment type; bulk orders skew the mean."""
    return breakdowns.compute_order_value_percentiles(
        inputs.read_archived_sales(spark, data_dir)
    )


ORDER_VALUE_PERCENTILES_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT sale_date, payment_type, n AS total_orders, amounts[(50 * n + 99) // 100] AS p50,
    amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99,
    amounts[n] AS max_value
FROM (
    SELECT sale_date, payment_type, count(*) AS n, list_sort(list(total_amount)) AS amounts
    FROM sales GROUP BY 1, 2
)
"""

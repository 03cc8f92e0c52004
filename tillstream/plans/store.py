"""Queries, audits and repairs for the minute totals store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.batch.upkeep import expire_minutes, rebuild_days
from tillstream.operators import revisions
from tillstream.plans import inputs
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.scratch import create_scratch_folder
from tillstream.sources.stores import open_parquet_store


def _copy_store(spark: SparkSession, data_dir: str) -> DatePartitionedTable:
    store = open_parquet_store(spark, create_scratch_folder(spark, "store"))
    store.create()
    store.append(inputs.read_stored_revisions(spark, data_dir))
    return store


def store_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return a few arbitrary stored rows as a smoke test for the loader."""
    return inputs.read_stored_revisions(spark, data_dir).limit(num_rows)


def store_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 5, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 12, 18, tzinfo=UTC),
) -> DataFrame:
    """Populate a new time-sorted store and return the rows in the range ``[start, end)``."""
    return _copy_store(spark, data_dir).scan(start, end)


STORED_RANGE_SQL = f"""
WITH {inputs.STORE_SQL}
SELECT * FROM store
WHERE order_date >= TIMESTAMP '2024-02-05 06:00:00' AND order_date < TIMESTAMP '2024-02-12 18:00:00'
"""


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only each minute's current revision to a time-sorted table to avoid double counting."""
    current_revisions = revisions.get_current_revisions(
        inputs.read_stored_revisions(spark, data_dir)
    )
    table = DatePartitionedTable(
        spark,
        create_scratch_folder(spark, "compacted"),
        current_revisions.schema,
        "order_date",
    )
    table.append(current_revisions)
    return table.read()


COMPACTED_STORE_SQL = f"""
WITH {inputs.STORE_SQL}
SELECT *, count(*) OVER (PARTITION BY order_date) AS revisions
FROM store QUALIFY row_number() OVER ({inputs.REVISION_WINDOW_SQL}) = 1
"""


def rebuild_store_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 20),
    last_day: date = date(2024, 2, 25),
) -> DataFrame:
    """Return a copy of the store with the given date range recomputed from the archive."""
    store = _copy_store(spark, data_dir)
    rebuild_days(
        store, inputs.read_archived_purchases(spark, data_dir), first_day, last_day
    )
    return store.read()


REBUILT_STORE_SQL = f"""
WITH {inputs.STORE_SQL}, {inputs.ARCHIVE_SQL}
SELECT * FROM store WHERE order_date::DATE NOT BETWEEN '2024-02-20' AND '2024-02-25'
UNION ALL
SELECT date_trunc('minute', transaction_time), {inputs.SALES_MEASURES_SQL}, min(product_id)::VARCHAR
FROM sales WHERE sale_date BETWEEN '2024-02-20' AND '2024-02-25' GROUP BY 1
"""


def expire_store_minutes(
    spark: SparkSession, data_dir: str, first_kept_day: date = date(2024, 2, 8)
) -> DataFrame:
    """Roll up expired minutes to hourly totals in a copy of the store; return both grains."""
    store = _copy_store(spark, data_dir)
    hourly_store = open_parquet_store(spark, create_scratch_folder(spark, "hours"))
    expire_minutes(store, hourly_store, first_kept_day)
    hourly_totals = hourly_store.read().select(lit("hour").alias("grain"), "*")
    return hourly_totals.union(store.read().select(lit("minute"), "*"))


EXPIRED_STORE_SQL = f"""
WITH {inputs.STORE_SQL}
SELECT 'hour' AS grain, date_trunc('hour', order_date) AS order_date,
    sum(total_sales) AS total_sales, try_cast(sum(total_orders) AS BIGINT) AS total_orders,
    sum(total_sales) / nullif(try_cast(sum(total_orders) AS BIGINT), 0) AS avg_order_value,
    NULL::VARCHAR AS top_product
FROM current_store WHERE order_date < '2024-02-08' GROUP BY 2
UNION ALL SELECT 'minute', * FROM store WHERE order_date >= '2024-02-08'
"""


def store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored sales by hour, day and week, excluding superseded revisions."""
    return revisions.roll_up(inputs.read_stored_revisions(spark, data_dir))


STORE_ROLLUP_SQL = f"""
WITH {inputs.STORE_SQL}
SELECT grain, date_trunc(grain, order_date) AS period_start, count(*) AS minute_count,
    sum(total_sales) AS total_sales, sum(total_orders)::BIGINT AS total_orders,
    sum(total_sales) / nullif(sum(total_orders), 0) AS avg_order_value
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM current_store) GROUP BY 1, 2
"""


def store_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily overcount from summing all revisions, and count inconsistent averages."""
    return revisions.audit_overcount(inputs.read_stored_revisions(spark, data_dir))


OVERCOUNT_AUDIT_SQL = f"""
WITH {inputs.STORE_SQL},
marked AS (
    SELECT *, row_number() OVER ({inputs.REVISION_WINDOW_SQL}) = 1 AS is_current FROM store
)
SELECT order_date::DATE AS sale_date, count(*) AS stored_rows,
    count(DISTINCT (order_date, total_sales, total_orders, avg_order_value, top_product))
        AS distinct_rows,
    count(DISTINCT order_date) AS minute_count,
    sum(total_sales) AS naive_sales, sum(total_orders)::BIGINT AS naive_orders,
    sum(total_sales) FILTER (is_current) AS current_sales,
    (sum(total_orders) FILTER (is_current))::BIGINT AS current_orders,
    count(*) FILTER (
        total_orders > 0 AND NOT abs(avg_order_value - total_sales / total_orders) <= 0.01
    ) AS bad_average_rows
FROM marked GROUP BY 1
"""


def store_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the historical store with its archive to find the days that need a rebuild."""
    stored_revisions = inputs.read_historical_revisions(spark, data_dir)
    return revisions.audit_against_sales(
        stored_revisions, inputs.read_historical_sales(spark, data_dir)
    )


ARCHIVE_AUDIT_SQL = f"""
WITH stored_minutes AS (FROM past_minutes), transactions AS (FROM past_transactions),
{inputs.STORE_SQL}, {inputs.ARCHIVE_SQL},
recomputed AS (
    SELECT date_trunc('minute', transaction_time) AS order_date,
        count(*) AS orders, sum(total_amount) AS amount
    FROM sales GROUP BY 1
)
SELECT order_date::DATE AS sale_date, coalesce(sum(total_orders), 0)::BIGINT AS store_orders,
    coalesce(sum(orders), 0)::BIGINT AS archive_orders,
    count(*) - count(total_orders) AS missing_minutes,
    count(*) - count(orders) AS unfounded_minutes,
    count(*) FILTER (orders <> total_orders OR abs(amount - total_sales) > 0.01) AS wrong_minutes,
    archive_orders > 0 AND missing_minutes + unfounded_minutes + wrong_minutes > 0 AS needs_rebuild
FROM current_store FULL JOIN recomputed USING (order_date) GROUP BY 1
"""


def store_peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's peak minute with its per-minute average, using the store's SQL views."""
    revisions.register_views(inputs.read_stored_revisions(spark, data_dir))
    return spark.sql("""
        SELECT date_from_unix_date(int(floor(unix_seconds(order_date) / 86400))) AS sale_date,
            min_by(order_date, struct(-total_orders, order_date)) AS peak_minute,
            max(total_orders) AS peak_orders,
            try_divide(max(total_orders), avg(total_orders)) AS peak_factor
        FROM current_minutes GROUP BY 1
    """)


PEAK_MINUTES_SQL = f"""
WITH {inputs.STORE_SQL}
SELECT order_date::DATE AS sale_date, order_date AS peak_minute, total_orders AS peak_orders,
    total_orders / nullif(avg(total_orders) OVER (PARTITION BY sale_date), 0) AS peak_factor
FROM current_store
QUALIFY row_number() OVER (PARTITION BY sale_date ORDER BY total_orders DESC, order_date) = 1
"""

"""Reports on the revision history in the totals topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.conform import loadable_totals
from tillstream.operators.revisions import (
    compute_revision_deltas,
    get_revisions_as_of,
    reconcile,
    compute_settle_times,
)
from tillstream.plans import inputs


def _read_published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadable_totals(inputs.totals_topic(spark, data_dir).read())


def reconcile_topic_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the store to find minutes the loader missed or left stale."""
    return reconcile(
        _read_published_revisions(spark, data_dir),
        inputs.read_stored_revisions(spark, data_dir),
    )


RECONCILIATION_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}, {inputs.STORE_SQL}
SELECT order_date, topic_orders, store_orders, CASE
    WHEN store_orders IS NULL THEN 'topic_only'
    WHEN topic_orders IS NULL THEN 'store_only'
    WHEN store_orders < topic_orders THEN 'store_behind'
    WHEN store_orders > topic_orders THEN 'store_ahead'
    ELSE 'equal' END AS status
FROM (SELECT order_date, max(total_orders) AS topic_orders FROM loadable GROUP BY 1)
FULL JOIN (SELECT order_date, total_orders AS store_orders FROM current_store) USING (order_date)
"""


def aggregates_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 2, 14, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the minute totals as of ``moment``, with the number of orders added afterwards."""
    return get_revisions_as_of(_read_published_revisions(spark, data_dir), moment)


TOTALS_AS_OF_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}
SELECT order_date, total_sales, total_orders, avg_order_value, top_product,
    final_orders - total_orders AS later_orders
FROM (SELECT *, max(total_orders) OVER (PARTITION BY order_date) AS final_orders FROM loadable)
WHERE received_at <= TIMESTAMP '2024-02-14 12:00:00'
QUALIFY row_number() OVER ({inputs.REVISION_WINDOW_SQL}) = 1
"""


def revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative revisions to additive deltas and flag decreasing order counts."""
    return compute_revision_deltas(_read_published_revisions(spark, data_dir))


REVISION_DELTAS_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}
SELECT message_id, order_date, row_number() OVER arrival AS revision_no,
    total_orders - lag(total_orders, 1, 0) OVER arrival AS orders_delta,
    total_sales - lag(total_sales, 1, 0) OVER arrival AS sales_delta,
    CASE WHEN revision_no = 1 THEN 'first' WHEN orders_delta > 0 THEN 'growth'
        WHEN orders_delta = 0 THEN 'repeat' ELSE 'regression' END AS kind
FROM loadable WINDOW arrival AS (PARTITION BY order_date ORDER BY received_at, message_id)
"""


def minute_settle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from each minute's end to its final count, to show when it is reliable."""
    return compute_settle_times(_read_published_revisions(spark, data_dir))


SETTLE_TIMES_SQL = f"""
WITH {inputs.TOTALS_TOPIC_SQL}
SELECT order_date, count(*) AS messages, max(total_orders) AS final_orders,
    min(received_at) AS first_seen,
    first(received_at ORDER BY total_orders DESC, received_at) AS settled_at,
    (epoch_us(settled_at) - epoch_us(order_date) - 60000000) / 1e6 AS settle_seconds
FROM loadable GROUP BY 1
"""

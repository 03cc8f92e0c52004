"""Product reports: rankings, pricing, demand and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import baskets, products
from tillstream.plans import inputs


def top_products_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by order count for each minute."""
    return products.get_top_products_per_minute(
        inputs.read_archived_sales(spark, data_dir)
    )


TOP_PRODUCTS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT
        AS product_rank,
    product_id, count(*) AS product_orders, sum(total_amount) AS product_sales
FROM sales WHERE product_id IS NOT NULL GROUP BY window_start, product_id QUALIFY product_rank <= 3
"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by day-over-day increase in orders."""
    return products.find_trending_products(inputs.read_archived_sales(spark, data_dir))


# Defines the `daily` CTE: order counts by day and product.
DAILY_ORDERS_SQL = f"""
{inputs.ARCHIVE_SQL},
daily AS (
    SELECT sale_date, product_id, count(*) AS orders
    FROM sales WHERE product_id IS NOT NULL GROUP BY 1, 2
)
"""

TRENDING_PRODUCTS_SQL = f"""
WITH {DAILY_ORDERS_SQL},
gains AS (
    SELECT d.sale_date, d.product_id, d.orders AS product_orders,
        coalesce(p.orders, 0) AS previous_orders, product_orders - previous_orders AS gain
    FROM daily d LEFT JOIN daily p ON p.product_id = d.product_id AND p.sale_date + 1 = d.sale_date
)
SELECT sale_date,
    (row_number() OVER (PARTITION BY sale_date ORDER BY gain DESC, product_id))::INT AS trend_rank,
    product_id, product_orders, previous_orders, gain
FROM gains WHERE gain > 0 QUALIFY trend_rank <= 10
"""


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share for Pareto analysis."""
    return products.rank_by_revenue(inputs.read_archived_sales(spark, data_dir))


REVENUE_RANKING_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT *, (row_number() OVER best_first)::INT AS revenue_rank,
    sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT product_id, count(*) AS product_orders, count(DISTINCT user_id) AS buyers,
        round(sum(total_amount), 2) AS revenue
    FROM sales WHERE product_id IS NOT NULL GROUP BY 1
)
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
"""


def product_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily open, high, low, close (OHLC) and volume-weighted prices."""
    return products.compute_price_bars(inputs.read_archived_sales(spark, data_dir))


PRICE_BARS_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT product_id, sale_date,
    first(price ORDER BY transaction_time, message_id) AS open_price,
    last(price ORDER BY transaction_time, message_id) AS close_price,
    min(price) AS low_price, max(price) AS high_price, sum(quantity)::BIGINT AS units,
    sum(quantity * price) / units AS weighted_price
FROM sales WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2
"""


def product_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity by log-log regression of order quantity on price."""
    return products.fit_price_elasticity(inputs.read_archived_sales(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH {inputs.ARCHIVE_SQL}
SELECT product_id, count(*) AS observations, regr_slope(ln(quantity), ln(price)) AS slope,
    regr_intercept(ln(quantity), ln(price)) AS intercept
FROM sales WHERE product_id IS NOT NULL AND price > 0 AND quantity > 0 GROUP BY 1
HAVING count(*) >= 20 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
"""


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's demand level, trend and next-day orders with Holt's linear method."""
    return products.smooth_demand(inputs.read_archived_sales(spark, data_dir))


SMOOTHED_DEMAND_SQL = f"""
WITH RECURSIVE {DAILY_ORDERS_SQL},
states AS (
    SELECT product_id, sale_date, coalesce(orders, 0)::DOUBLE AS level, 0::DOUBLE AS trend
    FROM (SELECT DISTINCT product_id, min(sale_date) OVER () AS sale_date FROM daily)
    LEFT JOIN daily USING (product_id, sale_date)
    UNION ALL
    SELECT s.product_id, s.sale_date + 1,
        0.5 * coalesce(d.orders, 0) + 0.5 * (s.level + s.trend) AS new_level,
        0.25 * (new_level - s.level) + 0.75 * s.trend
    FROM states s LEFT JOIN daily d ON d.product_id = s.product_id AND d.sale_date = s.sale_date + 1
    WHERE s.sale_date < (SELECT max(sale_date) FROM daily)
)
SELECT product_id, level AS demand_level, trend AS demand_trend,
    greatest(level + trend, 0) AS next_day_orders
FROM states WHERE sale_date = (SELECT max(sale_date) FROM daily)
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs often ordered by the same buyer on the same day, with their lift."""
    return baskets.find_frequent_pairs(inputs.read_archived_sales(spark, data_dir))


# Defines the `items`, `support` and `pairs` CTEs.
BASKETS_SQL = f"""
{inputs.ARCHIVE_SQL},
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, sale_date) AS basket, product_id
    FROM sales WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
support AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY 1),
pairs AS (
    SELECT p.*, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
        FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
        GROUP BY 1, 2 HAVING count(*) >= 3
    ) p
    JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
)
"""

PRODUCT_PAIRS_SQL = f"""
WITH {BASKETS_SQL}
SELECT *, baskets * (SELECT max(basket) FROM items) / (baskets_a * baskets_b) AS lift FROM pairs
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products in buyers' daily baskets."""
    return baskets.find_frequent_itemsets(inputs.read_archived_sales(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {BASKETS_SQL},
held AS (
    SELECT basket, [product_id] AS members FROM items
    UNION ALL
    SELECT basket, list_append(members, product_id) AS grown
    FROM held JOIN items USING (basket) WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(5, max(basket) / 2000) FROM items)
)
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, count(*) AS baskets
FROM held WHERE len(members) > 1 GROUP BY members
"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component in the co-purchase graph (the feed lacks categories)."""
    return baskets.find_product_families(inputs.read_archived_sales(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {BASKETS_SQL},
links AS (
    SELECT unnest([product_a, product_b]) AS near, unnest([product_b, product_a]) AS far
    FROM pairs WHERE baskets * 20 >= baskets_a + baskets_b - baskets
),
reachable AS (
    SELECT product_id, product_id AS near FROM support
    UNION SELECT product_id, far FROM reachable JOIN links USING (near)
)
SELECT product_id, min(near) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
"""

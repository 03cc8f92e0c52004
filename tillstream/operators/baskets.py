"""Market basket analysis. A basket is the set of products one buyer purchased on one day."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    shiftleft,
    size,
    sort_array,
)

from tillstream.functions.clock import DAY, period_number
from tillstream.operators.purchases import filter_with_buyer, filter_with_product
from tillstream.scaling.components import connected_components
from tillstream.scaling.cooccurrence import Cooccurrence
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize


def build_daily_baskets(sales: DataFrame) -> DataFrame:
    """Return one row per buyer and day with a ``basket`` id and sorted, distinct ``products``.

    Products are deduplicated before the shuffle, so basket size is bounded by catalogue size
    regardless of the buyer's order volume.
    """
    basket_id = shiftleft(period_number("transaction_time", DAY), 32) + col("user_id")
    return (
        filter_with_buyer(filter_with_product(sales))
        .groupBy(basket_id.alias("basket"))
        .agg(sort_array(collect_set("product_id")).alias("products"))
    )


def find_frequent_pairs(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = materialize(build_daily_baskets(sales))
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("baskets") * float(baskets.count()) / marginal_product
    return Cooccurrence(baskets, min_baskets).pairs().withColumn("lift", lift)


def find_product_families(
    sales: DataFrame, min_baskets: int = 3, one_in: int = 20
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and have a
    Jaccard similarity of at least ``1 / one_in``. A group's id is its lowest product id.
    """
    cooccurrence = Cooccurrence(materialize(build_daily_baskets(sales)), min_baskets)
    union_count = col("baskets_a") + col("baskets_b") - col("baskets")
    edges = cooccurrence.pairs().filter(col("baskets") * one_in >= union_count)
    components = connected_components(edges.select("product_a", "product_b"))
    members = materialize(
        cooccurrence.products()
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("component", coalesce("component", "product_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    families = join_lookup(members, groups, ["component"], lookup_rows=members.count())
    return families.drop("component")


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    Each must appear in at least ``min_baskets`` baskets, with support of at least ``1 / one_in``.
    """
    baskets = materialize(build_daily_baskets(sales))
    min_count = max(min_baskets, math.ceil(baskets.count() / one_in))
    itemsets = Cooccurrence(baskets, min_count).sets()
    return itemsets.select(
        array_join(col("products").cast("array<string>"), ",").alias("products"),
        size("products").alias("set_size"),
        "baskets",
    )

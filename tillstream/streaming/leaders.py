"""Minute totals with the top product by order count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, least, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.functions.clock import MINUTE, period_start
from tillstream.operators.messages import encode_rows
from tillstream.operators.purchases import filter_valid_purchases
from tillstream.operators.totals import sales_measures
from tillstream.scaling.ranges import TimeRanges
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, MINUTE_TOTALS_SCHEMA
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.scratch import materialize
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_writing

_TOP_PRODUCTS_SCHEMA = StructType(
    [*MINUTE_TOTALS_SCHEMA, StructField("top_orders", LongType())]
)
_MEASURES = ("total_sales", "total_orders", "avg_order_value")


def start_top_product_totals(
    purchases: DataFrame,
    output: Topic,
    checkpoint: str,
    *,
    every: str | None = None,
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> StreamingQuery:
    """Publish minute totals with the most ordered product, breaking ties by lowest product ID.

    State holds one small row per minute and product instead of a growing map per minute. Counts
    never decrease, so the top product is either the previous one or one updated in this batch.
    """
    top_products_table = KeyedTable(
        purchases.sparkSession,
        f"{checkpoint}/leaders",
        _TOP_PRODUCTS_SCHEMA,
        ["window_start"],
    )
    aggregates_df = (
        filter_valid_purchases(purchases, accepted)
        .withColumn("window_start", period_start("transaction_time", MINUTE))
        .groupingSets(
            [["window_start", "product_id"], ["window_start"]],
            "window_start",
            "product_id",
        )
        .agg(*sales_measures(), (grouping("product_id") == 1).alias("is_total"))
    )

    def publish_batch(updates_df: DataFrame, label: str) -> bool:
        is_new = top_products_table.upsert(
            _compute_updated_minute_totals(updates_df, top_products_table), label
        )
        output.publish(
            encode_rows(top_products_table.rows_written(label).drop("top_orders")),
            label,
        )
        return is_new

    return start_writing(
        aggregates_df, publish_batch, checkpoint, every, large_state=True
    )


def _compute_updated_minute_totals(
    updates_df: DataFrame, table: KeyedTable
) -> DataFrame:
    def build_rank_key(orders_col: str, product_col: str) -> Column:
        rank_key = struct(
            (-col(orders_col)).alias("rank"), col(product_col).alias("product_id")
        )
        return when(col(product_col).isNotNull(), rank_key)

    totals_df = updates_df.groupBy("window_start").agg(
        *[F.max(when(col("is_total"), col(name))).alias(name) for name in _MEASURES],
        F.min(build_rank_key("total_orders", "product_id")).alias("challenger"),
    )
    if table.exists():
        totals_df = materialize(totals_df)
        time_filter = TimeRanges(totals_df, "window_start").touch("window_start")
        previous_df = table.read(lambda df: df.filter(time_filter))
    else:
        previous_df = table.read()
    previous_top = build_rank_key("top_orders", "top_product_id").alias("holder")
    top_product = least("challenger", "holder")
    return totals_df.join(
        previous_df.select("window_start", previous_top), "window_start", "left"
    ).select(
        "window_start",
        *_MEASURES,
        top_product["product_id"].alias("top_product_id"),
        (-top_product["rank"]).alias("top_orders"),
    )

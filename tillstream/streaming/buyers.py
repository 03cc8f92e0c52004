"""Lifetime totals per buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tillstream.functions.clock import time_id_sort_key
from tillstream.operators.purchases import filter_valid_purchases, filter_with_buyer
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, record
from tillstream.sources.keyed import KeyedTable
from tillstream.streaming.runner import start_writing

BUYER_TOTALS_SCHEMA = record(
    user_id=IntegerType(),
    total_orders=LongType(),
    total_sales=DoubleType(),
    first_time=TimestampType(),
    last_time=TimestampType(),
    last_product_id=IntegerType(),
    last_payment_type=StringType(),
)


def open_buyer_totals(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``start_buyer_totals``."""
    return KeyedTable(spark, path, BUYER_TOTALS_SCHEMA, ["user_id"])


def start_buyer_totals(
    purchases: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Upsert lifetime totals and the latest purchase by event time for each buyer in a batch."""
    # Encode the payment type as an index, since strings in the state prevent hash aggregation.
    sort_key = time_id_sort_key("transaction_time")
    payment_types = lit(list(ACCEPTED_PAYMENT_TYPES))
    last_type_index = max_by(
        array_position(payment_types, col("payment_type")), sort_key
    )
    buyer_totals_df = (
        filter_with_buyer(filter_valid_purchases(purchases))
        .groupBy("user_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_sales"),
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
            max_by("product_id", sort_key).alias("last_product_id"),
            payment_types[last_type_index - 1].alias("last_payment_type"),
        )
    )
    return start_writing(
        buyer_totals_df, table.upsert, checkpoint, every, large_state=True
    )

"""Match declined payments to the successful purchases that followed them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, explode, last, lit, sequence, when

from tillstream.functions.checks import (
    is_valid_ignoring_payment_type,
    is_valid_purchase,
)
from tillstream.functions.clock import period_number, add_seconds
from tillstream.operators.purchases import filter_with_buyer, filter_with_product
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.ranges import TimeRanges
from tillstream.schemas import ARRIVAL_ORDER
from tillstream.sources.scratch import materialize

RETRY_KEYS = ("user_id", "product_id")

_EVENT_TIME_KEYS = (*RETRY_KEYS, "transaction_time")
_ATTEMPT_FIELDS = (*ARRIVAL_ORDER, *_EVENT_TIME_KEYS, "total_amount")
_SPANS_PER_BLOCK = 10


def get_payment_attempts(purchases: DataFrame) -> DataFrame:
    """Return purchases that have a buyer and a product and are valid, ignoring payment type.

    The ``paid`` column is true if the payment type is also valid.
    """
    attempts = filter_with_buyer(filter_with_product(purchases)).filter(
        is_valid_ignoring_payment_type()
    )
    return attempts.select(*_ATTEMPT_FIELDS, is_valid_purchase().alias("paid"))


def match_retries(
    attempts: DataFrame, span_seconds: int = 300, predicate: Column | None = None
) -> DataFrame:
    """Match each declined attempt to the next sale with the same buyer and product, if any.

    The sale must occur within ``span_seconds``. If ``predicate`` is given, a declined attempt is
    returned only if it or its retry satisfies the predicate.

    Uses an as-of join over distinct event times rather than a range join, which would pair every
    declined attempt with every sale in range.
    """
    flagged = attempts.withColumn(
        "involved", lit(True) if predicate is None else predicate
    )
    retries = materialize(
        _find_next_sales(_aggregate_by_event_time(flagged), span_seconds)
    )
    return (
        join_lookup(flagged.filter(~col("paid")), retries, _EVENT_TIME_KEYS, "left")
        .filter(col("involved") | col("retry_involved"))
        .select(*_ATTEMPT_FIELDS, "retry_message_id", "retry_time")
    )


def exclude_retried(
    declined: DataFrame, purchases: DataFrame, span_seconds: int = 300
) -> DataFrame:
    """Return the declined purchases for which ``match_retries`` finds no sale in ``purchases``."""
    in_range = TimeRanges(declined, "transaction_time", span_seconds).touch(
        "transaction_time"
    )
    sales = get_payment_attempts(purchases.filter(in_range)).filter("paid")
    attempts = (
        get_payment_attempts(declined).union(sales).withColumn("involved", lit(True))
    )
    retried = materialize(
        _find_next_sales(_aggregate_by_event_time(attempts), span_seconds).select(
            *_EVENT_TIME_KEYS
        )
    )
    return join_lookup(declined, retried, _EVENT_TIME_KEYS, "anti").select(
        *declined.columns
    )


def _aggregate_by_event_time(attempts: DataFrame) -> DataFrame:
    """Return the first sale and a declined-attempt flag per buyer, product and event time."""
    paid = col("paid")
    sale_id = F.min(when(paid, col("message_id")))
    flagged_sale_id = F.min(when(paid & col("involved"), col("message_id")))
    return attempts.groupBy(*_EVENT_TIME_KEYS).agg(
        sale_id.alias("sale_id"),
        sale_id.eqNullSafe(flagged_sale_id).alias("involved"),
        bool_or(~paid).alias("refused"),
    )


def _find_next_sales(attempts_by_time: DataFrame, span_seconds: int) -> DataFrame:
    """Return declined event times followed by a sale within ``span_seconds``, with that sale.

    Partitioning by time block spreads a high-volume buyer across tasks. A sale near the start of
    its block is replicated to the previous block, since it may retry an attempt declined there.
    """
    block_seconds = _SPANS_PER_BLOCK * span_seconds
    has_sale = col("sale_id").isNotNull()
    event_block = period_number("transaction_time", block_seconds)
    lookback_start = add_seconds(
        "transaction_time", when(has_sale, -span_seconds).otherwise(0)
    )
    blocks = sequence(period_number(lookback_start, block_seconds), event_block)
    lookahead_window = (
        Window.partitionBy(*RETRY_KEYS, "block")
        .orderBy(desc("transaction_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    source_columns = {
        "retry_time": "transaction_time",
        "retry_message_id": "sale_id",
        "retry_involved": "involved",
    }
    next_sale_columns = {
        name: last(when(has_sale, col(source)), ignorenulls=True).over(lookahead_window)
        for name, source in source_columns.items()
    }
    return (
        attempts_by_time.withColumn("block", explode(blocks))
        .withColumns(next_sale_columns)
        .filter(col("refused") & (col("block") == event_block))
        .filter(col("retry_time") <= add_seconds("transaction_time", span_seconds))
        .select(*_EVENT_TIME_KEYS, *next_sale_columns)
    )

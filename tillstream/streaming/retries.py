"""Match rejected payments to retries as they arrive to distinguish recovered from lost sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from tillstream.operators.retries import RETRY_KEYS, match_retries, get_payment_attempts
from tillstream.schemas import ARRIVAL_ORDER, record
from tillstream.sources.keyed import KeyedTable
from tillstream.streaming.history import BatchHistory
from tillstream.streaming.runner import start_writing

REJECTION_SCHEMA = record(
    message_id=LongType(),
    received_at=TimestampType(),
    user_id=IntegerType(),
    product_id=IntegerType(),
    total_amount=DoubleType(),
    transaction_time=TimestampType(),
    retry_message_id=LongType(),
    retry_time=TimestampType(),
)


def open_refusals(spark: SparkSession, path: str) -> KeyedTable:
    """Open the rejected payments table maintained by ``start_retry_matching``."""
    return KeyedTable(spark, path, REJECTION_SCHEMA, ARRIVAL_ORDER)


def start_retry_matching(
    purchases: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    every: str | None = None,
    within_seconds: int = 300,
) -> StreamingQuery:
    """Upsert one row per purchase rejected solely for its payment type, with its retry if any.

    A retry is the buyer's next valid purchase of the same product within ``within_seconds``. It may
    arrive before the rejection or arbitrarily late. Each batch writes its new rejections and any
    earlier ones it matched to a retry.
    """
    attempts_df = get_payment_attempts(purchases)
    history = BatchHistory(attempts_df, checkpoint, RETRY_KEYS, within_seconds)

    def upsert_batch(batch_df: DataFrame, label: str) -> bool:
        related_df = history.in_context(batch_df, label)
        return table.upsert(
            match_retries(related_df, within_seconds, col("is_new")), label
        )

    return start_writing(attempts_df, upsert_batch, checkpoint, every)

"""Streaming anomaly detection for purchases on the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tillstream.models.anomalies import BuyingHabits
from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA, record
from tillstream.session import cached
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_writing

_SCORE_SCHEMA = record(
    score=DoubleType(), flagged=BooleanType(), unusual_field=StringType()
)
SCORED_PURCHASE_SCHEMA = StructType([*ARCHIVED_PURCHASE_SCHEMA, *_SCORE_SCHEMA])


def open_scored_purchases(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table of ``start_screening``, partitioned by arrival date."""
    return DatePartitionedTable(
        spark, path, SCORED_PURCHASE_SCHEMA, "received_at", shuffle_appends=False
    )


def start_screening(
    source: Topic,
    habits: BuyingHabits,
    table: DatePartitionedTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Score a raw topic's valid purchases with the ``habits`` model and append to ``table``."""

    def score_batch(batch_df: DataFrame, batch_label: str) -> bool:
        with cached(batch_df) as cached_df:
            return table.append(habits.score(cached_df), batch_label)

    table.create()
    valid_df = filter_valid_purchases(decode_purchases(source.stream()))
    return start_writing(
        valid_df.select(*ARCHIVED_PURCHASE_SCHEMA.names), score_batch, checkpoint, every
    )

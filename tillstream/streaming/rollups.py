"""Hourly, daily and weekly sales rollups, updated incrementally as the store is loaded."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillstream.functions.clock import DAY, WEEK, period_start, add_seconds, format_utc
from tillstream.operators.conform import conform_totals
from tillstream.operators.revisions import roll_up
from tillstream.schemas import record
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.loader import with_quarantine
from tillstream.streaming.runner import start_writing

ROLLUP_SCHEMA = record(
    grain=StringType(),
    period_start=TimestampType(),
    minute_count=LongType(),
    total_sales=DoubleType(),
    total_orders=LongType(),
    avg_order_value=DoubleType(),
)

_log = logging.getLogger(__name__)


def open_rollups(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table maintained by ``start_rolling_up_loader``."""
    return KeyedTable(spark, path, ROLLUP_SCHEMA, ["grain", "period_start"])


def start_rolling_up_loader(
    source: Topic,
    store: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    *,
    rollups: KeyedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Load the store and recompute ``rollups`` for the weeks affected by each batch.

    If a period's order count overflows, the job logs a warning and continues.
    """

    def load_batch(revisions_df: DataFrame, label: str) -> bool:
        is_new = store.append(revisions_df, label)
        affected_weeks_df = store.read_days(
            store.days_of(_expand_to_full_weeks(revisions_df))
        )
        rollups.upsert(roll_up(affected_weeks_df), label)
        overflow_df = rollups.rows_written(label).filter(col("total_orders").isNull())
        for grain, start in overflow_df.select(
            "grain", format_utc("period_start")
        ).collect():
            _log.warning("the %s from %s has too many orders to count", grain, start)
        return is_new

    store.create()
    quarantine.create()
    writer = with_quarantine(load_batch, quarantine)
    return start_writing(conform_totals(source.stream()), writer, checkpoint, every)


def _expand_to_full_weeks(revisions_df: DataFrame) -> DataFrame:
    """Return one ``order_date`` for each day of every week that contains a revision."""
    week_starts_df = revisions_df.select(
        period_start("order_date", WEEK).alias("monday")
    ).distinct()
    day_starts = [add_seconds("monday", seconds) for seconds in range(0, WEEK, DAY)]
    return week_starts_df.select(explode(array(*day_starts)).alias("order_date"))

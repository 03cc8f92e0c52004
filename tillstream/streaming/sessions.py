"""Streaming sessionization in which arbitrarily late purchases can extend or merge sessions.

Spark's session windows either require a watermark or rewrite every session after each batch. This
job uses the sessions table as its state instead, merging each batch with adjacent stored sessions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from tillstream.functions.clock import period_number, add_seconds
from tillstream.operators.purchases import filter_valid_purchases, filter_with_buyer
from tillstream.operators.sessions import (
    IDLE_SECONDS,
    merge_sessions,
    build_partial_sessions,
)
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.ranges import TimeRanges
from tillstream.schemas import record
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.scratch import materialize
from tillstream.streaming.runner import start_writing

SESSION_SCHEMA = record(
    user_id=IntegerType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    total_orders=LongType(),
    total_sales=DoubleType(),
)


def open_sessions(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``start_sessions``."""
    return KeyedTable(
        spark, path, SESSION_SCHEMA, ["session_end", "user_id", "session_start"]
    )


def start_sessions(
    purchases: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    every: str | None = None,
    idle_seconds: int = IDLE_SECONDS,
) -> StreamingQuery:
    """Upsert each buyer's sessions. A gap longer than ``idle_seconds`` ends a session."""

    def upsert_sessions(batch_df: DataFrame, batch_label: str) -> bool:
        partial_sessions_df = build_partial_sessions(batch_df, idle_seconds)
        adjacent_df = None
        if table.exists():
            partial_sessions_df = materialize(partial_sessions_df)
            adjacent_df = materialize(
                _find_sessions_to_extend(table, partial_sessions_df, idle_seconds)
            )
            partial_sessions_df = partial_sessions_df.unionByName(adjacent_df)
        return table.upsert(
            merge_sessions(partial_sessions_df, idle_seconds),
            batch_label,
            retired=adjacent_df,
        )

    valid_df = filter_with_buyer(filter_valid_purchases(purchases))
    projected_df = valid_df.select("user_id", "transaction_time", "total_amount")
    return start_writing(projected_df, upsert_sessions, checkpoint, every)


def _find_sessions_to_extend(
    table: KeyedTable, partial_sessions_df: DataFrame, idle_seconds: int
) -> DataFrame:
    """Return stored sessions that the new partial sessions extend, pruning files by time range."""
    start = col("session_start")
    end = col("session_end")

    def explode_time_buckets(range_start: Column, range_end: Column) -> Column:
        return explode(
            sequence(
                *(period_number(ts, idle_seconds) for ts in (range_start, range_end))
            )
        )

    since = add_seconds(start, -idle_seconds)
    until = add_seconds(end, idle_seconds)
    bounds_df = partial_sessions_df.select(
        "user_id", since.alias("since"), until.alias("until")
    )
    bounds_df = bounds_df.withColumn(
        "slot", explode_time_buckets(col("since"), col("until"))
    )
    # A partial session is shorter than the idle timeout, so twice the timeout covers its bounds.
    time_ranges = TimeRanges(partial_sessions_df, start, 2 * idle_seconds)

    def filter_adjacent_sessions(sessions_df: DataFrame) -> DataFrame:
        candidates_df = sessions_df.filter(
            time_ranges.touch("session_start", "session_end")
        )
        joined_df = join_lookup(
            candidates_df.withColumn("slot", explode_time_buckets(start, end)),
            bounds_df,
            ["user_id", "slot"],
        )
        return joined_df.filter((end >= col("since")) & (start <= col("until")))

    return table.read(filter_adjacent_sessions).distinct()

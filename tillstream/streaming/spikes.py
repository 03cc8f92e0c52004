"""Alerts for spikes in shop-wide orders per minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, TimestampType

from tillstream.functions.clock import MINUTE, add_seconds
from tillstream.operators.purchases import filter_valid_purchases
from tillstream.operators.series import spikes
from tillstream.operators.totals import compute_window_totals
from tillstream.schemas import record
from tillstream.sources.keyed import KeyedTable
from tillstream.streaming.runner import small_state_conf, start_writing

SPIKE_SCHEMA = record(
    window_start=TimestampType(),
    total_orders=LongType(),
    total_sales=DoubleType(),
    baseline_orders=DoubleType(),
)


def open_spikes(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``start_spike_alerts``."""
    return KeyedTable(spark, path, SPIKE_SCHEMA, ["window_start"])


def start_spike_alerts(
    purchases: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    *,
    every: str | None = None,
    baseline_minutes: int = 60,
) -> StreamingQuery:
    """Upsert an alert for each minute whose order count far exceeds its trailing baseline.

    A late purchase can turn its own minute into a spike and retract later alerts by raising their
    baseline, so each batch recomputes alerts from the earliest window it updated.
    """
    totals_df = compute_window_totals(filter_valid_purchases(purchases))
    window_start = col("window_start")
    totals_table = KeyedTable(
        totals_df.sparkSession, f"{checkpoint}/minutes", totals_df.schema, table.keys
    )

    def upsert_alerts(batch_df: DataFrame, batch_label: str) -> bool:
        is_new_batch = totals_table.upsert(batch_df, batch_label)
        (min_epoch_seconds,) = (
            totals_table.rows_written(batch_label)
            .agg(unix_seconds(F.min(window_start)))
            .first()
        )
        min_start = timestamp_seconds(lit(min_epoch_seconds).cast("long"))
        lookback_df = totals_table.read().filter(
            window_start >= add_seconds(min_start, -baseline_minutes * MINUTE)
        )
        spikes_df = spikes(lookback_df, baseline_minutes).filter(
            window_start >= min_start
        )
        table.upsert(
            spikes_df,
            batch_label,
            retired=table.read().filter(window_start >= min_start),
        )
        return is_new_batch

    with small_state_conf(totals_df.sparkSession):
        return start_writing(totals_df, upsert_alerts, checkpoint, every)

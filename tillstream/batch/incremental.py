"""Incremental batch updates to a table of per-minute totals."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when, zeroifnull
from pyspark.sql.types import DoubleType, LongType, TimestampType

from tillstream.operators.purchases import filter_valid_purchases
from tillstream.operators.totals import compute_window_totals
from tillstream.schemas import record
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.scratch import materialize

MINUTE_SALES = record(
    window_start=TimestampType(),
    total_sales=DoubleType(),
    total_orders=LongType(),
    avg_order_value=DoubleType(),
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_PROGRESS_LABEL = "arrivals-before-%Y%m%dT%H%M%S.%fZ"


def open_minute_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the per-minute totals table maintained by ``merge_new_arrivals``."""
    return DatePartitionedTable(spark, path, MINUTE_SALES, "window_start")


def get_high_water_mark(table: DatePartitionedTable) -> datetime | None:
    """Return the exclusive upper bound of processed arrival times, or None before the first run."""
    label = table.last_label()
    return (
        datetime.strptime(label, _PROGRESS_LABEL).replace(tzinfo=UTC) if label else None
    )


def merge_new_arrivals(
    purchases: DataFrame, table: DatePartitionedTable, before: datetime | None = None
) -> None:
    """Merge sales received since the last run, up to the optional exclusive cutoff ``before``.

    The high-water mark is stored in the commit label, so it is updated atomically with the totals
    and repeating a completed run is a no-op. If the archive is still being loaded, set ``before``
    to a timestamp up to which it is complete.
    """
    table.create()
    high_water_mark = get_high_water_mark(table)
    if high_water_mark is not None:
        purchases = purchases.filter(col("received_at") >= high_water_mark)
    before = before or _get_arrival_upper_bound(purchases)
    if before is None or (high_water_mark is not None and before <= high_water_mark):
        return

    totals_df = compute_window_totals(
        filter_valid_purchases(purchases).filter(col("received_at") < before)
    )
    if high_water_mark is not None:
        totals_df = _merge_with_stored_totals(materialize(totals_df), table)
    table.replace_days(totals_df, before.astimezone(UTC).strftime(_PROGRESS_LABEL))


def _merge_with_stored_totals(
    new_totals_df: DataFrame, table: DatePartitionedTable
) -> DataFrame:
    sales = F.sum("total_sales")
    orders = F.sum("total_orders")
    return (
        new_totals_df.unionByName(table.read_days(table.days_of(new_totals_df)))
        .groupBy("window_start")
        .agg(
            sales.alias("total_sales"),
            orders.alias("total_orders"),
            (sales / orders).alias("avg_order_value"),
        )
    )


def _get_arrival_upper_bound(purchases: DataFrame) -> datetime | None:
    (micros,) = purchases.agg(unix_micros(F.max("received_at"))).first()
    return None if micros is None else _EPOCH + timedelta(microseconds=micros + 1)


def with_order_deltas(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add each minute's order count delta and merge outcome relative to ``previous_df``."""
    baseline_df = previous_df.select(
        "window_start", col("total_orders").alias("orders_before")
    )
    order_delta = col("total_orders") - zeroifnull("orders_before")
    outcome = (
        when(col("orders_before").isNull(), "inserted")
        .when(order_delta == 0, "unchanged")
        .otherwise("updated")
    )
    joined_df = current_df.join(baseline_df, "window_start", "left")
    return joined_df.select(
        *current_df.columns, order_delta.alias("added_orders"), outcome.alias("outcome")
    )

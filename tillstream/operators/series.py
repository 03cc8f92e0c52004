"""Per-minute time series. Windows are partitioned by day to process long histories in parallel.

``minute_totals`` has the columns ``window_start``, ``total_orders`` and ``total_sales``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from tillstream.functions.checks import is_valid_purchase
from tillstream.functions.clock import DAY, MINUTE, period_number
from tillstream.scaling.running import running_max, with_running_aggregates

_MINUTES_PER_DAY = DAY // MINUTE


def _minute_start(minute: Column) -> Column:
    return timestamp_seconds(minute * MINUTE)


def _day_of(minute: Column) -> Column:
    return floor(minute / _MINUTES_PER_DAY)


def _minutes_by_day(minute_totals: DataFrame, lookback_minutes: int) -> DataFrame:
    """Index rows by ``minute`` and ``day``, replicating each to days whose lookback includes it."""
    minute = period_number("window_start", MINUTE)
    day = explode(sequence(_day_of(minute), _day_of(minute + lookback_minutes)))
    return minute_totals.select(
        minute.alias("minute"), day.alias("day"), "total_orders", "total_sales"
    )


def build_dense_series(
    minute_totals: DataFrame, moving_avg_minutes: int = 15
) -> DataFrame:
    """Zero-fill missing minutes on days with sales; add daily running sales and a moving average."""
    day_window = Window.partitionBy("day").orderBy("minute")
    minute = col("minute")
    day_start = col("day") * _MINUTES_PER_DAY
    in_day = minute >= day_start

    # Each row fills the gap after it; the day's first row also fills back to midnight.
    is_first = coalesce(lag(minute).over(day_window) < day_start, lit(True))
    fill_from = when(in_day & is_first, day_start).otherwise(minute)
    next_minute = coalesce(lead(minute).over(day_window), day_start + _MINUTES_PER_DAY)
    fill_to = when(in_day, next_minute - 1).otherwise(minute)
    is_source = col("filled") == minute
    filled = (
        _minutes_by_day(minute_totals, moving_avg_minutes - 1)
        .withColumn("span", sequence(fill_from, fill_to))
        .withColumn("filled", explode("span"))
        .select(
            "day",
            col("filled").alias("minute"),
            when(is_source, col("total_orders")).otherwise(0).alias("total_orders"),
            when(is_source, col("total_sales")).otherwise(0.0).alias("total_sales"),
        )
    )
    moving_sum = F.sum("total_sales").over(
        day_window.rangeBetween(1 - moving_avg_minutes, 0)
    )
    return (
        filled.withColumn(
            "day_sales", F.sum(when(in_day, col("total_sales"))).over(day_window)
        )
        .withColumn("moving_sales", moving_sum / moving_avg_minutes)
        .filter(in_day)
        .select(_minute_start(minute).alias("window_start"), "*")
        .drop("day", "minute")
    )


def spikes(
    minute_totals: DataFrame,
    baseline_minutes: int = 60,
    factor: int = 3,
    min_orders: int = 5,
) -> DataFrame:
    """Return minutes whose order count exceeds ``factor`` times the trailing average."""
    baseline_window = (
        Window.partitionBy("day").orderBy("minute").rangeBetween(-baseline_minutes, -1)
    )
    orders = col("total_orders")
    earlier_orders = col("earlier_orders")
    return (
        _minutes_by_day(minute_totals, baseline_minutes)
        .withColumn(
            "earlier_orders", coalesce(F.sum(orders).over(baseline_window), lit(0))
        )
        .filter(col("day") == _day_of(col("minute")))
        .filter(
            (orders >= min_orders)
            & (orders * baseline_minutes > earlier_orders * factor)
        )
        .select(
            _minute_start(col("minute")).alias("window_start"),
            "total_orders",
            "total_sales",
            (earlier_orders / baseline_minutes).alias("baseline_orders"),
        )
    )


def find_gaps(purchases: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find gaps of consecutive minutes without sales and count the rejected purchases in each."""
    minute_activity = (
        purchases.filter(col("transaction_time").isNotNull())
        .groupBy(period_number("transaction_time", MINUTE).alias("minute"))
        .agg(
            bool_or(is_valid_purchase()).alias("active"), count("*").alias("purchases")
        )
    )
    active_minute = when(col("active"), col("minute"))
    # Rows with the same previous active minute form one gap plus the active minute that ends it.
    gaps = (
        with_running_aggregates(
            minute_activity, order=["minute"], last_active=running_max(active_minute)
        )
        .groupBy((col("last_active") + 1).alias("first_idle"))
        .agg(
            F.min(active_minute).alias("next_active"),
            F.sum(when(col("active"), 0).otherwise(col("purchases"))).alias(
                "rejected_rows"
            ),
        )
    )
    gap_minutes = col("next_active") - col("first_idle")
    return gaps.filter(gap_minutes >= min_minutes).select(
        _minute_start(col("first_idle")).alias("gap_start"),
        _minute_start(col("next_active")).alias("gap_end"),
        gap_minutes.alias("empty_minutes"),
        "rejected_rows",
    )

"""Forecast hourly orders from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from tillstream.functions.clock import HOUR, period_number
from tillstream.sources.scratch import materialize

_HOURS_PER_DAY = 24


def forecast_orders(sales: DataFrame, cutoff: datetime, hours: int = 168) -> DataFrame:
    """Return predicted and actual orders for ``hours`` hours from an hour-aligned ``cutoff``.

    The prediction is an hour-of-day baseline times a day-of-week factor. Both are estimated only
    from days with sales before the cutoff, after capping one-off spikes.
    """
    cutoff_hour = int(cutoff.timestamp()) // HOUR
    hour = col("hour")
    counts = materialize(
        sales.groupBy(period_number("transaction_time", HOUR).alias("hour")).agg(
            count("*").alias("orders")
        )
    )
    past_days = counts.filter(hour < cutoff_hour).select(
        floor(hour / _HOURS_PER_DAY).alias("day")
    )
    day_start = col("day") * _HOURS_PER_DAY
    past_hours = past_days.distinct().select(
        explode(sequence(day_start, day_start + _HOURS_PER_DAY - 1)).alias("hour")
    )
    forecast_hours = sales.sparkSession.range(
        cutoff_hour, cutoff_hour + hours, 1, 1
    ).toDF("hour")
    time_series = (
        past_hours.filter(hour < cutoff_hour)
        .union(forecast_hours)
        .join(counts, "hour", "left")
        .fillna(0)
    )

    hour_window = Window.partitionBy(pmod(hour, lit(_HOURS_PER_DAY)))
    weekday_window = Window.partitionBy(pmod(floor(hour / _HOURS_PER_DAY), lit(7)))
    observed = col("seen")
    median = col("median")
    baseline = col("usual")
    # The cap allows for busy weekdays and Poisson noise but clips flash sales.
    cap = 1.5 * median + 4 * sqrt(median + 1)
    weekday_factor = try_divide(
        F.sum(observed).over(weekday_window),
        F.sum(when(observed.isNotNull(), baseline)).over(weekday_window),
    )
    return (
        time_series.withColumn("seen", when(hour < cutoff_hour, col("orders")))
        .withColumn("median", percentile(observed, 0.5).over(hour_window))
        .withColumn("seen", when(observed > cap, cap).otherwise(observed))
        .withColumn("usual", coalesce(avg(observed).over(hour_window), lit(0.0)))
        .withColumn("predicted_orders", baseline * coalesce(weekday_factor, lit(1.0)))
        .filter(hour >= cutoff_hour)
        .select(
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            "predicted_orders",
            col("orders").alias("actual_orders"),
        )
    )

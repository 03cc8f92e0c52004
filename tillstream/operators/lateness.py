"""Purchase arrival delays and the data loss caused by lateness thresholds."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tillstream.functions.clock import MINUTE, micros_between, period_number, utc_date
from tillstream.operators.totals import compute_window_totals
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.percentiles import exact_percentiles
from tillstream.scaling.running import running_min, with_running_aggregates
from tillstream.schemas import ARRIVAL_ORDER
from tillstream.sources.scratch import materialize

LATENESS_THRESHOLDS = (0, 60, 120, 600, 3600, 86400)


def drop_future_events(sales: DataFrame) -> DataFrame:
    """Drop rows timestamped after their arrival, as clock skew would make other rows look late."""
    return sales.filter(col("transaction_time") <= col("received_at"))


def find_late_data_losses(sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the dropped orders and sales for each one-minute window undercounted in ``totals``."""
    negated_totals = totals.withColumns(
        {name: -col(name) for name in ("total_orders", "total_sales")}
    )
    return (
        compute_window_totals(drop_future_events(sales))
        .unionByName(negated_totals, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.sum("total_orders").alias("dropped_orders"),
            F.sum("total_sales").alias("dropped_sales"),
        )
        .filter(col("dropped_orders") > 0)
    )


def compute_daily_delays(
    purchases: DataFrame, late_after_ms: int = 120_000
) -> DataFrame:
    """Compute early and late message counts and exact delay percentiles per arrival date."""
    delay_micros = micros_between("transaction_time", "received_at")
    delay_ms = call_function(
        "div", delay_micros - pmod(delay_micros, lit(1000)), lit(1000)
    )
    delays = purchases.filter(col("transaction_time").isNotNull()).select(
        utc_date("received_at").alias("arrival_date"), delay_ms.alias("delay_ms")
    )
    counts = delays.groupBy("arrival_date").agg(
        count("*").alias("messages"),
        count_if(col("delay_ms") < 0).alias("early_messages"),
        count_if(col("delay_ms") > late_after_ms).alias("late_messages"),
    )
    percentiles = exact_percentiles(
        delays, ["arrival_date"], "delay_ms", [50, 99, 100]
    ).select(
        "arrival_date",
        col("p50").alias("p50_delay_ms"),
        col("p99").alias("p99_delay_ms"),
        col("p100").alias("max_delay_ms"),
    )
    return counts.join(percentiles, "arrival_date")


def compute_loss_by_threshold(
    sales: DataFrame, thresholds: Sequence[int] = LATENESS_THRESHOLDS
) -> DataFrame:
    """Compute lost orders, lost sales and affected windows for each lateness threshold in seconds.

    A one-minute window closes on the first arrival whose event time is at least the threshold past
    the window end, and its rows that arrive after that are dropped. Closing arrivals come from a
    small per-minute lookup table, so the sales themselves are neither sorted nor shuffled.
    """
    events = drop_future_events(sales).select(
        "transaction_time",
        ((period_number("transaction_time", MINUTE) + 1) * MINUTE).alias("minute_end"),
        struct(*ARRIVAL_ORDER).alias("arrival"),
        "total_amount",
    )
    closing_arrivals = materialize(_closing_arrivals(events, thresholds))

    def aggregate_loss(threshold: int) -> Column:
        lost_amount = when(
            col("arrival") > col(f"closed_{threshold}"), col("total_amount")
        )
        return struct(lit(threshold), count(lost_amount), F.sum(lost_amount))

    window_losses = (
        join_lookup(events.drop("transaction_time"), closing_arrivals, ["minute_end"])
        .filter(col("arrival") > col(f"closed_{min(thresholds)}"))
        .groupBy("minute_end")
        .agg(array(*map(aggregate_loss, thresholds)).alias("losses"))
        .select(inline("losses").alias("limit_seconds", "orders", "sales"))
    )
    all_thresholds = sales.sparkSession.tvf.explode(lit(list(thresholds))).toDF(
        "limit_seconds"
    )
    return (
        window_losses.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("limit_seconds")
        .agg(
            zeroifnull(F.sum("orders")).alias("lost_orders"),
            zeroifnull(F.sum("sales")).alias("lost_sales"),
            count_if(col("orders") > 0).alias("minutes_affected"),
        )
    )


def _closing_arrivals(events: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the arrival that closes each ``minute_end`` window, as ``closed_<threshold>``."""
    bucket_seconds = math.gcd(MINUTE, *thresholds)
    bucket_start = period_number("transaction_time", bucket_seconds) * bucket_seconds
    buckets = materialize(
        events.groupBy("minute_end", bucket_start.alias("second")).agg(
            F.min("arrival").alias("arrival")
        )
    )
    deadlines = (
        buckets.select("minute_end")
        .distinct()
        .withColumn("limit", explode(lit(list(thresholds))))
        .withColumn("second", col("minute_end") + col("limit"))
    )
    # In descending event-time order, a deadline follows every bucket that starts at or after it.
    timeline = with_running_aggregates(
        buckets.drop("minute_end").unionByName(deadlines, allowMissingColumns=True),
        order=[desc("second"), asc_nulls_first("limit")],
        closed=running_min(col("arrival")),
    )
    threshold_aggs = [
        F.min(when(col("limit") == threshold, col("closed"))).alias(
            f"closed_{threshold}"
        )
        for threshold in thresholds
    ]
    return (
        timeline.filter(col("limit").isNotNull())
        .groupBy("minute_end")
        .agg(*threshold_aggs)
    )

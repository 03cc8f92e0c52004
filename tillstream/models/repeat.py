"""Predict repeat-purchase probability for existing buyers."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile,
    struct,
    when,
)

from tillstream.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
)
from tillstream.operators.purchases import filter_with_buyer
from tillstream.sources.scratch import materialize

# Number of historical as-of dates used to build training examples.
_ORIGINS = 3
# A minute is a one-off peak if its order count exceeds this multiple of the 99th percentile.
_PEAK_FACTOR = 20
# Weight of a peak order relative to a regular order.
_PEAK_WEIGHT = 0.5


def score_repeat_buyers(
    sales: DataFrame, cutoff: datetime, horizon_days: int = 7
) -> DataFrame:
    """Score each buyer known at ``cutoff`` by purchase probability within ``horizon_days``.

    A logistic regression is trained on several earlier snapshots whose outcomes are known. Orders
    from one-off traffic peaks do not reflect normal behaviour, so the model excludes them. Each is
    assigned the base rate instead and blended in by its weighted share of the buyer's orders.
    ``bought`` is the actual outcome and does not affect the score.
    """
    sales = filter_with_buyer(sales)
    day = floor(
        micros_between(lit(cutoff), "transaction_time") / (DAY * MICROS_PER_SECOND)
    )
    in_peak = _is_peak_minute(sales.filter(col("transaction_time") < cutoff))
    snapshots = [
        _aggregate_as_of(-horizon_days - lag, horizon_days) for lag in range(_ORIGINS)
    ]
    buyers = materialize(
        sales.groupBy("user_id", day.alias("day"))
        .agg(count_if(~in_peak).alias("orders"), count_if(in_peak).alias("peak_orders"))
        .groupBy("user_id")
        .agg(
            array(*snapshots).alias("earlier"),
            _aggregate_as_of(0, horizon_days).alias("now"),
            F.sum("peak_orders").alias("peak_orders"),
        )
        .withColumn("past_orders", col("now.orders") + col("peak_orders"))
        .filter(col("past_orders") > 0)
    )
    training_df = buyers.select(inline("earlier")).filter(col("orders") > 0)
    training_df = training_df.withColumn("label", col("bought").cast("double"))
    scoring_df = buyers.select("user_id", "past_orders", "peak_orders", "now.*")

    (history_days,) = scoring_df.agg(percentile("age_days", 0.99)).first()
    (base_rate,) = training_df.agg(avg("label")).first()
    if base_rate is not None and 0 < base_rate < 1:
        features = _features(history_days)
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = estimator.fit(training_df.withColumn("features", features))
        scored = model.transform(scoring_df.withColumn("features", features))
        regular_prob = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes; fall back to each buyer's current rate of active days.
        daily_prob = col("active_days") / (col("age_days") + 1)
        scored = scoring_df
        regular_prob = 1 - F.pow(1 - daily_prob, horizon_days)
        base_rate = 0.5

    peak_prob = 1 - F.pow(1 - base_rate, "peak_orders")
    weight = _PEAK_WEIGHT * col("peak_orders")
    score = (regular_prob * col("orders") + peak_prob * weight) / (
        col("orders") + weight
    )
    return scored.select("user_id", "past_orders", score.alias("score"), "bought")


def _is_peak_minute(history: DataFrame) -> Column:
    """Build a predicate matching the peak minutes in ``history`` (under 1% of its minutes)."""
    minute = period_number("transaction_time", MINUTE)
    minute_counts = history.groupBy(minute.alias("minute")).count()
    p99_count = minute_counts.agg(percentile("count", 0.99)).scalar()
    peaks = minute_counts.filter(col("count") > _PEAK_FACTOR * p99_count).collect()
    return minute.isin([peak.minute for peak in peaks])


def _aggregate_as_of(as_of_day: int, horizon_days: int) -> Column:
    """Aggregate buyer activity before ``as_of_day``, and whether they ``bought`` in the horizon."""
    day = when(col("orders") > 0, col("day"))
    past_day = when(day < as_of_day, day)
    return struct(
        lit(as_of_day).alias("today"),
        F.sum(when(day < as_of_day, col("orders")).otherwise(0)).alias("orders"),
        count(past_day).alias("active_days"),
        coalesce(as_of_day - F.max(past_day), lit(1)).alias("idle_days"),
        coalesce(as_of_day - F.min(past_day), lit(1)).alias("age_days"),
        (count_if(day.between(as_of_day, as_of_day + horizon_days - 1)) > 0).alias(
            "bought"
        ),
    )


def _features(history_days: float) -> Column:
    """Build the feature vector, using weekly rates so it generalizes across history lengths."""
    weeks = greatest(history_days + col("today"), lit(1)) / 7
    return array_to_vector(
        array(
            log1p(col("active_days") / weeks),
            log1p(col("orders") / weeks),
            log("idle_days"),
        )
    )

"""Exact percentiles for groups of any size, without a full sort or shuffle of the input rows.

Each pass builds a histogram with map-side aggregation and keeps only the bucket that contains each
requested percentile's rank. Once these brackets are small enough, a final pass counts each distinct
value in them. Two passes are usually enough; each extra pass narrows a bracket by a factor of 4096.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 64
_BUCKETS_PER_BRACKET = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    max_sort_rows: int = 200_000,
) -> DataFrame:
    """Return one row per group with the keys, ``row_count``, and ``p<N>`` for each percentile N.

    Percentile N is the value at rank ``ceil(N * row_count / 100)`` in ascending order, so
    ``p100`` is the maximum. Keys and values must not be null. Brackets with more than
    ``max_sort_rows`` rows are narrowed further instead of being sorted.
    """
    values_df = df.select(*keys, col(column).alias("value"))
    value = col("value")
    brackets_df = _initial_brackets(values_df, keys, percentiles)
    while True:
        brackets_df = materialize(brackets_df)
        unresolved_size = when(col("low") < col("high"), col("size"))
        bracket_count, max_size = brackets_df.agg(
            count("*"), F.max(unresolved_size)
        ).first()
        if max_size is None:
            break
        candidates_df = join_lookup(
            values_df, brackets_df, keys, lookup_rows=bracket_count
        )
        candidates_df = candidates_df.filter(value.between(col("low"), col("high")))
        if max_size <= max_sort_rows:
            brackets_df = _refine_brackets(candidates_df, keys, value)
            break
        fraction = try_divide(value - col("low"), col("high") - col("low"))
        brackets_df = _refine_brackets(
            candidates_df, keys, rint(fraction * _BUCKETS_PER_BRACKET)
        )

    percentile_cols = [
        F.max(when(col("percent") == n, col("low"))).alias(f"p{n}") for n in percentiles
    ]
    return brackets_df.groupBy(*keys, "row_count").agg(*percentile_cols)


def _initial_brackets(
    values_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Bracket each percentile using log-scale buckets, so the value range need not be known."""
    log_bucket = signum("value") * rint(log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    histogram_df = (
        _histogram(values_df, keys, log_bucket)
        .withColumn("row_count", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("position", expr("(percent * row_count + 99) div 100"))
    )
    return _select_target_bucket(histogram_df)


def _refine_brackets(
    candidates_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    bracket_keys = [*keys, "percent", "row_count", "position"]
    return _select_target_bucket(_histogram(candidates_df, bracket_keys, bucket))


def _histogram(values_df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Compute each bucket's ``size``, its value range, and the number of values ``below`` it."""
    buckets_df = values_df.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("low"))
    return buckets_df.withColumn("below", cumulative_count - col("size")).drop("bucket")


def _select_target_bucket(histogram_df: DataFrame) -> DataFrame:
    """Keep the bucket containing ``position``, and make the position relative to that bucket."""
    rebased_df = histogram_df.withColumn("position", col("position") - col("below"))
    return rebased_df.filter(col("position").between(1, col("size"))).drop("below")

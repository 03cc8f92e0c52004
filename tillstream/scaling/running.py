"""Running aggregates over window partitions that are too large for a single task.

A standard window sorts an entire partition in one task. This module uses a distributed sort to
split the rows into blocks of bounded size. Each block is windowed separately, starting from a seed
row that holds the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillstream.sources.scratch import materialize

_BLOCK_BITS = 16


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that can merge its partial results and defaults to ``empty``."""

    value: Column
    aggregate: Callable[[str], Column]
    empty: int | None = None


def total(value: Column) -> RunningAggregate:
    """Define a running sum of the preceding values, which is 0 for the first row."""
    return RunningAggregate(value, F.sum, empty=0)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of the preceding values, which is null for the first row."""
    return RunningAggregate(value, F.max)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of the preceding values, which is null for the first row."""
    return RunningAggregate(value, F.min)


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows and excluding the current row.

    The aggregates are partitioned by ``keys``.
    """
    # The row IDs are materialized so that later task retries cannot change them.
    indexed_df = rows.orderBy(*keys, *order).withColumn(
        "_place", monotonically_increasing_id()
    )
    value_cols = {name: spec.value for name, spec in aggregates.items()}
    blocks_df = materialize(indexed_df).withColumns(
        {"_block": shiftright("_place", _BLOCK_BITS), **value_cols}
    )
    block_aggregates_df = blocks_df.groupBy(*keys, "_block").agg(
        *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
    )
    # A seed row has a null _place, so it sorts first within its block.
    seeds_df = _aggregate_preceding(block_aggregates_df, keys, "_block", aggregates)
    seeded_blocks_df = blocks_df.unionByName(seeds_df, allowMissingColumns=True)
    aggregated_df = _aggregate_preceding(
        seeded_blocks_df, [*keys, "_block"], "_place", aggregates
    )
    return aggregated_df.filter(col("_place").isNotNull()).select(
        *rows.columns, *aggregates
    )


def _aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: coalesce(spec.aggregate(name).over(window), lit(spec.empty))
            for name, spec in aggregates.items()
        }
    )

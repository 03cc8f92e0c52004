"""Time ranges covered by a batch, as a predicate that can be pushed down to the Parquet scan."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, timestamp_seconds

from tillstream.functions.clock import MINUTE, period_number

# Excess ranges are merged across the smallest gaps, which only makes the filter less selective.
_MAX_RANGES = 32


class TimeRanges:
    """Ranges in epoch seconds that cover every time within ``reach`` seconds of an input row.

    Only distinct minutes are collected, so driver cost is bounded by the time span of the input.
    """

    def __init__(self, rows: DataFrame, time_column: Column | str, reach: int = 0):
        minutes = rows.agg(
            sort_array(collect_set(period_number(time_column, MINUTE)))
        ).first()[0]
        starts = [minute * MINUTE - reach for minute in minutes]
        ends = [(minute + 1) * MINUTE + reach for minute in minutes]
        gaps = sorted((starts[i] - ends[i - 1], i) for i in range(1, len(minutes)))
        split_indices = sorted(i for width, i in gaps[1 - _MAX_RANGES :] if width > 0)
        bounds = (
            zip([0, *split_indices], [*split_indices, len(minutes)]) if minutes else []
        )
        self.ranges = [
            (starts[start_idx], ends[end_idx - 1]) for start_idx, end_idx in bounds
        ]

    def touch(self, start_col: str, end_col: str | None = None) -> Column:
        """Test whether ``start_col``, or the interval from it to ``end_col``, overlaps a range."""
        predicates = (
            (col(end_col or start_col) >= timestamp_seconds(lit(start)))
            & (col(start_col) < timestamp_seconds(lit(end)))
            for start, end in self.ranges
        )
        return reduce(or_, predicates, lit(False))

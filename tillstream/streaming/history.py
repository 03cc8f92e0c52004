"""Persisted micro-batch history for reprocessing when late data arrives.

With unbounded lateness, rows can never be evicted. Spark's state store would keep a key's entire
history in one task; a date-partitioned table lets ordinary joins and aggregations distribute it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from tillstream.functions.clock import DAY, period_number, add_seconds
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.ranges import TimeRanges
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.scratch import materialize


class BatchHistory:
    """Rows from all processed batches, stored in a ``table`` under the checkpoint directory.

    Two rows are related if they have the same ``keys`` and are at most ``span`` seconds apart.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        keys: Sequence[str],
        span: int,
        compact_after: int = 200,
    ):
        if not 0 < span <= DAY:
            raise ValueError(
                f"the span must be from one second to one day, not {span} seconds"
            )
        self._keys = list(keys)
        self._span = span
        self.table = DatePartitionedTable(
            stream_df.sparkSession,
            f"{checkpoint}/history",
            stream_df.schema,
            "transaction_time",
            shuffle_appends=False,
            compact_after=compact_after,
        )

    def in_context(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append a batch and return its rows, flagged ``is_new``, plus related historical rows.

        Files are sorted by time, and only the time ranges near the batch's rows are read.
        """
        self.table.append(batch_df, label)
        new_df = self.table.rows_written(label).withColumn("is_new", lit(True))
        if self.table.is_first_write(label):
            return new_df
        bucket = period_number("transaction_time", self._span)
        nearby_buckets = explode(array(bucket - 1, bucket, bucket + 1)).alias("slot")
        join_keys_df = materialize(
            new_df.select(*self._keys, nearby_buckets).distinct()
        )
        history_df = self.table.read_days(self._days_reached(new_df), before=label)
        time_ranges = TimeRanges(new_df, "transaction_time", self._span)
        history_df = history_df.filter(time_ranges.touch("transaction_time"))
        related_df = join_lookup(
            history_df.withColumn("slot", bucket),
            join_keys_df,
            join_keys_df.columns,
            "left_semi",
        )
        return new_df.unionByName(
            related_df.drop("slot").withColumn("is_new", lit(False))
        )

    def _days_reached(self, df: DataFrame) -> list[str]:
        timestamps = [
            add_seconds("transaction_time", offset)
            for offset in (-self._span, 0, self._span)
        ]
        return self.table.days_of(
            df.select(explode(array(*timestamps)).alias("transaction_time"))
        )

"""Replay an archive through a running streaming query in arrival order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import period_number
from tillstream.sources.files import Folder, write_parquet
from tillstream.sources.tables import ParquetTable
from tillstream.streaming.runner import running

IMMEDIATE_TRIGGER = "0 seconds"


def assign_deliveries_by_cutoffs(cutoffs: Sequence[datetime]) -> Column:
    """Assign delivery numbers starting at 1 and incrementing at each arrival time cutoff."""
    return sum(
        ((col("received_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )


def assign_deliveries_by_interval(seconds: int) -> Column:
    """Bucket rows into deliveries by arrival time, simulating a trigger interval of ``seconds``."""
    return period_number("received_at", seconds)


class Replay:
    """A streaming source that replays rows as one micro-batch per delivery.

    Rows include a ``delivery_no`` column, and deliveries are replayed in ascending order.
    """

    def __init__(self, rows: DataFrame, delivery_no: Column, folder: str):
        numbered_df = rows.withColumn("delivery_no", delivery_no)
        self._folder = Folder(rows.sparkSession, folder)
        write_parquet(numbered_df, f"{folder}/waiting", ["delivery_no"])
        self._folder.make("delivered")
        self._delivered = ParquetTable(
            rows.sparkSession, f"{folder}/delivered", numbered_df.schema
        )

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame of replayed rows."""
        return self._delivered.stream()

    def feed(self, query: StreamingQuery) -> None:
        """Replay one delivery at a time to a running query on ``stream``, then stop the query."""
        with running(query):
            for delivery_no in sorted(
                self._folder.partitions("delivery_no", "waiting"), key=int
            ):
                partition_dir = f"delivery_no={delivery_no}"
                self._folder.rename(
                    f"waiting/{partition_dir}", f"delivered/{partition_dir}"
                )
                query.processAllAvailable()

"""Helpers for running a streaming query one batch at a time, restarting between batches."""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.builders import with_message_metadata, write_table
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA
from tillstream.sources.tables import ParquetTable


class PurchaseStreamSource:
    """A file-based source of purchases, with a checkpoint location for a single streaming query."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.checkpoint = str(folder / "checkpoint")
        self._folder = folder / "arrivals"
        self._folder.mkdir()
        self._table = ParquetTable(spark, str(self._folder), ARCHIVED_PURCHASE_SCHEMA)
        self._batches = 0

    def stream(self) -> DataFrame:
        """Return the purchases as a streaming DataFrame."""
        return self._table.stream()

    def deliver(
        self, rows: Iterable[dict], start_query: Callable[[], StreamingQuery]
    ) -> StreamingQuery:
        """Write rows as a new batch, then start the query and wait for it to terminate."""
        self._batches += 1
        write_table(
            self._folder,
            f"batch-{self._batches}",
            with_message_metadata(rows),
            ARCHIVED_PURCHASE_SCHEMA,
        )
        query = start_query()
        query.awaitTermination()
        return query


def uncommit_last_batch(checkpoint: str) -> None:
    """Delete the latest commit file to simulate a crash just before the last batch is committed."""
    latest_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)

"""End-to-end pipeline: order lines -> raw topic -> totals topic -> store."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.revisions import current_minutes
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.stores import Store, open_quarantine, open_parquet_store
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.streaming.backfill import open_backlog, start_backfilled_totals
from tillstream.streaming.loader import start_loader
from tillstream.streaming.publisher import start_publisher
from tillstream.streaming.runner import running
from tillstream.streaming.totals import start_minute_totals

_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class SalesFlow:
    """The totals job and the loader, connected by the totals topic, with separate checkpoints.

    If an ``order_lines`` stream is given, a third job publishes it to the raw topic.

    The pipeline aggregates purchases with ``accepted`` payment types in windows of the given
    ``length``. It reads the raw topic from the earliest message, or from the latest position with
    ``only_new``. With ``backfill`` it also starts from the latest position, after a batch run has
    aggregated the earlier messages into the store.
    """

    raw: Topic
    totals: Topic
    store: Store
    quarantine: DatePartitionedTable
    checkpoints: str
    order_lines: DataFrame | None = None
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
    length: str = "1 minute"
    only_new: bool = False
    backfill: bool = False

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **choices: object
    ) -> "SalesFlow":
        """Build a pipeline under one shared directory, overriding fields with ``choices``."""
        flow = cls(
            raw=FolderTopic(spark, f"{folder}/raw"),
            totals=FolderTopic(spark, f"{folder}/totals"),
            store=open_parquet_store(spark, f"{folder}/store"),
            quarantine=open_quarantine(spark, f"{folder}/quarantine"),
            checkpoints=f"{folder}/checkpoints",
        )
        return replace(flow, **choices)

    def catch_up(self) -> None:
        """Run the jobs sequentially to load all available data into the store."""
        for query in self._start_jobs(every=None):
            query.awaitTermination()

    def run(self, every: str) -> None:
        """Run the jobs concurrently until one stops or fails, then stop the rest."""
        with ExitStack() as stack:
            queries = [
                stack.enter_context(running(query)) for query in self._start_jobs(every)
            ]
            while not any(
                query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries
            ):
                pass

    def current_minutes(self) -> DataFrame:
        """Return the current revision of each stored minute."""
        return current_minutes(self.store.read())

    def backlog_totals(self, spark: SparkSession) -> DataFrame:
        """Return the totals written by the backfill."""
        return open_backlog(spark, f"{self.checkpoints}/totals").read()

    def _start_jobs(self, every: str | None) -> Iterator[StreamingQuery]:
        folder = self.checkpoints
        totals_checkpoint = f"{folder}/totals"
        options = {"length": self.length, "accepted": self.accepted}
        if self.order_lines is not None:
            if self.only_new:
                # Pin the starting position first so the pipeline's own order lines count as new.
                self.raw.stream_new(totals_checkpoint)
            yield start_publisher(
                self.order_lines, self.raw, f"{folder}/publisher", every=every
            )
        topics = self.raw, self.totals
        if self.backfill:
            yield start_backfilled_totals(
                *topics, self.store, totals_checkpoint, every=every, **options
            )
        else:
            yield start_minute_totals(
                *topics,
                totals_checkpoint,
                every=every,
                only_new=self.only_new,
                **options,
            )
        tables = self.store, self.quarantine
        yield start_loader(self.totals, *tables, f"{folder}/loader", every=every)

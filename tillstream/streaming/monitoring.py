"""Feed health metrics and streaming query progress logging."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillstream.operators.quality import feed_health
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_publishing

_log = logging.getLogger(__name__)

_LISTENER_DRAIN_TIMEOUT_SECONDS = 10


def start_feed_health(
    source: Topic, output: Topic, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish updates to a raw topic's message volume and validation failures per arrival hour."""
    return start_publishing(feed_health(source.stream()), output, checkpoint, every)


@contextmanager
def logging_progress(spark: SparkSession) -> Iterator[None]:
    """Log one line per micro-batch for every streaming query that runs in this context."""
    listener = _ProgressLoggingListener()
    spark.streams.addListener(listener)
    try:
        yield
        # Listener events are asynchronous, so wait to avoid losing the final ones on exit.
        for terminated in listener.ended.values():
            terminated.wait(_LISTENER_DRAIN_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)


class _ProgressLoggingListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self.ended[event.runId] = Event()
        _log.info("stream %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        _log.info(
            "stream %s, batch %d: %d rows in %d ms, %d state rows changed",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsUpdated for operator in progress.stateOperators),
        )
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _log.warning(
                "stream %s dropped at least %d rows as late", progress.id, dropped_count
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            _log.error("stream %s failed: %s", event.id, event.exception)
        else:
            _log.info("stream %s stopped", event.id)
        self.ended.get(event.runId, Event()).set()

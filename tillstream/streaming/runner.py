"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import encode_rows
from tillstream.session import session_defaults
from tillstream.sources.scratch import scratch_scope
from tillstream.sources.topics import Topic

# Takes a micro-batch and its label, and returns False if that label was already written.
BatchWriter = Callable[[DataFrame, str], bool]

_MIN_STATE_PARTITIONS = 8
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_writing(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    every: str | None = None,
    *,
    large_state: bool = False,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_writer``, in update mode by default.

    Batch labels are stable across replays and unique across checkpoints, so they serve as
    idempotency keys. Set ``large_state`` if state grows with data volume, to store it in RocksDB
    instead of on the heap. A state store configured on the session takes precedence.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            is_new_batch = batch_writer(batch_df, f"{query_id}-{batch_id}")
        if not is_new_batch:
            # State is committed only when a batch is evaluated, so a skipped batch must still run.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_defaults(
        stream_df.sparkSession, _ROCKSDB_STATE_CONF if large_state else {}
    ):
        return (
            stream_df.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


def start_publishing(
    stream_df: DataFrame,
    output: Topic,
    checkpoint: str,
    every: str | None = None,
    *,
    large_state: bool = False,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that publishes each output row of a stateful stream as a JSON message."""

    def publish_batch(batch_df: DataFrame, batch_label: str) -> bool:
        return output.publish(encode_rows(batch_df), batch_label)

    with nullcontext() if large_state else small_state_conf(stream_df.sparkSession):
        return start_writing(
            stream_df,
            publish_batch,
            checkpoint,
            every,
            large_state=large_state,
            output_mode=output_mode,
        )


def small_state_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager for starting streams whose state grows with time, not data volume.

    Every state partition writes a file per batch, regardless of its size. So unless the session
    already configures shuffle partitions, use one per core, from a minimum of
    ``_MIN_STATE_PARTITIONS`` up to Spark's default of 200.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return session_defaults(
        spark, {"spark.sql.shuffle.partitions": str(min(parallelism, 200))}
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if an exception is raised."""
    try:
        yield query
    finally:
        query.stop()

"""Recovery drills that stop and restart a stream to check for data loss and double counting.

Run them on a new cluster or file system before using it for production checkpoints.
"""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.batch.publishing import republish_totals_from_checkpoint
from tillstream.operators.conform import conform_totals
from tillstream.operators.messages import get_latest_by_key, parse_json_messages
from tillstream.plans import inputs
from tillstream.schemas import MINUTE_TOTALS_SCHEMA
from tillstream.sources.scratch import create_scratch_folder
from tillstream.sources.stores import CatalogStore, open_quarantine, open_parquet_store
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.loader import (
    copy_store,
    with_quarantine,
    start_loader,
    start_migrated_loader,
)
from tillstream.streaming.runner import BatchWriter, start_writing
from tillstream.streaming.totals import start_minute_totals

LOADER_STOPS_AT = datetime(2024, 2, 14, tzinfo=UTC)

_INJECTED_FAILURE_MESSAGE = (
    "planned stop between a batch's write and its recorded progress"
)


def stream_minute_sales_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = inputs.SECOND_RUN_STARTS
) -> DataFrame:
    """Run the main job twice on one checkpoint; return latest totals and which run sent them."""
    scratch_dir = create_scratch_folder(spark, "totals-drill")
    source = FolderTopic(spark, f"{scratch_dir}/raw")
    sink = FolderTopic(spark, f"{scratch_dir}/totals")
    messages = inputs.raw_topic(spark, data_dir).read()

    source.publish(messages.filter(col("received_at") < stop_at))
    start_minute_totals(source, sink, f"{scratch_dir}/checkpoint").awaitTermination()
    end_of_first_run = sink.position()
    source.publish(messages.filter(col("received_at") >= stop_at))
    start_minute_totals(source, sink, f"{scratch_dir}/checkpoint").awaitTermination()

    updates = parse_json_messages(
        sink.read(after=end_of_first_run), "window_start TIMESTAMP"
    )
    second_run_windows = updates.select(
        "window_start", lit(2).alias("last_run")
    ).distinct()
    latest_totals = get_latest_by_key(
        sink.read(), MINUTE_TOTALS_SCHEMA, ["window_start"]
    )
    return latest_totals.join(second_run_windows, "window_start", "left").fillna(
        {"last_run": 1}
    )


RESUMED_TOTALS_SQL = f"""
WITH {inputs.FEED_SQL}
SELECT date_trunc('minute', transaction_time) AS window_start, {inputs.SALES_MEASURES_SQL},
    min(product_id) AS top_product_id,
    if(max(received_at) >= TIMESTAMP '2024-03-01 20:01:30', 2, 1) AS last_run
FROM feed_sales GROUP BY 1
"""


def restore_totals_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, populate a new topic from its checkpoint alone, and return those totals."""
    scratch_dir = create_scratch_folder(spark, "restore-drill")
    lost_topic = FolderTopic(spark, f"{scratch_dir}/lost")
    restored_topic = FolderTopic(spark, f"{scratch_dir}/restored")
    checkpoint = f"{scratch_dir}/checkpoint"
    start_minute_totals(
        inputs.raw_topic(spark, data_dir), lost_topic, checkpoint
    ).awaitTermination()
    republish_totals_from_checkpoint(spark, checkpoint, restored_topic)
    return parse_json_messages(restored_topic.read(), MINUTE_TOTALS_SCHEMA).select(
        *MINUTE_TOTALS_SCHEMA.names
    )


def stream_load_aggregates_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = LOADER_STOPS_AT
) -> DataFrame:
    """Fail the loader between write and checkpoint commit, restart it, and return stored rows."""
    scratch_dir = create_scratch_folder(spark, "loader-drill")
    source = FolderTopic(spark, f"{scratch_dir}/totals")
    checkpoint = f"{scratch_dir}/checkpoint"
    store = open_parquet_store(spark, f"{scratch_dir}/store")
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    messages = inputs.totals_topic(spark, data_dir).read()

    store.create()
    source.publish(messages.filter(col("received_at") < stop_at))
    write_batch = with_quarantine(store.append, quarantine)
    _interrupt_after_write(conform_totals(source.stream()), write_batch, checkpoint)
    source.publish(messages.filter(col("received_at") >= stop_at))
    start_loader(source, store, quarantine, checkpoint).awaitTermination()
    return store.read()


def migrate_store_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store to the catalog, load the topic with one restart, and query it with SQL."""
    scratch_dir = create_scratch_folder(spark, "migration-drill")
    database = f"drill_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :path",
        {"path": f"{scratch_dir}/database"},
    )
    store = CatalogStore(spark, f"{database}.stored_minutes")
    checkpoint = f"{scratch_dir}/checkpoint"
    quarantine = open_quarantine(spark, f"{scratch_dir}/quarantine")
    existing_revisions = inputs.read_stored_revisions(spark, data_dir)
    source = inputs.totals_topic(spark, data_dir)

    copy_store(existing_revisions, store)
    write_batch = with_quarantine(store.append, quarantine)
    _interrupt_after_write(conform_totals(source.stream()), write_batch, checkpoint)
    start_migrated_loader(
        existing_revisions, source, store, quarantine, checkpoint
    ).awaitTermination()
    return spark.sql(f"SELECT * FROM {database}.stored_minutes")


MIGRATED_STORE_SQL = f"""
WITH {inputs.STORE_SQL}, {inputs.TOTALS_TOPIC_SQL}
SELECT * FROM store UNION ALL SELECT * EXCLUDE (message_id, received_at) FROM loadable
"""


def _interrupt_after_write(
    stream: DataFrame, write_batch: BatchWriter, checkpoint: str
) -> None:
    """Write the pending micro-batch, then fail the query before the checkpoint commit."""

    def write_then_fail(batch_df: DataFrame, batch_label: str) -> bool:
        write_batch(batch_df, batch_label)
        raise InterruptedError(_INJECTED_FAILURE_MESSAGE)

    try:
        start_writing(stream, write_then_fail, checkpoint).awaitTermination()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise

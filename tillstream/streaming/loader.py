"""Load topics into tables, routing invalid messages to a quarantine table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.conform import conform_totals
from tillstream.operators.messages import (
    filter_valid_messages,
    rejected,
    clear_valid_payloads,
)
from tillstream.operators.purchases import classify_messages
from tillstream.operators.revisions import current_minutes
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, STORED_FIELDS
from tillstream.session import cached
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.stores import Store
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import BatchWriter, start_writing

_log = logging.getLogger(__name__)


def with_quarantine(
    writer: BatchWriter, quarantine: DatePartitionedTable
) -> BatchWriter:
    """Wrap ``writer`` to quarantine a classified batch's rejected rows, parsing it only once."""

    def route_batch(batch_df: DataFrame, label: str) -> bool:
        with cached(clear_valid_payloads(batch_df)) as classified_df:
            is_new = writer(filter_valid_messages(classified_df), label)
            rejected_df = rejected(classified_df)
            if reject_count := rejected_df.count():
                quarantine.append(rejected_df, label)
                _log.info(
                    "batch %s: %d messages are in quarantine", label, reject_count
                )
        return is_new

    return route_batch


def start_loader(
    source: Topic,
    store: Store,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append every valid minute totals message to the store, starting from the earliest."""
    store.create()
    quarantine.create()
    writer = with_quarantine(store.append, quarantine)
    return start_writing(conform_totals(source.stream()), writer, checkpoint, every)


def start_migrated_loader(
    old_rows: DataFrame,
    source: Topic,
    store: Store,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Idempotently copy an old store's rows into a new store, then start the loader."""
    copy_store(old_rows, store)
    return start_loader(source, store, quarantine, checkpoint, every=every)


def copy_store(old_rows: DataFrame, store: Store) -> None:
    """Create the store if needed and append ``old_rows`` unless they were already copied."""
    store.create()
    store.append(old_rows, "copy-of-old-store")


def start_upserting_loader(
    source: Topic,
    store: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the highest-ranked revision of each minute, reading only affected date partitions."""

    def upsert_batch(revisions_df: DataFrame, label: str) -> bool:
        existing_df = store.read_days(store.days_of(revisions_df))
        merged_df = current_minutes(
            revisions_df.select(*STORED_FIELDS).unionByName(existing_df)
        )
        return store.replace_days(merged_df, label)

    store.create()
    quarantine.create()
    writer = with_quarantine(upsert_batch, quarantine)
    return start_writing(conform_totals(source.stream()), writer, checkpoint, every)


def start_archiver(
    source: Topic,
    archive: DatePartitionedTable,
    quarantine: DatePartitionedTable,
    checkpoint: str,
    *,
    every: str | None = None,
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> StreamingQuery:
    """Write each raw message exactly once: valid sales to the archive, the rest to quarantine."""
    archive.create()
    quarantine.create()
    writer = with_quarantine(archive.append, quarantine)
    return start_writing(
        classify_messages(source.stream(), accepted), writer, checkpoint, every
    )

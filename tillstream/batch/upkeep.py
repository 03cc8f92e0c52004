"""Idempotent maintenance jobs for the store and the archive."""

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillstream.functions.clock import utc_date
from tillstream.functions.parsing import parse_clock_time
from tillstream.operators.conform import conform_totals
from tillstream.operators.duplicates import find_unarchived_purchases
from tillstream.operators.messages import filter_valid_messages
from tillstream.operators.purchases import decode_purchases, filter_valid_purchases
from tillstream.operators.revisions import current_minutes, build_hourly_revisions
from tillstream.operators.totals import to_store_schema, compute_minute_totals
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, ARCHIVED_PURCHASE_SCHEMA
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.scratch import materialize
from tillstream.sources.stores import Store


def drop_superseded_revisions(store: DatePartitionedTable) -> None:
    """Deduplicate the store, keeping only the current revision of each minute."""
    store.replace_days(current_minutes(store.read()))


def reload_rejected_totals(rejected_df: DataFrame, store: Store, label: str) -> None:
    """Reload totals quarantined only for a non-standard but parseable timestamp format.

    For example, a publisher running outside UTC writes an offset that the loader rejects.
    Date-only values do not identify a minute, so they stay in quarantine.
    """
    bad_timestamp_df = rejected_df.filter(col("reason") == "bad_timestamp").drop(
        "reason"
    )
    store.append(
        filter_valid_messages(conform_totals(bad_timestamp_df, parse_clock_time)), label
    )


def day_range(first_day: date, last_day: date) -> list[str]:
    """Return ISO date strings from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the last day {last_day} is before the first day {first_day}")
    return [
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ]


def rebuild_days(
    store: DatePartitionedTable,
    purchases: DataFrame,
    first_day: date,
    last_day: date,
    length: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> None:
    """Recompute an inclusive range of UTC date partitions from archived purchases.

    The partitions are overwritten atomically, and days without sales are cleared. The window
    ``length`` and ``accepted`` payment types must match those used to load the store, and
    ``length`` must divide a day evenly.
    """
    in_range = col("transaction_time").between(
        datetime.combine(first_day, time.min, UTC),
        datetime.combine(last_day, time.max, UTC),
    )
    totals_df = compute_minute_totals(
        filter_valid_purchases(purchases, accepted).filter(in_range), length
    )
    store.replace_days(to_store_schema(totals_df), days=day_range(first_day, last_day))


def expire_minutes(
    store: DatePartitionedTable, hourly_store: DatePartitionedTable, cutoff_day: date
) -> list[str]:
    """Roll up revisions before ``cutoff_day`` (UTC) into ``hourly_store``, then drop them.

    Hourly totals are written before the minute rows are removed, so an interrupted run is safe to
    retry. Revisions that arrive after their day has expired cannot be added to its hourly totals
    without double counting. Those days stay in the store until rebuilt, and their dates are
    returned.
    """
    days = [day for day in store.days() if day < str(cutoff_day)]
    hourly_df = materialize(build_hourly_revisions(store.read_days(days)))
    days = set(hourly_store.days_of(hourly_df))
    orders = coalesce(col("total_orders").cast("double"), lit(math.inf))
    existing_df = hourly_store.read_days(days).select(
        "order_date", orders.alias("known")
    )
    joined_df = existing_df.join(
        hourly_df.select("order_date", orders.alias("now")), "order_date", "left"
    )
    skipped_days = hourly_store.days_of(joined_df.filter("now IS NULL OR now < known"))
    if expiring_days := sorted(days.difference(skipped_days)):
        hourly_store.replace_days(
            hourly_df.filter(utc_date("order_date").cast("string").isin(expiring_days))
        )
        store.replace_days(hourly_df.limit(0), days=expiring_days)
    return sorted(skipped_days)


def merge_into_archive(messages: DataFrame, archive: DatePartitionedTable) -> DataFrame:
    """Insert sales from raw messages that are not yet archived, and return the inserted rows.

    Only archive partitions matching the dates of the incoming sales are read.
    """
    sales = filter_valid_purchases(decode_purchases(messages))
    incoming_df = materialize(sales.select(*ARCHIVED_PURCHASE_SCHEMA.names))
    existing_df = filter_valid_purchases(
        archive.read_days(archive.days_of(incoming_df))
    )
    label = f"merge-{uuid4().hex}"
    # The comparison shuffles each day across all tasks, so rebalance by day to avoid small files.
    missing_df = find_unarchived_purchases(incoming_df, existing_df).withColumn(
        "day", utc_date("transaction_time")
    )
    archive.append(missing_df.hint("rebalance", "day"), label)
    return archive.rows_written(label)

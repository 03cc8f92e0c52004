"""Tests for the streaming loaders across restarts and replays. Malformed messages are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.builders import (
    archive,
    as_json,
    at,
    messages,
    purchase,
    revision,
    revisions,
    totals_message,
)
from tests.compare import to_sorted_tuples
from tests.streams import uncommit_last_batch
from tillstream.batch.publishing import republish_totals_from_checkpoint
from tillstream.operators.revisions import (
    audit_against_sales,
    audit_overcount,
    current_minutes,
    roll_up,
)
from tillstream.sources.stores import (
    open_archive,
    open_quarantine,
    open_store,
    open_parquet_store,
)
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.flow import SalesFlow
from tillstream.streaming.loader import (
    start_archiver,
    start_loader,
    start_upserting_loader,
)
from tillstream.streaming.rollups import open_rollups, start_rolling_up_loader

pytestmark = pytest.mark.usefixtures("narrow_streams")

DEFAULT_ROW = (at("00:01:00"), 30.0, 2, 15.0, "7")


@pytest.fixture
def quarantine(spark, tmp_path):
    return open_quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def load_and_crash(spark, tmp_path, quarantine):
    """Return a helper that publishes messages, runs a job and simulates a crash before the last commit."""
    source = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "checkpoint")

    def run(start_job, table, *values: bytes) -> None:
        source.publish(messages(spark, values))
        start_job(source, table, quarantine, checkpoint).awaitTermination()
        uncommit_last_batch(checkpoint)

    return run


def test_loader_keeps_duplicate_messages_but_skips_replayed_batches(
    spark, tmp_path, quarantine, load_and_crash
):
    store = open_parquet_store(spark, str(tmp_path / "store"))
    load_and_crash(start_loader, store, totals_message(), totals_message(), b"\xffjunk")
    load_and_crash(start_loader, store, totals_message())
    assert to_sorted_tuples(store.read()) == [DEFAULT_ROW] * 3
    assert to_sorted_tuples(quarantine.read().select("value", "reason")) == [
        (b"\xffjunk", "malformed_json")
    ]


def test_replay_into_catalog_table_is_idempotent(spark, tmp_path, load_and_crash):
    store = open_store(spark, "table:loaded_minutes", {"path": str(tmp_path / "store")})
    load_and_crash(start_loader, store, totals_message(total_orders=1))
    assert store.read().count() == 1
    load_and_crash(start_loader, store, totals_message())
    assert spark.sql("SELECT * FROM loaded_minutes").count() == 2
    assert to_sorted_tuples(current_minutes(store.read())) == [DEFAULT_ROW]


def test_upsert_ignores_stale_revision(spark, tmp_path, load_and_crash):
    store = open_parquet_store(spark, str(tmp_path / "store"))
    same_day = revision("00:00:00")
    other_day = revision("2024-01-02 00:00:00")
    store.append(revisions(spark, same_day, revision("00:01:00"), other_day))
    load_and_crash(start_upserting_loader, store, totals_message())
    load_and_crash(
        start_upserting_loader, store, totals_message(total_orders=1, total_sales=99)
    )
    assert to_sorted_tuples(store.read()) == [same_day, DEFAULT_ROW, other_day]


def test_rollups_apply_revisions_and_preserve_rest_of_week(
    spark, tmp_path, load_and_crash
):
    store = open_parquet_store(spark, str(tmp_path / "store"))
    rollups = open_rollups(spark, str(tmp_path / "rollups"))
    load = partial(
        load_and_crash, partial(start_rolling_up_loader, rollups=rollups), store
    )
    sunday = "2024-01-07 23:59:00"
    next_monday = "2024-01-08 00:00:00"
    load(
        *(totals_message(window_start=start) for start in (sunday, next_monday)),
        totals_message(),
    )
    load(totals_message(total_orders=5), totals_message(total_orders=1))
    weekly_df = (
        rollups.read().filter("grain = 'week'").select("minute_count", "total_orders")
    )
    assert to_sorted_tuples(weekly_df) == [(1, 2), (2, 7)]
    assert to_sorted_tuples(rollups.read()) == to_sorted_tuples(roll_up(store.read()))


def test_order_count_overflow_is_logged_without_failing(
    spark, tmp_path, load_and_crash, caplog
):
    store = open_parquet_store(spark, str(tmp_path / "store"))
    rollups = open_rollups(spark, str(tmp_path / "rollups"))
    load = partial(
        load_and_crash, partial(start_rolling_up_loader, rollups=rollups), store
    )
    overflow_message = totals_message(
        window_start="2024-01-01 05:00:00", total_orders=2**63 - 1
    )
    load(totals_message(), overflow_message, overflow_message)
    load(totals_message(window_start="2024-01-02 00:00:00"))
    daily_df = (
        rollups.read().filter("grain = 'day'").select("period_start", "total_orders")
    )
    assert to_sorted_tuples(daily_df) == [
        (at("2024-01-01"), None),
        (at("2024-01-02"), 2),
    ]
    assert "the day from 2024-01-01 00:00:00 has too many orders" in caplog.text

    overcount_df = audit_overcount(store.read()).select(
        "naive_orders", "current_orders"
    )
    assert to_sorted_tuples(overcount_df) == [(None, None), (2, 2)]
    sales_audit_df = audit_against_sales(store.read(), archive(spark, []))
    assert to_sorted_tuples(sales_audit_df.select("store_orders")) == [(None,), (2,)]


def test_archiver_writes_each_message_exactly_once(
    spark, tmp_path, quarantine, load_and_crash
):
    table = open_archive(spark, str(tmp_path / "archive"))
    load_and_crash(
        start_archiver, table, as_json(purchase()), as_json(purchase(None)), b"junk"
    )
    load_and_crash(start_archiver, table, as_json(purchase("2023-12-31 23:59:59")))
    assert [table.read_days([day]).count() for day in ("2023-12-31", "2024-01-01")] == [
        1,
        1,
    ]
    assert to_sorted_tuples(quarantine.read().select("reason")) == [
        ("bad_time",),
        ("malformed",),
    ]


@pytest.mark.parametrize(("start", "orders"), [("only_new", [1]), ("backfill", [2, 3])])
def test_flow_with_custom_options_starts_from_latest_offset(
    spark, tmp_path, start, orders
):
    options = {start: True, "accepted": ["cash"], "length": "5 minutes"}
    flow = SalesFlow.in_folder(spark, str(tmp_path), **options)
    for timestamps in (["00:05:00", "00:06:00"], ["00:09:59"]):
        purchases = [
            purchase(),
            *(purchase(ts, payment_type="cash") for ts in timestamps),
        ]
        flow.raw.publish(messages(spark, map(as_json, purchases)))
        flow.catch_up()
    uncommit_last_batch(f"{flow.checkpoints}/totals")
    flow.catch_up()
    assert to_sorted_tuples(flow.store.read()) == [
        revision("00:05:00", n, 10.0 * n) for n in orders
    ]

    restored_topic = FolderTopic(spark, str(tmp_path / "restored"))
    republish_totals_from_checkpoint(
        spark, f"{flow.checkpoints}/totals", restored_topic
    )
    assert json.loads(restored_topic.read().first().value)["total_orders"] == orders[-1]


def test_running_flow_processes_new_messages_until_any_query_stops(spark, tmp_path):
    flow = SalesFlow.in_folder(spark, str(tmp_path))

    def publish_and_wait(expected_orders: int) -> None:
        flow.raw.publish(messages(spark, [as_json(purchase())]))
        deadline = time.monotonic() + 120
        while to_sorted_tuples(flow.current_minutes().select("total_orders")) != [
            (expected_orders,)
        ]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(flow.run, "100 milliseconds")
        try:
            publish_and_wait(expected_orders=1)
            publish_and_wait(expected_orders=2)
        finally:
            spark.streams.active[0].stop()
        future.result()
    assert spark.streams.active == []
    assert flow.store.read().count() == 2
    assert flow.quarantine.read().isEmpty()

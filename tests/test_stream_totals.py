"""Tests for streaming totals, one micro-batch at a time. The query is restarted for each batch."""

import json
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import CARD, archive, as_json, at, messages, purchase
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.streams import PurchaseStreamSource, uncommit_last_batch
from tillstream.batch.publishing import republish_totals_from_checkpoint
from tillstream.functions.clock import DAY
from tillstream.operators.messages import get_latest_by_key
from tillstream.operators.totals import feed_totals
from tillstream.plans import live_totals
from tillstream.schemas import MINUTE_TOTALS_SCHEMA
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import totals
from tillstream.streaming.leaders import start_top_product_totals
from tillstream.streaming.runner import small_state_conf
from tillstream.streaming.spikes import open_spikes, start_spike_alerts
from tillstream.streaming.watermark import report_late_rows, start_bounded_totals

pytestmark = pytest.mark.usefixtures("narrow_streams")


class Subscriber(FolderTopic):
    """A topic that tracks its read offset to return the messages published since the last poll."""

    seen = ""

    def news(self) -> list[dict]:
        unread_df, self.seen = self.read(after=self.seen), self.position()
        return [
            json.loads(value)
            for (value,) in to_sorted_tuples(unread_df.select("value"))
        ]

    def minutes(self, *fields: str) -> list[tuple]:
        return [
            (record["window_start"][11:16], *map(record.get, fields))
            for record in self.news()
        ]


@pytest.fixture
def output(spark, tmp_path) -> Subscriber:
    return Subscriber(spark, str(tmp_path / "output"))


@pytest.fixture
def arrivals(spark, tmp_path) -> PurchaseStreamSource:
    return PurchaseStreamSource(spark, tmp_path)


@pytest.fixture
def main_job(spark, tmp_path, output):
    """Return a helper that publishes purchases to the raw topic and runs the main job until caught up."""
    source = FolderTopic(spark, str(tmp_path / "raw"))

    def run(*purchases: dict, **options):
        if purchases:
            source.publish(messages(spark, map(as_json, purchases)))
        query = totals.start_minute_totals(
            source, output, str(tmp_path / "checkpoint"), **options
        )
        query.awaitTermination()
        return query

    return run


def sale(time: str, amount: float, product: int | None = 7) -> dict:
    return purchase(time, total_amount=amount, product_id=product)


def test_main_job_updates_only_windows_affected_by_batch(main_job, output):
    poll_totals = partial(
        output.minutes, "total_sales", "total_orders", "avg_order_value"
    )
    main_job(sale("00:00:10", 10.0), sale("00:00:59", 20.0), sale("00:00:30", -1.0))
    assert poll_totals() == [("00:00", 30.0, 2, 15.0)]
    main_job(sale("00:01:00", 5.0), sale("00:00:30", 30.0))
    assert poll_totals() == [("00:00", 60.0, 3, 20.0), ("00:01", 5.0, 1, 5.0)]
    main_job(sale("2025-01-01 01:00:00", 8.0))
    assert poll_totals() == [("01:00", 8.0, 1, 8.0)]
    late_sale_query = main_job(sale("00:00:05", 40.0))
    assert poll_totals() == [("00:00", 100.0, 4, 25.0)]
    assert (
        sum(progress.numInputRows for progress in late_sale_query.recentProgress) == 1
    )


def test_replayed_batch_is_not_published_or_counted_twice(main_job, output, tmp_path):
    main_job(sale("00:00:10", 10.0, product=None))
    assert output.news() == [
        {
            "window_start": "2024-01-01T00:00:00.000Z",
            "total_sales": 10.0,
            "total_orders": 1,
            "avg_order_value": 10.0,
        }
    ]
    uncommit_last_batch(str(tmp_path / "checkpoint"))
    main_job(sale("00:00:20", 5.0))
    assert output.minutes("total_orders", "top_product_id") == [("00:00", 2, 7)]


def test_source_files_with_month_old_mtime_are_processed(
    spark, main_job, output, tmp_path
):
    main_job(sale("00:00:10", 10.0))
    source = FolderTopic(spark, str(tmp_path / "raw"))
    existing_files = {*tmp_path.glob("raw/**/*")}
    source.publish(
        messages(spark, map(as_json, [sale("00:00:20", 5.0), sale("00:07:00", 1.0)]))
    )
    for file in {*tmp_path.glob("raw/**/*")} - existing_files:
        os.utime(file, (file.stat().st_mtime - 30 * DAY,) * 2)
    main_job()
    streamed_df = get_latest_by_key(
        output.read(), MINUTE_TOTALS_SCHEMA, ["window_start"]
    )
    assert_same_rows(streamed_df, feed_totals(source.read()))


def test_small_state_conf_uses_one_partition_per_core_unless_configured(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with small_state_conf(spark):
        assert spark.conf.get(conf_key) == "2"
    spark.conf.unset(conf_key)
    with small_state_conf(spark):
        assert (
            8
            <= int(spark.conf.get(conf_key))
            <= max(spark.sparkContext.defaultParallelism, 8)
        )
    assert spark.conf.get(conf_key, None) is None


def test_starting_offset_persists_across_restarts(main_job, output):
    main_job(sale("00:00:10", 10.0), only_new=True)
    assert output.news() == []
    main_job(sale("00:00:10", 10.0), only_new=True)
    assert output.minutes("total_orders") == [("00:00", 1)]


def test_window_payment_types_and_aggregates_are_configurable(main_job, output):
    cash_sales = [
        purchase(time, payment_type="cash") for time in ("00:15:00", "00:29:59")
    ]
    units = F.sum("quantity").alias("units")
    main_job(
        *cash_sales,
        purchase("00:20:00"),
        length="15 minutes",
        accepted=["cash"],
        extra=[units]
    )
    assert output.minutes("total_orders", "units") == [("00:15", 2, 4)]


def test_late_sale_updates_every_sliding_window_containing_it(arrivals, output):
    job = partial(
        totals.start_sliding_totals, arrivals.stream(), output, arrivals.checkpoint
    )
    job = partial(job, length="4 minutes", step="2 minutes", accepted=[CARD])
    arrivals.deliver(
        [purchase("00:10:00", payment_type=CARD), purchase("00:10:00")], job
    )
    assert output.minutes("total_orders") == [("00:08", 1), ("00:10", 1)]
    arrivals.deliver([purchase("00:09:59", payment_type=CARD)], job)
    assert output.minutes("total_orders") == [("00:06", 1), ("00:08", 2)]


def test_top_product_uses_cumulative_counts_across_batches(arrivals, output):
    job = partial(
        start_top_product_totals, arrivals.stream(), output, arrivals.checkpoint
    )
    steps = [([None, None], 2, None), ([9, 9, 4], 5, 9), ([1], 6, 9), ([4], 7, 4)]
    for product_ids, order_count, top_product_id in steps:
        arrivals.deliver([purchase(product_id=product) for product in product_ids], job)
        assert output.minutes("total_orders", "top_product_id") == [
            ("00:00", order_count, top_product_id)
        ]
        uncommit_last_batch(arrivals.checkpoint)


def test_late_sales_raise_one_spike_alert_and_retract_another(
    spark, arrivals, tmp_path
):
    table = open_spikes(spark, str(tmp_path / "spikes"))
    job = partial(start_spike_alerts, arrivals.stream(), table, arrivals.checkpoint)

    def deliver_and_read_spikes(time: str | None, order_count: int) -> list[tuple]:
        arrivals.deliver([purchase(time)] * order_count, job)
        return to_sorted_tuples(table.read().select("window_start", "baseline_orders"))

    assert deliver_and_read_spikes("00:30:00", 5) == [(at("00:30:00"), 0.0)]
    assert deliver_and_read_spikes(None, 9) == [(at("00:30:00"), 0.0)]
    late_spike = (at("2023-12-31 23:30:00"), 0.0)
    assert deliver_and_read_spikes("2023-12-31 23:30:00", 100) == [late_spike]
    uncommit_last_batch(arrivals.checkpoint)
    assert deliver_and_read_spikes("01:30:00", 5) == [
        late_spike,
        (at("01:30:00"), 5 / 60),
    ]


def test_deduplicates_across_restarts(arrivals, output):
    job = partial(
        totals.start_deduplicated_totals, arrivals.stream(), output, arrivals.checkpoint
    )
    free_purchase = purchase(user_id=None, price=0.0)
    arrivals.deliver([purchase(), purchase(), free_purchase], job)
    assert output.minutes("total_orders") == [("00:00", 2)]
    arrivals.deliver(
        [purchase(received_at=at("2030-01-01")), free_purchase | {"price": -0.0}], job
    )
    assert output.news() == []
    arrivals.deliver([purchase(quantity=3)], job)
    assert output.minutes("total_orders") == [("00:00", 3)]


def test_deduplication_horizon_expires_state_but_still_counts_late_purchases(
    arrivals, output
):
    job = partial(
        totals.start_deduplicated_totals, arrivals.stream(), output, arrivals.checkpoint
    )
    job = partial(job, horizon="1 hour")
    arrivals.deliver([purchase(received_at=at("00:01:00"))], job)
    arrivals.deliver([purchase(received_at=at("00:59:00"))], job)
    assert output.minutes("total_orders") == [("00:00", 1)]
    arrivals.deliver([purchase(order_id=2, received_at=at("09:00:00"))], job)
    assert output.minutes("total_orders") == [("00:00", 2)]
    arrivals.deliver([purchase(received_at=at("09:01:00"))], job)
    assert output.minutes("total_orders") == [("00:00", 3)]


def test_watermark_evicts_state_and_dropped_rows_are_reported(
    spark, arrivals, output, tmp_path
):
    job = partial(start_bounded_totals, arrivals.stream(), output, arrivals.checkpoint)
    future_dated_purchase = purchase("23:00:00", received_at=at("00:03:00"))
    first_batch = [purchase("00:00:10"), purchase("00:03:00"), future_dated_purchase]
    second_batch = [purchase("00:00:20"), purchase("00:00:59"), purchase("00:01:00")]
    arrivals.deliver(first_batch, job)
    assert output.minutes("total_orders") == [("00:00", 1), ("00:03", 1)]
    query = arrivals.deliver(second_batch, job)
    assert output.minutes("total_orders") == [("00:01", 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2

    schema = "window_start TIMESTAMP, total_sales DOUBLE, total_orders BIGINT"
    totals_df = get_latest_by_key(output.read(), schema, ["window_start"])
    report_path = str(tmp_path / "report")
    assert (
        report_late_rows(
            archive(spark, first_batch + second_batch), totals_df, report_path
        )
        == 2
    )
    assert to_sorted_tuples(spark.read.parquet(report_path)) == [
        (at("00:00:00"), 2, 20.0)
    ]


def test_republishing_totals_requires_main_job_checkpoint(spark, arrivals, output):
    job = partial(start_bounded_totals, arrivals.stream(), output, arrivals.checkpoint)
    arrivals.deliver([purchase()], job)
    with pytest.raises(ValueError, match="not a checkpoint of the main job"):
        republish_totals_from_checkpoint(spark, arrivals.checkpoint, output)


def test_final_totals_are_published_once_when_window_closes(arrivals, output):
    job = partial(start_bounded_totals, arrivals.stream(), output, arrivals.checkpoint)
    job = partial(job, final_only=True)
    arrivals.deliver([purchase("00:00:10"), purchase("00:02:59")], job)
    assert output.news() == []
    arrivals.deliver([purchase("00:00:20"), purchase("00:03:00")], job)
    assert output.minutes("total_orders") == [("00:00", 2)]
    arrivals.deliver([purchase("00:00:30")], job)
    assert output.news() == []


def test_watermarked_replay_drops_only_late_rows(spark, data_dir):
    minute_totals = to_records(
        live_totals.stream_watermarked_sales(spark, data_dir, 3 * DAY)
    )
    totals_by_window = {row["window_start"]: row for row in minute_totals}
    expected_bounds = to_records(run_sql(live_totals.WATERMARK_BOUNDS_SQL, data_dir))
    for bounds in expected_bounds:
        row = totals_by_window.pop(
            bounds["window_start"], {"total_orders": 0, "total_sales": 0}
        )
        assert bounds["least_orders"] <= row["total_orders"] <= bounds["most_orders"]
        assert (
            bounds["least_sales"] - 1e-3
            < row["total_sales"]
            < bounds["most_sales"] + 1e-3
        )
    assert totals_by_window == {}
    assert sum(r["total_orders"] for r in minute_totals) < sum(
        r["most_orders"] for r in expected_bounds
    )


def test_each_sale_is_published_once_reported_late_or_in_open_window(
    spark, data_dir, tmp_path
):
    closed_rows = to_records(
        live_totals.stream_final_minute_sales(spark, data_dir, 3 * DAY, str(tmp_path))
    )
    late_rows, open_rows = (
        to_records(spark.read.parquet(str(tmp_path / name)))
        for name in ("late", "open")
    )
    counted_orders = {
        row["window_start"]: row["total_orders"] for row in closed_rows + open_rows
    }
    dropped_orders = {row["window_start"]: row["dropped_orders"] for row in late_rows}
    assert len(counted_orders) == len(closed_rows) + len(open_rows)
    assert late_rows and 1 <= len(open_rows) <= 3
    for bounds in to_records(run_sql(live_totals.WATERMARK_BOUNDS_SQL, data_dir)):
        order_count = counted_orders.pop(bounds["window_start"], 0)
        assert bounds["least_orders"] <= order_count
        assert (
            order_count + dropped_orders.pop(bounds["window_start"], 0)
            == bounds["most_orders"]
        )
    assert counted_orders == dropped_orders == {}

"""Tests that the per-buyer streaming jobs produce the same table however the input is batched."""

from functools import partial
from random import Random

import pytest

from tests import awkward
from tests.builders import archive, at, purchase, write_table
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.streams import PurchaseStreamSource, uncommit_last_batch
from tillstream.plans import live_buyers
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA
from tillstream.streaming.buyers import open_buyer_totals, start_buyer_totals
from tillstream.streaming.history import BatchHistory
from tillstream.streaming.retries import open_refusals, start_retry_matching
from tillstream.streaming.sessions import open_sessions, start_sessions
from tillstream.streaming.velocity import open_alerts, start_velocity_alerts

pytestmark = pytest.mark.usefixtures("narrow_streams")

JOBS = {
    "totals": (open_buyer_totals, start_buyer_totals, live_buyers.BUYER_TOTALS_SQL),
    "sessions": (open_sessions, start_sessions, live_buyers.SESSIONS_SQL),
    "alerts": (open_alerts, start_velocity_alerts, live_buyers.VELOCITY_ALERTS_SQL),
    "retries": (open_refusals, start_retry_matching, live_buyers.PAYMENT_RETRIES_SQL),
}


class JobHarness:
    """A streaming job with its source and output table, isolated in one directory."""

    def __init__(self, spark, folder, job_name: str):
        open_table, start_job, self.sql = JOBS[job_name]
        self.arrivals = PurchaseStreamSource(spark, folder)
        self.table = open_table(spark, str(folder / "table"))
        self._start = partial(
            start_job, self.arrivals.stream(), self.table, self.arrivals.checkpoint
        )

    def deliver(self, *rows: dict):
        """Process the rows as one micro-batch and return the rows the job wrote."""
        query = self.arrivals.deliver(rows, self._start)
        return self.table.rows_written(f"{query.id}-{query.lastProgress.batchId}")


@pytest.mark.parametrize("name", list(JOBS))
def test_output_is_unaffected_by_out_of_order_batches_replay_and_compaction(
    spark, tmp_path, name
):
    rows = awkward.purchases(Random(4), 700)
    write_table(tmp_path, "transactions", rows, ARCHIVED_PURCHASE_SCHEMA)
    job = JobHarness(spark, tmp_path, name)
    job.table.compact_after = 2
    job.deliver(*rows[:300])
    job.deliver(*rows[300:660])
    uncommit_last_batch(job.arrivals.checkpoint)
    job.deliver(*rows[660:690])
    job.deliver(purchase(None))
    job.deliver(*rows[690:])

    expected = run_sql(job.sql, str(tmp_path))
    assert expected.num_rows > 20
    assert_same_rows(job.table.read().select(*expected.column_names), expected)


def test_late_purchase_merges_two_sessions(spark, tmp_path):
    job = JobHarness(spark, tmp_path, "sessions")
    job.deliver(purchase("01:00:00"), purchase("02:00:00"), purchase("02:30:01"))
    assert job.table.read().count() == 3
    merged = (1000, at("01:00:00"), at("02:00:00"), 3, 30.0)
    assert to_sorted_tuples(job.deliver(purchase("01:30:00"))) == [merged]
    assert to_sorted_tuples(job.table.read()) == [
        merged,
        (1000, at("02:30:01"), at("02:30:01"), 1, 10.0),
    ]


def test_sessions_between_two_new_purchases_are_not_rewritten(spark, tmp_path):
    job = JobHarness(spark, tmp_path, "sessions")
    job.deliver(*(purchase(f"0{hour}:00:00") for hour in range(1, 9)))
    written_df = job.deliver(purchase("01:29:59"), purchase("08:10:00"))
    assert to_sorted_tuples(written_df.select("session_start")) == [
        (at("01:00:00"),),
        (at("08:00:00"),),
    ]


def test_late_purchase_updates_only_alerts_within_following_minute(spark, tmp_path):
    job = JobHarness(spark, tmp_path, "alerts")
    burst = [purchase("00:00:01")] * 4 + [purchase("00:00:29"), purchase("00:00:30")]
    assert job.deliver(*burst).count() == 2
    assert to_sorted_tuples(job.deliver(purchase("2023-12-31 23:59:30"))) == [
        (1000, at("00:00:01"), 5, 50.0),
        (1000, at("00:00:29"), 6, 60.0),
    ]
    assert job.table.read().count() == 3


def test_late_arriving_earlier_retry_replaces_existing_match(spark, tmp_path):
    job = JobHarness(spark, tmp_path, "retries")

    def match_retries(*rows: dict) -> list[tuple]:
        return to_sorted_tuples(
            job.deliver(*rows).select("message_id", "retry_message_id")
        )

    assert match_retries(purchase("00:04:00", message_id=1)) == []
    assert match_retries(
        purchase("2023-12-31 23:59:00", message_id=2, payment_type=None)
    ) == [(2, 1)]
    assert match_retries(purchase("00:03:00", message_id=3)) == [(2, 3)]
    assert match_retries(purchase("00:03:00", message_id=4)) == []


def test_history_returns_only_related_rows_before_and_after_compaction(spark, tmp_path):
    def make_batch(*rows: dict):
        return archive(spark, rows).select("user_id", "transaction_time")

    history = BatchHistory(
        make_batch(), str(tmp_path), ["user_id"], span=60, compact_after=2
    )
    history.in_context(
        make_batch(purchase("00:09:30"), purchase("00:09:30", user_id=2)), "a"
    )
    history.in_context(make_batch(purchase("00:11:00"), purchase("05:00:00")), "b")
    expected = [
        (1000, at(f"00:{time}"), time == "10:00")
        for time in ("09:30", "10:00", "11:00")
    ]
    for _ in range(2):
        assert (
            to_sorted_tuples(history.in_context(make_batch(purchase("00:10:00")), "c"))
            == expected
        )
    assert len(history.table.superseded()) >= 2

"""Tests that a micro-batch's I/O scales with its changes, not with earlier batches from the same day."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from tests.builders import (
    CARD,
    at,
    make_dataframe,
    with_message_metadata,
    purchase,
    write_table,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tillstream.functions.clock import HOUR
from tillstream.operators.messages import get_latest_by_key
from tillstream.plans.live_buyers import (
    PAYMENT_RETRIES_SQL,
    SESSIONS_SQL,
    VELOCITY_ALERTS_SQL,
)
from tillstream.scaling.ranges import TimeRanges
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA, MINUTE_TOTALS_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.history import BatchHistory
from tillstream.streaming.leaders import start_top_product_totals
from tillstream.streaming.replay import (
    IMMEDIATE_TRIGGER,
    Replay,
    assign_deliveries_by_interval,
)
from tillstream.streaming.retries import open_refusals, start_retry_matching
from tillstream.streaming.sessions import open_sessions, start_sessions
from tillstream.streaming.velocity import open_alerts, start_velocity_alerts

pytestmark = pytest.mark.usefixtures("narrow_streams")

BATCHES = 20
# Each hour ends with a rejected payment and a burst of sales; a late sale updates the previous hour's.
PURCHASES = with_message_metadata(
    purchase(
        time,
        user_id=user_id,
        payment_type=payment_type,
        received_at=at(f"{hour:02}:59:59"),
    )
    for hour in range(1, BATCHES + 1)
    for time, payment_type in [
        (f"{hour - 1:02}:59:20", CARD),
        (f"{hour:02}:59:10", None),
        *[(f"{hour:02}:59:30", CARD)] * 5,
    ]
    for user_id in range(3)
)


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by the plan's file scans, before filtering."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
    ]
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@pytest.fixture
def replay_at_level_cost(spark, tmp_path, monkeypatch):
    """Return a helper that replays hourly batches through a job and asserts its I/O does not grow."""

    def spy_on(cls: type, method_name: str, measure) -> list[int]:
        original = getattr(cls, method_name)
        measurements = []

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            measurements.append(measure(result, *args))
            return result

        monkeypatch.setattr(cls, method_name, wrapper)
        return measurements

    def run(start_job, output, reader_cls: type, read_method: str) -> None:
        read_counts = spy_on(
            reader_cls, read_method, lambda df, *_: count_scanned_rows(df)
        )
        write_counts = spy_on(
            KeyedTable,
            "upsert",
            lambda _, table, df, name: table.rows_written(name).count(),
        )
        purchases_df = make_dataframe(
            spark, PURCHASES, ARCHIVED_PURCHASE_SCHEMA
        ).coalesce(1)
        replay = Replay(
            purchases_df, assign_deliveries_by_interval(HOUR), str(tmp_path / "replay")
        )
        job = partial(start_job, replay.stream(), output, str(tmp_path / "checkpoint"))
        replay.feed(job(every=IMMEDIATE_TRIGGER))
        monkeypatch.undo()
        assert len(write_counts) == BATCHES and set(write_counts[1:]) == {
            write_counts[1]
        }
        assert len(read_counts) >= BATCHES - 1 and 0 < max(read_counts[5:]) <= max(
            read_counts[:5]
        )

    return run


@pytest.mark.parametrize(
    ("open_table", "start", "reader", "sql"),
    [
        (open_sessions, start_sessions, (KeyedTable, "read"), SESSIONS_SQL),
        (
            open_alerts,
            start_velocity_alerts,
            (BatchHistory, "in_context"),
            VELOCITY_ALERTS_SQL,
        ),
        (
            open_refusals,
            start_retry_matching,
            (BatchHistory, "in_context"),
            PAYMENT_RETRIES_SQL,
        ),
    ],
    ids=["sessions", "alerts", "retries"],
)
def test_buyer_stream_io_is_bounded(
    spark, tmp_path, replay_at_level_cost, open_table, start, reader, sql
):
    table = open_table(spark, str(tmp_path / "table"))
    replay_at_level_cost(start, table, *reader)
    write_table(tmp_path, "transactions", PURCHASES, ARCHIVED_PURCHASE_SCHEMA)
    expected = run_sql(sql, str(tmp_path))
    assert_same_rows(table.read().select(*expected.column_names), expected)


def test_top_product_stream_io_is_bounded(spark, tmp_path, replay_at_level_cost):
    output = FolderTopic(spark, str(tmp_path / "output"))
    replay_at_level_cost(start_top_product_totals, output, KeyedTable, "read")
    totals_df = get_latest_by_key(output.read(), MINUTE_TOTALS_SCHEMA, ["window_start"])
    order_counts = [3, 15, *[18] * (BATCHES - 1)]
    assert to_sorted_tuples(totals_df.select("total_orders", "top_product_id")) == [
        (n, 7) for n in order_counts
    ]


def test_sparse_timestamps_are_covered_by_bounded_number_of_ranges(spark):
    times_df = spark.range(500).select(timestamp_seconds(col("id") ** 3).alias("time"))
    ranges = TimeRanges(times_df, "time", reach=10)
    assert len(ranges.ranges) == 32 and ranges.ranges[0][0] == -10
    assert times_df.filter(ranges.touch("time")).count() == 500
    assert times_df.filter(
        TimeRanges(times_df.limit(0), "time").touch("time")
    ).isEmpty()

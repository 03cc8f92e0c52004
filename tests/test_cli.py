"""End-to-end CLI tests, from arguments to stored rows. Malformed messages are synthetic."""

import json

import pytest

from tests.builders import (
    as_json,
    at,
    make_dataframe,
    messages,
    with_message_metadata,
    purchase,
    totals_message,
    write_table,
)
from tests.compare import to_sorted_tuples
from tillstream.cli import build_parser, main
from tillstream.operators.messages import get_latest_by_key
from tillstream.schemas import MESSAGE_SCHEMA, MINUTE_TOTALS_SCHEMA, ORDER_LINE_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.stores import open_archive, open_parquet_store
from tillstream.sources.topics import FolderTopic

pytestmark = pytest.mark.usefixtures("narrow_streams")

ARRIVAL_DAY = "2024-06-01"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a temporary path and returns stdout."""

    def run_command(command: str, *extra_args: str) -> str:
        argv = [token.replace("@", f"{tmp_path}/") for token in command.split()]
        args = build_parser().parse_args([*argv, *extra_args])
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def topic(spark, tmp_path):
    return lambda name: FolderTopic(spark, str(tmp_path / name))


@pytest.fixture
def store(spark, tmp_path):
    return open_parquet_store(spark, str(tmp_path / "store"))


@pytest.fixture
def raw(spark, topic):
    """Publish five identical sales, a later sale, an invalid payment type and malformed JSON."""
    rows = [
        *[purchase()] * 5,
        purchase("00:09:00"),
        purchase("00:00:05", payment_type="pos"),
    ]
    topic("raw").publish(messages(spark, [*map(as_json, rows), b"junk"]))
    return topic("raw")


def test_flow_processes_each_order_line_exactly_once(run, tmp_path, store):
    (tmp_path / "lines").mkdir()
    order_line = purchase(price=4.996, created_at=at("00:00:59.9"))
    for batch_name in ("first", "second"):
        write_table(tmp_path / "lines", batch_name, [order_line], ORDER_LINE_SCHEMA)
        run("flow @flow --order-lines @lines --store @store")
    revisions = [
        (at("00:00:00"), 10.0, 1, 10.0, "7"),
        (at("00:00:00"), 20.0, 2, 10.0, "7"),
    ]
    assert to_sorted_tuples(store.read()) == revisions
    assert "|30.0" in run("sql @store", "SELECT sum(total_sales) FROM stored_minutes")
    assert "|20.0" in run("sql @store", "SELECT sum(total_sales) FROM current_minutes")

    assert len(run("compact @store").split()) == 1
    assert to_sorted_tuples(store.read()) == revisions[1:]


def test_publish_totals_and_load_stages_run_separately(run, tmp_path, store, topic):
    header = ",".join(ORDER_LINE_SCHEMA.names)
    (tmp_path / "lines.csv").write_text(
        f"{header}\n1,1000,7,3,2.5,cash,2024-01-01T00:07:00Z\n"
    )
    for _ in range(2):
        run("publish @lines.csv @raw --format csv --label monday")
    assert '"total_amount":7.5' in run("preview @raw")
    options = "--length", "5 minutes", "--extra", "sum(quantity) AS units"
    run("totals @raw @totals --checkpoint @first --accepted cash", *options)
    assert json.loads(topic("totals").read().first().value)["units"] == 3
    run("load @totals @store --quarantine @quarantine --checkpoint @second")
    assert to_sorted_tuples(store.read()) == [(at("00:05:00"), 7.5, 1, 7.5, "7")]

    run("restore @first @restored")
    original, restored = (
        json.loads(topic(n).read().first().value) for n in ("totals", "restored")
    )
    assert restored | {"units": 3} == original


def test_new_order_lines_are_published_once(run, tmp_path, topic):
    write_table(tmp_path, "lines", [purchase()], ORDER_LINE_SCHEMA)
    for _ in range(2):
        run("publish-new @lines.parquet @raw --checkpoint @checkpoint")
    assert topic("raw").read().count() == 1


@pytest.mark.usefixtures("raw")
@pytest.mark.parametrize(
    ("command", "key", "values"),
    [
        ("bounded-totals --final-only", "total_orders", [5]),
        ("sliding-totals", "total_orders", [1] * 5 + [5] * 5),
        ("distinct-totals", "total_orders", [1, 1]),
        ("top-product", "top_product_id", [7, 7]),
        ("buyer-estimates", "buyers", [1]),
        ("feed-health", "valid_share", [0.75]),
    ],
)
def test_streaming_commands_publish_expected_values(run, topic, command, key, values):
    run(f"{command} @raw @output --checkpoint @checkpoint")
    assert (
        sorted(json.loads(row.value)[key] for row in topic("output").read().collect())
        == values
    )


@pytest.mark.parametrize(
    "command", [["bounded-totals"], ["distinct-totals", "--horizon=1 hour"]]
)
def test_watermark_drops_no_rows_when_commit_exceeds_batch_size(
    spark, run, topic, command
):
    event_times = [f"0{hour}:00:00" for hour in range(6)] * 6
    rows = [
        {"value": as_json(purchase(time, order_id=order_id)), "received_at": at(time)}
        for order_id, time in enumerate(event_times)
    ]
    topic("raw").publish(
        make_dataframe(
            spark, with_message_metadata(rows), MESSAGE_SCHEMA
        ).repartitionByRange(6, "message_id")
    )
    run(
        f"{command[0]} @raw @output --checkpoint @checkpoint --files-per-batch 1",
        *command[1:],
    )
    totals_df = get_latest_by_key(
        topic("output").read(), MINUTE_TOTALS_SCHEMA, ["window_start"]
    )
    assert to_sorted_tuples(totals_df.select("total_orders")) == [(6,)] * 6


@pytest.mark.usefixtures("raw")
@pytest.mark.parametrize(
    ("kind", "column", "value"),
    [
        ("buyers", "total_sales", 60.0),
        ("sessions", "total_orders", 6),
        ("alerts", "recent_orders", 5),
        ("retries", "retry_time", at("00:00:10")),
    ],
)
def test_tracked_tables_can_be_exported(spark, run, tmp_path, kind, column, value):
    run(f"track @raw @table --kind {kind} --checkpoint @checkpoint")
    run(f"show @table --kind {kind} --save @export")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "export")).select(column)
    ) == [(value,)]


def test_archive_ingestion_repair_and_downstream_commands(
    spark, run, raw, tmp_path, store
):
    never_retried = {
        "message_id": 9,
        "value": as_json(purchase("00:00:15", payment_type="pos")),
    }
    raw.publish(
        make_dataframe(spark, with_message_metadata([never_retried]), MESSAGE_SCHEMA)
    )
    run("archive @raw @archive --quarantine @quarantine --checkpoint @checkpoint")
    assert "malformed" in run("show @quarantine --kind quarantine")
    run("backfill @raw @totals")
    for _ in range(2):
        run(f"resend @quarantine @raw {ARRIVAL_DAY} --archive @archive")
    assert run("merge @raw @archive") == "1 sales inserted\n"
    run("compact-archive @archive")
    assert len(open_archive(spark, str(tmp_path / "archive")).read().inputFiles()) == 1
    assert run("late @archive @totals @report") == "1 sales dropped\n"

    run("rebuild @store @archive 2024-01-01 2024-01-01")
    assert to_sorted_tuples(store.read().select("total_orders")) == [(1,), (6,)]
    run("extend @archive @minutes --before 2024-06-02")
    assert "|50.0" in run("show @minutes --kind minutes")
    run("screen @raw @scored --archive @archive --checkpoint @screening")
    assert run("show @scored --kind scored").count("|false") == 7


def test_totals_with_bad_timestamps_are_quarantined_and_reloaded_once(
    spark, run, topic, store
):
    bad_timestamp_message = totals_message(window_start="2024-01-01T03:32:00.000+03:30")
    topic("totals").publish(messages(spark, [totals_message(), bad_timestamp_message]))
    run(
        "roll-up @totals @store @rollups --quarantine @quarantine --checkpoint @checkpoint"
    )
    assert run("show @rollups --kind rollups").count("|30.0") == 3
    for _ in range(2):
        run(f"reload @quarantine @store {ARRIVAL_DAY}")
    assert to_sorted_tuples(store.read().select("order_date")) == [
        (at("00:01:00"),),
        (at("00:02:00"),),
    ]


def test_text_lines_are_published_and_upserted(run, tmp_path, store):
    (tmp_path / "sent.txt").write_bytes(
        totals_message(total_orders=3) + b"\n" + totals_message()
    )
    run("send @sent.txt @totals")
    run("upsert @totals @store --quarantine @quarantine --checkpoint @checkpoint")
    assert to_sorted_tuples(store.read().select("total_orders")) == [(3,)]


@pytest.mark.parametrize(
    "command", ["sql @typo 1", "preview @typo", "merge @typo @archive"]
)
def test_missing_input_path_exits_with_error(run, command):
    with pytest.raises(SystemExit, match="nothing at .*typo"):
        run(command)


def test_resend_rejects_incomplete_day(run):
    with pytest.raises(SystemExit, match="not over"):
        run("resend @quarantine @raw 9999-01-01 --archive @archive")


@pytest.mark.usefixtures("raw")
def test_stream_logs_last_batch_before_command_returns(run, caplog):
    with caplog.at_level("INFO", "tillstream"):
        run("totals @raw @output --checkpoint @checkpoint")
    assert "batch 0: 8 rows" in caplog.text
    assert "stopped" in caplog.text


def test_report_reuses_active_session(spark, awkward_dir, capsys):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tehran"}):
        main(["report", "minute_sales", awkward_dir, "--rows", "1000"])
    assert "|2024-02-20 00:00:00|" in capsys.readouterr().out


def test_report_accepts_plan_parameters(spark, run, tmp_path, awkward_dir):
    run(
        f"report store_range_scan {awkward_dir} --start 2024-02-14 --end 2024-02-15 --save @rows"
    )
    days = {
        time.date()
        for time, *_ in to_sorted_tuples(spark.read.parquet(str(tmp_path / "rows")))
    }
    assert days == {at("2024-02-14").date()}


def test_archive_and_rebuild_accept_custom_payment_types(spark, run, topic, store):
    rows = [purchase(), purchase("00:07:00", payment_type="cash")]
    topic("raw").publish(messages(spark, map(as_json, rows)))
    run(
        "archive @raw @archive --quarantine @quarantine --checkpoint @checkpoint --accepted cash"
    )
    run(
        "rebuild @store @archive 2024-01-01 2024-01-01 --accepted cash",
        "--length",
        "5 minutes",
    )
    assert to_sorted_tuples(store.read()) == [(at("00:05:00"), 10.0, 1, 10.0, "7")]

    run(
        "migrate @store @totals table:moved --quarantine @quarantine --checkpoint @migration"
    )
    assert to_sorted_tuples(spark.table("moved")) == to_sorted_tuples(store.read())
    run("expire @store @hours 2024-01-02")
    assert store.read().isEmpty() and "|10.0" in run(
        "sql @hours", "FROM stored_minutes"
    )


def test_sketches_and_samples_are_written_to_output_paths(
    spark, run, tmp_path, awkward_dir
):
    run(f"sketch {awkward_dir}/transactions.parquet @sketches")
    run(f"sample {awkward_dir}/transactions.parquet @sample --fraction 1")
    sketches_df, sample_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("sketches", "sample")
    )
    estimate_df = sketches_df.selectExpr("hll_sketch_estimate(hll_union_agg(sketch))")
    assert to_sorted_tuples(estimate_df) == to_sorted_tuples(
        sample_df.selectExpr("count(DISTINCT user_id)")
    )


def test_preview_stops_reading_at_row_limit(spark, run, raw, tmp_path):
    # Add a corrupt file so the test fails if the scan reaches it.
    (next(tmp_path.glob("raw/*/commit=*")) / "last.parquet").write_bytes(b"junk")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert run("preview @raw --rows 2").count("2024-06-01") == 2

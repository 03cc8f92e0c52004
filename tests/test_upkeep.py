"""Tests for scheduled and maintenance jobs, which must be idempotent."""

import unicodedata
from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    archive,
    as_json,
    at,
    utc_datetime,
    messages,
    purchase,
    revision,
    revisions,
    totals_message,
)
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tillstream.batch import upkeep
from tillstream.batch.incremental import (
    merge_new_arrivals,
    open_minute_table,
    get_high_water_mark,
)
from tillstream.batch.publishing import resend_corrected_purchases
from tillstream.batch.upkeep import (
    drop_superseded_revisions,
    merge_into_archive,
    rebuild_days,
)
from tillstream.operators.conform import conform_totals
from tillstream.operators.messages import rejected
from tillstream.operators.purchases import classify_messages, decode_purchases
from tillstream.plans import feed, quality
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES
from tillstream.sources.stores import open_archive, open_parquet_store
from tillstream.sources.topics import FolderTopic


def test_incremental_runs_process_each_arrival_once(spark, tmp_path):
    table = open_minute_table(spark, str(tmp_path))
    rows = [purchase("2023-12-31 10:00:00", received_at=at("00:00:00"))]
    rows += [
        purchase(received_at=at(time)) for time in ("00:59:59", "01:00:00", "02:00:00")
    ]

    def merge_and_get_orders(before: str | None) -> list[int]:
        merge_new_arrivals(archive(spark, rows), table, before and utc_datetime(before))
        return [orders for _, _, orders, _ in to_sorted_tuples(table.read())]

    assert (
        merge_and_get_orders("01:00:00") == merge_and_get_orders("01:00:00") == [1, 1]
    )
    assert merge_and_get_orders(None) == merge_and_get_orders(None) == [1, 3]
    assert merge_and_get_orders("01:00:00") == [1, 3]
    assert get_high_water_mark(table) == utc_datetime("02:00:00.000001")


def test_rebuild_clears_days_without_sales_and_preserves_days_out_of_range(
    spark, tmp_path
):
    store = open_parquet_store(spark, str(tmp_path))
    out_of_range = revision("2024-01-03 00:00:00")
    store.append(
        revisions(
            spark,
            revision("05:00:00"),
            revision("2024-01-02"),
            out_of_range,
            out_of_range,
        )
    )
    purchases = archive(
        spark, [purchase("23:59:59.5"), purchase("2024-01-03 00:00:00")]
    )
    for _ in range(2):
        rebuild_days(store, purchases, date(2024, 1, 1), date(2024, 1, 2))
        assert to_sorted_tuples(store.read()) == [
            revision("23:59:00"),
            out_of_range,
            out_of_range,
        ]
    with pytest.raises(ValueError, match="before"):
        rebuild_days(store, purchases, date(2024, 1, 2), date(2024, 1, 1))


def test_store_compaction_keeps_revision_with_most_orders(spark, tmp_path):
    store = open_parquet_store(spark, str(tmp_path))
    current = revision("00:00:00", orders=2)
    store.append(revisions(spark, current, revision("00:00:00", sales=99.0), current))
    for _ in range(2):
        drop_superseded_revisions(store)
        assert to_sorted_tuples(store.read()) == [current]


def test_expiry_loses_no_data_when_interrupted_or_rerun(spark, tmp_path, monkeypatch):
    store, hourly_store = (
        open_parquet_store(spark, str(tmp_path / name)) for name in ("store", "hours")
    )
    old_rows = [
        revision("00:01:00"),
        revision("00:01:00", 2, 30.0),
        revision("00:59:00"),
    ]
    recent_rows = [revision("2024-01-03 00:00:00")] * 2
    store.append(
        revisions(spark, *old_rows, revision("2024-01-02 05:30:00"), *recent_rows)
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "replace_days", None)
        upkeep.expire_minutes(store, hourly_store, date(2024, 1, 2))
    for day in (2, 3, 3):
        assert upkeep.expire_minutes(store, hourly_store, date(2024, 1, day)) == []
    hourly_rows = [
        revision("00:00:00", 3, 40.0, None),
        revision("2024-01-02 05:00:00", product=None),
    ]
    assert (to_sorted_tuples(hourly_store.read()), to_sorted_tuples(store.read())) == (
        hourly_rows,
        recent_rows,
    )

    store.append(revisions(spark, old_rows[0]))
    assert upkeep.expire_minutes(store, hourly_store, date(2024, 1, 3)) == [
        "2024-01-01"
    ]
    assert (to_sorted_tuples(hourly_store.read()), to_sorted_tuples(store.read())) == (
        hourly_rows,
        [old_rows[0], *recent_rows],
    )


def test_merge_inserts_each_missing_purchase_once(spark, tmp_path):
    table = open_archive(spark, str(tmp_path))
    existing = purchase(user_id=None)
    missing = purchase()
    table.append(archive(spark, [existing, existing]))
    incoming_df = messages(
        spark, map(as_json, [existing, missing, missing, purchase(price=-1)])
    )
    assert to_sorted_tuples(
        merge_into_archive(incoming_df, table).select("message_id")
    ) == [(1,)]
    assert merge_into_archive(incoming_df, table).isEmpty()
    assert table.read().count() == 3


def likely_type(spelling: str | None) -> str | None:
    def normalize(text: str) -> str:
        chars = [
            c.upper() if c.isascii() else c for c in unicodedata.normalize("NFKC", text)
        ]
        stripped = "".join(c for c in chars if not c.isspace() and c != "‌")
        return stripped.replace("ك", "ک").replace("ي", "ی")

    return {normalize(name): name for name in ACCEPTED_PAYMENT_TYPES}.get(
        normalize(spelling or "")
    )


def test_misspelt_payment_types_are_recognised(spark, data_dir):
    variants = quality.payment_type_variants(spark, data_dir)
    losses = run_sql(quality.UNACCEPTED_PAYMENT_LOSSES_SQL, data_dir)
    assert_same_rows(variants.drop("likely_type"), losses)
    corrections = dict(to_sorted_tuples(variants.select("payment_type", "likely_type")))
    assert corrections == {spelling: likely_type(spelling) for spelling in corrections}
    assert corrections["ＰＯＳ"] == "POS"


def test_resends_only_purchases_with_correctable_payment_types(spark, data_dir):
    rejected_rows = to_records(run_sql(feed.LOST_PAYMENTS_SQL, data_dir))
    corrected_rows = [
        row | {"payment_type": likely_type(row["payment_type"])}
        for row in rejected_rows
    ]
    expected = {tuple(row.values()) for row in corrected_rows if row["payment_type"]}
    resent_rows = to_sorted_tuples(feed.resend_corrected_rejects(spark, data_dir))
    assert 0 < len(expected) < len(rejected_rows)
    assert Counter(resent_rows) == Counter(expected)


def test_retried_purchase_is_not_resent(spark, tmp_path):
    times = ["00:00:00", "00:00:00", "00:00:01", "00:05:01"]
    invalid_df = messages(
        spark, [as_json(purchase(time, payment_type="pos")) for time in times]
    )
    topic = FolderTopic(spark, str(tmp_path))
    retry_df = archive(spark, [purchase("00:05:01")])
    resend_corrected_purchases(rejected(classify_messages(invalid_df)), retry_df, topic)
    resent_df = decode_purchases(topic.read()).select(
        "transaction_time", "payment_type"
    )
    assert to_sorted_tuples(resent_df) == [
        (at("00:00:00"), "POS"),
        (at("00:05:01"), "POS"),
    ]


def test_totals_with_date_only_timestamps_stay_in_quarantine(spark, tmp_path):
    payloads = [
        totals_message(window_start=f"2024-02-10{time}")
        for time in ("", "T03:31:00+03:30")
    ]
    rejected_df = rejected(conform_totals(messages(spark, payloads)))
    store = open_parquet_store(spark, str(tmp_path))
    upkeep.reload_rejected_totals(rejected_df, store, "reloaded")
    assert to_sorted_tuples(store.read().select("order_date")) == [
        (at("2024-02-10 00:01:00"),)
    ]

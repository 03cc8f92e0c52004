"""Tests comparing every plan that can be expressed in SQL with its reference query."""

import json
from functools import partial

import pytest

from tests.compare import assert_same_rows, to_records, run_sql
from tillstream.cli.inspection import available_plans
from tillstream.plans import (
    buyers,
    feed,
    inputs,
    live_buyers,
    live_totals,
    loading,
    products,
    quality,
    recovery,
    revisions,
    sales,
    store,
)
from tillstream.schemas import MINUTE_TOTALS_SCHEMA, PURCHASE_FIELDS
from tillstream.sources.tables import ParquetTable
from tillstream.sources.topics import ExportedTopic, FolderTopic
from tillstream.streaming import flow

SQL_BY_PLAN = {
    sales.minute_sales: sales.MINUTE_SALES_SQL,
    sales.valid_transactions: sales.VALID_PURCHASES_SQL,
    sales.incremental_minute_sales: sales.INCREMENTAL_TOTALS_SQL,
    sales.minute_sales_series: sales.MINUTE_SERIES_SQL,
    sales.sales_spikes: sales.SPIKES_SQL,
    sales.stream_sales_spikes: sales.SPIKES_SQL,
    sales.sales_gaps: sales.GAPS_SQL,
    sales.sales_cube: sales.SALES_CUBE_SQL,
    sales.payment_mix_hourly: sales.PAYMENT_MIX_SQL,
    sales.order_value_percentiles: sales.ORDER_VALUE_PERCENTILES_SQL,
    feed.decode_transactions: feed.DECODED_PURCHASES_SQL,
    feed.topic_preview: feed.TOPIC_PREVIEW_SQL,
    feed.transaction_rejects: feed.REJECTED_PURCHASES_SQL,
    feed.aggregate_rejects: feed.REJECTED_TOTALS_SQL,
    feed.reload_mistimed_totals: feed.RELOADED_TOTALS_SQL,
    feed.merge_feed_into_archive: feed.UNARCHIVED_SALES_SQL,
    live_totals.stream_minute_sales: feed.FEED_TOTALS_SQL,
    live_totals.stream_new_messages_only: live_totals.NEW_MESSAGE_TOTALS_SQL,
    live_totals.stream_revision_log: live_totals.REVISION_LOG_SQL,
    live_totals.stream_top_product: live_totals.TOP_PRODUCT_TOTALS_SQL,
    live_totals.stream_final_minute_sales: live_totals.CLOSED_MINUTES_SQL,
    live_totals.stream_sliding_sales: live_totals.SLIDING_TOTALS_SQL,
    live_totals.stream_dedup_sales: live_totals.DEDUPLICATED_TOTALS_SQL,
    live_totals.stream_feed_health: quality.FEED_HEALTH_SQL,
    loading.stream_load_aggregates: loading.LOADED_REVISIONS_SQL,
    loading.stream_feed_to_store: loading.STORED_FEED_TOTALS_SQL,
    loading.backfill_then_go_live: loading.BACKFILLED_WINDOWS_SQL,
    loading.order_lines_to_store: loading.STORED_LINE_TOTALS_SQL,
    loading.stream_upsert_store: loading.UPSERTED_STORE_SQL,
    loading.stream_store_rollup: loading.LOADED_ROLLUP_SQL,
    loading.stream_archive_transactions: loading.ARCHIVED_COUNTS_SQL,
    recovery.stream_minute_sales_restart: recovery.RESUMED_TOTALS_SQL,
    recovery.stream_load_aggregates_restart: loading.LOADED_REVISIONS_SQL,
    recovery.restore_totals_from_checkpoint: feed.FEED_TOTALS_SQL,
    recovery.migrate_store_to_catalog: recovery.MIGRATED_STORE_SQL,
    live_buyers.stream_user_totals: live_buyers.BUYER_TOTALS_SQL,
    live_buyers.stream_user_sessions: live_buyers.SESSIONS_SQL,
    live_buyers.stream_velocity_alerts: live_buyers.VELOCITY_ALERTS_SQL,
    live_buyers.stream_payment_retries: live_buyers.PAYMENT_RETRIES_SQL,
    store.store_range_scan: store.STORED_RANGE_SQL,
    store.compact_store: store.COMPACTED_STORE_SQL,
    store.rebuild_store_days: store.REBUILT_STORE_SQL,
    store.expire_store_minutes: store.EXPIRED_STORE_SQL,
    store.store_rollup: store.STORE_ROLLUP_SQL,
    store.store_overcount_audit: store.OVERCOUNT_AUDIT_SQL,
    store.store_archive_audit: store.ARCHIVE_AUDIT_SQL,
    store.store_peak_minutes: store.PEAK_MINUTES_SQL,
    revisions.reconcile_topic_store: revisions.RECONCILIATION_SQL,
    revisions.aggregates_as_of: revisions.TOTALS_AS_OF_SQL,
    revisions.revision_deltas: revisions.REVISION_DELTAS_SQL,
    revisions.minute_settle_times: revisions.SETTLE_TIMES_SQL,
    quality.feed_health_hourly: quality.FEED_HEALTH_SQL,
    quality.message_schema_drift: quality.FIELD_INVENTORY_SQL,
    quality.transaction_profile: quality.FIELD_PROFILE_SQL,
    quality.line_total_mismatches: quality.LINE_TOTAL_MISMATCHES_SQL,
    quality.price_outliers: quality.PRICE_OUTLIERS_SQL,
    quality.dedupe_transactions: quality.DEDUPLICATED_PURCHASES_SQL,
    quality.resend_horizon_curve: quality.DUPLICATES_BEYOND_HORIZON_SQL,
    quality.order_id_reuse: quality.REUSED_ORDER_IDS_SQL,
    quality.arrival_delay_daily: quality.DAILY_DELAYS_SQL,
    quality.lateness_loss_curve: quality.LOSS_BY_THRESHOLD_SQL,
    products.top_products_per_minute: products.TOP_PRODUCTS_SQL,
    products.trending_products: products.TRENDING_PRODUCTS_SQL,
    products.product_revenue_ranking: products.REVENUE_RANKING_SQL,
    products.product_price_bars: products.PRICE_BARS_SQL,
    products.product_price_response: products.PRICE_ELASTICITY_SQL,
    products.product_demand_smoothing: products.SMOOTHED_DEMAND_SQL,
    products.product_pairs: products.PRODUCT_PAIRS_SQL,
    products.frequent_product_sets: products.FREQUENT_ITEMSETS_SQL,
    products.product_groups: products.PRODUCT_FAMILIES_SQL,
    buyers.user_rfm_scores: buyers.RFM_SCORES_SQL,
    buyers.cohort_retention: buyers.RETENTION_SQL,
    buyers.active_buyers_daily: buyers.DAILY_ACTIVITY_SQL,
}

PLANS_WITH_LOOKUPS = [
    live_buyers.stream_payment_retries,
    revisions.revision_deltas,
    quality.price_outliers,
    quality.resend_horizon_curve,
    quality.lateness_loss_curve,
    products.frequent_product_sets,
    products.product_groups,
]

BATCH_INVARIANT_PLANS = [
    sales.stream_sales_spikes,
    live_totals.stream_top_product,
    live_totals.stream_sliding_sales,
    live_totals.stream_dedup_sales,
    live_totals.stream_revision_log,
    loading.order_lines_to_store,
    loading.stream_upsert_store,
    loading.stream_store_rollup,
    loading.stream_archive_transactions,
    recovery.stream_minute_sales_restart,
    recovery.stream_load_aggregates_restart,
]

# These reports return one row per field, threshold or hour, regardless of the input.
FIXED_ROW_COUNTS = {
    "forecast_hourly_orders": 168,
    "lateness_loss_curve": 6,
    "resend_horizon_curve": 6,
    "transaction_profile": 8,
}


@pytest.mark.parametrize("plan", list(SQL_BY_PLAN))
def test_plan_matches_reference_sql(spark, data_dir, plan):
    expected = run_sql(SQL_BY_PLAN[plan], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(plan(spark, data_dir), expected)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("plan", PLANS_WITH_LOOKUPS)
def test_result_is_unchanged_without_broadcast_joins(spark, awkward_dir, plan):
    assert_same_rows(plan(spark, awkward_dir), run_sql(SQL_BY_PLAN[plan], awkward_dir))


@pytest.mark.usefixtures("narrow_streams")
@pytest.mark.parametrize("plan", BATCH_INVARIANT_PLANS)
def test_result_is_unchanged_with_one_file_per_micro_batch(
    spark, scattered_dir, monkeypatch, plan
):
    monkeypatch.setattr(
        inputs, "ParquetTable", partial(ParquetTable, files_per_batch=1)
    )
    monkeypatch.setattr(
        inputs, "ExportedTopic", partial(ExportedTopic, files_per_batch=1)
    )
    for module in (flow, recovery):
        monkeypatch.setattr(
            module, "FolderTopic", partial(FolderTopic, files_per_batch=1)
        )
    assert_same_rows(
        plan(spark, scattered_dir), run_sql(SQL_BY_PLAN[plan], scattered_dir)
    )


@pytest.mark.usefixtures("narrow_streams")
@pytest.mark.parametrize("name", list(available_plans()))
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result_df = available_plans()[name](spark, empty_dir)
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_published_purchases_contain_all_fields_in_order(spark, data_dir):
    published_df = feed.publish_transactions(spark, data_dir)
    assert_same_rows(
        published_df.drop("value"), run_sql(feed.PUBLISHED_FIELDS_SQL, data_dir)
    )
    for row in to_records(published_df):
        payload = json.loads(row.pop("value"))
        assert tuple(payload) == PURCHASE_FIELDS
        assert payload == row


def test_backfill_publishes_one_final_message_per_minute(spark, data_dir):
    published_df = feed.backfill_aggregate_messages(spark, data_dir)
    assert_same_rows(
        published_df.drop("value"), run_sql(feed.FEED_TOTALS_SQL, data_dir)
    )
    for row in to_records(published_df):
        row["window_start"] = f"{row['window_start']:%Y-%m-%dT%H:%M:%S}.000Z"
        fields = [
            (name, row[name])
            for name in MINUTE_TOTALS_SCHEMA.names
            if row[name] is not None
        ]
        assert list(json.loads(row["value"]).items()) == fields


def test_store_preview_shows_five_stored_rows(spark, shop_dir):
    stored_rows = to_records(run_sql("FROM stored_minutes", shop_dir))
    preview_rows = to_records(store.store_preview(spark, shop_dir))
    assert len(preview_rows) == 5
    assert all(
        preview_rows.count(row) <= stored_rows.count(row) for row in preview_rows
    )

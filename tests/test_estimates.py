"""Tests comparing sketch and sample estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tillstream.operators import sketches
from tillstream.plans import estimates, inputs, live_totals


@pytest.fixture
def crowd(spark):
    """Build sales with cardinality far above sketch capacity; one product has a third of rows."""
    row_id = col("id")
    product = (
        when(row_id % 3 == 0, -1).when(row_id % 99 == 1, -2).when(row_id % 210 == 2, -3)
    )
    return spark.range(0, 300_000, 1, 8).select(
        timestamp_seconds(row_id % 7_200).alias("transaction_time"),
        (row_id % 100_003).cast("int").alias("user_id"),
        product.otherwise(row_id % 20_000).cast("int").alias("product_id"),
        row_id.cast("double").alias("total_amount"),
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (estimates.approx_buyers_rollup, estimates.EXACT_BUYERS_ROLLUP_SQL),
        (live_totals.stream_approx_buyers, live_totals.EXACT_HOURLY_BUYERS_SQL),
    ],
    ids=["rollup", "live"],
)
def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir, plan, sql):
    pairs = zip(
        to_sorted_tuples(plan(spark, data_dir)),
        to_sorted_tuples(run_sql(sql, data_dir)),
        strict=True,
    )
    for estimated, exact in pairs:
        assert estimated[:-1] == exact[:-1]
        assert estimated[-1] == pytest.approx(exact[-1], rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_deduplicate_buyers_across_hours(crowd):
    hourly_df = sketches.build_hourly_buyer_sketches(crowd)
    assert all(len(row["sketch"]) < 17_000 for row in to_records(hourly_df))
    (daily_row,) = to_records(
        sketches.roll_up_sketches(hourly_df).filter("grain = 'day'")
    )
    assert daily_row["total_orders"] == 300_000
    assert daily_row["buyers"] == pytest.approx(100_003, rel=0.03)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = dict(
        to_sorted_tuples(run_sql(estimates.PRODUCT_ORDER_VALUES_SQL, data_dir))
    )
    estimated = to_sorted_tuples(
        estimates.approx_order_value_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [
        (product, len(a)) for product, a in amounts.items()
    ]
    for product, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            assert (
                bisect_left(amounts[product], value) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(amounts[product], value) >= (quantile - 0.005) * count - 1
            )


def test_quantiles_are_accurate_for_hot_product(crowd):
    [(_, _, *values)] = to_sorted_tuples(
        sketches.estimate_order_value_quantiles(crowd).filter("product_id = -1")
    )
    assert values == pytest.approx([150_000, 270_000, 297_000], abs=0.005 * 300_000)


def test_heavy_hitters_include_frequent_and_exclude_rare_products(spark, data_dir):
    reported = {
        row[:3]: row[3]
        for row in to_sorted_tuples(estimates.approx_heavy_products(spark, data_dir))
    }
    for *key, orders in to_sorted_tuples(
        run_sql(estimates.EXACT_PRODUCT_SHARES_SQL, data_dir)
    ):
        estimate = reported.pop(tuple(key), None)
        daily_orders = key[2]
        if estimate is None:
            assert orders < 0.01 * daily_orders
        else:
            assert orders >= 0.005 * daily_orders
            assert abs(estimate - orders) <= 0.005 * daily_orders
    assert reported == {}


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(crowd):
    estimated = dict(
        to_sorted_tuples(
            sketches.find_heavy_hitters(crowd).select("product_id", "product_orders")
        )
    )
    assert estimated == pytest.approx({-1: 100_000, -2: 3_031}, abs=0.005 * 300_000)


def test_sampled_sales_are_within_sampling_error(spark, data_dir):
    exact = to_sorted_tuples(run_sql(estimates.EXACT_DAILY_SALES_SQL, data_dir))
    estimated = to_sorted_tuples(estimates.sampled_daily_sales(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, orders, sample_size, estimate), (_, _, sales, sum_squares) in zip(
        estimated, exact, strict=True
    ):
        assert abs(sample_size - orders / 10) <= 1 + 1.5 * math.sqrt(orders)
        assert abs(estimate - sales) <= 15 * math.sqrt(sum_squares)


def test_sample_is_independent_of_row_order(spark, shop_dir):
    sales_df = inputs.read_archived_sales(spark, shop_dir)
    reordered_df = sales_df.repartition(5).sortWithinPartitions("price")
    assert_same_rows(sketches.draw_sample(reordered_df), sketches.draw_sample(sales_df))

"""Tests for order ID reuse detection, with and without hot keys. All purchases are synthetic."""

import math

import pytest

from tests.builders import archive, at, purchase
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tillstream.operators.duplicates import find_reused_order_ids
from tillstream.plans import inputs, quality
from tillstream.schemas import PURCHASE_FIELDS


def make_unique_orders(count):
    """Build purchases with unique order IDs to dilute other IDs below the hot-key threshold."""
    return [purchase(order_id=1_000_000 + offset) for offset in range(count)]


@pytest.mark.parametrize(
    "others", [0, 2_500, 20_000], ids=["all_hot", "some_hot", "none_hot"]
)
def test_handles_nulls_duplicates_and_edge_case_values(spark, others):
    null_row = dict.fromkeys(PURCHASE_FIELDS)
    overrides = {
        None: [{}, {"user_id": 2}],
        1: [{}, {}, {}],
        2: [null_row, null_row],
        3: [{"price": math.nan}, {"price": -math.nan}],
        4: [{"total_amount": 0.0}, {"total_amount": -0.0}],
        5: [null_row, null_row | {"payment_type": ""}, null_row],
        6: [{"payment_type": text} for text in ("POS", "pos", "POS ", "POS")],
        7: [{"user_id": user} for user in (2, None, 1, 2, None)],
        8: [{"price": 0.0}, {"price": -0.0, "total_amount": 11.0}, {"price": -0.0}],
        9: [{"transaction_time": time} for time in (at("09:00"), None, at("08:00"))],
        10: [
            {"user_id": user, "product_id": product}
            for product, user in enumerate((1, 2, 1))
        ],
        11: [{"price": math.inf}, {"price": math.nan}],
    }
    rows = [
        purchase() | row | {"order_id": key}
        for key in overrides
        for row in overrides[key]
    ]
    default_time = purchase()["transaction_time"]
    assert to_sorted_tuples(
        find_reused_order_ids(archive(spark, rows + make_unique_orders(others)))
    ) == [
        (5, 3, 2, 0, None, None),
        (6, 4, 3, 1, default_time, default_time),
        (7, 5, 3, 2, default_time, default_time),
        (8, 3, 2, 1, default_time, default_time),
        (9, 3, 3, 1, at("08:00"), at("09:00")),
        (10, 3, 3, 2, default_time, default_time),
        (11, 2, 2, 1, default_time, default_time),
    ]


def test_purchases_differing_in_any_field_are_distinct(spark):
    fields = [name for name in PURCHASE_FIELDS if name != "order_id"]
    rows = [purchase(order_id=order_id) for order_id in range(len(fields))]
    rows += [row | {name: None} for row, name in zip(rows, fields)]
    reused_df = find_reused_order_ids(archive(spark, rows + make_unique_orders(5_000)))
    assert [row[:4] for row in to_sorted_tuples(reused_df)] == [
        (key, 2, 2, 1) for key in range(len(fields))
    ]


def test_edge_cases_in_large_archive_match_reference_sql(spark, awkward_dir):
    edge_cases_df = inputs.read_archived_purchases(spark, awkward_dir)
    reused_df = find_reused_order_ids(
        edge_cases_df.unionByName(archive(spark, make_unique_orders(50_000)))
    )
    assert_same_rows(reused_df, run_sql(quality.REUSED_ORDER_IDS_SQL, awkward_dir))


@pytest.mark.parametrize(
    "rows", [[], [purchase(order_id=None)]], ids=["empty", "no_ids"]
)
def test_archive_without_order_ids_has_no_reuse(spark, rows):
    assert find_reused_order_ids(archive(spark, rows)).collect() == []

"""Tests for conforming minute totals to the store schema. Corrupt messages are synthetic."""

import pytest

from tests.builders import ABSENT, at, make_dataframe, messages, totals_message
from tests.compare import to_records, to_sorted_tuples
from tillstream.operators.conform import conform_totals
from tillstream.operators.messages import encode_rows
from tillstream.schemas import MINUTE_TOTALS_SCHEMA, STORED_FIELDS

DEFAULT_ROW = dict(
    zip(STORED_FIELDS, (at("00:01:00"), 30.0, 2, 15.0, "7"), strict=True)
)

# Each case pairs an input message with the expected overrides to DEFAULT_ROW.
VALID_CASES = {
    "plain": (totals_message(), {}),
    "product id": (totals_message(top_product=ABSENT, top_product_id=7), {}),
    "product before product id": (totals_message(top_product_id=9), {}),
    "null product, product id": (
        totals_message(top_product=None, top_product_id=7),
        {},
    ),
    "no product": (totals_message(top_product=ABSENT), {"top_product": None}),
    "empty product": (
        totals_message(top_product="", top_product_id=9),
        {"top_product": ""},
    ),
    "time with a space": (totals_message(window_start="2024-01-01 00:01:00"), {}),
    "time without padding": (totals_message(window_start="2024-1-1 0:1:0"), {}),
    "fraction is cut": (totals_message(window_start="2024-01-01T00:01:00.999999Z"), {}),
    "quoted numbers": (totals_message(total_sales="3e1", total_orders="2"), {}),
    "fractional count": (totals_message(total_orders=2.9), {}),
    "count with an exponent": (
        totals_message(total_orders=1e16),
        {"total_orders": 10**16},
    ),
    "largest count": (
        totals_message(total_orders=2**63 - 1),
        {"total_orders": 2**63 - 1},
    ),
    "average as sent": (totals_message(avg_order_value=-1), {"avg_order_value": -1.0}),
}

INVALID_CASES = {
    "malformed_json": [
        None,
        b"",
        b"junk",
        b"404 not found",
        b"\x80",
        totals_message()[:-1],
    ],
    "missing_field": [
        b"[1]",
        b"7",
        b"null",
        b'"text"',
        b"[" + totals_message() + b"]",
        totals_message(total_sales=ABSENT),
        totals_message(window_start="soon", total_orders=None),
    ],
    "bad_timestamp": [
        totals_message(window_start="2024-01-01T00:01:00Z"),
        totals_message(window_start="2024-01-01T00:01:00.000"),
        totals_message(window_start="2024-01-01T00:01:00.1234567Z"),
        totals_message(window_start="2024-01-01T00:01:00.000+03:30"),
        totals_message(window_start="2024-01-01 24:00:00"),
        totals_message(window_start="2023-02-29 00:00:00", total_orders=-1),
        totals_message(window_start=1704067260),
    ],
    "bad_number": [
        totals_message(total_orders="3.7"),
        totals_message(total_orders="1e2"),
        totals_message(total_orders=-1),
        totals_message(total_orders=-0.5),
        totals_message(total_orders=2**63),
        totals_message(total_orders=True),
        totals_message(total_sales="1,000.5"),
        totals_message(total_sales="NaN"),
        totals_message(total_sales="1e999"),
        totals_message(total_sales="5d"),
        totals_message(avg_order_value=[15.0]),
    ],
}


@pytest.fixture(scope="module")
def conformed(spark) -> dict[bytes | None, dict]:
    payloads = [payload for payload, _ in VALID_CASES.values()] + sum(
        INVALID_CASES.values(), []
    )
    return {
        row["value"]: row
        for row in to_records(conform_totals(messages(spark, payloads)))
    }


@pytest.mark.parametrize("case", list(VALID_CASES))
def test_valid_message_is_conformed_to_store_schema(conformed, case):
    payload, overrides = VALID_CASES[case]
    assert conformed[payload]["reason"] is None
    assert {
        name: conformed[payload][name] for name in STORED_FIELDS
    } == DEFAULT_ROW | overrides


@pytest.mark.parametrize("reason", list(INVALID_CASES))
def test_invalid_message_gets_first_matching_reject_reason(conformed, reason):
    actual = {
        payload: conformed[payload]["reason"] for payload in INVALID_CASES[reason]
    }
    assert actual == dict.fromkeys(INVALID_CASES[reason], reason)


def test_loader_accepts_encoded_minute_totals(spark):
    rows = [
        (at("00:00:00"), 1.23456789e21, 3, 1e-9, -4),
        (at("00:01:00"), 0.0, 1, 0.0, None),
    ]
    totals_df = make_dataframe(
        spark,
        (dict(zip(MINUTE_TOTALS_SCHEMA.names, row)) for row in rows),
        MINUTE_TOTALS_SCHEMA,
    )
    assert to_sorted_tuples(conform_totals(encode_rows(totals_df)).drop("value")) == [
        (at("00:00:00"), 1.23456789e21, 3, 1e-9, "-4", None),
        (at("00:01:00"), 0.0, 1, 0.0, None, None),
    ]

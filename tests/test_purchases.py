"""Tests for encoding, decoding and validating purchase messages. Corrupt messages are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    ABSENT,
    CARD,
    INTERNET,
    archive,
    as_json,
    at,
    make_dataframe,
    messages,
    purchase,
)
from tests.compare import to_records, to_sorted_tuples
from tillstream.operators.purchases import (
    classify_messages,
    decode_purchases,
    encode_purchases,
    price_order_lines,
    filter_valid_purchases,
)
from tillstream.operators.totals import compute_minute_totals
from tillstream.schemas import ORDER_LINE_SCHEMA, PURCHASE_SCHEMA


def sent(**overrides: object) -> bytes:
    return as_json(purchase(**overrides))


def message_with_time(timestamp: str | None) -> bytes:
    return sent(transaction_time=timestamp)


NULL_PURCHASE = dict.fromkeys(PURCHASE_SCHEMA.names)

# Each case is (message, rejection reason, decoded fields that differ from the default purchase).
CASES = {
    "plain": (sent(), None, {}),
    "credit card": (sent(payment_type=CARD), None, {"payment_type": CARD}),
    "escapes and line breaks": (
        json.dumps(
            purchase(payment_type=INTERNET), default=str, indent=2, sort_keys=True
        ).encode(),
        None,
        {"payment_type": INTERNET},
    ),
    "extra keys": (sent(Price=-1, basket={"price": -1}, note="x" * 60_000), None, {}),
    "zero amounts": (
        sent(price=0, total_amount=0),
        None,
        {"price": 0, "total_amount": 0},
    ),
    "negative quantity": (sent(quantity=-1), None, {"quantity": -1}),
    "fraction in an integer": (sent(quantity=2.0), None, {"quantity": None}),
    "id out of range": (sent(user_id=3_000_000_000), None, {"user_id": None}),
    "quoted id": (sent(order_id="1"), None, {"order_id": None}),
    "object for an id": (sent(order_id={"user_id": 3}), None, {"order_id": None}),
    "quoted price": (sent(price="5.0"), "bad_price", {"price": None}),
    "absent price": (sent(price=ABSENT), "bad_price", {"price": None}),
    "price outranks payment": (
        sent(price=-1, payment_type=None),
        "bad_price",
        {"price": -1, "payment_type": None},
    ),
    "negative total": (sent(total_amount=-0.01), "bad_total", {"total_amount": -0.01}),
    "infinite total": (
        sent(total_amount=math.inf),
        "bad_total",
        {"total_amount": math.inf},
    ),
    "lower case": (sent(payment_type="pos"), "bad_payment", {"payment_type": "pos"}),
    "stray space": (sent(payment_type="POS "), "bad_payment", {"payment_type": "POS "}),
    "T and Z": (message_with_time("2024-01-01T00:00:10Z"), None, {}),
    "offset": (message_with_time("2024-01-01T03:30:10+03:30"), None, {}),
    "fraction": (
        message_with_time("2024-01-01 00:00:10.25"),
        None,
        {"transaction_time": at("00:00:10.25")},
    ),
    "date alone": (
        message_with_time("2024-01-01"),
        None,
        {"transaction_time": at("00:00:00")},
    ),
    "impossible day": (
        message_with_time("2024-02-30 00:00:00"),
        "bad_time",
        {"transaction_time": None},
    ),
    "day first": (
        message_with_time("01/02/2024 10:00"),
        "bad_time",
        {"transaction_time": None},
    ),
    "word for a time": (
        message_with_time("now"),
        "bad_time",
        {"transaction_time": None},
    ),
    "empty object": (b"{}", "bad_price", NULL_PURCHASE),
    "only a bare NaN": (
        b'{"note": "NaN", "other": [NaN, -Infinity]}',
        "bad_price",
        NULL_PURCHASE,
    ),
    "cut off": (sent()[:-1], "malformed", NULL_PURCHASE),
    "cut off after a mistyped field": (
        sent(order_id="1")[:-9],
        "malformed",
        NULL_PURCHASE,
    ),
    "array": (b"[" + sent() + b"]", "malformed", NULL_PURCHASE),
    "scalar": (b"42", "malformed", NULL_PURCHASE),
    "binary": (b"\x80\xff\x00", "malformed", NULL_PURCHASE),
    "empty": (b"", "malformed", NULL_PURCHASE),
    "null": (None, "malformed", NULL_PURCHASE),
}


@pytest.fixture(scope="module")
def classified(spark) -> dict[str, dict]:
    classified_df = classify_messages(
        messages(spark, [value for value, _, _ in CASES.values()])
    )
    return dict(
        zip(CASES, to_records(classified_df.orderBy("message_id")), strict=True)
    )


@pytest.mark.parametrize("case", list(CASES))
def test_message_is_decoded_and_classified(classified, case):
    value, reason, overrides = CASES[case]
    row = classified[case]
    assert {name: row[name] for name in PURCHASE_SCHEMA.names} == purchase(**overrides)
    assert (row["value"], row["reason"]) == (value, reason)


def optional_integers(bits: int) -> st.SearchStrategy:
    return st.none() | st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


ANY_PURCHASE = st.fixed_dictionaries(
    {
        "order_id": optional_integers(64),
        "user_id": optional_integers(32),
        "product_id": optional_integers(32),
        "quantity": optional_integers(32),
        "price": st.none() | st.floats(allow_nan=False),
        "total_amount": st.none() | st.floats(allow_nan=False),
        "payment_type": st.none() | st.text(),
        "transaction_time": st.none()
        | st.datetimes(at("1900-01-01"), at("2200-01-01")),
    }
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ANY_PURCHASE, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    encoded_df = encode_purchases(make_dataframe(spark, rows, PURCHASE_SCHEMA))
    assert to_records(decode_purchases(encoded_df).drop("value")) == rows


def test_encoded_json_keeps_nulls_and_does_not_escape_persian(spark):
    line = {"order_id": 1, "quantity": 3, "price": 0.1049, "payment_type": INTERNET}
    lines_df = make_dataframe(
        spark, [line | {"created_at": at("23:59:59.999999")}], ORDER_LINE_SCHEMA
    )
    assert encode_purchases(price_order_lines(lines_df)).first().value == (
        '{"order_id":1,"user_id":null,"product_id":null,"quantity":3,"price":0.1,'
        f'"total_amount":0.3,"payment_type":"{INTERNET}","transaction_time":"2024-01-01 23:59:59"}}'
    )


def test_minute_window_includes_start_and_excludes_end(spark):
    rows = [
        purchase("1969-12-31 23:59:59.5"),
        purchase("00:00:00", product_id=None),
        purchase("00:00:59.999999", total_amount=0.005),
        purchase("00:01:00", product_id=None),
        purchase("00:01:00", total_amount=math.nan),
    ]
    assert to_sorted_tuples(
        compute_minute_totals(filter_valid_purchases(archive(spark, rows)))
    ) == [
        (at("1969-12-31 23:59:00"), 10.0, 1, 10.0, 7),
        (at("00:00:00"), 10.005, 2, 10.005 / 2, 7),
        (at("00:01:00"), 10.0, 1, 10.0, None),
    ]

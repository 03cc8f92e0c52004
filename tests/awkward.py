"""Generate a small edge-case dataset with ties, boundary values, nulls, duplicates and hot keys.

All data, including the corrupted messages, is synthetic.
"""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    ABSENT,
    CARD,
    INTERNET,
    TERMINAL,
    as_json,
    at,
    with_message_metadata,
    totals_message,
    write_table,
)
from tillstream.schemas import (
    ARCHIVED_PURCHASE_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_LINE_SCHEMA,
    PURCHASE_FIELDS,
    STORED_MINUTE_SCHEMA,
)

# Day and week boundaries, times one week apart, and the cutoffs at which plans split the feed.
_ANCHOR_TIMES = [
    at(time)
    for time in (
        "2024-02-20 00:00:00",
        "2024-02-23 20:01:30",
        "2024-02-26 00:00:00",
        "2024-02-27 00:00:00",
        "2024-03-01 20:01:30",
        "2024-03-04 00:00:00",
        "2024-03-08 20:01:30",
    )
]
_OFFSETS = [
    -3600,
    -1801,
    -1800,
    -301,
    -300,
    -61,
    -60,
    -30,
    -1,
    -0.5,
    0,
    0,
    0,
    1,
    59,
    60,
    300,
    1800,
]
_DELAYS = [0, 0, 0.0005, 1, 2, 60, 120, 120.001, 180, 700, 4000, 90000, -0.0005, -5000]
_INVALID_AMOUNTS = [0.0, -0.0, -5.0, math.nan, math.inf, -math.inf, 1e9]
_INVALID_PAYMENT_TYPES = [
    "pos",
    "POS ",
    "ＰＯＳ",
    "",
    "null",
    "cash",
    CARD.replace("ک", "ك"),
    "x" * 3000,
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"junk",
    b"404 not found",
    b"7",
    b"null",
    b"[]",
    b"{}",
    b"\x80\xff",
    b'{"a":',
]

_TOTALS_OVERRIDES = [
    *({"total_orders": value} for value in ("3", 3.7, "3.7", -1, 0, 2**63, None, True)),
    *({"total_sales": value} for value in ("30.5", 1e21, "x", "", [1], ABSENT)),
    *({"top_product": value} for value in (None, ABSENT, "", "None", "é")),
    *(
        {"window_start": value}
        for value in ("2024-2-3 4:5:6", "2024-02-30 00:00:00", 5, None)
    ),
    *(
        {"window_start": f"2024-02-14T03:29:00{suffix}"}
        for suffix in ("Z", ".000", ".000+03:30")
    ),
    {"window_start": "2024-02-14T03:29:00Z", "total_orders": -1},
    {"top_product": None, "top_product_id": 9},
]


def write_data_folder(folder: Path, size: int, seed: int = 1) -> str:
    """Write all seven tables with about ``size`` rows each. A size of 0 writes empty tables."""
    rng = Random(seed)
    archived_purchases = purchases(rng, size)
    sent_purchases = _reassign_message_ids(
        archived_purchases[: size // 4] + purchases(rng, size)
    )
    order_lines = [_make_order_line(rng, row) for row in purchases(rng, size)]
    write_table(folder, "transactions", archived_purchases, ARCHIVED_PURCHASE_SCHEMA)
    write_table(
        folder,
        "raw_messages",
        (_make_raw_message(rng, row) for row in sent_purchases),
        MESSAGE_SCHEMA,
    )
    write_table(folder, "order_lines", order_lines, ORDER_LINE_SCHEMA)
    write_table(
        folder,
        "agg_messages",
        with_message_metadata(_make_totals_message(rng) for _ in range(size)),
        MESSAGE_SCHEMA,
    )
    write_table(
        folder,
        "stored_minutes",
        (_make_stored_minute(rng) for _ in range(size)),
        STORED_MINUTE_SCHEMA,
    )
    write_table(
        folder, "past_transactions", purchases(rng, size), ARCHIVED_PURCHASE_SCHEMA
    )
    write_table(
        folder,
        "past_minutes",
        (_make_stored_minute(rng) for _ in range(size)),
        STORED_MINUTE_SCHEMA,
    )
    return str(folder)


def _reassign_message_ids(rows: list[dict]) -> list[dict]:
    return [row | {"message_id": message_id} for message_id, row in enumerate(rows)]


def purchases(rng: Random, count: int) -> list[dict]:
    """Generate archived purchases with duplicates. One user and one product each get a third."""
    rows: list[dict] = []
    for _ in range(count):
        row = (
            dict(rng.choice(rows))
            if rows and rng.random() < 0.15
            else _make_purchase(rng)
        )
        event_time = row["transaction_time"] or _ANCHOR_TIMES[0]
        rows.append(
            row | {"received_at": event_time + timedelta(seconds=rng.choice(_DELAYS))}
        )
    rng.shuffle(rows)
    return _reassign_message_ids(rows)


def _make_purchase(rng: Random) -> dict:
    quantity = rng.randint(-1, 6)
    price = rng.choice([2.0, 10.0, 10.25, 12.5, 50.0, 99.75])
    row = {
        "order_id": rng.randint(1, 200),
        "user_id": rng.choice([0, rng.randint(-3, 60), rng.randint(-3, 60)]),
        "product_id": rng.choice([5, rng.randint(-2, 12), rng.randint(13, 4000)]),
        "quantity": quantity,
        "price": price,
        "total_amount": abs(quantity) * price,
        "payment_type": rng.choice(
            [CARD, INTERNET, TERMINAL, rng.choice(_INVALID_PAYMENT_TYPES)]
        ),
        "transaction_time": rng.choice(_ANCHOR_TIMES)
        + timedelta(seconds=rng.choice(_OFFSETS)),
    }
    if rng.random() < 0.1:
        row[rng.choice(["price", "total_amount"])] = rng.choice(_INVALID_AMOUNTS)
    if rng.random() < 0.2:
        row[rng.choice(PURCHASE_FIELDS)] = None
    return row


def _make_raw_message(rng: Random, row: dict) -> dict:
    fields = {name: row[name] for name in PURCHASE_FIELDS}
    payload = as_json(fields)
    mistyped_field = {
        rng.choice(PURCHASE_FIELDS[:6]): rng.choice(["1", 1.5, 2**31, [], ABSENT])
    }
    corrupted_payloads = [
        rng.choice(_MALFORMED_PAYLOADS),
        payload[: rng.randrange(len(payload))],
        b"[" + payload + b"]",
        as_json(fields | mistyped_field),
        as_json(fields | {"Price": {"nested": "NaN"}, "a key": False}),
        as_json(fields | {"transaction_time": rng.choice(["soon", "", "2024-03-01"])}),
    ]
    return row | {
        "value": rng.choice(corrupted_payloads) if rng.random() < 0.3 else payload
    }


def _make_order_line(rng: Random, row: dict) -> dict:
    price = rng.choice([None, -1.234, 0.0, 0.004, 19.9949, 19.9951, 123456789.1234])
    return row | {"price": price, "created_at": row["transaction_time"]}


def _make_totals_message(rng: Random) -> dict:
    window_start = at("2024-02-13 23:57:00") + timedelta(
        minutes=rng.choice([0, 0, 0, *range(9)])
    )
    arrival_time = at(rng.choice(["2024-02-14 00:00:00", "2024-02-14 12:00:00"]))
    fields = {
        "window_start": f"{window_start:%Y-%m-%dT%H:%M:%S}.{rng.choice(['0', '000', '999999'])}Z",
        "total_orders": rng.randint(1, 40),
        "total_sales": rng.choice([10.0, 20.5]),
    }
    overrides = rng.choice(_TOTALS_OVERRIDES) if rng.random() < 0.4 else {}
    payload = (
        rng.choice(_MALFORMED_PAYLOADS)
        if rng.random() < 0.1
        else totals_message(**fields | overrides)
    )
    return {
        "received_at": arrival_time + timedelta(seconds=rng.choice(_OFFSETS)),
        "value": payload,
    }


def _make_stored_minute(rng: Random) -> dict:
    anchor_times = [
        "2024-02-05 06:00",
        "2024-02-12 18:00",
        "2024-02-14",
        "2024-02-20",
        "2024-02-22",
    ]
    return {
        "order_date": at(rng.choice(anchor_times))
        + timedelta(minutes=rng.randint(-2, 2)),
        "total_sales": rng.choice([10.0, 20.5, 0.0] * 60 + [math.nan]),
        "total_orders": rng.choice([0, 1, 2, 39, 40] * 8 + [41]),
        "avg_order_value": rng.choice([5.0, 10.0, 15.0, math.nan, math.inf]),
        "top_product": rng.choice([None, "", "None", "7", "10", "é"]),
    }

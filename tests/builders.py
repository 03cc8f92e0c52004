"""Builders for small test inputs. All purchases and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import (
    ACCEPTED_PAYMENT_TYPES,
    ARCHIVED_PURCHASE_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_MINUTE_SCHEMA,
)

CARD, INTERNET, TERMINAL = ACCEPTED_PAYMENT_TYPES
ABSENT = object()


def at(time: str) -> datetime:
    """Parse an ISO timestamp, or a time of day on 2024-01-01, as a naive UTC datetime."""
    return datetime.fromisoformat(time if "-" in time else f"2024-01-01 {time}")


def utc_datetime(time: str) -> datetime:
    """Like ``at``, but return a timezone-aware UTC datetime."""
    return at(time).replace(tzinfo=UTC)


def purchase(time: str | None = "00:00:10", **overrides: object) -> dict:
    """Build a valid purchase with optional field overrides."""
    return {
        "order_id": 1,
        "user_id": 1000,
        "product_id": 7,
        "quantity": 2,
        "price": 5.0,
        "total_amount": 10.0,
        "payment_type": TERMINAL,
        "transaction_time": time and at(time),
        **overrides,
    }


def as_json(fields: dict) -> bytes:
    """Serialize fields to a JSON payload, omitting those set to ``ABSENT``."""
    present_fields = {
        key: value for key, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, default=str, ensure_ascii=False).encode()


def totals_message(**overrides: object) -> bytes:
    """Build a valid per-minute totals payload with optional field overrides."""
    fields = {
        "window_start": "2024-01-01T00:01:00.000Z",
        "total_sales": 30.0,
        "total_orders": 2,
        "avg_order_value": 15.0,
        "top_product": 7,
    }
    return as_json(fields | overrides)


def arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, treating naive timestamps as UTC regardless of the system time zone."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_table(
    folder: Path, name: str, rows: Iterable[dict], schema: StructType
) -> None:
    """Write rows to ``<folder>/<name>.parquet``."""
    pq.write_table(arrow_table(rows, schema), folder / f"{name}.parquet")


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def with_message_metadata(rows: Iterable[dict]) -> list[dict]:
    """Add a sequential ``message_id`` and a late ``received_at`` to rows that lack them."""
    return [
        {"message_id": message_id, "received_at": at("2024-06-01 00:00:00"), **row}
        for message_id, row in enumerate(rows)
    ]


def archive(spark: SparkSession, purchases: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of archived purchases."""
    return make_dataframe(
        spark, with_message_metadata(purchases), ARCHIVED_PURCHASE_SCHEMA
    )


def messages(spark: SparkSession, payloads: Iterable[bytes | None]) -> DataFrame:
    """Create a DataFrame of topic messages from raw payloads."""
    return make_dataframe(
        spark,
        with_message_metadata({"value": payload} for payload in payloads),
        MESSAGE_SCHEMA,
    )


def revision(
    time: str, orders: int = 1, sales: float = 10.0, product: str | None = "7"
) -> tuple:
    """Build a row of stored per-minute totals."""
    return (at(time), sales, orders, sales / orders, product)


def revisions(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame of stored per-minute totals."""
    return make_dataframe(
        spark,
        (dict(zip(STORED_MINUTE_SCHEMA.names, row)) for row in rows),
        STORED_MINUTE_SCHEMA,
    )

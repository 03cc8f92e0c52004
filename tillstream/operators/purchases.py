"""Encoding, decoding and validation of purchase messages. A sale is a valid purchase."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, try_variant_get, when
from pyspark.sql.types import StringType

from tillstream.functions.checks import (
    first_failed_check,
    is_valid_purchase,
    purchase_checks,
)
from tillstream.functions.clock import SECOND, period_start, format_utc
from tillstream.functions.documents import is_json_object, parse_json_structure
from tillstream.functions.parsing import parse_event_time
from tillstream.operators.messages import parse_json_messages
from tillstream.operators.staging import with_columns_no_pushdown
from tillstream.schemas import (
    ACCEPTED_PAYMENT_TYPES,
    PURCHASE_SCHEMA,
    PURCHASE_FIELDS,
    record,
)

_RAW_PURCHASE_SCHEMA = record(
    **{field.name: field.dataType for field in PURCHASE_SCHEMA}
    | {"transaction_time": StringType()}
)


def price_order_lines(order_lines: DataFrame) -> DataFrame:
    """Convert order lines to purchases, rounding amounts to cents and flooring time to seconds."""
    priced = order_lines.withColumn("price", F.round("price", 2))
    return priced.withColumns(
        {
            "total_amount": F.round(col("quantity") * col("price"), 2),
            "transaction_time": period_start("created_at", SECOND),
        }
    ).select(*PURCHASE_FIELDS)


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """Serialize each purchase to a JSON ``value`` with all eight keys, including nulls."""
    formatted = purchases.withColumn("transaction_time", format_utc("transaction_time"))
    payload = to_json(struct(*PURCHASE_FIELDS), {"ignoreNullFields": "false"})
    return formatted.select(payload.alias("value"))


def parse_raw_purchases(messages: DataFrame) -> DataFrame:
    """Parse each message's ``value`` into purchase columns, leaving the timestamp as a string."""
    return parse_json_messages(messages, _RAW_PURCHASE_SCHEMA)


def decode_purchases(messages: DataFrame) -> DataFrame:
    """Add typed purchase fields to every message. Missing or unparseable fields are null."""
    return with_columns_no_pushdown(
        parse_raw_purchases(messages),
        transaction_time=parse_event_time(col("transaction_time")),
    )


def nullify_overflows(decoded: DataFrame) -> DataFrame:
    """Null out amounts that overflowed a double, preserving those sent as a literal ``Infinity``.

    Validation rejects both, so this is only needed when reading unvalidated amounts.
    """

    def nullify_if_overflowed(col_name: str) -> Column:
        structure = parse_json_structure(col("value").cast("string"))
        is_non_finite_literal = (
            try_variant_get(structure, f"$.{col_name}", "double") == 0
        )
        return when(F.abs(col_name) != math.inf, col(col_name)).when(
            is_non_finite_literal, col(col_name)
        )

    return decoded.withColumns(
        {name: nullify_if_overflowed(name) for name in ("price", "total_amount")}
    )


def filter_valid_purchases(
    purchases: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Keep purchases with finite non-negative amounts, an accepted payment type and a timestamp."""
    return purchases.filter(is_valid_purchase(accepted))


def filter_with_buyer(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-null ``user_id``."""
    return purchases.filter(col("user_id").isNotNull())


def filter_with_product(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-null ``product_id``."""
    return purchases.filter(col("product_id").isNotNull())


def classify_messages(
    messages: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid purchases."""
    # Any non-null field implies a JSON object, so only all-null rows need to be parsed again.
    field_count = sum(col(name).isNotNull().cast("int") for name in PURCHASE_FIELDS)
    is_object = when(field_count > 0, True).otherwise(
        is_json_object(col("value").cast("string"))
    )
    reason = first_failed_check({"malformed": is_object, **purchase_checks(accepted)})
    return with_columns_no_pushdown(decode_purchases(messages), reason=reason)

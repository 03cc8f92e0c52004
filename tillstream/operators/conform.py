"""Parse and validate per-minute totals messages, conforming them to the store schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    greatest,
    inline,
    when,
)

from tillstream.functions.checks import is_finite
from tillstream.functions.clock import SECOND, period_start
from tillstream.functions.documents import is_json, is_string_field
from tillstream.functions.parsing import (
    parse_count,
    parse_number,
    parse_window_start,
    decode_utf8,
)
from tillstream.operators.messages import filter_valid_messages
from tillstream.operators.staging import with_columns_no_pushdown
from tillstream.schemas import STORED_FIELDS

_REQUIRED_KEYS = ("window_start", "total_sales", "total_orders", "avg_order_value")
_PRODUCT_KEYS = ("top_product", "top_product_id")
_STRING_SCHEMA = ", ".join(f"{key} STRING" for key in _REQUIRED_KEYS + _PRODUCT_KEYS)


def conform_totals(
    messages: DataFrame, parse_time: Callable[[Column], Column] = parse_window_start
) -> DataFrame:
    """Add the five stored columns and a rejection ``reason`` (null if valid) to every message.

    Reasons, in order of precedence: ``malformed_json``, ``missing_field``, ``bad_timestamp`` and
    ``bad_number``. Numbers may be quoted. The product is optional and may be sent as
    ``top_product`` or as ``top_product_id``.
    """
    payload = decode_utf8(col("value"))
    raw_cols = {key: col(f"sent_{key}") for key in _REQUIRED_KEYS + _PRODUCT_KEYS}
    fields = from_json(payload, _STRING_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = with_columns_no_pushdown(
        messages.select(
            "*", inline(array(fields)).alias(*[f"sent_{key}" for key in raw_cols])
        ),
        order_date=period_start(parse_time(raw_cols["window_start"]), SECOND),
        total_sales=parse_number(raw_cols["total_sales"]),
        total_orders=parse_count(
            raw_cols["total_orders"], is_string_field(payload, "total_orders")
        ),
        avg_order_value=parse_number(raw_cols["avg_order_value"]),
        top_product=coalesce(*[raw_cols[key] for key in _PRODUCT_KEYS]),
    )

    has_missing_field = greatest(*[raw_cols[key].isNull() for key in _REQUIRED_KEYS])
    has_valid_numbers = (
        is_finite(col("total_sales"))
        & is_finite(col("avg_order_value"))
        & (col("total_orders") >= 0)
    )
    reason = (
        when(
            has_missing_field,
            when(is_json(payload), "missing_field").otherwise("malformed_json"),
        )
        .when(col("order_date").isNull(), "bad_timestamp")
        .when(~has_valid_numbers.eqNullSafe(True), "bad_number")
    )
    classified = with_columns_no_pushdown(parsed, reason=reason)
    return classified.select(*messages.columns, *STORED_FIELDS, "reason")


def loadable_totals(messages: DataFrame) -> DataFrame:
    """Return the conformed row of each valid message, with its message id and arrival time."""
    return filter_valid_messages(conform_totals(messages))

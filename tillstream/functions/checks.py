"""Validation rules that determine whether a purchase counts as a sale."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillstream.schemas import ACCEPTED_PAYMENT_TYPES


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_valid_amount(amount: Column) -> Column:
    """Check that an amount is non-null, finite and non-negative. Supports Parquet predicate pushdown."""
    return amount.isNotNull() & (amount >= 0) & (amount < math.inf)


def purchase_checks(
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> dict[str, Column]:
    """Map each reject reason, in order of precedence, to a null-safe predicate that valid rows pass."""
    payment_type = col("payment_type")
    return {
        "bad_price": is_valid_amount(col("price")),
        "bad_total": is_valid_amount(col("total_amount")),
        "bad_payment": payment_type.isNotNull() & payment_type.isin(*accepted),
        "bad_time": col("transaction_time").isNotNull(),
    }


def is_valid_purchase(accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES) -> Column:
    """Check that a purchase passes every rule. IDs and quantity are not validated."""
    return reduce(and_, purchase_checks(accepted).values())


def is_valid_ignoring_payment_type() -> Column:
    """Check that a purchase passes every rule, ignoring its payment type."""
    checks = purchase_checks()
    return checks["bad_price"] & checks["bad_total"] & checks["bad_time"]


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first failed check, or null if all pass."""
    return coalesce(*[when(~is_valid, reason) for reason, is_valid in checks.items()])

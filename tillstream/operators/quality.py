"""Data quality checks and profiling for the topics and the purchase archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from tillstream.functions.checks import (
    is_finite,
    is_valid_ignoring_payment_type,
    purchase_checks,
)
from tillstream.functions.clock import HOUR, period_start
from tillstream.functions.documents import json_type, parse_json_structure
from tillstream.functions.parsing import decode_utf8
from tillstream.functions.text import normalize_spelling, normalize_nfkc
from tillstream.operators.purchases import classify_messages
from tillstream.operators.staging import with_columns_no_pushdown
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.percentiles import exact_percentiles
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES, PURCHASE_SCHEMA
from tillstream.sources.scratch import materialize


def feed_health(
    messages: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Compute volume, independent per-check failure counts and the valid share per arrival hour."""
    is_malformed = col("reason").eqNullSafe("malformed")
    valid_count = count_if(col("reason").isNull())
    failure_counts = [
        count_if(~is_malformed & ~check).alias(reason)
        for reason, check in purchase_checks(accepted).items()
    ]
    return (
        classify_messages(messages, accepted)
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(octet_length("value"))).alias("total_bytes"),
            count_if(is_malformed).alias("malformed"),
            *failure_counts,
            valid_count.alias("valid_messages"),
            (valid_count / count("*")).alias("valid_share"),
        )
    )


def build_field_inventory(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, with first and last seen timestamps."""
    documents = with_columns_no_pushdown(
        messages, document=parse_json_structure(decode_utf8(col("value")))
    )
    entries = messages.sparkSession.tvf.variant_explode(col("document").outer())
    fields = documents.select("received_at", "document").lateralJoin(entries)
    return (
        fields.filter(col("key").isNotNull())
        .groupBy(
            col("key").alias("field_name"), json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _profiled_value(index: int, field: StructField) -> Column:
    """Map a field to a common struct: its exact value for distinct counts, a double for min/max."""
    value = col(field.name)
    long_value = lit(None)
    string_value = lit(None)
    measure = value
    if isinstance(field.dataType, StringType):
        string_value, measure = value, length(value)
    elif isinstance(field.dataType, TimestampType):
        long_value = unix_micros(value)
        measure = unix_seconds(value)
    elif not isinstance(field.dataType, DoubleType):
        long_value = value
    return struct(
        lit(index).alias("field"),
        long_value.cast("long").alias("whole"),
        string_value.cast("string").alias("text"),
        measure.cast("double").alias("measure"),
    )


def profile_fields(purchases: DataFrame) -> DataFrame:
    """Compute each field's null, non-finite and exact distinct counts and range in one scan."""
    field_structs = array(
        *[_profiled_value(index, field) for index, field in enumerate(PURCHASE_SCHEMA)]
    )
    value_counts = (
        purchases.select(inline(field_structs))
        .groupBy("field", "whole", "text", "measure")
        .count()
    )
    # Add a zero-count row per field so that every field is reported even for empty input.
    all_fields = purchases.sparkSession.range(0, len(PURCHASE_SCHEMA), 1, 1).select(
        col("id").cast("int").alias("field"), lit(0).alias("count")
    )
    measure = col("measure")
    finite_measure = when(is_finite(measure), measure)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    profile = (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(measure.isNull()).alias("null_count"),
            count_rows_where(~is_finite(measure)).alias("non_finite_count"),
            count(finite_measure).alias("distinct_count"),
            F.min(finite_measure).alias("min_value"),
            F.max(finite_measure).alias("max_value"),
        )
    )
    field_name = lit(PURCHASE_SCHEMA.names)[col("field")]
    return profile.select(field_name.alias("field_name"), "*").drop("field")


def _with_suggested_payment_type(
    variants: DataFrame, accepted: Sequence[str]
) -> DataFrame:
    """Add ``likely_type``, the accepted payment type that matches after normalization, if any."""
    normalized = variants.withColumn(
        "folded", normalize_spelling(normalize_nfkc(col("payment_type")))
    )
    matches = [
        when(col("folded") == normalize_spelling(lit(name)), name) for name in accepted
    ]
    return normalized.withColumn("likely_type", coalesce(*matches)).drop("folded")


def summarize_unaccepted_payment_types(
    purchases: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Report the row count, lost sales and suggested correction per unaccepted payment type."""
    lost_amount = when(is_valid_ignoring_payment_type(), col("total_amount")).otherwise(
        0.0
    )
    variants = (
        purchases.filter(~purchase_checks(accepted)["bad_payment"])
        .groupBy("payment_type")
        .agg(count("*").alias("row_count"), F.sum(lost_amount).alias("lost_sales"))
    )
    return _with_suggested_payment_type(variants, accepted)


def correct_payment_types(
    purchases: DataFrame, accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Correct and return purchases whose only validation failure is a misspelled payment type."""
    variants = summarize_unaccepted_payment_types(purchases, accepted).select(
        "payment_type", "likely_type"
    )
    # Materialize before filtering, or predicate pushdown would run the normalization on every row.
    corrections = materialize(variants).dropna()
    correctable = join_lookup(
        purchases.filter(is_valid_ignoring_payment_type()),
        corrections,
        ["payment_type"],
    )
    return correctable.withColumn("payment_type", col("likely_type")).select(
        *purchases.columns
    )


def find_line_total_mismatches(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find sales whose total differs from quantity times price by more than ``tolerance``."""
    expected_total = col("quantity") * col("price")
    mismatches = sales.filter(F.abs(col("total_amount") - expected_total) > tolerance)
    output_cols = ["message_id", "order_id", "quantity", "price", "total_amount"]
    return mismatches.select(*output_cols, expected_total.alias("expected_total"))


def find_price_outliers(sales: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below their product's exact median."""
    priced = sales.filter(col("product_id").isNotNull() & (col("price") > 0))
    priced = priced.select("message_id", "product_id", "price")
    medians = exact_percentiles(priced, ["product_id"], "price", [50])
    medians = materialize(
        medians.select("product_id", col("p50").alias("median_price"))
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_lookup(priced, medians, ["product_id"])
        .select(*priced.columns, "median_price", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )

"""Schemas shared by every stage, to prevent schema drift between writers and readers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Payment types that count as a sale: credit card and internet (in Persian), and card terminal.
ACCEPTED_PAYMENT_TYPES = ("کارت اعتباری", "اینترنت", "POS")


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A message on either topic. Arrival order is received_at, then message_id.
MESSAGE_SCHEMA = record(
    message_id=LongType(), received_at=TimestampType(), value=BinaryType()
)
ARRIVAL_ORDER = ("received_at", "message_id")

# A dead-letter record: a rejected message with its original payload.
REJECTED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField("reason", StringType())]
)

# The payload of a message on the raw topic.
PURCHASE_SCHEMA = record(
    order_id=LongType(),
    user_id=IntegerType(),
    product_id=IntegerType(),
    quantity=IntegerType(),
    price=DoubleType(),
    total_amount=DoubleType(),
    payment_type=StringType(),
    transaction_time=TimestampType(),
)
PURCHASE_FIELDS = tuple(PURCHASE_SCHEMA.names)

# A purchase before it is published: the price is not rounded, and there is no total yet.
ORDER_LINE_SCHEMA = record(
    order_id=LongType(),
    user_id=IntegerType(),
    product_id=IntegerType(),
    quantity=IntegerType(),
    price=DoubleType(),
    payment_type=StringType(),
    created_at=TimestampType(),
)

# A decoded purchase with its broker arrival metadata.
ARCHIVED_PURCHASE_SCHEMA = StructType(
    [MESSAGE_SCHEMA["message_id"], MESSAGE_SCHEMA["received_at"], *PURCHASE_SCHEMA]
)

# The payload of a message on the totals topic: a cumulative update for a one-minute window.
MINUTE_TOTALS_SCHEMA = record(
    window_start=TimestampType(),
    total_sales=DoubleType(),
    total_orders=LongType(),
    avg_order_value=DoubleType(),
    top_product_id=IntegerType(),
)

# The same update as a row in the minute totals store.
STORED_MINUTE_SCHEMA = record(
    order_date=TimestampType(),
    total_sales=DoubleType(),
    total_orders=LongType(),
    avg_order_value=DoubleType(),
    top_product=StringType(),
)
STORED_FIELDS = tuple(STORED_MINUTE_SCHEMA.names)

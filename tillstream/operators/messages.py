"""Topic-agnostic operators for serializing rows, parsing messages and filtering rejects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    inline,
    max_by,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillstream.functions.documents import to_json_message
from tillstream.functions.parsing import decode_utf8
from tillstream.schemas import ARRIVAL_ORDER, REJECTED_MESSAGE_SCHEMA


def encode_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``value`` keyed by column name, omitting nulls."""
    return df.select(to_json_message(*df.columns).alias("value"))


def parse_json_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each message's JSON ``value`` into new columns. Missing or mistyped fields are null."""
    fields = from_json(col("value").cast("string"), schema)
    # Use a generator so that each message is parsed once, regardless of downstream filters.
    return messages.select("*", inline(array(fields)))


def get_latest_by_key(
    messages: DataFrame, schema: StructType | str, keys: Sequence[str]
) -> DataFrame:
    """Return the parsed fields of the latest message for each key in a changelog topic."""
    changelog = parse_json_messages(messages, schema)
    fields = changelog.columns[len(messages.columns) :]
    latest_record = max_by(struct(*fields), struct(*ARRIVAL_ORDER))
    return (
        changelog.groupBy(*keys).agg(latest_record.alias("newest")).select("newest.*")
    )


def get_earliest_messages(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the first messages to arrive, numbered from 1, with byte size and decoded text."""
    earliest = messages.orderBy(*ARRIVAL_ORDER).limit(count)
    sorted_messages = earliest.agg(
        sort_array(collect_list(struct(*ARRIVAL_ORDER, "value"))).alias("m")
    )
    return sorted_messages.select(posexplode("m").alias("index", "message")).select(
        (col("index") + 1).alias("arrival_no"),
        "message.message_id",
        octet_length("message.value").alias("byte_count"),
        decode_utf8(col("message.value")).alias("value_text"),
    )


def preview_messages(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary messages with decoded text, stopping the scan early."""
    return messages.limit(count).select(
        *ARRIVAL_ORDER, decode_utf8(col("value")).alias("value")
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return the messages that have a rejection ``reason``, with their raw payloads."""
    return classified.filter(col("reason").isNotNull()).select(
        *REJECTED_MESSAGE_SCHEMA.names
    )


def filter_valid_messages(classified: DataFrame) -> DataFrame:
    """Return the messages without a rejection ``reason``, as decoded rows."""
    return classified.filter(col("reason").isNull()).drop("value", "reason")


def clear_valid_payloads(classified: DataFrame) -> DataFrame:
    """Null out valid messages' payloads to reduce cache size; only rejected messages need them."""
    return classified.withColumn("value", when(col("reason").isNotNull(), col("value")))

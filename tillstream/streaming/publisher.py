"""Publish incoming order lines as purchase messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.purchases import encode_purchases, price_order_lines
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_writing


def start_publisher(
    lines: DataFrame, topic: Topic, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish one purchase message per streamed order line, including invalid lines."""
    messages = encode_purchases(price_order_lines(lines))
    return start_writing(messages, topic.publish, checkpoint, every)

"""Tests for topics backed by folders, Parquet exports and Kafka."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.builders import messages
from tests.compare import to_sorted_tuples
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.topics import ExportedTopic, FolderTopic, KafkaTopic, open_topic
from tillstream.streaming.runner import start_writing


def values(df) -> list[bytes | None]:
    return [value for (value,) in to_sorted_tuples(df.select("value"))]


def drain_stream(stream, checkpoint) -> list[list[bytes | None]]:
    """Process all available data and return the message values of each micro-batch."""
    batches = []

    def collect_batch(batch_df, label: str) -> bool:
        batches.append(values(batch_df))
        return True

    start_writing(stream, collect_batch, str(checkpoint)).awaitTermination()
    return batches


def test_folder_topic_delivers_each_labelled_batch_once_in_order(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    assert values(topic.read()) == []
    assert topic.publish(
        messages(spark, [None, b"\xff\n"]).select("value").coalesce(1), "first"
    )
    assert not topic.publish(messages(spark, [b"again"]), "first")
    position = topic.position()
    topic.publish(messages(spark, [b"later"]).coalesce(1))

    assert values(topic.read(after=position)) == [b"later"]
    assert topic.read().select("received_at", "message_id").distinct().count() == 3
    assert drain_stream(topic.stream(), tmp_path / "checkpoint") == [
        [None, b"\xff\n"],
        [b"later"],
    ]


def test_open_topic_infers_type_from_location(spark, tmp_path):
    assert isinstance(
        open_topic(spark, "kafka://one:9092,two:9092/purchases"), KafkaTopic
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    export = open_topic(spark, str(tmp_path / "messages.parquet"))
    assert isinstance(export, ExportedTopic)
    with pytest.raises(ValueError, match="export"):
        export.publish(messages(spark, [b""]))


@pytest.fixture
def kafka(spark, monkeypatch, tmp_path):
    """Return a Kafka topic backed by a fake connector that echoes its options on read."""

    class EchoReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def partitions(self, *offsets):
            return [InputPartition(0)]

        def read(self, partition):
            yield json.dumps(self.options).encode(), 2, 5, datetime(
                2024, 1, 1, tzinfo=UTC
            )

        def write(self, rows):
            with open(self.options["log"], "a") as log:
                for row in rows:
                    print(json.dumps(self.options | row.asDict()), file=log)
            return WriterCommitMessage()

    class EchoStreamReader(EchoReaderWriter, DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 1}

    class FakeKafkaSource(DataSource):
        def schema(self):
            return "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema, overwrite=False):
            return EchoReaderWriter(self.options)

        def streamReader(self, schema):
            return EchoStreamReader(self.options)

        writer = reader

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(KafkaTopic, "_CONNECTOR", FakeKafkaSource.name())
    return open_topic(spark, f"kafka://one:9092,two:9092/purchases?log={tmp_path}/sent")


def test_kafka_topic_passes_brokers_name_and_offsets_to_connector(
    spark, kafka, tmp_path
):
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "log": f"{tmp_path}/sent",
    }
    read_options = common_options | {
        "subscribe": "purchases",
        "startingoffsets": "earliest",
    }

    batch_df = kafka.read()
    assert batch_df.dtypes == messages(spark, []).select(*MESSAGE_SCHEMA.names).dtypes
    (message,) = batch_df.collect()
    assert message.message_id == (2 << 48) + 5
    assert json.loads(message.value) == read_options | {"endingoffsets": "latest"}

    [[earliest_payload]] = drain_stream(kafka.stream(), tmp_path / "all")
    [[latest_payload]] = drain_stream(
        kafka.stream_new(str(tmp_path / "new")), tmp_path / "new"
    )
    assert json.loads(earliest_payload) == read_options
    assert json.loads(latest_payload) == read_options | {"startingoffsets": "latest"}

    kafka.publish(spark.sql("SELECT 'hello' AS value, 'not sent' AS key"))
    published = json.loads((tmp_path / "sent").read_text())
    assert published == common_options | {"topic": "purchases", "value": "hello"}

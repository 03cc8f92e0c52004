"""Topics of unkeyed messages, backed by Kafka, a directory, or an exported Parquet table.

Every implementation returns ``message_id``, ``received_at`` and a binary ``value``, so jobs run
unchanged on any backend.
"""

from collections.abc import Mapping
from itertools import takewhile
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.sources.commits import COMMIT_FIELD, PAGE_FIELD, CommitFolder
from tillstream.sources.files import Folder, write_parquet
from tillstream.sources.tables import ParquetTable, is_plain_table


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all messages, from earliest to latest."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def stream_new(self, checkpoint: str) -> DataFrame:
        """Stream messages that arrive after the job at ``checkpoint`` first started."""

    def read_backlog(self, checkpoint: str) -> DataFrame:
        """Read exactly the messages that ``stream_new`` excludes."""

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        """Publish each row's ``value``. Return False if skipped as a duplicate ``label``."""


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    _CONNECTOR = "kafka"
    _OFFSET_BITS = 48

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def read(self) -> DataFrame:
        return self._load(
            self._spark.read, startingOffsets="earliest", endingOffsets="latest"
        )

    def stream(self) -> DataFrame:
        return self._load(self._spark.readStream, startingOffsets="earliest")

    def stream_new(self, checkpoint: str) -> DataFrame:
        # The connector automatically persists the starting offsets in the query's checkpoint.
        return self._load(self._spark.readStream, startingOffsets="latest")

    def read_backlog(self, checkpoint: str) -> DataFrame:
        raise ValueError(
            f"{self._name} has no fixed end to backfill to; stream all of it"
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        writer = messages.select("value").write.format(self._CONNECTOR).mode("append")
        writer.options(**self._options, topic=self._name).save()
        return True

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **offset_options: str
    ) -> DataFrame:
        options = {"subscribe": self._name, **offset_options, **self._options}
        records = reader.format(self._CONNECTOR).options(**options).load()
        message_id = shiftleft(
            F.col("partition").cast("long"), self._OFFSET_BITS
        ) + F.col("offset")
        return records.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("received_at"),
            "value",
        )


class FolderTopic:
    """A topic backed by a shared directory. Labelled batches are delivered exactly once.

    Missing arrival metadata is added at publish time: ``received_at`` identifies the batch, and
    ``message_id`` identifies a message within that batch.
    """

    _SCHEMA = StructType([*MESSAGE_SCHEMA, PAGE_FIELD, COMMIT_FIELD])

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._files = ParquetTable(spark, path, self._SCHEMA, files_per_batch)

    def position(self) -> str:
        """Return the topic's end position: the latest commit name, or "" if there is none."""
        latest_commit = self._folder.newest()
        return latest_commit.name if latest_commit else ""

    def read(self, after: str = "") -> DataFrame:
        """Read all messages, or only those published since ``position`` returned ``after``."""
        commits = takewhile(
            lambda commit: commit.name > after, self._folder.newest_first()
        )
        return self._folder.read(
            sorted(commit.folder for commit in commits), MESSAGE_SCHEMA
        )

    def stream(self, after: str = "") -> DataFrame:
        self._folder.make()
        return (
            self._files.stream()
            .filter(F.col("commit") > after)
            .select(*MESSAGE_SCHEMA.names)
        )

    def stream_new(self, checkpoint: str) -> DataFrame:
        return self.stream(after=self._starting_position(checkpoint))

    def read_backlog(self, checkpoint: str) -> DataFrame:
        start = self._starting_position(checkpoint)
        commits = [
            commit for commit in self._folder.newest_first() if commit.name <= start
        ]
        return self._folder.read(
            sorted(commit.folder for commit in commits), MESSAGE_SCHEMA
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        defaults = {
            "message_id": monotonically_increasing_id(),
            "received_at": current_timestamp(),
        }
        missing_cols = {
            name: col for name, col in defaults.items() if name not in messages.columns
        }
        enriched_df = messages.withColumns(
            {**missing_cols, "value": F.col("value").cast("binary")}
        )
        output_df = enriched_df.select(*MESSAGE_SCHEMA.names)
        return self._folder.add(lambda path: write_parquet(output_df, path), label)

    def _starting_position(self, checkpoint: str) -> str:
        return Folder(self._spark, checkpoint).remember(
            "starting-position", self.position()
        )


class ExportedTopic(ParquetTable):
    """A read-only Parquet export of a topic's messages, used for replay."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, path, MESSAGE_SCHEMA, files_per_batch)

    def stream_new(self, checkpoint: str) -> DataFrame:
        raise ValueError(f"{self.path} is an export and gets no new messages")

    def read_backlog(self, checkpoint: str) -> DataFrame:
        raise ValueError(f"{self.path} is an export, so there is nothing to go live on")

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        raise ValueError(f"{self.path} is an export and cannot be published to")


def open_topic(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> Topic:
    """Open ``kafka://brokers/topic?option=value``, a ``*.parquet`` export, or a directory."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        options = dict(parse_qsl(url.query))
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)
    if is_plain_table(location):
        return ExportedTopic(spark, location, files_per_batch)
    return FolderTopic(spark, location, files_per_batch)

"""Output tables: the minute totals store, the purchase archive and the quarantine."""

import re
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.schemas import (
    ARCHIVED_PURCHASE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    STORED_FIELDS,
    STORED_MINUTE_SCHEMA,
)
from tillstream.sources.dated import DatePartitionedTable, filter_time_range
from tillstream.sources.files import Folder
from tillstream.sources.tables import ParquetTable, is_plain_table


class Store(Protocol):
    """Interface for the minute totals table that the loader writes to."""

    def create(self) -> None:
        """Create the five-column table if it does not exist."""

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append rows in time order. Return False if skipped as a duplicate ``label``."""

    def read(self) -> DataFrame:
        """Return all stored rows."""

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        """Return rows from ``start`` (inclusive) to ``end`` (exclusive)."""


class JdbcStore:
    """Store backed by a SQL database table. Requires the database's JDBC driver jar.

    ``options`` are passed to Spark's JDBC source: ``dbtable``, credentials, ``createTableOptions``
    for the table engine and sort key, ``numPartitions`` to limit connections, and so on.

    Batch labels are not tracked, so a replayed batch is appended again. These duplicates do not
    affect readers that select the current revision.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = {"url": url, "dbtable": "stored_minutes", **(options or {})}

    def create(self) -> None:
        empty_df = self._spark.createDataFrame([], STORED_MINUTE_SCHEMA)
        empty_df.write.save(format="jdbc", mode="ignore", **self._options)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        sorted_df = df.select(*STORED_FIELDS).sortWithinPartitions("order_date")
        sorted_df.write.save(format="jdbc", mode="append", **self._options)
        return True

    def read(self) -> DataFrame:
        columns = [
            col(f.name).cast(f.dataType).alias(f.name) for f in STORED_MINUTE_SCHEMA
        ]
        return self._spark.read.load(format="jdbc", **self._options).select(*columns)

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        return self.read().filter(
            (col("order_date") >= start) & (col("order_date") < end)
        )


class CatalogStore:
    """Parquet store registered in the Spark catalog as ``[database.]name`` for SQL clients.

    The name refers to a five-column view over the external table ``<name>_by_day``, whose
    partitions are the store's time-sorted directories, so replaying a batch is idempotent. Filters
    on ``order_date`` skip other days' rows, and filters on the external table's ``day`` prune
    partitions. Data is stored under the database location unless ``path`` is given.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"not a plain table name: {name!r}")
        self._spark = spark
        self._name = (
            name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        )
        self._by_day = f"{self._name}_by_day"
        self._path = path

    def create(self) -> None:
        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name.partition('.')[0]}")
        self._files.create()
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._by_day} ({STORED_MINUTE_SCHEMA.toDDL()}) USING parquet
            PARTITIONED BY (day DATE, write_no BIGINT) LOCATION {_quote_sql_string(self._location)}
        """)
        columns = ", ".join(STORED_FIELDS)
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._name} AS SELECT {columns} FROM {self._by_day}"
        )

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        is_new = self._files.append(df, label)
        self._register_partitions()
        return is_new

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        return filter_time_range(
            self._spark.table(self._by_day), "order_date", start, end
        ).drop("write_no")

    @cached_property
    def _location(self) -> str:
        database, table = self._name.split(".")
        default_uri = f"{self._spark.catalog.getDatabase(database).locationUri}/{table}"
        return Folder(self._spark, self._path or unquote(default_uri)).path

    @cached_property
    def _files(self) -> DatePartitionedTable:
        return open_parquet_store(self._spark, self._location)

    @cached_property
    def _registered(self) -> set[tuple[str, int]]:
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._by_day}").collect()
        partition_values = (re.findall("=([^/]+)", name) for (name,) in partition_rows)
        return {(day, int(write_no)) for day, write_no in partition_values}

    def _register_partitions(self) -> None:
        """Sync catalog partitions with storage, including after a crash. Changes metadata only."""

        def format_spec(key: tuple[str, int]) -> str:
            return "PARTITION (day = '{}', write_no = {})".format(*key)

        partition_paths = self._files.parts()
        alter_sql = f"ALTER TABLE {self._by_day}"
        if new_keys := partition_paths.keys() - self._registered:
            specs = " ".join(
                f"{format_spec(key)} LOCATION {_quote_sql_string(partition_paths[key])}"
                for key in new_keys
            )
            self._spark.sql(f"{alter_sql} ADD IF NOT EXISTS {specs}")
        if compacted_keys := self._registered - partition_paths.keys():
            self._spark.sql(
                f"{alter_sql} DROP IF EXISTS {', '.join(map(format_spec, compacted_keys))}"
            )
        self._registered = set(partition_paths)


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def open_parquet_store(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open a Parquet store sorted by ``order_date``. Replaying a batch is idempotent."""
    return DatePartitionedTable(
        spark, path, STORED_MINUTE_SCHEMA, "order_date", compact_after=200
    )


def open_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Store:
    """Open a store from a ``jdbc:`` URL, a catalog ``table:<name>``, or a Parquet directory."""
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location, options)
    if location.startswith("table:"):
        return CatalogStore(
            spark, location.removeprefix("table:"), (options or {}).get("path")
        )
    return open_parquet_store(spark, location)


def open_archive(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the archive of decoded purchases, partitioned by transaction date."""
    return DatePartitionedTable(
        spark, path, ARCHIVED_PURCHASE_SCHEMA, "transaction_time", shuffle_appends=False
    )


def read_archive(
    spark: SparkSession, path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read purchases from an archive or a plain ``*.parquet`` table, which must exist.

    Pass ``days`` to prune an archive's partitions. It is ignored for plain tables.
    """
    if is_plain_table(path):
        return ParquetTable(spark, path, ARCHIVED_PURCHASE_SCHEMA).read()
    archive = open_archive(spark, path)
    if not archive.exists():
        raise FileNotFoundError(f"there is no archive at {path}")
    return archive.read() if days is None else archive.read_days(days)


def open_quarantine(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the table of rejected messages (reason and raw payload), partitioned by arrival date."""
    return DatePartitionedTable(
        spark, path, REJECTED_MESSAGE_SCHEMA, "received_at", compact_after=200
    )

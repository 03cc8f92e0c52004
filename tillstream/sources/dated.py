"""A Parquet table partitioned by UTC day and sorted by time."""

import json
from collections.abc import Collection
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from tillstream.functions.clock import utc_date
from tillstream.session import session_settings
from tillstream.sources.commits import (
    APPEND,
    COMMITS_PER_PAGE,
    REPLACE,
    Commit,
    CommitFolder,
)
from tillstream.sources.files import Folder, write_parquet

_WRITE_CONF = {
    # Rebalancing requires AQE, which stateful streaming queries disable in their micro-batches.
    "spark.sql.adaptive.enabled": "true",
    # Each day needs its own file, so coalescing small partitions only reduces write parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class DatePartitionedTable:
    """A table that supports appends and partition overwrites. Days are given as ``YYYY-MM-DD``.

    Writes take an optional ``label`` as an idempotency key: reusing one is a no-op that returns
    False. Reads return a snapshot that is unaffected by later writes.

    Disable ``shuffle_appends`` for wide rows that arrive roughly in time order. They are then
    written without a shuffle, as one sorted file per task and day until compaction. With
    ``compact_after``, a partition is compacted into fewer files once it spans that many commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str,
        *,
        shuffle_appends: bool = True,
        compact_after: int | None = None,
    ):
        self.schema = schema
        self.time_column = time_column
        self._shuffle_appends = shuffle_appends
        self._compact_after = compact_after
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._days = lru_cache(2 * COMMITS_PER_PAGE)(self._list_days)

    def create(self) -> None:
        """Create the table if it does not exist; otherwise validate that its schema matches."""
        expected_schema = self.schema.simpleString()
        stored_schema = self._folder.remember("_columns", expected_schema)
        if stored_schema != expected_schema:
            raise ValueError(
                f"{self._folder.path} holds {stored_schema}, not {expected_schema}"
            )

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append rows to the table."""
        latest_commit = self._folder.newest()
        if self._compact_after and latest_commit and latest_commit.label != label:
            self.compact(min_writes=self._compact_after)
        return self._write(df, label, APPEND)

    def replace_days(
        self, df: DataFrame, label: str | None = None, days: Collection[str] = ()
    ) -> bool:
        """Overwrite the partitions present in ``df``, and truncate any others in ``days``."""
        return self._write(df, label, REPLACE, days)

    def compact(self, min_writes: int = 2) -> None:
        """Rewrite the partitions that span at least ``min_writes`` commits."""
        fragmented_days = [
            day for day, commits in self._live().items() if len(commits) >= min_writes
        ]
        if fragmented_days:
            self.replace_days(self.read_days(fragmented_days))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._folder.newest() is not None

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._with_day().drop("day")

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, using partition pruning to skip other days."""
        return filter_time_range(self._with_day(), self.time_column, start, end)

    def read_days(self, days: Collection[str], before: str | None = None) -> DataFrame:
        """Read the given days, optionally as they were just before the commit labelled ``before``."""
        snapshot = (
            self._live()
            if before is None
            else self._live(self._folder.find(before).number)
        )
        commits_by_day = {day: snapshot[day] for day in snapshot.keys() & days}
        return self._folder.read(
            [folder for _, _, folder in _list_day_partitions(commits_by_day)],
            self.schema,
        )

    def days(self) -> list[str]:
        """Return every day that has ever been written to, in ascending order."""
        return sorted(self._live())

    def parts(self) -> dict[tuple[str, int], str]:
        """Return the live partition paths, keyed by day and commit number."""
        partitions = _list_day_partitions(self._live())
        return {
            (day, c.number): f"{self._folder.path}/{folder}"
            for day, c, folder in partitions
        }

    def rows_written(self, label: str) -> DataFrame:
        """Read the rows written by the commit with the given label."""
        return self._folder.read([self._folder.find(label).folder], self.schema)

    def is_first_write(self, label: str) -> bool:
        """Return whether the commit with the given label is the table's first."""
        return self._folder.find(label).number == 1

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct UTC days in ``df``. The result is bounded by its date range."""
        days_df = df.select(utc_date(self.time_column).alias("day")).distinct()
        return [row.day for row in days_df.select(col("day").cast("string")).collect()]

    def last_label(self) -> str | None:
        """Return the most recent commit label, or None if no commit has one."""
        return next(
            (commit.label for commit in self._folder.newest_first() if commit.label),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the folders that ``read`` no longer uses, for a retention job to delete."""
        return self._folder.unused(
            {commit for _, commit, _ in _list_day_partitions(self._live())}
        )

    def _write(
        self, df: DataFrame, label: str | None, mode: str, days: Collection[str] = ()
    ) -> bool:
        def write_partitions(path: str) -> None:
            partitioned_df = df.to(self.schema).withColumn(
                "day", utc_date(self.time_column)
            )
            if mode == REPLACE or self._shuffle_appends:
                # Write one file per small partition, and split large partitions across tasks.
                partitioned_df = partitioned_df.hint("rebalance", "day")
            with session_settings(df.sparkSession, _WRITE_CONF):
                write_parquet(
                    partitioned_df.sortWithinPartitions("day", self.time_column),
                    path,
                    ["day"],
                )
            for day in days:
                Folder(self._spark, path).make(f"day={day}")

        latest_commit = self._folder.newest()
        if latest_commit and latest_commit.number % COMMITS_PER_PAGE == 0:
            self._folder.remember(
                _manifest_name(latest_commit),
                json.dumps(self._live(latest_commit.number + 1)),
            )
        return self._folder.add(write_partitions, label, mode)

    def _list_days(self, commit: Commit) -> list[str]:
        return self._folder.partitions("day", commit.folder)

    def _live(self, below: float = float("inf")) -> dict[str, list[Commit]]:
        """Return each day's live commits, starting from its most recent overwrite.

        Only the commits after the latest manifest are replayed.
        """
        snapshot: dict[str, list[Commit]] = {}
        recent_commits = []
        for commit in self._folder.newest_first(below):
            if commit.number % COMMITS_PER_PAGE == 0 and self._folder.exists(
                _manifest_name(commit)
            ):
                manifest = json.loads(self._folder.text(_manifest_name(commit)))
                snapshot = {
                    day: [Commit(*entry) for entry in manifest[day]] for day in manifest
                }
                break
            recent_commits.append(commit)
        for commit in reversed(recent_commits):
            for day in self._days(commit):
                if commit.mode == REPLACE or day not in snapshot:
                    snapshot[day] = []
                snapshot[day].append(commit)
        return snapshot

    def _with_day(self) -> DataFrame:
        """Read all rows with ``day``. A fully live commit is read as a single folder for speed."""
        folders_by_commit: dict[Commit, list[str]] = {}
        for _, commit, folder in _list_day_partitions(self._live()):
            folders_by_commit.setdefault(commit, []).append(folder)
        folders = []
        for commit, day_folders in folders_by_commit.items():
            is_fully_live = len(day_folders) > 1 and len(day_folders) == len(
                self._days(commit)
            )
            folders += [commit.folder] if is_fully_live else day_folders
        schema = StructType([*self.schema, StructField("day", DateType())])
        return self._folder.read(folders, schema)


def filter_time_range(
    df: DataFrame, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter to ``[start, end)``, pruning on the ``day`` partition column and then dropping it."""
    start_ts = lit(start)
    end_ts = lit(end)
    timestamp = col(time_column)
    pruned_df = df.filter(col("day").between(utc_date(start_ts), utc_date(end_ts)))
    return pruned_df.filter((timestamp >= start_ts) & (timestamp < end_ts)).drop("day")


def _manifest_name(commit: Commit) -> str:
    """Return the path of the manifest that lists the live commits as of a page's last commit."""
    return f"{commit.folder}/_live.json"


def _list_day_partitions(
    snapshot: dict[str, list[Commit]],
) -> list[tuple[str, Commit, str]]:
    return [
        (day, c, f"{c.folder}/day={day}")
        for day in sorted(snapshot)
        for c in snapshot[day]
    ]

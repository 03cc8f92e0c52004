"""A Parquet table with one current row per key."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from tillstream.sources.commits import APPEND, COMMIT_FIELD, Commit, CommitFolder
from tillstream.sources.files import write_parquet

# A commit with mode "since<number>" supersedes all earlier commits from that number onwards.
_COMPACTED_MARKER = "since"


class KeyedTable:
    """A merge-on-read table: upserts write only changes, and reads keep the latest row per key.

    The cost of a micro-batch therefore scales with its changes, not with the table size. When more
    than ``compact_after`` commits are live, the recent ones are compacted into one to keep reads
    cheap. Files are sorted by the keys, so a filter on the first key skips most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 200,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._folder = CommitFolder(spark, path)

    def upsert(
        self, df: DataFrame, label: str | None = None, retired: DataFrame | None = None
    ) -> bool:
        """Delete the keys in ``retired``, then upsert ``df``, in one atomic commit.

        Returns False and leaves the data unchanged if the label was already used.
        """
        changes_df = df.to(self.schema).withColumn("present", lit(True))
        if retired is not None:
            tombstones_df = retired.select(*self.keys, lit(False).alias("present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        committed = self._write(changes_df, label, APPEND)
        self.compact(min_writes=self.compact_after + 1)
        return committed

    def compact(self, min_writes: int = 2) -> None:
        """Merge commits if the table has at least ``min_writes`` live commits.

        An older commit is skipped until the later commits total at least half its size.
        """
        commits = self._live_commits()
        if len(commits) < max(min_writes, 2):
            return
        sizes = [self._folder.size(commit.folder) for commit in commits]
        num_skipped = 0
        while num_skipped < min_writes // 2 and sizes[num_skipped] > 2 * sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        if len(commits) - num_skipped > 1:
            # Tombstones must be retained while an older commit may still contain the key.
            compacted_df = self._newest(self._changes(commits[num_skipped:])).filter(
                col("present") | (num_skipped > 0)
            )
            self._write(
                compacted_df,
                None,
                f"{_COMPACTED_MARKER}{commits[num_skipped - 1].number + 1 if num_skipped else 1}",
            )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._folder.newest() is not None

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current row for each key.

        ``key_filter`` may filter the rows by their key columns. It runs before deduplication, so
        the rest of the table is not shuffled.
        """
        commits = self._live_commits()
        changes_df = self._changes(commits)
        if key_filter is not None:
            changes_df = key_filter(changes_df)
        if len(commits) > 1:
            changes_df = self._newest(changes_df)
        return changes_df.filter("present").select(*self.schema.names)

    def rows_written(self, label: str) -> DataFrame:
        """Read the rows inserted or updated by the upsert with the given label."""
        changes_df = self._changes([self._folder.find(label)])
        return changes_df.filter("present").select(*self.schema.names)

    def superseded(self) -> list[str]:
        """Return the folders that ``read`` no longer uses, for a retention job to delete."""
        return self._folder.unused(self._live_commits())

    def _write(self, changes_df: DataFrame, label: str | None, mode: str) -> bool:
        sorted_df = changes_df.sortWithinPartitions(*self.keys)
        return self._folder.add(partial(write_parquet, sorted_df), label, mode)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_row = max_by(struct("present", *value_cols), struct("commit", "present"))
        return (
            changes_df.groupBy(*self.keys)
            .agg(latest_row.alias("row"))
            .select(*self.keys, "row.*")
        )

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        commit_iter = self._folder.newest_first()
        while commit := next(commit_iter, None):
            live_commits.append(commit)
            if commit.mode != APPEND:
                commit_iter = self._folder.newest_first(
                    below=int(commit.mode.removeprefix(_COMPACTED_MARKER))
                )
        return live_commits[::-1]

    def _changes(self, commits: list[Commit]) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField("present", BooleanType()), COMMIT_FIELD]
        )
        return self._folder.read([commit.folder for commit in commits], schema)

"""Atomic, idempotent writes to plain Parquet.

Spark may replay a micro-batch, and a job may fail mid-write. Each write is therefore staged in a
hidden folder, then renamed to ``commit=<number>-<mode>-<label>``. Readers never see a partial
write, and a second write with the same label is skipped. Nothing is ever overwritten or deleted.
Each folder supports one writer at a time, and renames must be atomic, as for checkpoints.

Commits are grouped in ``page=<number>`` folders so that long-running jobs list only recent ones.
"""

import re
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.sources.files import Folder, make_staging_name

PAGE_FIELD = StructField("page", StringType())
COMMIT_FIELD = StructField("commit", StringType())
COMMITS_PER_PAGE = 200
APPEND = "append"
REPLACE = "replace"


class Commit(NamedTuple):
    """A completed write. ``mode`` says whether it appends to earlier commits or supersedes them."""

    number: int
    mode: str
    label: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        """Parse a commit from its ``name``."""
        number, mode, label = name.split("-", 2)
        return cls(int(number), mode, label)

    @property
    def name(self) -> str:
        """The value of the ``commit`` column. Names sort in commit order."""
        return f"{self.number:010d}-{self.mode}-{self.label}"

    @property
    def folder(self) -> str:
        """The sub-folder that holds the commit's files."""
        page = (self.number - 1) // COMMITS_PER_PAGE
        return f"{PAGE_FIELD.name}={page:08d}/{COMMIT_FIELD.name}={self.name}"


class CommitFolder(Folder):
    """A commit log stored as numbered, write-once sub-folders."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark

    def newest_first(self, below: float = float("inf")) -> Iterator[Commit]:
        """Yield commits numbered less than ``below``, newest first. Pages are listed lazily."""
        for page in reversed(self.partitions(PAGE_FIELD.name)):
            if int(page) * COMMITS_PER_PAGE + 1 < below:
                names = self.partitions(COMMIT_FIELD.name, f"{PAGE_FIELD.name}={page}")
                yield from (
                    c for c in map(Commit.named, reversed(names)) if c.number < below
                )

    def newest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return next(self.newest_first(), None)

    def find(self, label: str) -> Commit:
        """Return the commit with the given label, or raise KeyError."""
        for commit in self.newest_first():
            if commit.label == label:
                return commit
        raise KeyError(f"{self.path} has no write labelled {label}")

    def add(
        self, write_fn: Callable[[str], None], label: str | None, mode: str = APPEND
    ) -> bool:
        """Stage and commit the output of ``write_fn``. Return False if the label was used."""
        if label is not None and not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        base_commit = self._newest_with_label_noted()
        if label is not None and self.exists(_label_marker_path(label)):
            return False
        staging_name = make_staging_name()
        write_fn(f"{self.path}/{staging_name}")
        latest_commit = self._newest_with_label_noted()
        if mode != APPEND and latest_commit != base_commit:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; nothing was replaced"
            )
        commit = Commit(
            latest_commit.number + 1 if latest_commit else 1, mode, label or ""
        )
        self.make(commit.folder.rpartition("/")[0])
        self.rename(staging_name, commit.folder)
        return True

    def unused(self, live_commits: Collection[Commit]) -> list[str]:
        """Return the paths of commits that are not live and are safe to delete, oldest first.

        The latest commit and latest labelled commit are retained for numbering and idempotency.
        """
        commits = list(self.newest_first())
        retained = {
            *live_commits,
            *commits[:1],
            *islice((commit for commit in commits if commit.label), 1),
        }
        return [
            f"{self.path}/{commit.folder}"
            for commit in commits[::-1]
            if commit not in retained
        ]

    def read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read sub-folders as one DataFrame with the given schema, which may include ``commit``."""
        if not folders:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_cols).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *schema.names
        )

    def _newest_with_label_noted(self) -> Commit | None:
        """Return the latest commit and write its label marker, so replay checks need no scan."""
        latest_commit = self.newest()
        if latest_commit and latest_commit.label:
            self.make(_label_marker_path(latest_commit.label))
        return latest_commit


def _label_marker_path(label: str) -> str:
    return f"_labels/{zlib.crc32(label.encode()) % 256:02x}/{label}"

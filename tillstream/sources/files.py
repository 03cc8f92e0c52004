"""File and folder utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import session_settings

# Spark's default timestamp encoding has no statistics, so time filters could not skip row groups.
_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as Parquet to a new folder. Fail without modifying it if it already exists."""
    with session_settings(rows.sparkSession, _WRITE_CONF):
        rows.write.partitionBy(*partition_by).parquet(path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and return a DataFrame that reads them back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def make_staging_name() -> str:
    """Generate a unique name for staged output that Spark's readers ignore."""
    return f"_pending-{uuid4().hex}"


class Folder:
    """File system metadata operations under a root path. Names are relative to that root.

    PySpark has no file system API of its own, so all Hadoop FileSystem calls are wrapped here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a regular file."""
        return self._files.isFile(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or folder, including sub-folders."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def partitions(self, column: str, name: str = "") -> list[str]:
        """List a folder's sorted ``column=value`` partition values; empty if it does not exist."""
        if not self.exists(name):
            return []
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._at(name))
        )
        # Fetching one "{path,path}" string over Py4J is much faster than one object per entry.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(rf"/{column}=([^/,]+)[,}}]", listing))

    def make(self, name: str = "") -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._files.open(self._at(name))) as reader:
            return bytes(self._apache.commons.io.IOUtils.toByteArray(reader)).decode()

    def remember(self, name: str, text: str) -> str:
        """Write a small text file if it does not exist, and return the stored contents."""
        if self.exists(name):
            return self.text(name)
        staging_name = make_staging_name()
        with closing(self._files.create(self._at(staging_name), False)) as writer:
            writer.write(text.encode())
        self.rename(staging_name, name)
        return text


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the temporary folder and its contents."""
        self._files.cancelDeleteOnExit(self._at(""))
        self._files.delete(self._at(""), True)

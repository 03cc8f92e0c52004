"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.files import TemporaryFolder, save_table

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    _scope.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so long-running jobs do not accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage as Parquet, and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream steps accurate
    size statistics, column pruning and a cheap ``count``.
    """
    return save_table(df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows")

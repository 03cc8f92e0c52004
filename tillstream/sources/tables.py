"""Batch and streaming readers for plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.sources.files import Folder

# By default Spark skips files with week-old timestamps, which would miss moved or restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def is_plain_table(path: str) -> bool:
    """Return whether the path matches ``*.parquet``, which marks an externally written table."""
    return path.rstrip("/").endswith(".parquet")


class ParquetTable:
    """A Parquet file or directory. The schema is explicit and never inferred."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files_per_batch: int | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._files_per_batch = files_per_batch

    def read(self) -> DataFrame:
        """Read all rows as a batch DataFrame."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._schema.names)
        )

    def stream(self) -> DataFrame:
        """Stream existing and newly added files, regardless of file age.

        By default a micro-batch reads all pending files. ``files_per_batch`` splits a large backlog
        into checkpointed batches. Do not set it for a job with a watermark: files may overlap in
        event time, so rows in later files would be dropped as late data.
        """
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        return reader.parquet(self._stream_path()).select(*self._schema.names)

    def _stream_path(self) -> str:
        """Convert a single-file path to a glob, as the file source requires a directory or glob."""
        location = Folder(self._spark, self.path)
        if not location.is_file():
            return self.path
        parent, filename = location.path.rsplit("/", 1)
        return f"{parent}/{{{filename}}}"

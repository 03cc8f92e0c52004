"""Helpers for processing Arrow text batches as flat NumPy arrays, in chunks of bounded size."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SURROGATES = slice(0xD800, 0xE000)
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes() -> None:
    """Set a small Arrow batch byte limit on the active session, unless one is already configured.

    Each task holds several copies of a batch in off-heap memory.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, "4m"))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = 1 << 18,
) -> Column:
    """Apply ``func`` as an Arrow UDF in chunks of about ``chunk_bytes``, never splitting a text.

    Nulls are first replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """
    limit_arrow_batch_bytes()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in chunk_ranges(
                pc.binary_length(batch).to_numpy(), chunk_bytes
            ):
                yield func(batch[start:stop])

    return arrow_udf(process_batches, return_type)(
        make_valid_utf8(coalesce(text, lit("")))
    )


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` ranges of chunks that exceed ``target_size`` by less than their last item."""
    return pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // target_size).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset of the last one."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def character_table(*predicates: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its last matching predicate, or 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    valid_code_points = np.delete(np.arange(len(table), dtype="<u4"), _SURROGATES)
    data = np.frombuffer(
        valid_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = binary_array(data, character_offsets(data)).cast(pa.string())
    for class_id, predicate in enumerate(predicates, 1):
        table[valid_code_points[np.array(predicate(characters))]] = class_id
    return table


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

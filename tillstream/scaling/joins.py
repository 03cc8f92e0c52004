"""Skew-resistant joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillstream.functions.names import named, scalar_columns, unique_column_name
from tillstream.scaling.sieve import split_by_bloom_filter

BROADCAST_BYTES_SETTING = "spark.tillstream.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
# Hash table overhead per row, and the fixed size of each value excluding variable-length data.
_ROW_BYTES = 40
_VALUE_BYTES = 8

# A key with at least 1 / _HOT_KEY_ONE_IN of the rows is hot and is salted across _SALT_BUCKETS.
_HOT_KEY_ONE_IN = 1_000
_SALT_BUCKETS = 512
_MATCH_ONLY_JOIN_TYPES = ("inner", "semi", "leftsemi", "left_semi")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    The lookup is broadcast if its estimated size is at most ``spark.tillstream.broadcastBytes``.
    Otherwise it is shuffled, and the hot keys of ``df`` are salted. Materialize the lookup first:
    estimating its size triggers an action unless ``lookup_rows`` bounds its row count and all its
    columns are fixed-width.

    Set ``sparse`` for wide rows that are mostly unmatched. If a Bloom filter of the lookup's keys
    fits the same limit, only the rows that pass it are shuffled. The result is unchanged.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    if _estimate_table_bytes(lookup_df, lookup_rows) <= max_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    if not (
        sparse
        and (
            split := split_by_bloom_filter(
                df, lookup_df, _key_hash(df, keys), max_bytes
            )
        )
    ):
        return _salted_join(df, lookup_df, keys, how)
    joined_df = _salted_join(split.candidates, lookup_df, keys, how)
    if how in _MATCH_ONLY_JOIN_TYPES:
        return joined_df
    return joined_df.unionByName(split.strangers, allowMissingColumns=True)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt_col = unique_column_name(df, "lane")
    num_buckets = when(is_hot_key(df, keys), _SALT_BUCKETS).otherwise(1)
    # The partition ID spreads even duplicate rows across buckets and is stable on task retries.
    salt = F.hash(spark_partition_id(), *scalar_columns(df))
    salted_df = df.withColumn(salt_col, pmod(salt, num_buckets))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def _estimate_table_bytes(df: DataFrame, max_rows: int | None) -> int:
    """Estimate the size of a DataFrame as an in-memory hash table."""
    fixed_row_bytes = _ROW_BYTES + _VALUE_BYTES * len(df.columns)
    variable_bytes = _variable_length_bytes(struct(*map(named, df.columns)), df.schema)
    if variable_bytes is None:
        return fixed_row_bytes * (df.count() if max_rows is None else max_rows)
    return df.agg(F.sum(variable_bytes + fixed_row_bytes)).first()[0] or 0


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return the size of a value's variable-length data, or None for a fixed-width type."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        field_sizes = [size for size in field_sizes if size is not None]
        return sum(field_sizes[1:], field_sizes[0]) if field_sizes else None
    if isinstance(data_type, MapType):
        entries_type = ArrayType(
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_length_bytes(map_entries(value), entries_type)
    if isinstance(data_type, ArrayType):

        def add_element_bytes(acc: Column, element: Column) -> Column:
            element_bytes = _variable_length_bytes(element, data_type.elementType)
            return acc + _VALUE_BYTES + (0 if element_bytes is None else element_bytes)

        return coalesce(
            aggregate(value, lit(0).cast("long"), add_element_bytes), lit(0)
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)).cast("long")
    return None


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides, even if their numeric types differ."""
    numeric_flags = [
        isinstance(field.dataType, NumericType) for field in df.select(*keys).schema
    ]
    key_cols = (
        col(key).cast("double") if is_numeric else key
        for key, is_numeric in zip(keys, numeric_flags)
    )
    return xxhash64(*key_cols)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for hot keys, found in one pass by a fixed-size frequent-items sketch."""
    key_hash = _key_hash(df, keys)
    sketch = call_function("approx_top_k", key_hash, lit(_HOT_KEY_ONE_IN))
    top_keys, row_count = df.agg(sketch, F.count("*")).first()
    return key_hash.isin(
        [item for item, count in top_keys if count * _HOT_KEY_ONE_IN >= row_count]
    )

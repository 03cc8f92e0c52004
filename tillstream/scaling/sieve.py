"""A size-bounded Bloom filter that avoids shuffling unmatched rows in a join.

The filter is a table of pages of 64-bit words, and each key sets three bits in one word. Building
it takes one aggregation, and probing it takes one broadcast join.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    get,
    lit,
    shiftrightunsigned,
    when,
)

from tillstream.functions.names import unique_column_name
from tillstream.sources.scratch import materialize

_WORDS_PER_PAGE = 32
_PAGE_BITS = 64 * _WORDS_PER_PAGE
# The size of a page's words plus the hash table overhead of its row.
PAGE_BYTES = 8 * _WORDS_PER_PAGE + 80
# The false positive rate is about 1% at the maximum bits per key and about 50% at the minimum.
_MAX_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2


class BloomFilterSplit(NamedTuple):
    """Rows split into possible matches (``candidates``) and definite misses (``strangers``)."""

    candidates: DataFrame
    strangers: DataFrame


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, max_bytes: int
) -> BloomFilterSplit | None:
    """Split ``df``, without shuffling it, by whether its 64-bit ``key_hash`` may be in the lookup.

    Returns None if the lookup has too many rows for an effective filter within ``max_bytes``.
    """
    num_keys = max(lookup_df.count(), 1)
    num_pages = min(
        math.ceil(num_keys * _MAX_BITS_PER_KEY / _PAGE_BITS), max_bytes // PAGE_BYTES
    )
    if num_pages * _PAGE_BITS < num_keys * _MIN_BITS_PER_KEY:
        return None

    def extract_index(bit_offset: int, modulus: int) -> Column:
        return (shiftrightunsigned(key_hash, bit_offset) % modulus).cast("int")

    bits = [
        call_function("shiftleft", lit(1).cast("long"), extract_index(offset, 64))
        for offset in (0, 6, 12)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = extract_index(18, _WORDS_PER_PAGE)
    page_index = extract_index(23, num_pages)

    page_col = unique_column_name(df, "page")
    words_col = unique_column_name(df, "cells")
    words = [
        bit_or(when(word_index == i, mask).otherwise(0)) for i in range(_WORDS_PER_PAGE)
    ]
    filter_df = materialize(
        lookup_df.groupBy(page_index.alias(page_col)).agg(
            array(*words).alias(words_col)
        )
    )
    # Spark would push a semi join below the projection and recompute an expensive key for each bit.
    probed_df = df.withColumn(page_col, page_index).join(
        broadcast(filter_df), page_col, "left"
    )
    might_match = get(words_col, word_index).bitwiseAND(mask).eqNullSafe(mask)
    return BloomFilterSplit(
        *(
            probed_df.filter(predicate).drop(page_col, words_col)
            for predicate in (might_match, ~might_match)
        )
    )

"""Text normalization for detecting misspellings of accepted payment types."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, translate

# Map ASCII lowercase to uppercase, and Arabic kaf and yeh to their Persian equivalents.
_VARIANT_LETTERS = "abcdefghijklmnopqrstuvwxyz\u0643\u064a"
_CANONICAL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u06a9\u06cc"

# All Unicode whitespace, plus the zero-width non-joiner.
_INVISIBLE = r"[\p{IsWhite_Space}\u200c]"


def normalize_nfkc(text: Column) -> Column:
    """Normalize text to Unicode NFKC.

    This uses a pandas UDF because Spark has no built-in equivalent, so apply it to distinct values.
    """

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return normalize(text)


def normalize_spelling(text: Column) -> Column:
    """Normalize case and homoglyphs in NFKC text, and remove whitespace and zero-width non-joiners."""
    return regexp_replace(
        translate(text, _VARIANT_LETTERS, _CANONICAL_LETTERS), _INVISIBLE, ""
    )

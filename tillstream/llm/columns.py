"""Column expressions for text and URLs, shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from tillstream.functions.names import named, unique_column_name

WORD = r"[^\x20\x09-\x0D]+"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(named(col_name), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, from the ``?`` after the path up to ``#``."""
    return _url_part(url, 3)


def _url_part(url: Column, group: int) -> Column:
    """Extract a URL capture group, or an empty string if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    The struct is wrapped in a generator so that downstream filters cannot make Spark recompute it.
    """
    temp_col = unique_column_name(df, "record")
    return flatten_struct(
        df.select("*", explode(array(struct_expr)).alias(temp_col)), temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )

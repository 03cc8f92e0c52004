"""A predicate pushdown barrier that avoids re-evaluating expensive parsing expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a message once per check. It cannot push a filter on generated columns below a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_columns, inline(array(computed)))

"""Precomputed sketches and samples of the archive for low-cost exploratory queries."""

from pyspark.sql import DataFrame

from tillstream.operators import sketches
from tillstream.operators.purchases import filter_with_buyer
from tillstream.sources.files import save_table


def write_buyer_sketches(sales: DataFrame, path: str) -> DataFrame:
    """Write hourly order counts and mergeable buyer sketches to a new folder, and return them."""
    return save_table(
        sketches.build_hourly_buyer_sketches(filter_with_buyer(sales)), path
    )


def write_sample(sales: DataFrame, path: str, fraction: float = 0.1) -> DataFrame:
    """Write a deterministic sample of the sales to a new folder, and return it."""
    return save_table(sketches.draw_sample(sales, fraction), path)

"""Shared corpus fixtures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir(shop_dir: str) -> str:
    """Return the directory containing 1,000 documents, their labels and sample web pages."""
    return shop_dir


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[dict]:
    """Load the documents in ``corpus_dir`` as dicts."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return documents with nulls in each column, duplicate rows and ids, and extreme lengths."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])

"""Tests for the Arrow batch size limit in sessions that only reuse an earlier session's output."""

import pytest

from tillstream.llm import bpe
from tillstream.llm.site_templates import extract_articles
from tillstream.session import session_settings

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def decode_stored_ids(spark):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    return bpe.decode(spark.sql("SELECT array(97) AS token_ids"), vocabulary)


def apply_stored_templates(spark):
    templates_df = spark.sql("SELECT '' AS host, '[]' AS template")
    return extract_articles(spark.sql("SELECT '' AS url, '' AS html"), templates_df)


@pytest.mark.parametrize("job", [decode_stored_ids, apply_stored_templates])
def test_limits_arrow_batch_size_unless_already_configured(spark, job):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "9m"}):
        job(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "9m"
        spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
        job(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "4m"

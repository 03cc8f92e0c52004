"""Tests for consistent hashing with bounded loads, checked against sequential key assignment."""

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import EDGE_CASE_ROWS, physical_plan, with_extra_columns
from tillstream.llm import plans
from tillstream.llm.sharding import assign_shards, build_hash_ring, write_shards


def keys(spark, count):
    return spark.range(count, numPartitions=2).toDF("doc_id")


def assert_balanced_shards(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert {loads[shard] - len(rows) // num_shards for shard in range(num_shards)} <= {
        0,
        1,
    }
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.parametrize("slack", [0.02, 9])
def test_assigns_keys_to_first_clockwise_shard_with_capacity(spark, slack):
    ring_positions, shard_ids = zip(*build_hash_ring(spark, 7, 5))
    hashed_df = keys(spark, 3_000).withColumn(
        "at", shiftrightunsigned(xxhash64("doc_id"), 2)
    )
    rows = assign_shards(hashed_df, 7, slack=slack, virtual_nodes=5).collect()
    vnodes = [bisect_left(ring_positions, row.at) % len(ring_positions) for row in rows]

    loads, expected = Counter(), []
    for vnode in sorted(vnodes):
        probe_order = shard_ids[vnode:] + shard_ids[:vnode]
        shard = next(
            s for s in probe_order if loads[s] < math.ceil((1 + slack) * 3_000 / 7)
        )
        expected.append((vnode, shard, loads[shard]))
        loads[shard] += 1
    assert sorted(
        (vnode, row.shard, row.slot) for vnode, row in zip(vnodes, rows)
    ) == sorted(expected)


def test_adding_shard_reassigns_few_keys(spark):
    before, after = (
        assign_shards(keys(spark, 20_000), num_shards).collect()
        for num_shards in (24, 25)
    )
    assert_balanced_shards(after, 25)
    reassigned = {(row.doc_id, row.shard) for row in after} - {
        (row.doc_id, row.shard) for row in before
    }
    assert 1 / 25 <= len(reassigned) / 20_000 < 3 / 25


def test_hot_key_overflow_is_independent_of_partitioning(spark):
    skewed_df = spark.range(900).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id", "id")
    expected, actual = (
        assign_shards(skewed_df.repartition(n), 24).collect() for n in (1, 7)
    )
    assert_balanced_shards(expected, 24)
    assert set(expected) == set(actual)


def test_handles_edge_case_rows_and_more_shards_than_rows(odd_docs, without_broadcast):
    docs = with_extra_columns(odd_docs, "shard", "row", "point", "lane", "start")
    sharded_df = assign_shards(docs, 24)
    rows = sharded_df.collect()
    assert_balanced_shards(rows, 24)
    assert sharded_df.columns == [*docs.columns, "slot"] and {
        row.row for row in rows
    } == {"mine"}
    assert Counter(tuple(row[:4]) for row in rows) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(keys(spark, 300), 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == [*range(100)]


def test_corpus_shards_are_balanced_and_complete(spark, corpus_dir, corpus):
    sharded_df = plans.ring_shards(spark, corpus_dir)
    assert not re.search("Python|ExistingRDD|NestedLoop", physical_plan(sharded_df))
    rows = sharded_df.collect()
    assert_balanced_shards(rows, plans.SHARDS)
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (doc["doc_id"], len(doc["text"].encode()) + 8, zlib.crc32(doc["text"].encode()))
        for doc in corpus
    }


def test_sizes_and_checksums_are_computed_after_sharding(
    spark, corpus_dir, corpus, monkeypatch
):
    def assign_and_append_suffix(df, shards):
        return assign_shards(df, shards).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(plans.sharding, "assign_shards", assign_and_append_suffix)
    rows = plans.ring_shards(spark, corpus_dir).collect()
    suffixed_docs = [(doc["doc_id"], doc["text"].encode() + b"!") for doc in corpus]
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in suffixed_docs
    }

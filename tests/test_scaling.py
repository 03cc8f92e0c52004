"""Tests that compare the skew-resistant operators with naive reference implementations."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tests.compare import assert_same_rows, to_sorted_tuples
from tillstream.scaling.components import connected_components
from tillstream.scaling.joins import BROADCAST_BYTES_SETTING, join_lookup
from tillstream.scaling.percentiles import exact_percentiles
from tillstream.scaling.running import (
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from tillstream.scaling.sieve import PAGE_BYTES, split_by_bloom_filter
from tillstream.session import session_settings
from tillstream.sources.scratch import materialize


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Disable partition coalescing and shrink Arrow batches so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 4001)
    return spark.range(0, 30_000, 1, 64).select(
        key.alias("key"), (key * 2).alias("payload")
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(6_000).select((col("id") % 3_000).alias("key"), "id")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))

    hot_key_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    rows_per_partition = Counter(to_sorted_tuples(hot_key_df))
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


@pytest.mark.usefixtures("without_broadcast")
def test_hot_key_matches_lookup_key_of_narrower_type(spark, skewed):
    lookup_df = spark.range(9).select(col("id").cast("int").alias("key"))
    assert (
        join_lookup(skewed, lookup_df, ["key"]).count()
        == skewed.filter("key < 9").count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "anti"])
def test_bloom_filter_join_matches_plain_join(spark, how):
    df = spark.range(0, 9_000, 1, 4).selectExpr(
        "nullif(id % 3 * id, 4) AS key", "id AS _page"
    )
    lookup_df = spark.range(0, 1_200, 1, 2).selectExpr(
        "nullif(id % 600, 7) AS key", "id"
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(PAGE_BYTES)}):
        joined_df = join_lookup(df, lookup_df, ["key"], how, sparse=True)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_bloom_filter_keeps_all_members_with_few_false_positives_and_no_shuffle(spark):
    def make_digests(count):
        return spark.range(0, count, 1, 4).selectExpr("id", "md5(string(id)) AS key")

    df = make_digests(55_000)
    members_df = make_digests(5_000)
    key_hash = xxhash64("key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, members_df, key_hash, 1 << 20
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("md5(") == 1 and "partitioning" not in plan
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(5_000)) and len(candidate_ids) < 6_000
    assert unmatched_df.count() == 55_000 - len(candidate_ids)
    assert split_by_bloom_filter(df, members_df, key_hash, 4 * PAGE_BYTES) is None


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(spark, keys):
    df = spark.range(3_000).select(
        when(col("id") % 2 == 0, 20)
        .when(col("id") % 7 > 0, col("id") % 41)
        .alias("key"),
        F.hash("id").alias("place"),
        when(col("id") % 5 > 0, col("id") - 1_000).alias("value"),
    )
    value = col("value")
    preceding_window = Window.partitionBy(*keys).orderBy(desc("place"))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "sum": zeroifnull(F.sum(value).over(preceding_window)),
        "max": F.max(value).over(preceding_window),
        "min": F.min(value).over(preceding_window),
    }
    aggregates = {
        "sum": total(value),
        "max": running_max(value),
        "min": running_min(value),
    }
    actual_df = with_running_aggregates(df, [desc("place")], keys, **aggregates)
    assert_same_rows(actual_df, df.withColumns(expected_columns))


@pytest.mark.parametrize("sortable_rows", [3, 200_000])
def test_percentiles_are_exact_for_clustered_tied_and_extreme_values(
    spark, sortable_rows
):
    rng, percentiles = Random(2), [1, 50, 99, 100]
    groups = {
        "single": [7.0],
        "tied": [5.0] * 400 + [rng.uniform(4.99, 5.01) for _ in range(99)],
        "clustered": [1e9 + rng.random() ** 20 for _ in range(500)],
        "around zero": [0.0, -0.0, 5e-324, -5e-324]
        + [rng.gauss(0, 1e-9) for _ in range(96)],
        "extreme": [
            sign * 10.0**power for sign in (1, -1) for power in range(-300, 309, 4)
        ],
    }
    pairs = [(key, value) for key in groups for value in groups[key]]
    df = materialize(spark.createDataFrame(pairs, "key STRING, v DOUBLE"))
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles),
        )
        for key, group in sorted(groups.items())
    ]
    assert (
        to_sorted_tuples(
            exact_percentiles(df, ["key"], "v", percentiles, sortable_rows)
        )
        == expected
    )


@pytest.mark.parametrize("last_step_edges", [0, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, monkeypatch, last_step_edges
):
    monkeypatch.setattr(
        "tillstream.scaling.components._LAST_STEP_EDGES", last_step_edges
    )
    path = range(-300, 0)
    star = range(1_000, 1_200)
    cycle = [7, 8, 2**31 - 1, 7]
    edges = [
        *pairwise(path),
        *((leaf, star[-1]) for leaf in star),
        *pairwise(cycle),
        (8, 7),
    ]
    labels = dict(
        to_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a INT, b INT"))
        )
    )
    assert labels.keys() == {*path, *star, *cycle}
    for component in (path, star, cycle):
        (label,) = {labels[node] for node in component}
        assert label in component

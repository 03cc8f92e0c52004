"""Tests for frequent product pairs and itemsets, checked against brute-force counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from tests.builders import archive, purchase
from tests.compare import to_sorted_tuples
from tillstream.operators import baskets
from tillstream.scaling import cooccurrence


@pytest.fixture(
    params=[[], [[*range(1, 130)], [*range(-2, 120, 2)]]], ids=["wide", "giant"]
)
def contents(request, monkeypatch) -> list[list[int]]:
    """Return product IDs per basket. Many baskets exceed TILE_WIDTH, and some have a unique product."""
    monkeypatch.setattr(cooccurrence, "TILE_WIDTH", 3)
    rng = Random(3)
    sizes = [rng.choice([1, 1, 2, 3, 4, 6, 7, 10]) for _ in range(40)]
    sampled_baskets = [
        sorted(rng.sample([*range(-2, 12), 100 + n], size))
        for n, size in enumerate(sizes)
    ]
    return sampled_baskets + request.param


@pytest.fixture
def sales(spark, contents):
    rows = [
        purchase(
            f"2024-01-0{basket_id % 4 + 1} 23:59:59",
            user_id=basket_id // 4,
            product_id=product,
        )
        for basket_id, products in enumerate(contents)
        for product in products
    ]
    return archive(
        spark, [*rows, *rows[::3], purchase(user_id=None), purchase(product_id=None)]
    )


def occurrences(contents: list[list[int]], size: int) -> Counter:
    return Counter(
        itemset for products in contents for itemset in combinations(products, size)
    )


def test_frequent_pairs_do_not_truncate_large_baskets(contents, sales):
    item_counts = {
        product: count for (product,), count in occurrences(contents, 1).items()
    }
    assert to_sorted_tuples(baskets.find_frequent_pairs(sales, min_baskets=4)) == [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(contents) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in sorted(occurrences(contents, 2).items())
        if count >= 4
    ]


def test_finds_frequent_itemsets_of_all_sizes(contents, sales):
    item_counts = occurrences(contents, 1)
    pruned_baskets = [
        [product for product in products if item_counts[product,] >= 4]
        for products in contents
    ]
    expected = sorted(
        (",".join(map(str, itemset)), size, count)
        for size in range(2, 11)
        for itemset, count in occurrences(pruned_baskets, size).items()
        if count >= 4
    )
    assert max(size for _, size, _ in expected) >= 5
    assert (
        to_sorted_tuples(
            baskets.find_frequent_itemsets(sales, min_baskets=2, one_in=11)
        )
        == expected
    )


def test_counts_oversized_basket_without_enumerating_all_pairs(spark):
    num_products, row_id = 100_000, col("id")
    sales = spark.range(3 * num_products).select(
        when(row_id < num_products, -1)
        .otherwise(floor(row_id / 2))
        .cast("int")
        .alias("user_id"),
        (row_id % num_products).cast("int").alias("product_id"),
        timestamp_seconds(lit(0)).alias("transaction_time"),
    )
    pairs_df = baskets.find_frequent_pairs(sales).select(
        "product_a", "product_b", "baskets"
    )
    assert to_sorted_tuples(pairs_df) == [
        (even_id, even_id + 1, 3) for even_id in range(0, num_products, 2)
    ]

"""Product recommendations based on same-day co-purchases.

All product pairs in every basket are counted, and every product is scored for every buyer; only the
final output is truncated. Scoring runs in tiles (a buyer bucket by a product shard), so the rules
need not fit on one machine and only each tile's top candidates are shuffled afterwards.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tillstream.operators.baskets import build_daily_baskets
from tillstream.operators.purchases import filter_with_buyer, filter_with_product
from tillstream.scaling.cooccurrence import Cooccurrence
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.running import total, with_running_aggregates
from tillstream.sources.scratch import materialize

# Pseudocount added to each product's basket count to smooth confidence for rare products.
_PRIOR_BASKETS = 10
# Approximate number of rules and of purchased (buyer, product) pairs per tile.
RULES_PER_TILE = 4_000_000
OWNED_PER_TILE = 2_000_000


def recommend(sales: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend up to ``top_k`` products per buyer, excluding those already purchased.

    A product's score is the summed confidence of the rules linking the buyer's purchases to it.
    Ties, including products with no matching rule, are broken by number of buyers.
    """
    sales = filter_with_buyer(filter_with_product(sales))
    purchases = materialize(sales.select("user_id", "product_id").distinct())
    popularity = materialize(_rank_by_popularity(purchases))
    num_products = popularity.count()

    def join_popularity(df: DataFrame, join_key: str) -> DataFrame:
        return join_lookup(df, popularity, [join_key], lookup_rows=num_products)

    # From here on, products are identified by their popularity rank.
    ranked_sales = join_popularity(sales, "product_id").withColumn(
        "product_id", col("rank")
    )
    rules = materialize(_mine_association_rules(ranked_sales))
    candidates = _top_candidates_per_tile(
        join_popularity(purchases, "product_id"), rules, num_products, top_k
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "rank")
    recommendations = candidates.withColumn("pick_rank", row_number().over(rank_window))
    recommendations = join_popularity(
        recommendations.filter(col("pick_rank") <= top_k), "rank"
    )
    return recommendations.select("user_id", "pick_rank", "product_id")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Assign each product a zero-based ``rank`` by descending buyer count."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = with_running_aggregates(
        buyer_counts, [desc("count"), "product_id"], better=total(lit(1))
    )
    return ranked.select("product_id", col("better").cast("int").alias("rank"))


def _mine_association_rules(sales: DataFrame) -> DataFrame:
    """Compute the smoothed ``confidence`` of each rule from a product to a ``companion``."""
    pairs = Cooccurrence(materialize(build_daily_baskets(sales)), needed=1).pairs()
    directed_rules = [
        struct(
            col(f"product_{antecedent}").alias("rank"),
            col(f"product_{consequent}").alias("companion"),
            (col("baskets") / (col(f"baskets_{antecedent}") + _PRIOR_BASKETS)).alias(
                "confidence"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directed_rules)))


def _top_candidates_per_tile(
    purchases: DataFrame, rules: DataFrame, num_products: int, top_k: int
) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased products per product shard (``shelf``)."""
    num_shards = rules.count() // RULES_PER_TILE + 1
    num_buckets = max(
        purchases.count() // OWNED_PER_TILE,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )

    def score_tile(buyers: pa.Table, shard_rules: pa.Table) -> pa.Table:
        consequents = (
            pc.list_flatten(shard_rules["companions"]).to_numpy() // num_shards
        )
        confidences = pc.list_flatten(shard_rules["confidences"]).to_numpy()
        end_offsets = (
            pc.list_value_length(shard_rules["companions"]).to_numpy().cumsum()
        )
        offsets_by_rank = dict(
            zip(shard_rules["rank"].to_pylist(), pairwise([0, *end_offsets]))
        )
        candidates = []
        for buyer in buyers.to_pylist():
            scores = np.zeros(len(range(buyer["shelf"], num_products, num_shards)))
            for rank in buyer["owned"]:
                start, end = offsets_by_rank.get(rank, (0, 0))
                scores[consequents[start:end]] += confidences[start:end]
                if rank % num_shards == buyer["shelf"]:
                    scores[rank // num_shards] = -np.inf
            for _ in range(min(top_k, np.count_nonzero(scores >= 0))):
                best_idx = scores.argmax()
                candidates.append(
                    (
                        buyer["user_id"],
                        best_idx * num_shards + buyer["shelf"],
                        scores[best_idx],
                    )
                )
                scores[best_idx] = -np.inf
        fields = {"user_id": pa.int32(), "rank": pa.int32(), "score": pa.float64()}
        return pa.Table.from_struct_array(pa.array(candidates, pa.struct(fields)))

    baskets = purchases.groupBy("user_id").agg(
        sort_array(collect_list("rank")).alias("owned")
    )
    baskets = baskets.withColumn("lane", pmod(F.hash("user_id"), lit(num_buckets)))
    baskets = baskets.withColumn(
        "shelf", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    sharded_rules = rules.groupBy(
        (col("companion") % num_shards).alias("shelf"), "rank"
    ).agg(
        collect_list("companion").alias("companions"),
        collect_list("confidence").alias("confidences"),
    )
    sharded_rules = sharded_rules.withColumn(
        "lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    tiles = baskets.groupBy("lane", "shelf").cogroup(
        sharded_rules.groupBy("lane", "shelf")
    )
    return tiles.applyInArrow(score_tile, "user_id int, rank int, score double")

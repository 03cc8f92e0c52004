"""Exact support counts for frequent product pairs and itemsets.

Baskets of any size are counted without a self-join. The strategy depends on a basket's width
(its number of products):

- Narrow baskets are exploded into pairs and aggregated map-side, before any shuffle.
- Wide baskets are pruned of infrequent products, then split into fixed-size tiles that are
  distributed across the cluster.
- Giant baskets, far wider than the rest, are not expanded into pairs. They are too few to reach the
  minimum support alone, so a per-product bitmask adds their counts to pairs found in other baskets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    when,
)

from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

TILE_WIDTH = 128
_MASK_BITS = 64


class Cooccurrence:
    """Frequent pair and itemset mining with a minimum support of ``needed`` baskets.

    Each row of ``baskets`` must have a unique ``basket`` ID and distinct ``products`` in ascending
    order. The DataFrame is read several times, so it should be materialized.
    """

    def __init__(self, baskets: DataFrame, needed: int):
        self._baskets = baskets
        self._needed = needed
        max_giants = min(needed - 1, _MASK_BITS)
        widths = baskets.select("basket", size("products").alias("width"))
        widest = (
            widths.filter(col("width") > TILE_WIDTH)
            .orderBy(desc("width"))
            .take(max_giants + 1)
        )
        baseline_width = widest[max_giants].width if len(widest) > max_giants else 0
        self._any_wide = bool(widest)
        self._giants = [
            basket_id for basket_id, width in widest if width > 2 * baseline_width
        ]
        self._support = materialize(self._count_products())
        self._product_count = self._support.count()

    def products(self) -> DataFrame:
        """Return the distinct ``product_id`` values across all baskets."""
        return self._support.select("product_id")

    def pairs(self) -> DataFrame:
        """Return frequent pairs with support counts for the pair and for each product."""
        regular_baskets = self._without_rare(
            self._baskets.filter(~col("basket").isin(self._giants))
        )
        pairs = self._count_pairs(
            _with_weights(regular_baskets), self._needed - len(self._giants)
        )
        for side in ("a", "b"):
            lookup = self._support.toDF(
                f"product_{side}", f"baskets_{side}", f"giants_{side}"
            )
            pairs = join_lookup(
                pairs, lookup, [f"product_{side}"], lookup_rows=self._product_count
            )
        giant_support = bit_count(col("giants_a").bitwiseAND(col("giants_b")))
        return (
            pairs.withColumn("baskets", col("baskets") + giant_support)
            .filter(col("baskets") >= self._needed)
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
        )

    def sets(self) -> DataFrame:
        """Return frequent itemsets of two or more ``products``, with their support in ``baskets``.

        Itemsets grow by one product per pass. Each pass projects the baskets containing a frequent
        prefix (``shared``) onto the products that can extend it, then counts pairs among those.
        """
        empty_prefix = {"shared": array().cast("array<int>")}
        projected = _with_weights(self._baskets).withColumns(empty_prefix)
        pairs = materialize(
            self.pairs().drop("baskets_a", "baskets_b").withColumns(empty_prefix)
        )
        itemsets, itemset_size = pairs, 2
        # An itemset with one more product needs itemset_size + 1 frequent subsets in the last pass.
        while (pair_count := pairs.count()) > itemset_size:
            tiles = _tile_narrow_baskets(projected, ["shared"])
            tiles = (
                tiles.union(_split_into_strips(projected)) if self._any_wide else tiles
            )
            projected = materialize(_extend_itemsets(tiles, pairs, pair_count))
            pairs = materialize(
                self._count_pairs(projected, self._needed, by=["shared"])
            )
            itemsets = itemsets.unionByName(pairs)
            itemset_size = itemset_size + 1
        items = concat("shared", array("product_a", "product_b"))
        return itemsets.select(items.alias("products"), "baskets")

    def _count_products(self) -> DataFrame:
        """Compute each product's support count and a bitmask of the giant baskets containing it."""
        giant_bits = [
            when(col("basket") == basket_id, shiftleft(lit(1).cast("long"), bit_index))
            for bit_index, basket_id in enumerate(self._giants)
        ]
        return (
            self._baskets.withColumn("bit", coalesce(*giant_bits, lit(0)))
            .withColumn("product_id", explode("products"))
            .groupBy("product_id")
            .agg(count("*").alias("baskets"), bit_or("bit").alias("giants"))
        )

    def _without_rare(self, baskets: DataFrame) -> DataFrame:
        if not self._any_wide:
            return baskets
        is_wide = size("products") > TILE_WIDTH
        items = baskets.filter(is_wide).select(
            "basket", explode("products").alias("product_id")
        )
        frequent_items = self._support.filter(col("baskets") >= self._needed).select(
            "product_id"
        )
        pruned_baskets = (
            join_lookup(
                items, frequent_items, ["product_id"], lookup_rows=self._product_count
            )
            .groupBy("basket")
            .agg(sort_array(collect_list("product_id")).alias("products"))
        )
        return baskets.filter(~is_wide).unionByName(materialize(pruned_baskets))

    def _count_pairs(
        self, baskets: DataFrame, needed: int, by: Sequence[str] = ()
    ) -> DataFrame:
        tiles = _tile_narrow_baskets(baskets, by)
        if self._any_wide:
            tiles = tiles.union(_tile_wide_baskets(baskets, by))
        return (
            tiles.withColumn("product_a", explode("left"))
            .withColumn("product_b", explode("right"))
            .filter(col("product_a") < col("product_b"))
            .groupBy(*by, "product_a", "product_b")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= needed)
        )


def _with_weights(baskets: DataFrame) -> DataFrame:
    """Give each row a weight of 1 in ``baskets``, the number of identical baskets it represents."""
    return baskets.select("products", lit(1).cast("long").alias("baskets"))


def _tile_narrow_baskets(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert each narrow basket to a single tile."""
    narrow_baskets = baskets.filter(size("products").between(2, TILE_WIDTH))
    products = col("products")
    return narrow_baskets.select(
        *by, "baskets", products.alias("left"), products.alias("right")
    )


def _tile_wide_baskets(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each wide basket into tiles of ``left`` and ``right`` slices that cover all pairs."""
    width = size("products")
    tiles = (
        baskets.filter(width > TILE_WIDTH)
        .withColumn("row", explode(sequence(lit(1), width, lit(TILE_WIDTH))))
        .withColumn("column", explode(sequence("row", width, lit(TILE_WIDTH))))
        .select(
            *by,
            "baskets",
            F.slice("products", "row", TILE_WIDTH).alias("left"),
            F.slice("products", "column", TILE_WIDTH).alias("right"),
        )
    )
    return _repartition_tiles(tiles, by)


def _split_into_strips(baskets: DataFrame) -> DataFrame:
    """Split wide baskets into ``left`` slices, with the suffix from each offset as ``right``."""
    width = size("products")
    strips = (
        baskets.filter(width > TILE_WIDTH)
        .withColumn("row", explode(sequence(lit(1), width, lit(TILE_WIDTH))))
        .select(
            "shared",
            "baskets",
            F.slice("products", "row", TILE_WIDTH).alias("left"),
            F.slice("products", "row", width).alias("right"),
        )
    )
    return _repartition_tiles(strips, ["shared"])


def _repartition_tiles(tiles: DataFrame, by: Sequence[str]) -> DataFrame:
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Co-locate tiles with similar products for partial aggregation; the hash splits hot keys.
    range_keys = [col("left")[0], col("right")[0]]
    return tiles.repartitionByRange(
        num_partitions, *by, *range_keys, F.hash("left", "right")
    )


def _extend_itemsets(tiles: DataFrame, pairs: DataFrame, pair_count: int) -> DataFrame:
    """Append a product to ``shared``, keep its frequent extensions, and merge identical baskets."""
    join_keys = ["shared", "product_a"]
    extensions = (
        pairs.groupBy(*join_keys)
        .agg(sort_array(collect_list("product_b")).alias("partners"))
        .filter(size("partners") > 1)
    )
    candidates = tiles.filter(size("right") > 2).withColumn(
        "product_a", explode("left")
    )
    return (
        join_lookup(candidates, extensions, join_keys, lookup_rows=pair_count)
        .groupBy(
            array_append("shared", col("product_a")).alias("shared"),
            array_intersect("partners", "right").alias("products"),
        )
        .agg(F.sum("baskets").alias("baskets"))
        .filter(size("products") > 1)
    )

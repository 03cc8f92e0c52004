"""Jaccard similarity join on the word shingles of documents.

Exact duplicates are collapsed first. Chosen Path search then groups candidate texts, and each group
is verified against the full shingle sets, so no link depends on an estimate. Large groups are split
into blocks, and each tile compares a pair of blocks. A text is sent only to tiles in which it has
candidates, so the cost of a long chain grows linearly. Instead of all pairs, a tile returns one row
per text, with its link count and a representative of its connected component.

Large groups of near-duplicates are first compared with their most central text, the pivot. Texts
linked to the pivot form a core, which belongs to one cluster without further comparisons. When link
counts are needed, the core radius is halved: Jaccard distance is a metric, so the triangle
inequality guarantees that every pair in the core is linked.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillstream.functions.names import named, unique_column_name
from tillstream.llm.batches import (
    binary_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
)
from tillstream.llm.chosen_path import SearchConfig, find_candidate_edges
from tillstream.llm.columns import text_or_empty
from tillstream.llm.shingles import (
    NUM_MINHASHES,
    find_component_roots,
    count_intersections,
    build_shingle_sets,
    compute_minhash_signatures,
)
from tillstream.scaling.components import connected_components
from tillstream.scaling.joins import join_lookup
from tillstream.sources.files import save_table
from tillstream.sources.scratch import materialize, create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for a Jaccard similarity join.

    Each tile compares two blocks of about ``block_texts`` texts or ``block_shingles`` shingles each.
    """

    search: SearchConfig = SearchConfig()
    shingle_words: int = 5
    block_texts: int = 1_500
    block_shingles: int = 500_000
    id_col: str = "doc_id"
    text_col: str = "text"

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Build each text's shingle set from lowercased words split on ASCII whitespace."""
        return build_shingle_sets(pc.utf8_lower(texts), self.shingle_words)


def similarity_clusters(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return the ID, ``class_id``, ``n_links`` and ``class_size`` for each row of ``docs``.

    Two rows are linked if the similarity of their full texts meets the threshold, including exact
    duplicates. Each cluster is a connected component, identified by its lowest ID.

    A text shorter than one shingle is linked only to texts with the same words. Null, empty and
    blank texts have no words, so they form one cluster. Repeated rows count as duplicates. A
    cluster whose IDs are all null has a null ``class_id``. Other columns are ignored.
    """
    digests, clusters = _cluster_documents(
        docs, config, core_from=(1 + config.search.threshold) / 2
    )
    return join_lookup(digests, clusters, ["digest"], "left").select(
        col("id").alias(config.id_col),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one row with the lowest ID from each cluster of ``similarity_clusters``."""
    digests, clusters = _cluster_documents(
        docs, config, core_from=config.search.threshold
    )
    digest_col = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "verdict")
    canonical = join_lookup(digests, clusters.filter("leads"), ["digest"]).filter(
        "id <=> class_id"
    )
    lookup = clusters.join(canonical.groupBy("digest").count(), "digest", "left")
    lookup = materialize(
        lookup.selectExpr("digest", "struct(class_id, count) AS verdict")
    )

    hashed = docs.withColumn(digest_col, _digest(config.text_col))
    joined = join_lookup(
        hashed, lookup.toDF(digest_col, cluster_col), [digest_col], "left", sparse=True
    )
    has_min_id = named(config.id_col).eqNullSafe(col(cluster_col).class_id)
    canonical_count = col(cluster_col)["count"]
    deduped = joined.filter(
        col(cluster_col).isNull() | has_min_id & (canonical_count == 1)
    )
    if not lookup.filter("verdict.count > 1").isEmpty():
        # Only rows with both the same text and the same ID need a shuffle to deduplicate.
        deduped = deduped.union(
            joined.filter(has_min_id & (canonical_count > 1)).dropDuplicates(
                [digest_col]
            )
        )
    return deduped.drop(digest_col, cluster_col)


def _digest(text_col: str) -> Column:
    return unhex(md5(text_or_empty(text_col)))


def _cluster_documents(
    docs: DataFrame, config: JaccardJoin, core_from: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id`` and ``digest``, and the cluster assignment of each linked digest.

    Texts with a similarity of at least ``core_from`` to their pivot form a core, which is treated
    as fully connected.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        signatures = compute_minhash_signatures(
            config.shingles(texts), config.search.seed
        )
        return binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * NUM_MINHASHES
        )

    sketches = materialize(
        docs.select(
            named(config.id_col).alias("id"),
            _digest(config.text_col).alias("digest"),
            map_texts(named(config.text_col), compute_sketches, "binary").alias(
                "sketch"
            ),
        )
    )
    path = f"{create_scratch_folder(docs.sparkSession, 'classes')}/rows"
    with scratch_scope():
        return sketches.select("id", "digest"), save_table(
            _classes(docs, sketches, config, core_from), path
        )


def _classes(
    docs: DataFrame, rows: DataFrame, config: JaccardJoin, core_from: float
) -> DataFrame:
    texts = rows.groupBy("digest", "sketch").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    # Materialize the node IDs so that recomputing a task later cannot change them.
    texts = materialize(texts.withColumn("node", monotonically_increasing_id()))

    links = find_candidate_edges(texts, config.search)
    groups = connected_components(links.select("node", "hub")).toDF("node", "group")
    # Path count approximates centrality: more central texts have candidates on more paths.
    path_counts = links.groupBy("node").agg(count("*").alias("paths"))
    members = _load_candidate_shingles(
        docs, texts.join(groups, "node").join(path_counts, "node"), config
    )
    verified = materialize(
        _verify_candidates(_with_core_flag(members, config, core_from), links, config)
    )
    components = connected_components(verified.select("node", "hub"))
    link_counts = verified.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_texts = materialize(
        texts.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "id",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(partners, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    canonical = F.min(struct(isnull("id").alias("nameless"), "id", "digest")).alias(
        "first"
    )
    clusters = linked_texts.groupBy("component").agg(
        canonical, F.sum("copies").alias("class_size")
    )
    return join_lookup(linked_texts, materialize(clusters), ["component"]).selectExpr(
        "digest",
        "first.id AS class_id",
        "n_links",
        "class_size",
        "digest = first.digest AS leads",
    )


def _load_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Recompute shingles for candidate texts, which is cheaper than storing them for all texts."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = config.shingles(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), np.concatenate(shingle_sets)
        )
        return struct_array(size=sizes, shingles=shingle_lists)

    lookup = materialize(
        candidates.select("digest", "node", "group", "copies", "paths")
    )
    texts = docs.select(_digest(config.text_col), text_or_empty(config.text_col)).toDF(
        "digest", "text"
    )
    texts = join_lookup(texts, lookup, ["digest"], sparse=True).distinct()
    shingle_struct = map_texts(
        col("text"), compute_shingles, "size long, shingles array<long>"
    )
    return materialize(
        texts.select("node", "group", "copies", "paths", inline(array(shingle_struct)))
    )


def _with_core_flag(
    members: DataFrame, config: JaccardJoin, core_from: float
) -> DataFrame:
    """Flag members near the pivot as ``core`` in each group that spans multiple blocks."""
    pivot_nodes = members.groupBy("group").agg(
        max_by("node", "paths").alias("node"), _blocks(config)
    )
    pivot_nodes = materialize(pivot_nodes.filter("blocks > 1").select("node"))
    pivots = join_lookup(members, pivot_nodes, ["node"]).selectExpr(
        "group", "shingles AS pivot"
    )
    overlap = F.size(array_intersect("shingles", "pivot"))
    is_core = overlap / (col("size") + F.size("pivot") - overlap) >= core_from
    members = join_lookup(members, materialize(pivots), ["group"], "left")
    return members.withColumn("core", coalesce(is_core, lit(False))).drop("pivot")


def _blocks(config: JaccardJoin, predicate: str = "true") -> Column:
    """Return an aggregate for the number of blocks needed by members matching ``predicate``."""
    size = when(expr(predicate), col("size"))
    num_blocks = greatest(
        count(size) / config.block_texts, F.sum(size) / config.block_shingles
    )
    return ceil(num_blocks).alias("blocks")


def _verify_candidates(
    members: DataFrame, links: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Verify candidates using exact Jaccard similarity.

    Each output row has a ``node``, a ``hub`` it is connected to, and a partial link count in
    ``partners``.
    """
    layout = members.groupBy("group").agg(
        _blocks(config, "core").alias("inner"),
        _blocks(config, "NOT core").alias("outer"),
        expr("sum(copies) FILTER (WHERE core) AS core_copies"),
        expr("min(node) FILTER (WHERE core) AS hub"),
    )
    members = join_lookup(members, materialize(layout), ["group"])
    core_links = members.filter("core").selectExpr(
        "node", "hub", "core_copies - copies AS partners"
    )

    # Non-core blocks are numbered from 0 up, and core blocks from -1 down.
    node_hash = xxhash64("node")
    block = when(col("core"), -1 - pmod(node_hash, "inner")).otherwise(
        pmod(node_hash, "outer")
    )
    members = members.withColumn("block", block)
    candidate_blocks = _candidate_blocks(
        members.filter(col("inner") + col("outer") > 1), links
    )
    other_block = explode(coalesce("met", array("block")))
    tiles = (
        join_lookup(members, candidate_blocks, ["node"], "left")
        .withColumn("other", other_block)
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .filter(col("high") >= 0)
        .select("group", "low", "high", "block", "node", "copies", "shingles")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("block"), config.search.threshold)

    tile_links = tiles.groupBy("group", "low", "high").applyInArrow(
        verify_tile, core_links.schema
    )
    return tile_links.union(core_links)


def _candidate_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """For each node, collect the block IDs of its candidates across all buckets as ``met``."""
    node_blocks = materialize(members.select("node", "block"))
    blocks = sort_array(collect_set("block")).alias("blocks")
    buckets = materialize(
        join_lookup(links, node_blocks, ["node"]).groupBy("path", "hub").agg(blocks)
    )
    block_ids = array_distinct(flatten(collect_set("blocks"))).alias("met")
    return materialize(
        join_lookup(links, buckets, ["path", "hub"]).groupBy("node").agg(block_ids)
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare texts across the tile's low and high blocks, or within one block if they match."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_end = int(np.searchsorted(blocks, low, "right"))
    high_start = int(np.searchsorted(blocks, high))
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes
    if low_end and high_start < len(nodes):
        sizes = pc.list_value_length(tile["shingles"]).to_numpy()
        overlap = count_intersections(
            pc.list_flatten(tile["shingles"]).to_numpy(), sizes, low_end
        )
        adjacency = (
            overlap / (sizes[:low_end, None] + sizes[high_start:] - overlap)
            >= threshold
        )
        if low == high:
            np.fill_diagonal(adjacency, False)
        link_counts[:low_end], link_counts[high_start:] = (
            adjacency @ copies[high_start:],
            copies[:low_end] @ adjacency,
        )
        roots = nodes[find_component_roots(adjacency, high_start)]
    has_link = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_link],
            "hub": roots[has_link],
            "partners": link_counts[has_link],
        }
    )

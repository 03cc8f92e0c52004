"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node it is known to be connected to. The graph
shrinks by a constant factor regardless of topology, so even a long chain needs only a logarithmic
number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Edges are first contracted within each Arrow batch to reduce skew from high-degree nodes.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

# A contracted graph with at most this many edges is resolved in one final, single-partition step.
_LAST_STEP_EDGES = 10_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column integer edge list with a member of its ``component``."""
    edges = materialize(_to_undirected(input_edges.toDF("left", "right")))
    steps: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        is_last_step = bool(steps) and edge_count <= _LAST_STEP_EDGES
        merges = materialize(_compute_merges(edges, len(steps), is_last_step))
        node_count = merges.count()
        steps.append((merges, node_count))
        if is_last_step:
            break
        for endpoint in ("left", "right"):
            edges = _relabel(edges, endpoint, merges, node_count)
        edges = materialize(_to_undirected(edges).distinct())

    if not steps:
        return edges.toDF("node", "component")
    labels, label_count = steps.pop()
    for merges, node_count in reversed(steps):
        labels = _relabel(merges, "component", labels, label_count)
        label_count = node_count
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return edges.where(col("left") != col("right")).select(*endpoints)


def _compute_merges(edges: DataFrame, seed: int, is_last_step: bool) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single batch of edges."""

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in [pd.concat(batches)] if is_last_step else batches:
            endpoints = np.concatenate([batch["left"], batch["right"]])
            # The hash is collision-free for 64-bit integers, so it also uniquely identifies nodes.
            hashes = pd.util.hash_array(endpoints.astype(np.int64) ^ (seed << 48)).view(
                np.int64
            )
            priority, first_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes, (left, right) = endpoints[first_idx], np.split(inverse, 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                low, high = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame(
                {"node": nodes, "root": nodes[root], "priority": priority[root]}
            )

    node_type = edges.schema["left"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, priority long"
    if is_last_step:
        roots = edges.coalesce(1).mapInPandas(find_local_roots, schema)
        return roots.selectExpr("node", "root AS component")
    candidate_roots = edges.mapInPandas(find_local_roots, schema)
    return candidate_roots.groupBy("node").agg(
        min_by("root", "priority").alias("component")
    )


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, node_count: int
) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmatched nodes unchanged."""
    lookup = merges.select(col("node").alias(column), col("component").alias("_merged"))
    joined = join_lookup(df, lookup, [column], "left", node_count)
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)

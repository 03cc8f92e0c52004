"""Candidate generation for set similarity joins using Chosen Path search.

Implements the search from CPSJoin (Christiani, Pagh and Sivertsen, 2018). Each set is represented
by its MinHash signature. A bucket is split on about ``1 / threshold`` random signature positions,
so a similar pair is expected to share one child bucket while dissimilar pairs are pruned. Splitting
stops when a bucket is small enough for brute force, or so dense that splitting would only duplicate
it. The search is repeated until a pair at the threshold is found with the target probability.

For most sets, only paths and node IDs are shuffled, and each bucket is counted before its members
are collected. Buckets emit spanning trees rather than all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillstream.llm.batches import flatten_bytes, sizes_to_offsets, struct_array
from tillstream.llm.columns import with_struct_fields
from tillstream.llm.shingles import MINHASH_DTYPE, NUM_MINHASHES, find_component_roots
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

# Number of split levels between bucket counts.
_LEVELS_PER_STEP = 3
# Path depth used to choose the initial number of runs. Runs are added if any path goes deeper.
_EXPECTED_DEPTH = 12
# A bucket is dense if its mean pairwise similarity reaches this fraction of the threshold.
_DENSE_FRACTION = 0.7


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. ``recall`` is the minimum probability of finding a pair at ``threshold``."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "needs a threshold of 0.2 to 1, a recall below 1 and a limit above 1"
            )

    def min_agreement(self) -> int:
        """Return the minimum number of matching MinHash values for a candidate pair.

        This cutoff uses up to a tenth of the allowed false negative rate.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreements()), (1 - self.recall) / 10)
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall after ``depth`` splits."""
        match_counts = np.arange(self.min_agreement(), NUM_MINHASHES + 1)
        min_children, p_extra = divmod(1 / self.threshold, 1)
        p_survive = 1.0
        for _ in range(depth):
            p_miss = 1 - match_counts / NUM_MINHASHES * p_survive
            p_survive = 1 - p_miss**min_children * (1 - p_extra + p_extra * p_miss)
        pmf = self._agreements()[match_counts]
        return next(
            n for n in count(1) if pmf @ (1 - (1 - p_survive) ** n) >= self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair at the threshold."""
        n, p = NUM_MINHASHES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_candidate_edges(sketches: DataFrame, config: SearchConfig) -> DataFrame:
    """Find candidate pairs in a materialized table with ``node`` and ``sketch`` columns.

    Nodes are candidates if they have output rows with the same ``path`` and ``hub``. The hub is
    one of those nodes and acts as their representative.
    """
    sketches = sketches.select("node", "sketch")
    edge_dfs = []
    completed_runs = 0
    depth = _EXPECTED_DEPTH
    while (required_runs := config.runs_for(depth)) > completed_runs:
        step_edges = list(
            _run_searches(sketches, range(completed_runs, required_runs), config)
        )
        edge_dfs += step_edges
        completed_runs = required_runs
        depth = max(depth, _LEVELS_PER_STEP * len(step_edges))
    return reduce(DataFrame.union, edge_dfs)


def _run_searches(
    sketches: DataFrame, run_ids: range, config: SearchConfig
) -> Iterator[DataFrame]:
    """Run several searches in one batch and yield the edges found at each step."""
    roots = sketches.withColumn("path", explode(lit(list(run_ids))))
    # Most buckets are singletons after the first step, so join sketches back only for the rest.
    members = _drop_singleton_buckets(
        _split_buckets(roots, config).drop("sketch")
    ).join(sketches, "node")
    is_dense = col("similarity") >= _DENSE_FRACTION * config.threshold
    while True:
        members = materialize(members)
        bucket_stats = materialize(_brute_force(members, config))
        edges = bucket_stats.select("path", inline("links"))
        oversized = bucket_stats.filter(col("count") > config.bucket_limit).drop(
            "links", "count"
        )
        oversized_count, sparse_count = oversized.agg(
            F.count("*"), count_if(~is_dense)
        ).first()
        oversized_members = join_lookup(
            members, oversized, ["path"], lookup_rows=oversized_count
        )
        yield edges.union(
            oversized_members.filter(is_dense).select("path", "node", "hub")
        )
        if not sparse_count:
            return
        members = _drop_singleton_buckets(
            _split_buckets(oversized_members.filter(~is_dense), config)
        )


def _split_buckets(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Split each bucket on signature positions derived from its path, shared by all its members."""
    min_children, p_extra = divmod(1 / config.threshold, 1)
    path_hash = xxhash64("path", lit(config.seed))
    num_children = int(min_children) + (
        pmod(path_hash, lit(1 << 20)) < p_extra * (1 << 20)
    ).cast("int")
    position = pmod(xxhash64(path_hash, "child"), lit(NUM_MINHASHES)).cast("int")
    minhash = substring(
        "sketch", position * MINHASH_DTYPE.itemsize + 1, MINHASH_DTYPE.itemsize
    )
    for _ in range(_LEVELS_PER_STEP):
        members = members.withColumn("child", explode(sequence(lit(1), num_children)))
        members = members.select(
            "node", "sketch", xxhash64("path", "child", minhash).alias("path")
        )
    return members


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets with a single member and add the bucket size as ``count``."""
    bucket_sizes = materialize(members.groupBy("path").count().filter("count > 1"))
    return join_lookup(members, bucket_sizes, ["path"])


def _brute_force(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Compare sketches pairwise within each bucket.

    Returns one row per bucket with the ``links`` that span its matching sketches, the mean
    pairwise ``similarity`` and a representative ``hub``.

    Oversized buckets are sampled. The sample decides whether to split the bucket or link all its
    members to the hub, and neither option drops a member.
    """
    min_agreement = config.min_agreement()

    @arrow_udf(
        "links array<struct<node: long, hub: long>>, similarity double, hub long"
    )
    def compare_sketches(buckets: pa.Array) -> pa.Array:
        entries = buckets.flatten()
        offsets = sizes_to_offsets(buckets.value_lengths().to_numpy())
        nodes = entries.field("node").to_numpy()
        minhashes = (
            flatten_bytes(entries.field("sketch"))[0]
            .view(MINHASH_DTYPE)
            .reshape(-1, NUM_MINHASHES)
        )
        roots = np.zeros(len(nodes), int)
        similarity = np.zeros(len(buckets))
        for bucket_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            matches = (minhashes[start:stop, None] == minhashes[start:stop]).sum(
                2, dtype=np.uint8
            )
            roots[start:stop] = start + find_component_roots(matches >= min_agreement)
            num_pairs = max(matches.size - len(matches), 1)
            similarity[bucket_idx] = (
                matches.sum() / NUM_MINHASHES - len(matches)
            ) / num_pairs
        has_edge = np.bincount(roots)[roots] > 1
        edges = struct_array(node=nodes[has_edge], hub=nodes[roots[has_edge]])
        edges = pa.ListArray.from_arrays(
            sizes_to_offsets(has_edge)[offsets].astype(np.int32), edges
        )
        return struct_array(links=edges, similarity=similarity, hub=nodes[offsets[:-1]])

    sampled = members.filter(
        pmod(xxhash64("node", "path"), "count") < config.bucket_limit
    )
    entries = sort_array(collect_list(struct("node", "sketch"))).alias("entries")
    buckets = sampled.groupBy("path", "count").agg(entries)
    return with_struct_fields(buckets, compare_sketches("entries")).drop("entries")

"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many virtual nodes, and a key maps to the first node at or after its hash. No shard
may exceed its capacity: a key that maps to a full shard overflows clockwise to the next node with
spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). A new shard takes over the arcs (hash
ranges) preceding its nodes, and few other keys move.

Keys are assigned one arc at a time. All keys in an arc probe the same nodes, so overflow can be
computed from one count per arc, regardless of table size. Rows are shuffled once to number them
within their arcs, and the row number then determines the shard and slot.
"""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstream.functions.names import named, scalar_columns
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.running import total, with_running_aggregates
from tillstream.sources.files import write_parquet
from tillstream.sources.scratch import materialize

RING_BITS = 62
# Bounds the size of everything this module collects or broadcasts.
MAX_NODES = 1 << 19
# Salt each arc into this many buckets so that no single task numbers all rows of a hot key.
_SALT_BUCKETS = 64


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the ring's virtual nodes as ``(position, shard)`` pairs, sorted by position."""
    if shards < 1 or not 1 <= shards * virtual_nodes <= MAX_NODES:
        raise ValueError(f"the ring must have 1 to {MAX_NODES} nodes")
    nodes = spark.range(shards * virtual_nodes).selectExpr(
        f"id % {shards} AS shard", f"id DIV {shards} AS replica"
    )
    position = shiftrightunsigned(xxhash64("shard", "replica"), 64 - RING_BITS)
    return sorted(map(tuple, nodes.select(position, "shard").collect()))


def assign_shards(
    rows: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack, row
    counts differ by at most one. More slack means fewer rows move when shards or rows are added.

    Null is treated as a regular key. Rows with the same key start at the same node and overflow
    like any others, and duplicate rows each get their own slot. The result is independent of input
    partitioning. Existing ``shard`` and ``slot`` columns are overwritten. The input is read twice.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    positions, node_shards = zip(
        *build_hash_ring(rows.sparkSession, shards, virtual_nodes)
    )
    hashed = rows.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(named(key_col)), 64 - RING_BITS).alias("point"),
        xxhash64(named(key_col), *scalar_columns(rows)).alias("content"),
    )
    # The hash range after the last node wraps around to the first node.
    arc_ends = [*(position + 1 for position in positions), 1 << RING_BITS]
    bucketed = _join_intervals(
        hashed, "point", arc_ends, arc=[*range(len(positions)), 0]
    )
    bucketed = bucketed.withColumn(
        "lane", col("arc") * _SALT_BUCKETS + pmod("content", lit(_SALT_BUCKETS))
    )

    bucket_counts = materialize(bucketed.groupBy("arc", "lane").count())
    arc_counts = dict(bucket_counts.groupBy("arc").sum("count").collect())
    capacities = _shard_capacities(sum(arc_counts.values()), shards, slack)
    allocations = list(_allocate_slots(arc_counts, node_shards, capacities)) or [
        (1, 0, 0)
    ]
    sizes, shard_ids, first_slots = zip(*allocations)

    offsets = with_running_aggregates(
        bucket_counts, ["lane"], earlier=total(col("count"))
    )
    offsets = materialize(offsets.select("lane", "earlier"))
    index_in_bucket = (
        row_number().over(Window.partitionBy("lane").orderBy("point", "content")) - 1
    )
    numbered = join_lookup(bucketed, offsets, ["lane"]).withColumn(
        "turn", col("earlier") + index_in_bucket
    )
    assigned = _join_intervals(
        numbered, "turn", list(accumulate(sizes)), shard=shard_ids, slot=first_slots
    )
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("slot") + col("turn") - col("start"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new Parquet directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files by part number gives slot order.
    """
    write_parquet(assigned.orderBy("shard", "slot"), path, partition_by=["shard"])


def _shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * row_count / shards)] * shards
    base_size, remainder = divmod(row_count, shards)
    return [base_size + (shard < remainder) for shard in range(shards)]


def _allocate_slots(
    arc_counts: dict[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(row_count, shard, first_slot)`` for each run of rows allocated to a shard."""
    loads = [0] * len(capacities)
    for node, remaining in sorted(arc_counts.items()):
        while remaining:
            shard = node_shards[node]
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield allocated, shard, loads[shard]
                loads[shard] += allocated
                remaining -= allocated
            node = (node + 1) % len(node_shards)


def _join_intervals(
    rows: DataFrame, column: str, ends: Sequence[int], **values: Sequence[int]
) -> DataFrame:
    """Range join each row to the interval containing ``column``, adding its ``start`` and values.

    Intervals are contiguous from 0. They are exploded into fixed-width bins to allow an equi-join.
    """
    col_names = ["start", "end", *values]
    intervals_json = json.dumps(list(zip([0, *ends], ends, *values.values())))
    entry = explode(from_json(lit(intervals_json), "array<array<long>>")).alias("entry")
    intervals = rows.sparkSession.range(1, numPartitions=1).select(entry)
    intervals = intervals.select(
        *[col("entry")[i].alias(name) for i, name in enumerate(col_names)]
    )
    bin_width = ends[-1] // len(ends) + 1
    bins = expr(f"explode(sequence(start DIV {bin_width}, end DIV {bin_width}))")
    binned = rows.drop(*col_names).withColumn("cell", expr(f"{column} DIV {bin_width}"))
    joined = binned.join(broadcast(intervals.withColumn("cell", bins)), "cell")
    return joined.filter(col(column).between(col("start"), col("end") - 1))

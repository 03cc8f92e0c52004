"""Deduplication of re-sent purchases.

Producers reset their order counters on restart, so the order id is not a unique key. Two rows
are duplicates only if all eight fields match under null-safe equality.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    dense_rank,
    explode,
    lag,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
    zeroifnull,
)

from tillstream.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    time_id_sort_key,
)
from tillstream.scaling.joins import is_hot_key, join_lookup
from tillstream.schemas import ARCHIVED_PURCHASE_SCHEMA, PURCHASE_FIELDS
from tillstream.sources.scratch import materialize

RESEND_HORIZONS = (1, 10, 60, 600, 3600, 86400)


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each purchase, with its occurrence count in ``copies``.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    copy_count = count("*").alias("copies")
    grouped = purchases.groupBy(*PURCHASE_FIELDS).agg(*_first_arrival(), copy_count)
    return grouped.select(*ARCHIVED_PURCHASE_SCHEMA.names, "copies")


def _first_arrival() -> list[Column]:
    first_id = min_by("message_id", time_id_sort_key("received_at"))
    return [first_id.alias("message_id"), F.min("received_at").alias("received_at")]


def deduplicate_purchase_stream(
    stream: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a purchase stream across micro-batches and restarts.

    If set, ``horizon`` is the watermark delay: a purchase's state expires that long after arrival.
    The stream must then be ordered by arrival to within the horizon, as Spark drops later rows.

    Streaming deduplication has no map-side step, so a heavily duplicated purchase would overload
    one task. Rows are therefore first deduplicated within each Arrow batch, before the shuffle.
    """
    dedup_keys = list(PURCHASE_FIELDS)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(dedup_keys, use_threads=False)
            deduplicated = groups.aggregate([("received_at", "max")])
            yield from deduplicated.rename_columns(batch.schema.names).to_batches()

    # State keys are compared as bytes; adding zero normalizes -0.0 to 0.0.
    normalized_amounts = {name: col(name) + 0.0 for name in ("price", "total_amount")}
    purchases = stream.select(*dedup_keys, "received_at").withColumns(
        normalized_amounts
    )
    purchases = purchases.mapInArrow(deduplicate_batches, purchases.schema)
    if horizon is None:
        return purchases.drop("received_at").dropDuplicates()
    watermarked = purchases.withWatermark("received_at", horizon)
    return watermarked.dropDuplicatesWithinWatermark(dedup_keys).drop("received_at")


def count_duplicates_beyond_horizons(
    sales: DataFrame, horizons: Sequence[int] = RESEND_HORIZONS
) -> DataFrame:
    """Count the duplicates that arrive beyond each horizon, in seconds since the first arrival."""
    arrivals = sales.select(struct(*PURCHASE_FIELDS).alias("purchase"), "received_at")
    duplicated_purchases = materialize(
        arrivals.groupBy("purchase")
        .agg(F.min("received_at").alias("first_seen"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    delay_seconds = micros_between("first_seen", "received_at") / MICROS_PER_SECOND
    missed_duplicates = (
        join_lookup(arrivals, duplicated_purchases, ["purchase"])
        .withColumn("horizon_seconds", explode(lit(list(horizons))))
        .filter(delay_seconds > col("horizon_seconds"))
        .select("horizon_seconds", "purchase.total_amount")
    )
    all_horizons = sales.sparkSession.tvf.explode(lit(list(horizons))).toDF(
        "horizon_seconds"
    )
    return (
        missed_duplicates.unionByName(all_horizons, allowMissingColumns=True)
        .groupBy("horizon_seconds")
        .agg(
            count("total_amount").alias("missed_copies"),
            zeroifnull(F.sum("total_amount")).alias("overcounted_sales"),
        )
    )


def find_unarchived_purchases(purchases: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the earliest arrival of each purchase that is not in the archive.

    Both inputs go through one aggregate, which shuffles each once and avoids skew even when a
    purchase has millions of duplicates.
    """
    incoming = purchases.select(*ARCHIVED_PURCHASE_SCHEMA.names)
    combined = incoming.unionByName(
        archive.select(*PURCHASE_FIELDS), allowMissingColumns=True
    )
    is_archived = bool_or(col("received_at").isNull()).alias("held")
    grouped = combined.groupBy(*PURCHASE_FIELDS).agg(*_first_arrival(), is_archived)
    return grouped.filter(~col("held")).select(*ARCHIVED_PURCHASE_SCHEMA.names)


def find_reused_order_ids(purchases: DataFrame) -> DataFrame:
    """Find order ids shared by two or more distinct purchases.

    Most ids have too few rows to benefit from partial aggregation, so they are shuffled once, by
    id. Hot ids, detected in a first pass over that column, are spread across all tasks instead.
    """
    with_order_id = purchases.filter(col("order_id").isNotNull())
    is_hot = is_hot_key(with_order_id, ["order_id"])
    orders = _aggregate_hot_orders(with_order_id.filter(is_hot)).unionByName(
        _aggregate_regular_orders(with_order_id.filter(~is_hot))
    )
    return orders.filter(col("purchases") > 1)


def _aggregate_hot_orders(purchases: DataFrame) -> DataFrame:
    """Aggregate by order id in three shuffles, none of which sends all an id's rows to one task."""
    distinct_purchases = purchases.groupBy(*PURCHASE_FIELDS).agg(
        count("*").alias("copies")
    )
    return distinct_purchases.groupBy("order_id").agg(
        F.sum("copies").alias("messages"),
        count("*").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def _aggregate_regular_orders(purchases: DataFrame) -> DataFrame:
    """Compute the same result as ``_aggregate_hot_orders`` in a single shuffle.

    The windows share one sort, whereas aggregates would hold several hash tables in the same task.
    """
    order_window = Window.partitionBy("order_id")
    # Sort so that each buyer's rows are contiguous, with duplicate purchases adjacent.
    sorted_window = order_window.orderBy("user_id", *PURCHASE_FIELDS)
    ranked = purchases.withColumns(
        {
            "message": row_number().over(sorted_window),
            "purchase": dense_rank().over(sorted_window),
            "new_buyer": nullif("user_id", lag("user_id").over(sorted_window)),
        }
    )
    metrics = {
        "messages": count("*").over(order_window),
        "purchases": F.max("purchase").over(order_window).cast("long"),
        "buyers": count("new_buyer").over(order_window),
        "first_time": F.min("transaction_time").over(order_window),
        "last_time": F.max("transaction_time").over(order_window),
    }
    return (
        ranked.withColumns(metrics)
        .filter(col("message") == 1)
        .select("order_id", *metrics)
    )

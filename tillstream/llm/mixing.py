"""Mix data sources using a curriculum whose weights change during training.

A schedule assigns each ``source`` its ``weights`` at evenly spaced knots from the start of training
to the end, with linear interpolation between them. The area under that curve sets the source's
target word count, and the area up to a given time is its cumulative demand. Each source's documents
are queued in a seeded random order, once per epoch. A document is scheduled when cumulative demand
reaches its midpoint, which is found by solving a quadratic equation. Its position is the cumulative
demand of all sources at that time, or roughly the number of words that precede it in training.

Planning uses only word counts, so text is shuffled only by the final join and sort. Running totals
are computed in blocks, so a single source can be as large as the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillstream.functions.names import named, unique_column_name
from tillstream.llm.columns import bind, text_or_empty, words
from tillstream.scaling.joins import join_lookup
from tillstream.scaling.running import total, with_running_aggregates
from tillstream.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings and input column names for a data mix.

    ``budget`` is the size of the mix as a multiple of the corpus word count. Each source is read at
    most ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and there must be an epoch"
            )

    def identity(self) -> Column:
        """Return a composite key that distinguishes documents even with null or duplicate ids."""
        content_hash = xxhash64(named(self.source_col), lit(0), named(self.text_col))
        return struct(named(self.id_col).alias("id"), content_hash.alias("content"))


def round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign weight curves to sources round-robin, in code point order with nulls last."""
    sources_df = docs.select(named(source_col).alias("source")).distinct()
    ranked_df = with_running_aggregates(
        sources_df, [col("source").asc_nulls_last()], rank=total(lit(1))
    )
    curve_array = array(*[lit([float(weight) for weight in curve]) for curve in curves])
    return ranked_df.select(
        "source", curve_array[col("rank") % len(curves)].alias("weights")
    )


def plan_mix(
    docs: DataFrame, schedule: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return a sampling plan with one row per input row, sorted by first position (unsampled last).

    Each row has the id, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    the ``positions`` at which the document is sampled, and the total words ``taken`` from it.
    Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as its own source, and sources missing from the schedule have a target
    of 0. Null and empty texts have size 0 and are never sampled. Rows with the same id, source and
    text are sampled together as one longer document. Other columns are ignored. The result is
    deterministic.
    """
    sizes_df = _compute_document_sizes(docs, config)
    plan_df = join_lookup(
        sizes_df.select("document"), _place(sizes_df, schedule, config), ["document"]
    )
    return plan_df.orderBy(get("positions", 0).asc_nulls_last(), "document").select(
        col("document.id").alias(config.id_col),
        col("origin.source"),
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "positions",
    )


def mix_documents(
    docs: DataFrame, schedule: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the full ``docs`` row for each sample in ``plan_mix``, in training order.

    Adds or replaces the ``epoch`` (zero-based) and ``position`` columns. The result is
    range-partitioned by position, so each output file covers one contiguous range.
    """
    key_col = unique_column_name(docs, "document")
    positions_col = unique_column_name(docs, "positions")
    sampled_df = _place(_compute_document_sizes(docs, config), schedule, config).filter(
        size("positions") > 0
    )
    sampled_df = sampled_df.select("document", "positions").toDF(key_col, positions_col)
    joined_df = join_lookup(
        docs.withColumn(key_col, config.identity()), sampled_df, [key_col]
    )
    exploded_df = joined_df.drop("epoch", "position").select(
        "*", posexplode(positions_col).alias("epoch", "position")
    )
    return exploded_df.drop(positions_col).orderBy("position", key_col).drop(key_col)


def with_stored_order(docs: DataFrame, output_col: str = "sequence_no") -> DataFrame:
    """Add a zero-based row number that follows the write order of a stored mix.

    Spark does not guarantee file read order, so downstream steps need this to preserve the
    curriculum. Input that is not read directly from Parquet is first materialized as is.
    """
    file_col, row_col, offset_col = (
        unique_column_name(docs, prefix) for prefix in ("file", "row", "before")
    )
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_df = docs.withColumns(
            {file_col: metadata["file_path"], row_col: metadata["row_index"]}
        )
    except AnalysisException:
        return with_stored_order(materialize(docs), output_col)
    files_df = indexed_df.groupBy(file_col).agg((F.max(row_col) + 1).alias("rows"))
    sort_keys = _file_sort_keys(col(file_col))
    offsets_df = with_running_aggregates(
        files_df, sort_keys, **{offset_col: total(col("rows"))}
    ).drop("rows")
    joined_df = join_lookup(indexed_df, materialize(offsets_df), [file_col])
    return joined_df.withColumn(output_col, col(offset_col) + col(row_col)).drop(
        file_col, row_col, offset_col
    )


def _file_sort_keys(path: Column) -> list[Column]:
    """Return natural sort keys, as Spark's task and file numbers can exceed their zero padding."""
    patterns = r"/part-(\d+)[^/]*$", r"[-.]c(\d+)\.[^/]*$"
    numbers = [
        regexp_extract(path, pattern, 1).try_cast("long") for pattern in patterns
    ]
    return [regexp_replace(path, "[^/]*$", ""), *numbers, path]


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Count words per document. The ``origin`` struct wraps the source as a null-safe join key."""
    return materialize(
        docs.select(
            config.identity().alias("document"),
            struct(named(config.source_col).alias("source")).alias("origin"),
            size(words(text_or_empty(config.text_col))).cast("long").alias("size"),
        )
    )


def _place(sizes_df: DataFrame, schedule: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the training positions of each distinct document."""
    curves_df, num_knots = _validate_schedule(schedule)
    sources_df = _compute_source_demands(sizes_df, curves_df, num_knots, config)
    rates = [col("rates")[knot] for knot in range(num_knots)]
    # Sum as decimals so the result does not depend on aggregation order.
    total_rates = sources_df.agg(
        *[F.sum(rate.cast("decimal(28, 9)")) for rate in rates]
    ).first()
    total_rates = [lit(float(rate or 0)) for rate in total_rates]

    documents_df = sizes_df.groupBy("document", "origin", "size").agg(
        F.sum("size").alias("length")
    )
    sort_keys = [xxhash64("document", lit(config.seed)), "document"]
    queued_df = with_running_aggregates(
        documents_df, sort_keys, ["origin"], ahead=total(col("length"))
    )

    midpoint = col("ahead") + col("length") / 2
    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    offsets = transform(epochs, lambda epoch: epoch * col("source_size") + midpoint)
    sampled_offsets = F.filter(
        offsets, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    times = transform(sampled_offsets, lambda offset: _invert_demand(offset, rates))
    positions = transform(times, lambda time: _demand_until(time, total_rates))
    positions_df = join_lookup(queued_df, sources_df, ["origin"]).withColumn(
        "positions", positions
    )
    return materialize(positions_df.drop("length", "ahead", "rates"))


def _validate_schedule(schedule: DataFrame) -> tuple[DataFrame, int]:
    """Validate the schedule and return it keyed by ``origin``, with the knot count per curve."""
    weights = col("weights").cast("array<double>").alias("weights")
    curves_df = materialize(schedule.select(struct("source").alias("origin"), weights))
    has_valid_weights = forall(
        "weights", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    num_rows, num_sources, num_valid_rows, min_knots, max_knots = curves_df.agg(
        count("*"),
        count_distinct("origin"),
        count_if(has_valid_weights & (size("weights") >= 2)),
        F.min(size("weights")),
        F.max(size("weights")),
    ).first()
    if not num_rows == num_sources == num_valid_rows or min_knots != max_knots:
        raise ValueError(
            "a schedule needs one row per source, each with the same number (two or more) of "
            "finite weights that are not negative"
        )
    return curves_df, max_knots or 2


def _compute_source_demands(
    sizes_df: DataFrame, curves_df: DataFrame, num_knots: int, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target and ``rates`` (weights scaled to integrate to target)."""
    area = _demand_until(
        lit(num_knots - 1), [col("weights")[knot] for knot in range(num_knots)]
    )
    totals_df = sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        totals_df.join(curves_df, "origin", "left").withColumn(
            "area", coalesce(area, lit(0.0))
        )
    )
    limit = col("source_size") * config.max_epochs
    target = least(
        limit, col("area") * _words_per_weight(sources_df, limit, config.budget)
    )
    rates = transform(
        "weights", lambda weight: try_divide(weight * target, col("area"))
    )
    return sources_df.select(
        "origin", "source_size", target.alias("target"), rates.alias("rates")
    )


def _words_per_weight(sources_df: DataFrame, limit: Column, budget: float) -> float:
    """Compute words per unit weight by water-filling: uncapped sources cover any shortfall."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("area") * level >= limit
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        share = try_divide(remaining_words, F.sum(when(~is_capped, col("area"))))
        num_capped, next_level = sources_df.agg(count_if(is_capped), share).first()
        if num_capped <= prev_num_capped or next_level is None:
            return level
        level, prev_num_capped = next_level, num_capped


def _demand_until(time: Column, rates: Sequence[Column]) -> Column:
    """Integrate a piecewise linear curve up to ``time``. Knots are one time unit apart."""
    demand = lit(0.0)
    for knot, (start_rate, end_rate) in enumerate(zip(rates, rates[1:])):
        elapsed = greatest(least(time - knot, lit(1.0)), lit(0.0))
        demand += elapsed * (start_rate + (end_rate - start_rate) * elapsed / 2)
    return demand


def _invert_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Invert ``_demand_until`` by summing the time spent in each segment."""
    time, cumulative_demand = lit(0.0), lit(0.0)
    for start_rate, end_rate in zip(rates, rates[1:]):
        time += bind(
            demand - cumulative_demand,
            lambda unmet: _time_to_meet_demand(unmet, start_rate, end_rate),
        )
        cumulative_demand += (start_rate + end_rate) / 2
    return time


def _time_to_meet_demand(
    demand: Column, start_rate: Column, end_rate: Column
) -> Column:
    """Solve ``start_rate * t + (end_rate - start_rate) * t**2 / 2 = demand`` for ``t``.

    Uses a form of the quadratic formula that is numerically stable for flat curves.
    """
    root = sqrt(
        greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * demand, lit(0.0)
        )
    )
    return (
        when(demand <= 0, 0.0)
        .when(demand >= (start_rate + end_rate) / 2, 1.0)
        .otherwise(2 * demand / (start_rate + root))
    )

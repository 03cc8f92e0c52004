"""Running sales totals. Each job publishes cumulative totals for the windows a batch updated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.duplicates import deduplicate_purchase_stream
from tillstream.operators.purchases import filter_valid_purchases
from tillstream.operators.sketches import estimate_buyers, build_hourly_buyer_sketches
from tillstream.operators.totals import feed_totals, compute_window_totals
from tillstream.schemas import ACCEPTED_PAYMENT_TYPES
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_publishing


def start_minute_totals(
    source: Topic,
    output: Topic,
    checkpoint: str,
    *,
    every: str | None = None,
    only_new: bool = False,
    length: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
    extra: Sequence[Column] = (),
) -> StreamingQuery:
    """Start the main job: decode raw messages, drop invalid ones and publish per-minute totals.

    Arbitrarily late rows update their window, at the cost of retaining one state row per window
    indefinitely. With ``only_new``, a job without checkpointed progress skips messages already in
    the topic. Named aggregates in ``extra`` are published as additional JSON fields.
    """
    messages_df = source.stream_new(checkpoint) if only_new else source.stream()
    totals_df = feed_totals(messages_df, length, accepted, extra)
    return start_publishing(totals_df, output, checkpoint, every)


def start_sliding_totals(
    purchases: DataFrame,
    output: Topic,
    checkpoint: str,
    *,
    every: str | None = None,
    length: str = "5 minutes",
    step: str = "1 minute",
    accepted: Sequence[str] = ACCEPTED_PAYMENT_TYPES,
) -> StreamingQuery:
    """Publish totals per payment type over windows of ``length`` that slide by ``step``."""
    totals_df = compute_window_totals(
        filter_valid_purchases(purchases, accepted), length, step, ["payment_type"]
    )
    return start_publishing(totals_df, output, checkpoint, every)


def start_deduplicated_totals(
    purchases: DataFrame,
    output: Topic,
    checkpoint: str,
    *,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Deduplicate purchases and publish per-minute totals.

    Deduplication state is retained indefinitely unless ``horizon`` (e.g. ``"1 hour"``) sets the
    maximum delay between duplicates. That bounds the state, but a duplicate arriving beyond the
    horizon may be counted again.
    """
    totals_df = compute_window_totals(
        deduplicate_purchase_stream(filter_valid_purchases(purchases), horizon)
    )
    return start_publishing(totals_df, output, checkpoint, every, large_state=True)


def start_buyer_estimates(
    purchases: DataFrame, output: Topic, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish hourly order counts and estimated distinct buyers, keeping one sketch per hour."""
    estimates_df = estimate_buyers(
        build_hourly_buyer_sketches(filter_valid_purchases(purchases))
    )
    return start_publishing(estimates_df, output, checkpoint, every)

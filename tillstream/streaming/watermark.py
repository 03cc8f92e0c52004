"""Per-minute totals with a watermark to bound state size."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MINUTE, period_start, add_seconds
from tillstream.operators.lateness import find_late_data_losses, drop_future_events
from tillstream.operators.purchases import filter_valid_purchases
from tillstream.operators.totals import compute_window_totals
from tillstream.sources.files import save_table
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import start_publishing

WATERMARK_DELAY = "2 minutes"

_log = logging.getLogger(__name__)


class UnpublishedSummary(NamedTuple):
    """Counts of dropped orders and open windows missing from an append-mode job's output."""

    dropped_orders: int
    open_minutes: int


def start_bounded_totals(
    purchases: DataFrame,
    output: Topic,
    checkpoint: str,
    *,
    every: str | None = None,
    lateness: str = WATERMARK_DELAY,
    final_only: bool = False,
) -> StreamingQuery:
    """Publish per-minute totals, evicting a window once event time is ``lateness`` past its end.

    Future-dated rows are dropped so that one producer's clock skew cannot advance the watermark
    and close windows early. Spark's watermark starts at the Unix epoch, so windows before 1970
    are always closed.

    With ``final_only``, each window is published only once, when it closes, so that summing over
    the topic or the store does not double count.
    """
    valid_df = drop_future_events(filter_valid_purchases(purchases))
    totals_df = compute_window_totals(
        valid_df.withWatermark("transaction_time", lateness)
    )
    output_mode = "append" if final_only else "update"
    return start_publishing(
        totals_df, output, checkpoint, every, output_mode=output_mode
    )


def report_late_rows(purchases: DataFrame, totals_df: DataFrame, path: str) -> int:
    """Write a per-minute report of late rows missing from ``totals_df``; log and return the count.

    Spark's dropped-row metric is measured after partial aggregation, so it counts partial
    aggregates rather than purchases. Reconciling against the streamed purchases is exact.
    """
    losses_df = save_table(
        find_late_data_losses(filter_valid_purchases(purchases), totals_df), path
    )
    dropped_orders = losses_df.agg(F.sum("dropped_orders")).first()[0] or 0
    level = logging.WARNING if dropped_orders else logging.INFO
    _log.log(level, "%d sales were dropped as late; see %s", dropped_orders, path)
    return dropped_orders


def report_unpublished(
    purchases: DataFrame,
    closed_totals_df: DataFrame,
    output_dir: str,
    lateness: str = WATERMARK_DELAY,
) -> UnpublishedSummary:
    """Report purchases missing from ``closed_totals_df`` as either late or in an open window.

    Writes two tables under ``output_dir``: ``late``, the output of ``report_late_rows``, and
    ``open``, the running totals of windows that have not been published yet.
    """
    valid_df = drop_future_events(filter_valid_purchases(purchases))
    watermark = valid_df.agg(
        F.max("transaction_time") - lit(lateness).cast("interval")
    ).scalar()
    is_open = add_seconds(period_start("transaction_time", MINUTE), MINUTE) > watermark
    open_minutes = save_table(
        compute_window_totals(valid_df.filter(is_open)), f"{output_dir}/open"
    ).count()
    _log.info("%d minutes are still open; see %s/open", open_minutes, output_dir)
    dropped_orders = report_late_rows(
        valid_df.filter(~is_open), closed_totals_df, f"{output_dir}/late"
    )
    return UnpublishedSummary(dropped_orders, open_minutes)

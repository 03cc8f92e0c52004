"""Query and audit a log of cumulative revisions.

The totals topic and the store hold several revisions of each minute with no version number, so
naive sums overcount. A minute's order count increases monotonically, so it serves as the version.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
    reporting_periods,
    utc_date,
)
from tillstream.operators.totals import compute_window_totals
from tillstream.scaling.running import running_max, total, with_running_aggregates
from tillstream.schemas import ARRIVAL_ORDER, STORED_FIELDS
from tillstream.session import cached

_MONEY_TOLERANCE = 0.01


def revision_sort_key() -> Column:
    """Return a struct of a revision's values that sorts the current revision highest."""
    return struct("total_orders", "total_sales", "avg_order_value", "top_product")


def get_current_revisions(revisions: DataFrame) -> DataFrame:
    """Return each minute's current revision, with its revision count in ``revisions``."""
    minutes = revisions.groupBy("order_date").agg(
        F.max(revision_sort_key()).alias("current"), count("*").alias("revisions")
    )
    return minutes.select("*", "current.*").select(*STORED_FIELDS, "revisions")


def current_minutes(revisions: DataFrame) -> DataFrame:
    """Return each minute's current revision in the store schema."""
    return get_current_revisions(revisions).select(*STORED_FIELDS)


def register_views(revisions: DataFrame) -> None:
    """Register the ``stored_minutes`` and ``current_minutes`` temp views for ad-hoc SQL."""
    revisions.createOrReplaceTempView("stored_minutes")
    current_minutes(revisions).createOrReplaceTempView("current_minutes")


def _current_totals() -> Column:
    return F.max(struct("total_orders", "total_sales")).alias("current")


def _safe_sum_counts(counts: Column) -> Column:
    """Sum untrusted counts from messages, returning null on ``bigint`` overflow."""
    return F.sum(counts.cast("decimal(38)")).try_cast("long")


def roll_up(revisions: DataFrame) -> DataFrame:
    """Aggregate sales by hour, day and week, using only the current revision of each minute.

    If a period's order count overflows ``bigint``, its count and average are null.
    """
    minutes = revisions.groupBy("order_date").agg(_current_totals())
    sales = F.sum("current.total_sales")
    orders = _safe_sum_counts(col("current.total_orders"))
    return (
        minutes.select(reporting_periods("order_date"), "current")
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("minute_count"),
            sales.alias("total_sales"),
            orders.alias("total_orders"),
            try_divide(sales, orders).alias("avg_order_value"),
        )
    )


def build_hourly_revisions(revisions: DataFrame) -> DataFrame:
    """Return the hourly rows of ``roll_up`` in the store schema, with a null ``top_product``."""
    hours = roll_up(revisions).filter(col("grain") == "hour")
    store_columns = {
        "order_date": col("period_start"),
        "top_product": lit(None).cast("string"),
    }
    return hours.withColumns(store_columns).select(*STORED_FIELDS)


def audit_overcount(revisions: DataFrame) -> DataFrame:
    """Report naive and current-revision sums, duplicates and incorrect averages per day."""
    copies = col("copies")
    orders = col("total_orders")
    sales = col("total_sales")
    avg_error = F.abs(col("avg_order_value") - try_divide(sales, orders))
    has_bad_average = (orders > 0) & (avg_error > _MONEY_TOLERANCE)

    deduplicated = revisions.groupBy(*STORED_FIELDS).agg(count("*").alias("copies"))
    minutes = deduplicated.groupBy("order_date").agg(
        F.sum(copies).alias("stored_rows"),
        count("*").alias("distinct_rows"),
        F.sum(sales * copies).alias("naive_sales"),
        F.sum(orders.cast("decimal(19)") * copies).alias("naive_orders"),
        F.sum(when(has_bad_average, copies).otherwise(0)).alias("bad_average_rows"),
        _current_totals(),
    )
    return minutes.groupBy(utc_date("order_date").alias("sale_date")).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        count("*").alias("minute_count"),
        F.sum("naive_sales").alias("naive_sales"),
        _safe_sum_counts(col("naive_orders")).alias("naive_orders"),
        F.sum("current.total_sales").alias("current_sales"),
        _safe_sum_counts(col("current.total_orders")).alias("current_orders"),
        F.sum("bad_average_rows").alias("bad_average_rows"),
    )


def reconcile(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each minute's maximum order count between the topic and the store."""
    topic_counts = published.select(
        "order_date", col("total_orders").alias("topic_orders")
    )
    store_counts = stored.select(
        "order_date", col("total_orders").alias("store_orders")
    )
    topic_max = F.max("topic_orders")
    store_max = F.max("store_orders")
    status = (
        when(store_max.isNull(), "topic_only")
        .when(topic_max.isNull(), "store_only")
        .when(store_max < topic_max, "store_behind")
        .when(store_max > topic_max, "store_ahead")
        .otherwise("equal")
    )
    return (
        topic_counts.unionByName(store_counts, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            topic_max.alias("topic_orders"),
            store_max.alias("store_orders"),
            status.alias("status"),
        )
    )


def audit_against_sales(revisions: DataFrame, sales: DataFrame) -> DataFrame:
    """Report daily discrepancies between current revisions and totals recomputed from ``sales``."""
    stored = revisions.groupBy("order_date").agg(_current_totals())
    recomputed = compute_window_totals(sales).withColumnRenamed(
        "window_start", "order_date"
    )
    orders = col("total_orders")
    stored_orders = col("current.total_orders")
    sales_error = F.abs(col("total_sales") - col("current.total_sales"))
    discrepancies = {
        "missing_minutes": stored_orders.isNull(),
        "unfounded_minutes": orders.isNull(),
        "wrong_minutes": (orders != stored_orders) | (sales_error > _MONEY_TOLERANCE),
    }
    daily_audit = (
        stored.join(recomputed, "order_date", "full")
        .groupBy(utc_date("order_date").alias("sale_date"))
        .agg(
            _safe_sum_counts(zeroifnull(stored_orders)).alias("store_orders"),
            F.sum(zeroifnull(orders)).alias("archive_orders"),
            *[
                count_if(condition).alias(name)
                for name, condition in discrepancies.items()
            ],
        )
    )
    # A day with no archived sales may simply be outside the archive's date range.
    needs_rebuild = (col("archive_orders") > 0) & (greatest(*discrepancies) > 0)
    return daily_audit.withColumn("needs_rebuild", needs_rebuild)


def get_revisions_as_of(published: DataFrame, as_of: datetime) -> DataFrame:
    """Return the revisions current at ``as_of``; ``later_orders`` counts orders added since."""
    minutes = published.groupBy("order_date").agg(
        F.max(when(col("received_at") <= as_of, revision_sort_key())).alias("known"),
        F.max("total_orders").alias("final_orders"),
    )
    snapshot = minutes.filter(col("known").isNotNull()).select("*", "known.*")
    later_orders = col("final_orders") - col("total_orders")
    return snapshot.select(*STORED_FIELDS, later_orders.alias("later_orders"))


def compute_revision_deltas(published: DataFrame) -> DataFrame:
    """Compute each message's delta from the previous one for the same minute, in arrival order."""
    revision_fields = [*ARRIVAL_ORDER, "total_orders", "total_sales"]
    # Range partitioning reads its input twice, so cache it to avoid parsing messages twice.
    with cached(published.select("order_date", *revision_fields)) as revisions:
        with_previous = with_running_aggregates(
            revisions,
            order=ARRIVAL_ORDER,
            keys=["order_date"],
            earlier=total(lit(1)),
            previous=running_max(struct(*revision_fields)),
        )
    orders_delta = col("total_orders") - zeroifnull("previous.total_orders")
    sales_delta = col("total_sales") - zeroifnull("previous.total_sales")
    change_type = (
        when(col("earlier") == 0, "first")
        .when(orders_delta > 0, "growth")
        .when(orders_delta == 0, "repeat")
        .otherwise("regression")
    )
    return with_previous.select(
        "message_id",
        "order_date",
        (col("earlier") + 1).alias("revision_no"),
        orders_delta.alias("orders_delta"),
        sales_delta.alias("sales_delta"),
        change_type.alias("kind"),
    )


def compute_settle_times(published: DataFrame) -> DataFrame:
    """Compute when each minute first reached its final order count, and the lag from its end."""
    sort_key = struct((-col("total_orders")).alias("rank"), "received_at")
    minutes = published.groupBy("order_date").agg(
        count("*").alias("messages"),
        F.max("total_orders").alias("final_orders"),
        F.min("received_at").alias("first_seen"),
        F.min(sort_key)["received_at"].alias("settled_at"),
    )
    lag_micros = micros_between(add_seconds("order_date", MINUTE), "settled_at")
    return minutes.withColumn("settle_seconds", lag_micros / MICROS_PER_SECOND)


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each minute of ``after`` as inserted, updated or unchanged relative to ``before``."""
    baseline = before.select("order_date", revision_sort_key().alias("starting"))
    outcome = (
        when(col("starting").isNull(), "inserted")
        .when(revision_sort_key() > col("starting"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(baseline, "order_date", "left")
    return joined.select(*STORED_FIELDS, outcome.alias("outcome"))

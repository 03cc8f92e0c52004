"""Detect sales that pass rule-based validation but are outliers for their product or buyer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    log1p,
    percentile,
    rint,
    signum,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tillstream.operators.purchases import filter_with_buyer, filter_with_product
from tillstream.scaling.joins import join_lookup
from tillstream.sources.scratch import materialize

# Minimum number of sales for a product or buyer to get its own baseline.
_MIN_HISTORY = 5
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Histogram bins per unit of the log scale; one bin is about 3% wide.
_BINS = 32
# Lower bound on each signal's spread, so that a product's first discount is not an anomaly.
_MIN_SPREAD = {"price": 0.15, "quantity": 0.5, "total_amount": 0.75}


@dataclass(frozen=True)
class BuyingHabits:
    """Log-scale baselines (centre and spread) for price, quantity and order value.

    ``shop`` is the fallback for an unknown product or buyer. ``variances`` holds each signal's
    mean within-product or within-buyer variance.
    """

    products: DataFrame
    buyers: DataFrame
    shop: dict[str, Column]
    variances: dict[str, float | None]

    @classmethod
    def learn(cls, sales: DataFrame) -> "BuyingHabits":
        """Fit price and quantity per product, order value per buyer, and shop-wide fallbacks."""
        signals = [
            struct(lit(name).alias("signal"), _binned(name).alias("level"))
            for name in _MIN_SPREAD
        ]
        histogram = materialize(
            sales.select("product_id", inline(array(*signals)))
            .groupBy("product_id", "signal", "level")
            .count()
        )
        product_baselines = materialize(
            filter_with_product(histogram)
            .groupBy("product_id")
            .agg(_robust_baseline("price"), _robust_baseline("quantity"))
            .filter(col("usual_price.seen") >= _MIN_HISTORY)
        )
        buyer_baselines = materialize(
            filter_with_buyer(sales)
            .groupBy("user_id")
            .agg(_mean_stddev_baseline("total_amount"))
            .filter(col("usual_total_amount.seen") >= _MIN_HISTORY)
        )
        shop_stats = histogram.agg(
            *[_robust_baseline(name) for name in _MIN_SPREAD]
        ).first()
        shop_baselines = {
            name: _baseline_struct(*map(lit, shop_stats[f"usual_{name}"]))
            for name in _MIN_SPREAD
        }
        variances = product_baselines.unionByName(
            buyer_baselines, allowMissingColumns=True
        ).agg(
            *[avg(col(f"usual_{name}.spread") ** 2).alias(name) for name in _MIN_SPREAD]
        )
        return cls(
            product_baselines,
            buyer_baselines,
            shop_baselines,
            variances.first().asDict(),
        )

    def score(self, sales: DataFrame, threshold: float = 4.5) -> DataFrame:
        """Add each sale's ``score``, whether it is ``flagged``, and if so the ``unusual_field``.

        The score is the largest absolute z-score of price, quantity or order value relative to
        its baseline.
        """
        enriched = join_lookup(sales, self.products, ["product_id"], "left")
        enriched = join_lookup(enriched, self.buyers, ["user_id"], "left")
        max_deviation = greatest(*[self._distance(name) for name in _MIN_SPREAD])
        scored = enriched.withColumn("worst", max_deviation)
        is_anomaly = col("worst.distance") >= threshold
        return scored.select(
            *sales.columns,
            col("worst.distance").alias("score"),
            is_anomaly.alias("flagged"),
            when(is_anomaly, col("worst.field")).alias("unusual_field"),
        )

    def _distance(self, name: str) -> Column:
        baseline = coalesce(f"usual_{name}", self.shop[name])
        # Small samples can underestimate variance, so shrink it toward the mean variance.
        weight = baseline["seen"] / (baseline["seen"] + _MIN_HISTORY)
        pooled_stddev = sqrt(
            weight * baseline["spread"] ** 2 + (1 - weight) * lit(self.variances[name])
        )
        spread = greatest(baseline["spread"], pooled_stddev, lit(_MIN_SPREAD[name]))
        z_score = zeroifnull(F.abs(_log_scale(name) - baseline["centre"]) / spread)
        return struct(z_score.alias("distance"), lit(name).alias("field"))


def _log_scale(name: str) -> Column:
    """Apply a signed log1p transform, which is defined for zero and negative values."""
    value = col(name).cast("double")
    return signum(value) * log1p(F.abs(value))


def _baseline_struct(centre: Column, spread: Column, sample_size: Column) -> Column:
    fields = {"centre": centre, "spread": spread, "seen": sample_size}
    return struct(*[value.cast("double").alias(name) for name, value in fields.items()])


def _binned(name: str) -> Column:
    return rint(_log_scale(name) * _BINS) / _BINS


def _robust_baseline(name: str) -> Column:
    """Compute a histogram's median and IQR-based spread, which are robust to past outliers."""
    bin_value = when(col("signal") == name, col("level"))
    quartiles = percentile(bin_value, [0.25, 0.5, 0.75], col("count"))
    spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    sample_size = F.sum(when(bin_value.isNotNull(), col("count")))
    return _baseline_struct(quartiles[1], spread, sample_size).alias(f"usual_{name}")


def _mean_stddev_baseline(name: str) -> Column:
    """Compute mean and standard deviation: less robust, but cheap enough to run per buyer."""
    log_value = _log_scale(name)
    return _baseline_struct(
        avg(log_value), stddev_pop(log_value), count(log_value)
    ).alias(f"usual_{name}")

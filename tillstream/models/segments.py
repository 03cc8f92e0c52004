"""Segment buyers by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop, struct

from tillstream.operators.buyers import summarize_buyers


def segment_buyers(sales: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster buyers with k-means on recency, frequency and average order value (RFM)."""
    buyers = summarize_buyers(sales).select(
        "user_id",
        "total_orders",
        (col("total_sales") / col("total_orders")).alias("avg_order_value"),
        "recency_days",
    )
    features = _standardize_features(
        buyers, [log1p("total_orders"), log1p("avg_order_value"), col("recency_days")]
    )
    if not features:
        return buyers.withColumn("segment", lit(0))
    features_df = buyers.withColumn("features", array_to_vector(array(*features)))
    # Features have unit variance, so centroids that move by less than 0.01 have converged.
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *[struct(F.min(c) < F.max(c), avg(c), stddev_pop(c)) for c in features]
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (varies, mean, stddev) in zip(features, stats, strict=True)
        if varies and stddev
    ]

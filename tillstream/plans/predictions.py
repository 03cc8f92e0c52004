"""Models trained on the archive. Those with a ``cutoff`` exclude later sales from training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.models.forecast import forecast_orders
from tillstream.models.recommend import recommend
from tillstream.models.repeat import score_repeat_buyers
from tillstream.models.segments import segment_buyers
from tillstream.plans import inputs

TRAINING_ENDS = datetime(2024, 3, 4, tzinfo=UTC)


def forecast_hourly_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Return forecast and actual hourly order counts for the week starting at ``cutoff``."""
    return forecast_orders(inputs.read_archived_sales(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchasing behaviour."""
    return segment_buyers(inputs.read_archived_sales(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they bought before ``cutoff``."""
    sales = inputs.read_archived_sales(spark, data_dir)
    return recommend(sales.filter(col("transaction_time") < cutoff))


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Return each known buyer's repurchase probability and label for the week after ``cutoff``."""
    return score_repeat_buyers(inputs.read_archived_sales(spark, data_dir), cutoff)

"""Queries that run the models on a data directory. Models with a holdout week log their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.anomalies import score_anomalies
from tillwatch.models.conversion import score_conversion
from tillwatch.models.fraud_score import score_fraud
from tillwatch.models.recommendations import recommend_products
from tillwatch.models.segments import segment_users
from tillwatch.sources.datasets import read_dataset, read_silver


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's purchases for fraud using a model trained on earlier labels."""
    return score_fraud(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "purchase_labels")
    ).scores


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of the last week's sessions from their first three events."""
    return score_conversion(read_silver(spark, data_dir)).scores


def purchase_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with an unsupervised anomaly score."""
    return score_anomalies(read_silver(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity counts and assign the user to one of five segments."""
    return segment_users(read_silver(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations for each user."""
    return recommend_products(read_silver(spark, data_dir)).suggestions

"""Fraud labels for purchases, provided by analysts, card issuers and customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` label per event_id. Ties on `labeled_at` resolve to fraud."""
    latest_fraud_time = F.max(when(col("is_fraud"), col("labeled_at")))
    resolved_labels = labels.filter(col("is_fraud").isNotNull())
    return resolved_labels.groupBy("event_id").agg(
        latest_fraud_time.eqNullSafe(F.max("labeled_at")).alias("is_fraud")
    )

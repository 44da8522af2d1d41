"""Unsupervised anomaly scoring of purchases, to detect fraud that the rules do not cover."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, struct, when

from tillwatch.events import EVENT_KEY
from tillwatch.fraud.rules import DEFAULT_RULES, FraudRules
from tillwatch.models.features import (
    PURCHASE_FEATURES,
    count_by_band,
    lookup_band_value,
    build_purchase_features,
)
from tillwatch.sources.scratch import materialize


def score_anomalies(events: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return each purchase with its `anomaly_score`, its `main_cause`, and whether it triggers a fraud rule.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012), with one histogram per feature.
    Each feature contributes log(count of the most common band / count of the purchase's band), so a purchase in
    the most common band of every feature scores 0 and has a null `main_cause`. Missing values contribute 0.
    """
    features_df = build_purchase_features(events).withColumn(
        "has_alert", greatest(*rules.conditions().values())
    )
    output_columns = [
        *EVENT_KEY,
        "user_id",
        "event_time",
        "amount",
        "country",
        "has_alert",
    ]
    purchases = materialize(features_df.select(*output_columns, *PURCHASE_FEATURES))

    histograms = count_by_band(purchases, PURCHASE_FEATURES)
    scores = {
        name: lookup_band_value(name, _compute_band_scores(counts))
        for name, counts in histograms.items()
    }
    top_feature = greatest(
        *(
            struct(score.alias("size"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return purchases.select(
        *output_columns,
        sum(scores.values()).alias("anomaly_score"),
        when(top_feature["size"] > 0, top_feature["name"]).alias("main_cause"),
    )


def _compute_band_scores(counts: dict[int, int]) -> dict[int, float]:
    non_null_counts = {band: count for band, count in counts.items() if band > 0}
    return {
        band: log(max(non_null_counts.values()) / count)
        for band, count in non_null_counts.items()
    }

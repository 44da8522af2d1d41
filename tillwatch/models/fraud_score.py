"""Supervised fraud scoring, which ranks purchases at a finer granularity than the fixed rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.events import EVENT_KEY
from tillwatch.fraud.labels import get_latest_labels
from tillwatch.models.features import PURCHASE_FEATURES, build_purchase_features
from tillwatch.models.holdout import get_holdout_start
from tillwatch.models.scorecard import Scorecard, EvaluationResult, evaluate_scorecard
from tillwatch.sources.scratch import materialize


def score_fraud(events: DataFrame, labels: DataFrame) -> EvaluationResult:
    """Compute a `fraud_score` for every purchase in the last week, training on earlier labelled purchases."""
    purchases = materialize(
        build_purchase_features(events)
        .select(
            *EVENT_KEY,
            *PURCHASE_FEATURES,
            (col("event_date") >= get_holdout_start(events)).alias("held_out")
        )
        .join(get_latest_labels(labels), "event_id", "left")
    )
    holdout_df = purchases.filter("held_out")
    # A holdout purchase may appear with an earlier date in another run. The anti join prevents label leakage.
    labelled_df = purchases.filter(~col("held_out") & col("is_fraud").isNotNull())
    scorecard = Scorecard.fit(
        labelled_df.join(holdout_df, "event_id", "left_anti"),
        PURCHASE_FEATURES,
        "is_fraud",
    )
    return evaluate_scorecard(
        scorecard, holdout_df, EVENT_KEY, "is_fraud", "fraud_score"
    )

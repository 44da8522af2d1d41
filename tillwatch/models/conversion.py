"""Conversion prediction from the first three events of a session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_seconds, when

from tillwatch.events import EVENT_ORDER, PURCHASE, SESSION_KEY
from tillwatch.functions.shop import is_step, step_order
from tillwatch.functions.times import to_utc_date
from tillwatch.models.features import band
from tillwatch.models.holdout import get_holdout_start
from tillwatch.models.scorecard import Scorecard, EvaluationResult, evaluate_scorecard
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.sources.scratch import materialize

PAUSE_LIMITS_SEC = (10, 20, 40, 80, 160, 320, 1800)
OPENING_FEATURES = (
    "first_step",
    "second_step",
    "third_step",
    "first_pause",
    "second_pause",
)


def build_opening_features(events: DataFrame) -> DataFrame:
    """Build features from each session's first three events and add the `converted` label.

    Only sessions with at least three events before any purchase are included.
    """

    def value_at(position: int, value: Column) -> Column:
        return F.max(when(col("row_position") == position, value))

    def gap_band_after(position: int) -> Column:
        seconds = unix_seconds("event_time")
        return band(
            value_at(position + 1, seconds) - value_at(position, seconds),
            PAUSE_LIMITS_SEC,
        )

    features = [
        *(value_at(position, step_order("event_type")) for position in (1, 2, 3)),
        gap_band_after(1),
        gap_band_after(2),
    ]
    session_features = (
        top_n_per_group(events, SESSION_KEY[::-1], EVENT_ORDER, 3)
        .groupBy(*SESSION_KEY)
        .agg(
            count_if(~is_step(PURCHASE)).alias("browsing_events"),
            to_utc_date(F.min("event_time")).alias("start_date"),
            *(
                feature.alias(name)
                for name, feature in zip(OPENING_FEATURES, features, strict=True)
            ),
        )
        .filter(col("browsing_events") == 3)
    )
    converted_sessions = (
        events.filter(is_step(PURCHASE))
        .select(*SESSION_KEY, lit(True).alias("converted"))
        .distinct()
    )
    return session_features.join(
        converted_sessions, list(SESSION_KEY[::-1]), "left"
    ).fillna({"converted": False})


def score_conversion(events: DataFrame) -> EvaluationResult:
    """Compute a `conversion_score` for sessions starting in the last week, training on those that start earlier."""
    sessions = materialize(build_opening_features(events))
    is_holdout = col("start_date") >= get_holdout_start(events)
    scorecard = Scorecard.fit(
        sessions.filter(~is_holdout), OPENING_FEATURES, "converted"
    )
    return evaluate_scorecard(
        scorecard,
        sessions.filter(is_holdout),
        SESSION_KEY,
        "converted",
        "conversion_score",
    )

"""Scorecards: logistic regression over binned features, stored as a table of points per band."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tillwatch.models.features import count_by_band, lookup_band_value
from tillwatch.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorecard:
    """A model whose log odds are `base` plus the `points` for each feature's band. Unseen bands contribute 0."""

    base: float
    points: dict[str, dict[int, float]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_column: str
    ) -> "Scorecard":
        """Fit a scorecard to training data with a boolean `label_column`."""
        # Aggregate identical rows into one weighted row so that iteration cost does not grow with the data.
        counts_df = train_df.groupBy(
            *features, col(label_column).cast("long").alias("label")
        ).count()
        # Add one sample per class with all features missing, so the fit is defined even if a class is absent.
        prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).select(
            *(lit(0) for _ in features), "id", lit(1)
        )
        samples = materialize(counts_df.union(prior_df))

        bands = [
            (name, band)
            for name, counts in count_by_band(samples, features).items()
            for band in sorted(counts)
        ]
        one_hot_vector = array_to_vector(
            array(*((col(name) == band).cast("double") for name, band in bands))
        )
        regression = LogisticRegression(
            weightCol="count", regParam=0.005, maxIter=50, tol=1e-4
        )
        model = regression.fit(samples.withColumn("features", one_hot_vector))

        points = {name: {} for name in features}
        for (name, band), weight in zip(
            bands, model.coefficients.toArray(), strict=True
        ):
            points[name][band] = float(weight)
        return cls(model.intercept, points)

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = sum(
            (lookup_band_value(name, points) for name, points in self.points.items()),
            lit(self.base),
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class EvaluationResult:
    """A scorecard with its holdout `scores` and ROC AUC. The AUC is None unless the holdout has both classes."""

    scorecard: Scorecard
    scores: DataFrame
    area_under_roc: float | None


def evaluate_scorecard(
    scorecard: Scorecard,
    holdout_df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    score_column: str,
) -> EvaluationResult:
    """Score the holdout rows, keeping `keys` and `label_column`, and log the ROC AUC on the labelled rows."""
    scores = holdout_df.select(
        *keys, label_column, scorecard.probability().alias(score_column)
    )
    score_counts = materialize(
        scores.filter(col(label_column).isNotNull())
        .groupBy(score_column, col(label_column).cast("double").alias("label"))
        .count()
    )
    auc = None
    if score_counts.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol=score_column, weightCol="count", numBins=0
        ).evaluate(score_counts)
    log.info("%s: area under the ROC curve on held-out rows is %s", score_column, auc)
    return EvaluationResult(scorecard, scores, auc)

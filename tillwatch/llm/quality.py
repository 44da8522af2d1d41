"""A weakly supervised document quality classifier.

Heuristic labelling functions vote on every document, and the label model is fitted to the vote pattern counts of the
whole corpus. Its posteriors on a bounded sample then train a linear scorer over hashed features. The scorer also
covers texts on which all labelling functions abstain, and it can be applied to other corpora.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm.adam import minimise
from tillwatch.llm.documents import deterministic_uniform, get_unique_column_name
from tillwatch.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    classify_bytes,
    fit_label_model,
    sigmoid,
    is_repeat_at_lag,
    votes,
)
from tillwatch.llm.words import TokenizedTexts, hash_uint64, iter_text_slices
from tillwatch.sources.scratch import materialize

MIN_SCORE = 0.5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Settings for training the scorer on at most `sample_docs` documents, with 2 ** `feature_bits` features each."""

    labellers: tuple[Labeller, ...] = LABELLERS
    sample_docs: int = 6000
    feature_bits: int = 11
    docs_per_step: int = 256
    steps: int = 600
    rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the linear scorer trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = TokenizedTexts(texts)
        features = compute_hashed_features(words, len(self.weights).bit_length() - 1)
        return sigmoid(
            (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        ) * (words.counts > 0)


def compute_hashed_features(words: TokenizedTexts, bits: int) -> np.ndarray:
    """Hash each text's words into 2 ** `bits` buckets and return the square roots of the relative frequencies.

    Half of the buckets count the words themselves. The other half count word shape features: the classes of the
    leading and trailing bytes, the length, and whether the word repeats one of the previous two.
    """
    byte_classes = classify_bytes(words)
    hashes = words.hashes()
    affix_codes = np.zeros(len(hashes), np.int64)
    for offsets in (words.starts, words.starts + 1, words.ends - 2, words.ends - 1):
        affix_codes = affix_codes * 8 + byte_classes[offsets]
    lengths = np.minimum(words.ends - words.starts, 31)
    repeats = is_repeat_at_lag(hashes, words, 1) + 2 * is_repeat_at_lag(
        hashes, words, 2
    )

    def to_bucket_indices(values: np.ndarray, half: int) -> np.ndarray:
        return (2 * words.owner + half << bits - 1) + (
            values >> np.uint64(65 - bits)
        ).view(np.int64)

    shapes = (
        hash_uint64((3 * shape + i).astype(np.uint64))
        for i, shape in enumerate((affix_codes, lengths, repeats))
    )
    indices = np.concatenate(
        [
            to_bucket_indices(hashes, 0),
            *(to_bucket_indices(shape, 1) for shape in shapes),
        ]
    )
    counts = (
        np.bincount(indices, minlength=len(words.counts) << bits)
        .reshape(-1, 1 << bits)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(words.counts, 1).astype(np.float32)[:, None])


def fit_quality_model(
    docs: DataFrame, config: QualityTrainingConfig = QualityTrainingConfig()
) -> QualityModel:
    """Fit the label model to the votes on all of `docs`, and the scorer to its posteriors on a sample.

    Null texts are treated as empty, and duplicate rows are each counted. If `docs` is empty, the scorer accepts every
    text with at least one word. The model is deterministic and independent of partitioning.
    """

    @arrow_udf("binary")
    def votes_udf(texts: pa.Array) -> pa.Array:
        patterns = (
            votes(TokenizedTexts(chunk), config.labellers)
            for chunk in iter_text_slices(texts)
        )
        return pa.array(
            [row.tobytes() for chunk in patterns for row in chunk], pa.binary()
        )

    @arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        features = (
            compute_hashed_features(TokenizedTexts(chunk), config.feature_bits)
            for chunk in iter_text_slices(texts)
        )
        return pa.array(
            [row.tobytes() for chunk in features for row in chunk.astype(np.float16)],
            pa.binary(),
        )

    # Safe to collect: there are at most 3 ** len(labellers) vote patterns, regardless of corpus size.
    pattern_counts = (
        docs.groupBy(votes_udf("text").alias("votes"))
        .count()
        .toArrow()
        .sort_by("votes")
    )
    counts = pattern_counts["count"].to_numpy()
    label_model = fit_label_model(
        _to_matrix(pattern_counts["votes"], np.int8, len(config.labellers)), counts
    )

    ranked = docs.select(
        deterministic_uniform(config.seed, "doc_id", "text").alias("rank"), "text"
    )
    sampled = ranked.filter(col("rank") * int(counts.sum()) <= config.sample_docs)
    sampled = materialize(
        sampled.select(
            "rank",
            votes_udf("text").alias("votes"),
            features_udf("text").alias("features"),
        )
    )
    training_set = (
        sampled.distinct().orderBy("rank").limit(config.sample_docs).toArrow()
    )
    labels = label_model.posterior(
        _to_matrix(training_set["votes"], np.int8, len(config.labellers))
    )
    inputs = _to_matrix(training_set["features"], np.float16, 1 << config.feature_bits)
    return _fit_scorer(label_model, inputs, labels.astype(np.float32), config)


def _to_matrix(column: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _fit_scorer(
    label_model: LabelModel,
    inputs: np.ndarray,
    labels: np.ndarray,
    config: QualityTrainingConfig,
) -> QualityModel:
    """Fit a logistic regression to soft labels, with the bias initialised to the prior log-odds of high quality."""
    weights = np.zeros(inputs.shape[1], np.float32)
    bias = np.log(
        [label_model.good_share / (1 - label_model.good_share)], dtype=np.float32
    )
    rng = np.random.default_rng(config.seed)

    def compute_gradients() -> list[np.ndarray]:
        indices = rng.integers(len(labels), size=config.docs_per_step)
        batch = inputs[indices].astype(np.float32)
        errors = (sigmoid(batch @ weights + bias) - labels[indices]) / len(indices)
        return [
            errors @ batch + config.weight_decay * weights,
            errors.sum(keepdims=True),
        ]

    if len(labels):
        minimise([weights, bias], compute_gradients, config.steps, config.rate)
    return QualityModel(label_model, weights, float(bias[0]))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality_score"
) -> DataFrame:
    """Add a column with the probability that the full text is high quality. Null and blank texts score 0."""

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(chunk) for chunk in iter_text_slices(texts)])
        )

    return docs.withColumn(output_col, score_udf("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`."""
    score_col = get_unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )

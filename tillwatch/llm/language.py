"""Language identification with a byte-level GRU whose predictions are mean-pooled per document.

The network is trained on a bounded sample. Inference maps over whole texts and needs no shuffle. Texts are split
into windows with overlapping context, so a very long text is processed as a batch rather than one long sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, substring
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.adam import minimise
from tillwatch.llm.documents import deterministic_uniform, with_struct_fields
from tillwatch.llm.gru import PADDING, ByteGru
from tillwatch.llm.words import iter_text_slices
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOW_BYTES = 256
_CONTEXT_BYTES = 16
_NUM_LANES = 512
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "lang_shares": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. Steps use random crops of up to `sample_docs` passages of `passage_chars`, one per document."""

    sample_docs: int = 8000
    passage_chars: int = 256
    hidden: int = 16
    crop_bytes: int = 64
    crops_per_step: int = 96
    steps: int = 300
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def byte_labels(self, text: str) -> list[str]:
        """Return the most probable language for each UTF-8 byte of `text`."""
        label_batches = (
            probs.argmax(axis=1).T[valid_mask.T]
            for _, probs, valid_mask in self._windows([text.encode()])
        )
        return [self.languages[label] for batch in label_batches for label in batch]

    def pool(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text and language, the mean byte probability and the fraction of bytes where it ranks first."""
        prob_sums, top_counts = np.zeros((2, len(texts), len(self.languages)))
        for text_indices, probs, valid_mask in self._windows(texts):
            is_top = (probs == probs.max(axis=1, keepdims=True)) & valid_mask[:, None]
            np.add.at(
                prob_sums, text_indices, (probs * valid_mask[:, None]).sum(axis=0).T
            )
            np.add.at(top_counts, text_indices, is_top.sum(axis=0, dtype=np.int16).T)
        return tuple(
            sums / np.maximum(sums.sum(axis=1, keepdims=True), 0.5)
            for sums in (prob_sums, top_counts)
        )

    def _windows(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, class probabilities and non-padding mask for each batch of windows."""
        concatenated = _ConcatenatedTexts(texts)
        window_counts = -(-concatenated.lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        ) * _WINDOW_BYTES - _CONTEXT_BYTES
        centre = slice(_CONTEXT_BYTES, -_CONTEXT_BYTES)
        for start in range(0, len(text_indices), _NUM_LANES):
            batch = slice(start, start + _NUM_LANES)
            token_ids = concatenated.crops(
                text_indices[batch], offsets[batch], _WINDOW_BYTES + 2 * _CONTEXT_BYTES
            )
            yield text_indices[batch], self.network.probabilities(token_ids)[
                centre
            ], token_ids[centre] != PADDING


class _ConcatenatedTexts:
    """Texts concatenated into a single array of token IDs, with ASCII letters lowercased."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.symbols = np.append(
            np.frombuffer(b"".join(texts).lower(), np.uint8), np.int16(PADDING)
        )

    def crops(
        self, text_indices: np.ndarray, offsets: np.ndarray, length: int
    ) -> np.ndarray:
        """Extract `length` tokens for each text index and offset, padding positions outside the text."""
        positions = offsets + np.arange(length)[:, None]
        return self.symbols[
            np.where(
                (positions >= 0) & (positions < self.lengths[text_indices]),
                self.starts[text_indices] + positions,
                -1,
            )
        ]


def fit_language_model(
    labelled_docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on `text` and `lang` using backpropagation through time and class-balanced sampling.

    Rows with no language or no letters are ignored, and duplicate texts count once. If no rows remain, the model
    has no languages. The result is deterministic and independent of input partitioning.
    """
    sample = _sample_passages(labelled_docs, config).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru(len(languages), config.hidden, rng)
    passages = _ConcatenatedTexts(sample["passage"].cast(pa.binary()).to_pylist())
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))

    def compute_batch_gradients() -> list[np.ndarray]:
        indices = rng.choice(len(labels), config.crops_per_step, p=sampling_probs)
        offsets = rng.integers(
            -_CONTEXT_BYTES,
            np.maximum(passages.lengths[indices] - config.crop_bytes // 2, 1),
        )
        return network.gradients(
            passages.crops(indices, offsets, config.crop_bytes), labels[indices]
        )

    if len(languages) > 1:
        minimise(network.parameters, compute_batch_gradients, config.steps, config.rate)
    return LanguageModel(tuple(languages), network)


def _sample_passages(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample texts, balanced across languages where the data allows, and extract one random passage from each."""
    labelled_docs = labelled_docs.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(labelled_docs.groupBy("lang").count())
    # Approximate each text's rank in a random ordering of its language. Oversample by 2x to allow for duplicates.
    rank = deterministic_uniform(config.seed, "text") * col("count")
    ranked = lookup_join(labelled_docs, lang_counts, ["lang"]).withColumn("rank", rank)
    sampled = ranked.where(
        col("rank") <= 2 * config.sample_docs / max(lang_counts.count(), 1)
    )
    num_offsets = greatest(F.length("text") - config.passage_chars, lit(0)) + 1
    start = (deterministic_uniform(config.seed + 1, "text") * num_offsets).cast(
        "int"
    ) + 1
    passages = sampled.select(
        "rank", "lang", substring("text", start, config.passage_chars).alias("passage")
    )
    passages = passages.where(col("passage").rlike(_LETTER)).distinct()
    return passages.orderBy("rank", "lang", "passage").limit(config.sample_docs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `lang_score` (its mean probability) and `lang_shares` (the fraction of bytes per language).

    Only `text` is read. Ties resolve to the language that sorts first. If the text is null or has no letters, or
    the model has no languages, the prediction is `und` with a score of 0 and empty `lang_shares`.
    """

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        if model.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER).to_pylist()
            pooled = (
                row
                for batch in iter_text_slices(texts)
                for row in zip(*model.pool(batch))
            )
            for i, (mean_probs, shares) in enumerate(pooled):
                if has_letters[i]:
                    lang_shares = [
                        (language, share)
                        for language, share in zip(model.languages, shares)
                        if share
                    ]
                    predictions[i] = (
                        model.languages[mean_probs.argmax()],
                        mean_probs.max(),
                        lang_shares,
                    )
        return pa.array(predictions, _PREDICTION_TYPE)

    return with_struct_fields(docs, predict("text"))

"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

The heuristics overlap by design: most junk triggers several. Expectation-maximisation uses only their agreement
to estimate each one's accuracy on good and junk texts (Dawid and Skene, 1979).
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import WHITE_SPACE, TokenizedTexts, hash_uint64

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Byte classes. All non-ASCII bytes are treated as caseless letters.
SPACE, LOWER, UPPER, NON_ASCII, DIGIT, SENTENCE_END, PUNCTUATION, SYMBOL = range(8)
_BYTES_BY_CLASS = {
    SPACE: WHITE_SPACE,
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    NON_ASCII: bytes(range(128, 256)),
    DIGIT: string.digits.encode(),
    SENTENCE_END: b".!?",
    PUNCTUATION: b",;:'\"()-",
}
_CLASS_OF_BYTE = bytes(
    next((kind for kind in _BYTES_BY_CLASS if byte in _BYTES_BY_CLASS[kind]), SYMBOL)
    for byte in range(256)
)


class Labeller(NamedTuple):
    """Votes good or junk when `signal` is in the matching inclusive range. Abstains otherwise or below `min_words`."""

    signal: str
    good: tuple[float, float]
    junk: tuple[float, float]
    min_words: int


LABELLERS = (
    Labeller("alphanumerics_per_byte", good=(0.88, 1), junk=(0, 0.78), min_words=8),
    Labeller("digits_per_byte", good=(0, 0.1), junk=(0.5, 1), min_words=40),
    Labeller("capitals_per_letter", good=(0, 0.12), junk=(0.5, 1), min_words=3),
    Labeller("words_starting_upper", good=(0, 0.35), junk=(0.7, 1), min_words=8),
    Labeller("symbols_per_word", good=(0, 0.05), junk=(0.25, np.inf), min_words=5),
    Labeller("words_ending_in_symbol", good=(0, 0.03), junk=(0.2, 1), min_words=3),
    Labeller("words_with_doubled_mark", good=(0, 0.03), junk=(0.25, 1), min_words=3),
    Labeller(
        "words_starting_alphanumeric", good=(0.9, 1), junk=(0, 0.72), min_words=15
    ),
    Labeller("words_repeating_previous", good=(0, 0.08), junk=(0.3, 1), min_words=5),
    Labeller(
        "words_repeating_second_last", good=(0, 0.08), junk=(0.25, 1), min_words=10
    ),
    Labeller("words_in_repeated_pairs", good=(0, 0.15), junk=(0.4, 1), min_words=10),
    Labeller("sentence_ends_per_word", good=(0.02, 0.25), junk=(0.6, 1), min_words=15),
    Labeller("short_words", good=(0.15, 0.7), junk=(0, 0.06), min_words=40),
)


def classify_bytes(words: TokenizedTexts) -> np.ndarray:
    """Return the class of each byte in `words.content`."""
    return np.frombuffer(words.content.translate(_CLASS_OF_BYTE), np.uint8)


def is_repeat_at_lag(values: np.ndarray, words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return a mask of words whose value equals that of the word `lag` positions earlier in the same text."""
    is_repeat = np.zeros(len(values), bool)
    is_repeat[lag:] = (values[lag:] == values[:-lag]) & (
        words.owner[lag:] == words.owner[:-lag]
    )
    return is_repeat


def compute_quality_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the per-text ratios used by the labellers."""
    byte_classes = classify_bytes(words)
    hashes = words.hashes()
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1]
    lengths = words.ends - words.starts
    bigram_hashes = hash_uint64(np.roll(hashes, 1)) + hashes
    bigram_hashes[words.first[:-1][words.counts > 0]] = 0

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.text_starts[:-1], dtype=np.uint32)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[mask], minlength=len(words.counts)) / np.maximum(
            words.counts, 1
        )

    num_letters = count_bytes((byte_classes >= LOWER) & (byte_classes <= NON_ASCII))
    num_digits = count_bytes(byte_classes == DIGIT)
    num_non_space = np.maximum(count_bytes(byte_classes != SPACE), 1)
    return {
        "alphanumerics_per_byte": (num_letters + num_digits) / num_non_space,
        "digits_per_byte": num_digits / num_non_space,
        "capitals_per_letter": count_bytes(byte_classes == UPPER)
        / np.maximum(num_letters, 1),
        "words_starting_upper": word_fraction(first_class == UPPER),
        "symbols_per_word": count_bytes(byte_classes == SYMBOL)
        / np.maximum(words.counts, 1),
        "words_ending_in_symbol": word_fraction(last_class == SYMBOL),
        "words_with_doubled_mark": word_fraction(
            (last_class >= SENTENCE_END) & (last_class == byte_classes[words.ends - 2])
        ),
        "words_starting_alphanumeric": word_fraction(first_class <= DIGIT),
        "words_repeating_previous": word_fraction(is_repeat_at_lag(hashes, words, 1)),
        "words_repeating_second_last": word_fraction(
            is_repeat_at_lag(hashes, words, 2)
        ),
        "words_in_repeated_pairs": word_fraction(
            np.any(
                [is_repeat_at_lag(bigram_hashes, words, lag) for lag in range(1, 9)],
                axis=0,
            )
        ),
        "sentence_ends_per_word": word_fraction(last_class == SENTENCE_END),
        "short_words": word_fraction(
            (first_class <= NON_ASCII)
            & (lengths <= np.where(first_class == NON_ASCII, 6, 4))
        ),
    }


def votes(words: TokenizedTexts, labellers: tuple[Labeller, ...]) -> np.ndarray:
    """Apply each labeller to each text and return a vote matrix with shape (texts, labellers)."""
    signals = compute_quality_signals(words)

    def apply_labeller(labeller: Labeller) -> np.ndarray:
        values = signals[labeller.signal]
        range_masks = [
            (low <= values) & (values <= high)
            for low, high in (labeller.good, labeller.junk)
        ]
        return np.select(
            [words.counts < labeller.min_words, *range_masks],
            [ABSTAIN, GOOD, JUNK],
            ABSTAIN,
        )

    return np.column_stack([apply_labeller(labeller) for labeller in labellers]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy on good and junk texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good given each vote pattern. Abstentions are ignored."""
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds += (patterns == GOOD) @ np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_junk)
        )
        log_odds += (patterns == JUNK) @ np.log(
            (1 - self.accuracy_on_good) / self.accuracy_on_junk
        )
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation over the distinct vote `patterns` and their `counts` until convergence.

    The prior assumes that a labeller rarely flags a good text but detects only some kinds of junk. It initialises
    the model and smooths the estimates with a pseudo-count of ten texts. This determines which latent class is
    good and keeps the model well defined on a corpus that is empty or has no junk.
    """
    num_labellers = patterns.shape[1]
    prior_weight = 10
    prior = LabelModel(0.8, np.full(num_labellers, 0.99), np.full(num_labellers, 0.4))

    def estimate_accuracy(
        class_counts: np.ndarray, label: int, prior_accuracy: np.ndarray
    ) -> np.ndarray:
        return (class_counts @ (patterns == label) + prior_weight * prior_accuracy) / (
            class_counts @ (patterns != ABSTAIN) + prior_weight
        )

    posterior = prior.posterior(patterns)
    while True:
        good_counts = counts * posterior
        junk_counts = counts * (1 - posterior)
        model = LabelModel(
            (good_counts.sum() + prior_weight * prior.good_share)
            / (counts.sum() + prior_weight),
            estimate_accuracy(good_counts, GOOD, prior.accuracy_on_good),
            estimate_accuracy(junk_counts, JUNK, prior.accuracy_on_junk),
        )
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if counts @ np.abs(posterior - prev_posterior) <= 1e-8 * counts.sum():
            return model

"""Test GRU gradients and language identification on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    create_corpus_from_texts,
    make_edge_case_rows,
    generate_text,
    row,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.llm.gru import PADDING, ByteGru
from tillwatch.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
)

FAST_TRAINING_CONFIG = LanguageTrainingConfig(steps=60, crops_per_step=32)


def generate_language_text(rng: Random, language: str, n_words: int) -> str:
    """Generate text in one of two synthetic languages that share an alphabet and differ only in character order."""
    text = generate_text(rng, n_words).lower().replace(".", "")
    return text if language == "ahead" else text[::-1]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    return create_corpus_df(
        spark,
        (
            row(doc_id, generate_language_text(rng, lang, 40), lang)
            for doc_id, lang in enumerate(["ahead", "back"] * 60)
        ),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, rng, np.float64)
    symbols = rng.choice([0, 1, 2, PADDING], (7, 5))
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(network.probabilities(symbols)[:, labels, np.arange(5)])[
            symbols != PADDING
        ].mean()

    for param in network.parameters:
        param *= 8
    for param, gradient in zip(network.parameters, network.gradients(symbols, labels)):
        step = rng.normal(size=param.shape) * 1e-6
        param += step
        loss_plus = compute_loss()
        param -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
        param += step


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    predictions = collect_dicts(
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id")
    )
    assert all(
        doc["held_out"] == (crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        for doc in predictions
    )
    assert (
        all(0 < doc["score"] <= 1 for doc in predictions)
        and len(predictions) == docs_df.count()
    )
    assert (
        np.mean(
            [doc["lang_pred"] == doc["lang"] for doc in predictions if doc["held_out"]]
        )
        > 0.98
    )


def test_labels_every_byte_and_predicts_from_full_text(spark, model):
    rng = Random(1)
    head = generate_language_text(rng, "ahead", 2000)
    tail = generate_language_text(rng, "back", 6000)
    labels = model.byte_labels(f"{head} {tail}")
    assert len(labels) == len(head) + 1 + len(tail)
    assert labels[: len(head)].count("ahead") > 0.95 * len(head) and labels.count(
        "back"
    ) > 0.95 * len(tail)
    (doc,) = collect_dicts(
        identify_languages(create_corpus_from_texts(spark, [f"{head} {tail}"]), model)
    )
    assert doc["lang_pred"] == "back" and dict(doc["lang_shares"])[
        "back"
    ] == pytest.approx(0.75, abs=0.03)


def test_model_is_independent_of_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(3), FAST_TRAINING_CONFIG)
    assert all(
        map(
            np.array_equal, model.network.parameters, retrained_model.network.parameters
        )
    )


def test_predicts_und_when_text_has_no_letters_or_model_has_no_languages(spark, model):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*make_edge_case_rows(), row(8, "12 + 3 😀")])
    )
    undetermined_df = identify_languages(docs_df, model).filter("lang_pred = 'und'")
    assert collect_sorted_tuples(undetermined_df, "doc_id", "lang_score") == [
        (doc_id, 0) for doc_id in (None, 1, 2, 3, 8)
    ]
    for condition, expected_languages in (
        ("lang IS NULL", {"und"}),
        ("lang = 'xx'", {"und", "xx"}),
    ):
        predictions_df = identify_languages(
            docs_df, fit_language_model(docs_df.filter(condition), FAST_TRAINING_CONFIG)
        )
        assert {
            language
            for (language,) in collect_sorted_tuples(predictions_df, "lang_pred")
        } == expected_languages

"""Test the label model on votes with known accuracies and the classifier against held-out labels."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    create_corpus_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLERS,
    fit_label_model,
    votes,
)
from tillwatch.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    compute_hashed_features,
    score_quality,
)
from tillwatch.llm.words import TokenizedTexts


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_junk = np.array([0.7, 0.9, 0.85, 0.4, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    vote_matrix = np.where(
        rng.random(is_correct.shape) < 0.25,
        ABSTAIN,
        np.where(is_good == is_correct, GOOD, JUNK),
    )
    model = fit_label_model(*np.unique(vote_matrix, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert [*model.accuracy_on_good, *model.accuracy_on_junk] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_junk], abs=0.02
    )
    assert np.mean((model.posterior(vote_matrix) > 0.5) == is_good[:, 0]) > np.mean(
        (vote_matrix.sum(axis=1) >= 0) == is_good[:, 0]
    )


def test_votes_and_features_are_independent_of_batching():
    texts = [
        b"",
        b"a",
        b"a a b a b a b a b a b",
        b"a b " * 9,
        b" ",
        b"!",
        generate_text(Random(0), 80).encode(),
        b"",
    ]
    for transform in (
        lambda batch: votes(batch, LABELLERS),
        lambda batch: compute_hashed_features(batch, 8),
    ):
        assert np.array_equal(
            transform(TokenizedTexts(texts)),
            np.vstack([transform(TokenizedTexts([text])) for text in texts]),
        )


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir"])
def test_classifier_matches_ground_truth_labels(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = collect_dicts(
        queries.document_quality(spark, folder).join(
            queries.read_table(spark, folder, "labels"), "doc_id"
        )
    )
    assert np.mean([doc["kept"] for doc in docs if doc["quality"]]) > 0.99
    assert np.mean([doc["kept"] for doc in docs if not doc["quality"]]) < 0.05


def test_clean_corpus_is_retained_and_fit_is_independent_of_partitioning(spark):
    rng = Random(1)
    docs = create_corpus_from_texts(
        spark, (generate_text(rng, rng.randint(1, 200)) for _ in range(400))
    )
    model = fit_quality_model(docs)
    assert drop_low_quality(docs, model).count() == 400
    assert np.array_equal(model.weights, fit_quality_model(docs.repartition(3)).weights)


def test_texts_without_words_score_zero(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    for model in (fit_quality_model(docs), fit_quality_model(docs.limit(0))):
        scores = collect_sorted_tuples(
            score_quality(docs, model), "doc_id", "quality_score"
        )
        assert [doc_id for doc_id, score in scores if score == 0] == [None, 1, 2, 3]
        assert all(score > 0.5 for doc_id, score in scores if doc_id in (4, 5))
        assert drop_low_quality(docs, model).columns == docs.columns

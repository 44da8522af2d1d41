"""Test embedding clustering against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.rows import create_df, collect_sorted_tuples
from tillwatch.llm.embedding_dedup import (
    GraphSettings,
    tune_beam_width,
    cluster_embeddings,
)
from tillwatch.llm.hnsw import NO_NODE, SmallWorld

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def table(spark, rows):
    rows = [dict(zip(("vec_id", "embedding", "label"), values)) for values in rows]
    return create_df(spark, rows, "vec_id long, embedding array<float>, label int")


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shard_rows", [300, 50_000])
def test_clusters_and_link_counts_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1000, 32))
    base_indices = np.concatenate([np.arange(200), np.zeros(250, int)])
    near_duplicates = base[base_indices] + rng.normal(size=(450, 32)) * rng.uniform(
        0.05, 0.25, (450, 1)
    )
    vectors = np.vstack(
        [base, near_duplicates, base[:20], 3 * base[10:30], base[40:50]]
    ).astype(np.float32)
    labels = (
        np.concatenate(
            [
                np.arange(1000),
                base_indices,
                np.arange(20),
                np.arange(10, 30),
                np.arange(41, 51),
            ]
        )
        % 2
    )

    unit_vectors = normalise_vectors(vectors.astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = brute_force_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = table(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_tuples(
        cluster_embeddings(
            embeddings_df, settings=GraphSettings(shard_rows=shard_rows)
        ),
        *COLUMNS,
    ) == [
        (vec_id, adjacency[vec_id].sum(), min(component), min(component) == vec_id)
        for vec_id, component in components.items()
    ]


def test_invalid_vectors_have_no_links_and_all_rows_are_counted(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, infinity],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
        (15, [2.0], 1),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, 1.0], 1),
        (None, [1e-40, 0.0], 1),
    ]
    assert collect_sorted_tuples(
        cluster_embeddings(with_conflicting_columns(table(spark, rows))), *COLUMNS
    ) == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
    ]


def test_hnsw_finds_nearest_neighbours_and_has_no_duplicate_links():
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(rng.normal(size=(3000, 24)))
    queries = normalise_vectors(rng.normal(size=(200, 24)))
    graph = SmallWorld.build(vectors, degree=12, beam=32)
    neighbours, _ = graph.search(queries, beam=64)
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10]).mean()
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        > 0.9
    )
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    for layer in graph.layers:
        links = np.sort(np.column_stack([layer, np.arange(len(layer))]), axis=1)
        assert ((links[:, 1:] != links[:, :-1]) | (links[:, 1:] == NO_NODE)).all()


def test_tuning_increases_beam_width_when_recall_is_low():
    vectors = normalise_vectors(np.random.default_rng(2).normal(size=(3000, 48)))
    settings = GraphSettings(degree=4, build_beam=8, first_beam=4, min_recall=0.95)
    graph = SmallWorld.build(vectors, settings.degree, settings.build_beam)
    tuned_width = tune_beam_width(graph, vectors, 0.98, settings)

    def compute_recall(beam_width: int) -> float:
        return np.mean(
            graph.search(vectors[:500], beam_width)[0][:, 0] == np.arange(500)
        )

    assert compute_recall(settings.first_beam) < 0.9 < compute_recall(tuned_width)

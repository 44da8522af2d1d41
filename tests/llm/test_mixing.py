"""Test token quotas, min-cost max-flow routing (against exhaustive search) and document sampling for source mixes."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tests.sessions import UNOPTIMISED_CONF, measured, session_settings
from tillwatch.llm import queries
from tillwatch.llm.flow import route_tokens, allocate_token_budget
from tillwatch.llm.mixing import MixConfig, mix_sources, plan_mix, word_count


def test_excess_budget_of_small_sources_is_redistributed_by_weight():
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 1000,
        None: 1000,
        "empty": 0,
        "unwanted": 50,
    }
    weights = {"tiny": 5, "small": 2, "large": 3, None: 1, "empty": 5}
    expected = {
        "tiny": 20,
        "small": 200,
        "large": 600,
        None: 200,
        "empty": 0,
        "unwanted": 0,
    }
    assert allocate_token_budget(sizes, weights, 1020, max_epochs=2) == expected


@pytest.mark.parametrize("seed", range(25))
def test_route_tokens_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    sizes = {
        pattern: rng.choice([1, 2, 4])
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    }
    sizes = {tuple(pattern): size for pattern, size in sizes.items()}
    quotas = {source: rng.randrange(6) for source in "abc"}

    def score_flows(flows: dict) -> tuple[int, float]:
        inflow = sum(map(Counter, flows.values()), Counter())
        outflow = {pattern: sum(flows[pattern].values()) for pattern in sizes}
        if not inflow <= Counter(quotas) or any(
            outflow[pattern] > 2 * sizes[pattern] for pattern in sizes
        ):
            return -1, 0
        return inflow.total(), -sum(
            outflow[pattern] * (outflow[pattern] + 1) / sizes[pattern]
            for pattern in sizes
        )

    candidate_flows = [
        [dict(zip(pattern, split)) for split in product(range(6), repeat=len(pattern))]
        for pattern in sizes
    ]
    best_score = max(
        score_flows(dict(zip(sizes, assignment)))
        for assignment in product(*candidate_flows)
    )
    assert score_flows(route_tokens(sizes, quotas, max_epochs=2)) == best_score


def test_overlapping_sources_reach_targets_with_even_oversampling(spark):
    patterns = [["news"], ["web", "news", "web"], ["web"], ["web"], [], None]
    rows = [
        {"doc_id": n, "text": "word " * (n % 7 + 7), "tags": patterns[n % 6]}
        for n in range(4200)
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, tags array<string>")
    config = MixConfig({"news": 3, "web": 2})
    with session_settings(spark, UNOPTIMISED_CONF), measured(spark) as metrics:
        mixed_df = mix_sources(docs_df, config, col("tags"), word_count())
        samples = collect_sorted_tuples(mixed_df, "doc_id", "epoch", "mix_source")
    assert metrics.largest_task < 700

    tokens_by_source = Counter()
    for doc_id, _, source in samples:
        assert source in rows[doc_id]["tags"]
        tokens_by_source[source] += doc_id % 7 + 7
    assert tokens_by_source == pytest.approx({"news": 25_200, "web": 16_800}, abs=26)
    counts_by_doc = Counter(doc_id for doc_id, _, _ in samples)
    assert (
        len(counts_by_doc) == 2800
        and set(counts_by_doc.values()) == {1, 2}
        and len(set(samples)) == len(samples)
    )

    def resample(mix_config: MixConfig) -> list[tuple]:
        resampled_df = mix_sources(
            docs_df.repartition(3), mix_config, col("tags"), word_count()
        )
        return collect_sorted_tuples(resampled_df, "doc_id", "epoch", "mix_source")

    plan_df = plan_mix(docs_df, config, col("tags"), word_count()).select(
        "document.doc_id", inline("draws")
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "epoch", "mix_source") == samples
    assert resample(config) == samples != resample(MixConfig(config.weights, seed=1))


def test_sample_corpus_sources_are_within_one_document_of_target(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert mix_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    agg_exprs = [
        F.sum("taken").alias("taken"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    ]
    sources = collect_dicts(
        mix_df.groupBy("source", "source_size", "target")
        .agg(*agg_exprs)
        .orderBy("source")
    )
    assert sum(source["target"] for source in sources) == pytest.approx(
        1.5 * sum(source["size"] for source in sources)
    )
    tokens_per_weight = sources[2]["target"]
    for i, source in enumerate(sources):
        assert source["target"] == pytest.approx(
            min((5, 2, 1)[i % 3] * tokens_per_weight, 2 * source["size"])
        )
        assert abs(source["taken"] - source["target"]) <= source["largest"] / 2 + 1
        assert source["source_size"] == source["size"]


def test_preserves_columns_of_edge_case_rows_and_skips_texts_without_words(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    assert queries.build_default_mix_config(docs_df).weights == {"web": 5, None: 2}
    mixed_df = mix_sources(
        docs_df,
        MixConfig({"web": 1, None: 1}, budget_share=2),
        array("source"),
        word_count(),
    )
    assert set(mixed_df.columns) == {*docs_df.columns, "mix_source"}
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    ) == {None: 2, 4: 2, 5: 6, 6: 2, 7: 2}

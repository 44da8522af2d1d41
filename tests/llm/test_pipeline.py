"""Tests for the end-to-end pipeline and for all queries on empty tables."""

import pytest
from tests.llm.corpus import row
from tests.rows import create_df, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.sources.datasets import dataset_path


def write_inputs(data_dir, docs, benchmark_text: str) -> str:
    docs.write.parquet(dataset_path(str(data_dir), "documents"))
    benchmark_df = create_df(
        docs.sparkSession,
        [{"item_id": 1, "text": benchmark_text}],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(dataset_path(str(data_dir), "benchmark"))
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "embeddings"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            dataset_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.document_languages,
        queries.pseudonymised_documents,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.line_deduplicated_documents,
        queries.masked_token_counts,
        queries.simhash_near_duplicates,
        queries.document_quality,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

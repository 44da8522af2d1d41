"""Helpers for building small test corpora. All texts, people and credentials in these tests are fictitious."""

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "document Document_ result fingerprint line group rank size count score kept spans retries draws changes edited "
    "n_tokens dropped_lines epoch lang_pred sources node _salt"
).split()


def row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def create_corpus_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, list(rows), DOCUMENT_SCHEMA)


def create_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_corpus_df(
        spark, (row(doc_id, text) for doc_id, text in enumerate(texts))
    )


def word(rng: Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(1, 4))
    )


def generate_text(rng: Random, n_words: int) -> str:
    """Generate `n_words` synthetic words, grouped into sentences of up to ten words."""
    sentence_lengths = [min(10, n_words - start) for start in range(0, n_words, 10)]
    return " ".join(
        " ".join(word(rng) for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = Random(1)
    duplicate_row = row(5, generate_text(rng, 40))
    return [
        row(1, None),
        row(2, ""),
        row(3, " \n\t\n"),
        row(4, generate_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        row(5, generate_text(rng, 30)),
        row(None, generate_text(rng, 50), lang=None, source=None),
        row(None, None, lang=None, source=None),
        row(6, "Ünï\x00cödé 😀 漢字\r\nİß", lang="xx"),
        row(7, "x" * 200_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c"], lit("extra")))


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component, computed by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components

"""Test incremental token counts against a full re-encoding of the edited text."""

import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import from_json, lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_corpus_df,
    create_corpus_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, collect_sorted_tuples
from tillwatch.llm import queries
from tillwatch.llm.token_counts import Vocabulary, apply_edits, count_tokens
from tillwatch.llm.token_tree import TokenTree

TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "'ll",
    "s",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "12",
    "²",
    ".",
    ",",
    "。",
    "é",
    "漢",
    "😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def count(vocabulary):
    return vocabulary.counter()


@pytest.fixture(scope="module")
def other() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 20), TEXT_STRATEGY), max_size=6
    ),
    st.integers(1, 9),
)
def test_incremental_count_matches_full_recount(count, text, edits, leaf_chars):
    tree = TokenTree.build(text, count, leaf_chars)
    for start, length, replacement in [(0, 0, ""), *edits]:
        tree = TokenTree(text, tree.chars, tree.tokens, count, leaf_chars)
        tree.replace(start, start + length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.total) == (text, count(text))


def test_edit_reencodes_only_nearby_text(count):
    tree = TokenTree.build(generate_text(Random(0), 50_000), count, 256)
    initial_encoded_chars = tree.encoded_chars
    tree.replace(100_000, 100_010, "something else")
    assert tree.encoded_chars - initial_encoded_chars < 600 and tree.total == count(
        tree.text
    )


def test_long_whitespace_counts_match_reference_tokenizer(count, other):
    for length in (199, 200, 201, 202, 203, 402, 1_200_000):
        for text in (f"a{' ' * length}b", "a" + "\n" * length):
            assert TokenTree.build(text, count, 256).total == len(
                other.encode(text, add_special_tokens=False)
            )


def test_applies_edits_to_persisted_trees_for_edge_case_rows(
    spark, vocabulary, count, tmp_path
):
    rows = make_edge_case_rows()
    count_tokens(
        with_conflicting_columns(create_corpus_df(spark, rows)), vocabulary
    ).write.parquet(str(tmp_path / "counted"))
    edits = '[{"start": -4, "replacement": "A "}, {"start": 3, "end": 9}, {"end": 1}, null, {"start": 900000}]'
    edits = from_json(
        lit(edits), "array<struct<start: long, end: long, replacement: string>>"
    )
    edited_docs = collect_dicts(
        apply_edits(spark.read.parquet(str(tmp_path / "counted")), edits, vocabulary)
    )
    expected = (
        f"A {text[:1]}{text[7:]}" for text in (doc["text"] or "" for doc in rows)
    )
    assert sorted(doc["text"] for doc in edited_docs) == sorted(expected)
    assert all(
        doc["n_tokens"] == count(doc["text"]) and doc["changes"] == "extra"
        for doc in edited_docs
    )


def test_rows_without_edits_are_unchanged(spark, vocabulary):
    counts_df = count_tokens(
        create_corpus_from_texts(spark, [None, "", "Hello world"]), vocabulary
    )
    no_edits = lit(None).cast(
        "array<struct<start: long, end: long, replacement: string>>"
    )
    assert collect_sorted_tuples(
        apply_edits(counts_df, no_edits, vocabulary),
        "text",
        "n_tokens",
        "encoded_chars",
    ) == [
        (None, 0, 0),
        ("", 0, 0),
        ("Hello world", 2, 0),
    ]


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample_dir, other):
    docs = queries.read_table(spark, sample_dir, "documents")
    results = collect_dicts(
        queries.masked_token_counts(spark, sample_dir).join(docs, "doc_id")
    )
    assert all(
        doc["n_tokens"] == len(other.encode(doc["text"], add_special_tokens=False))
        for doc in results
    )
    assert all(
        doc["n_edits"] or doc["n_tokens_masked"] == doc["n_tokens"] for doc in results
    )
    assert (
        0
        < sum(doc["encoded_chars"] for doc in results)
        < 600 * sum(doc["n_edits"] for doc in results)
    )

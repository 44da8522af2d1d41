"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import (
    create_corpus_df,
    create_corpus_from_texts,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tests.sessions import UNOPTIMISED_CONF, session_settings
from tillwatch.llm import queries
from tillwatch.llm.decontamination import compute_benchmark_overlap, drop_contaminated


def words_of(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_expected_overlaps(texts, items):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    window_lengths = set(map(len, item_ids_by_window))
    for words in map(words_of, texts):
        spans = [
            (pos, pos + length)
            for length in window_lengths
            for pos in range(len(words) - length + 1)
        ]
        spans = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_window
        ]
        item_ids = {
            item_id
            for start, end in spans
            for item_id in item_ids_by_window[words[start:end]]
        }
        yield len(words), sorted(
            {pos for span in spans for pos in range(*span)}
        ), sorted(item_ids - {None})


def benchmark(spark, items):
    return create_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


@pytest.mark.parametrize(
    ("gram_words", "filter_bytes", "settings"),
    [(6, 1 << 20, {}), (2, 1, UNOPTIMISED_CONF), (10, 64, {})],
)
def test_finds_all_occurrences_of_benchmark_windows(
    spark, gram_words, filter_bytes, settings
):
    rng = Random(gram_words)

    def generate_words(count: int) -> list[str]:
        return rng.choices(
            ["a", "B", "é", "É", "7", "samehead1sametail", "samehead2sametail"], k=count
        )

    passages = [generate_words(length) for length in (*range(3, 14), 25, 40)] + [
        ["a"] * 12,
        ["lone"],
        ["two", "words"],
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [(0, "the same id"), (None, "no id"), (90, None), (91, "?!"), items[12]]
    texts = ["a " * 40, "The same-ID, no id", "two", "words", "a " * 5, "a " * 5]
    for _ in range(300):
        excerpt = rng.choice(passages)[
            rng.choice([0, 0, 1, 3]) : rng.choice([None, None, -1, 10, 13])
        ]
        texts.append(
            rng.choice(" ,\n_").join(
                generate_words(rng.randrange(15))
                + excerpt
                + generate_words(rng.randrange(15))
            )
        )

    with session_settings(spark, settings):
        overlap_df = compute_benchmark_overlap(
            create_corpus_from_texts(spark, texts),
            benchmark(spark, items),
            10,
            gram_words,
            filter_bytes,
        )
        actual = collect_dicts(overlap_df.orderBy("doc_id"))
    for doc, (n_words, hit_positions, item_ids) in zip(
        actual, compute_expected_overlaps(texts, items), strict=True
    ):
        assert (doc["n_words"], doc["n_hit"], doc["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in doc["spans"] for pos in range(span["start"], span["end"])
        ] == hit_positions


def test_sample_corpus_report_has_expected_counts_and_item_digests(spark, sample_dir):
    docs = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_tuples(report_df, *report_df.columns) == [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(hit_positions),
        )
        for (doc_id, _), (n_words, hit_positions, ids) in zip(
            docs, compute_expected_overlaps([text for _, text in docs], items)
        )
    ]


def test_edge_case_rows_are_filtered_independently(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(1, rows[3]["text"][-200:]), (2, rows[4]["text"])])
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(clean_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        5,
        6,
        7,
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)

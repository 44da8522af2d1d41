"""Test SimHash grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_corpus_df,
    brute_force_components,
    create_corpus_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tests.sessions import UNOPTIMISED_CONF, measured, session_settings
from tillwatch.llm import queries
from tillwatch.llm.simhash_dedup import (
    drop_near_duplicates,
    build_hamming_edges,
    simhash,
    assign_simhash_groups,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "two\vWORDS", "a b c d", "É É x \x1c y", "a a a a a b"]
)
def test_simhash_matches_reference_on_short_and_edge_case_texts(text):
    assert simhash(text.encode(), 3) & UINT64_MASK == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 1024), (1, 1024), (3, 1024), (3, 8), (4, 1024)]
)
def test_hamming_edges_preserve_connected_components(spark, distance, tile_rows):
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    values = {
        0,
        UINT64_MASK,
        1 << 63,
        *centres,
        *(flip_random_bits(centre, rng.randint(1, 5)) for centre in centres),
    }
    values |= {flip_random_bits(centres[0], rng.randint(1, 4)) for _ in range(150)}
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints = create_df(
        spark, [{"fingerprint": value} for value in signed], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edges = collect_sorted_tuples(
            build_hamming_edges(fingerprints, distance, tile_rows), "a", "b"
        )
    assert brute_force_components(signed, edges) == brute_force_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    docs = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    first_doc_ids = {value: doc_id for doc_id, value in reversed(fingerprints.items())}
    groups = brute_force_components(
        first_doc_ids, find_pairs_within_distance(first_doc_ids, 3)
    )
    assert collect_sorted_tuples(
        queries.simhash_near_duplicates(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == [
        (doc_id, f"{value:016x}", min(map(first_doc_ids.get, groups[value])))
        for doc_id, value in fingerprints.items()
    ]


def test_groups_blank_texts_and_removes_duplicate_rows(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    groups = collect_sorted_tuples(
        assign_simhash_groups(docs), "doc_id", "component_id", "kept"
    )
    assert groups[:5] == [
        (None, None, True),
        (None, 1, False),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 1, 4, 5, 5, 6, 7]


def test_heavily_duplicated_text_does_not_cause_task_skew(spark):
    rng = Random(2)
    docs = create_corpus_from_texts(
        spark,
        (generate_text(rng, 8) if i % 3 else "The same text." for i in range(3000)),
    )
    with session_settings(spark, UNOPTIMISED_CONF), measured(spark) as metrics:
        groups = collect_dicts(assign_simhash_groups(docs, max_distance=1))
    assert (
        sum(row["component_id"] == 0 for row in groups) == 1000
        and metrics.largest_task < 500
    )

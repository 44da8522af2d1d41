"""Test line grouping against a brute-force pairwise comparison, and check which lines deduplication keeps."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    greatest,
    levenshtein,
    lit,
    raise_error,
    sort_array,
    split,
)
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    create_corpus_df,
    brute_force_components,
    create_corpus_from_texts,
    make_edge_case_rows,
    generate_text,
    row,
    with_conflicting_columns,
    word,
)
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tests.sessions import UNOPTIMISED_CONF, measured, session_settings
from tillwatch.llm import line_dedup, line_pieces
from tillwatch.llm.edit_similarity import are_similar
from tillwatch.llm.line_dedup import (
    assign_simhash_buckets,
    dedup_lines,
    group_similar_lines,
)
from tillwatch.llm.line_hashes import NGRAM_CHARS, buckets, compute_line_simhashes
from tillwatch.llm.line_pieces import (
    KEYS_PER_PASS_SETTING,
    ROWS_PER_PASS_SETTING,
    join_in_passes,
    assign_piece_buckets,
    with_length_stats,
)
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.scratch import materialize, create_scratch_folder, scratch_scope

UINT64_MASK = (1 << 64) - 1


def create_lines_df(spark, texts):
    return create_df(
        spark,
        [{"line": line_id, "raw": text} for line_id, text in enumerate(texts)],
        "line long, raw string",
    )


def edit_similarity(left: str, right: str) -> float:
    offsets = distances = np.arange(len(right) + 1)
    for prefix_length, char in enumerate(left, 1):
        min_costs = np.minimum(
            distances[1:] + 1, distances[:-1] + (np.array(list(right)) != char)
        )
        distances = (
            np.minimum.accumulate(np.append(prefix_length, min_costs) - offsets)
            + offsets
        )
    return 1 - distances[-1] / max(len(left), len(right))


def reference_simhash(line: str, hash_words: int) -> list[int]:
    padded = line.center(len(line) + 2 * (NGRAM_CHARS - 1))
    simhash = []
    ngrams = {
        padded[start : start + NGRAM_CHARS]
        for start in range(len(padded) - NGRAM_CHARS + 1)
    }
    features = [xxh64_intdigest(ngram.encode("utf-32-be"), 42) for ngram in ngrams]
    for index in range(hash_words):
        seeds = (
            xxh64_intdigest(feature.to_bytes(8, "little"), 42) for feature in features
        )
        hashes = [xxh64_intdigest(index.to_bytes(4, "little"), seed) for seed in seeds]
        bit_counts = [
            sum(hash_value >> bit & 1 for hash_value in hashes) for bit in range(64)
        ]
        simhash.append(
            sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
        )
    return simhash


def generate_line(rng: Random, length: int) -> str:
    return " ".join(word(rng) for _ in range(length))[: length - 1] + "a"


def add_text_noise(rng: Random, text: str, noise_type: str) -> str:
    """Return a copy of the text with synthetic edits applied to 10-20% of its characters."""
    n_edits = rng.randint(-(-len(text) // 10), len(text) // 5)
    chars = list(text)
    if noise_type == "cut":
        return text[n_edits:].strip()
    start = rng.randrange(len(text) - n_edits)
    for pos in (
        rng.sample(range(len(text)), n_edits)
        if noise_type == "typos"
        else range(start, start + n_edits)
    ):
        noise_char = rng.choice("cjqvwxyz")
        chars[pos] = rng.choice([noise_char, noise_char, "", chars[pos] + noise_char])
    return " ".join("".join(chars).split())


def test_recall_near_threshold_is_at_least_90_percent_at_every_length(spark):
    rng, texts, cases = Random(4), [], []
    for length in (10, 14, 20, 35, 45, 80, 170, 400, 1200):
        for noise_type in ("typos", "stretch", "cut") * 100:
            line = generate_line(rng, length)
            variant = add_text_noise(rng, line, noise_type)
            texts.append(f"{line}\n{variant}")
            cases.append((length, noise_type))
    docs_df = create_corpus_from_texts(spark, texts)
    line, variant = (split("text", "\n")[i] for i in range(2))
    similar_df = docs_df.filter(
        5 * levenshtein(line, variant) <= greatest(F.length(line), F.length(variant))
    )
    dropped_by_doc = dict(
        collect_sorted_tuples(dedup_lines(docs_df), "doc_id", "dropped_lines")
    )
    hits_by_case = {case: [] for case in cases}
    for (doc_id,) in collect_sorted_tuples(similar_df, "doc_id"):
        hits_by_case[cases[doc_id]].append(1 in dropped_by_doc[doc_id])
    assert {
        case: np.mean(hits)
        for case, hits in hits_by_case.items()
        if not np.mean(hits) >= 0.9
    } == {}


def test_simhash_sets_bits_by_majority_of_distinct_features(spark):
    texts = [
        "a",
        "abcd",
        "día de día",
        " ".join(f"w{i % 20_000}" for i in range(30_000)),
    ]
    for line_id, simhash in collect_sorted_tuples(
        compute_line_simhashes(create_lines_df(spark, texts), 2), "line", "simhash"
    ):
        assert [value & UINT64_MASK for value in simhash] == reference_simhash(
            texts[line_id], 2
        )


def test_simhash_uses_all_features_of_very_long_line(spark):
    text = " ".join(f"w{i}" for i in range(70_000))
    [(simhash,)] = collect_sorted_tuples(
        compute_line_simhashes(create_lines_df(spark, [text]), 1), "simhash"
    )
    assert [value & UINT64_MASK for value in simhash] == reference_simhash(text, 1)


def test_removes_near_duplicates_with_short_suffix_at_every_length(spark):
    rng = Random(5)
    lines = [generate_line(rng, length) for length in range(12, 260)]
    deduped_df = dedup_lines(
        create_corpus_from_texts(spark, (f"{line}\n{line} 42" for line in lines))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(enumerate(lines))


@pytest.mark.parametrize("limit", [0.5, 0.8, 0.95])
def test_are_similar_matches_reference_edit_distance(spark, limit):
    rng, rows = Random(3), []
    vocabulary = ["a", "of", "é😀", "there", "longer", "longest"]
    for _ in range(400):
        words = rng.choices(vocabulary, k=rng.randint(1, 30))
        edited = [
            rng.choices(vocabulary, k=rng.randrange(4)) if rng.random() < 0.2 else [w]
            for w in words
        ]
        left = " ".join(words)
        right = " ".join(sum(edited, [])) or "a"
        rows.append(
            {
                "left": left,
                "right": right,
                "expected": bool(edit_similarity(left, right) >= limit - 1e-12),
            }
        )
    pairs_df = create_df(spark, rows, "left string, right string, expected boolean")
    assert pairs_df.filter(
        ~are_similar(col("left"), col("right"), limit).eqNullSafe(col("expected"))
    ).isEmpty()


def test_hashes_within_hamming_distance_five_always_share_a_bucket(spark):
    rng = Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), 5)) for _ in range(2000)
    ]
    rows = [
        {
            "simhash": np.array([mask & UINT64_MASK, mask >> 64], np.uint64).view(
                np.int64
            )
        }
        for mask in flip_masks
    ]
    shares_bucket = arrays_overlap(
        buckets(col("simhash"), 2), buckets(lit([0, 0]).cast("array<long>"), 2)
    )
    assert (
        create_df(spark, rows, "simhash array<long>").filter(~shares_bucket).isEmpty()
    )


@pytest.mark.parametrize("settings", [{}, UNOPTIMISED_CONF])
def test_groups_match_brute_force_when_all_hashes_collide(spark, settings):
    rng, texts = Random(1), []
    for _ in range(12):
        words = [word(rng) for _ in range(12)]
        for _ in range(5):
            texts.append(" ".join(words))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = [
                word(rng) for _ in range(rng.randint(1, 3))
            ]
    lines_df = create_lines_df(spark, texts)
    members_df = assign_simhash_buckets(
        lines_df.select("line", lit([0]).cast("array<long>").alias("simhash")), 1
    )
    with session_settings(spark, settings):
        actual = collect_sorted_tuples(
            group_similar_lines(members_df, lines_df, 0.8, 1), "line", "group"
        )
    pairs = combinations(range(len(texts)), 2)
    components = brute_force_components(
        range(len(texts)),
        ((a, b) for a, b in pairs if edit_similarity(texts[a], texts[b]) >= 0.8),
    )
    assert actual == [
        (line_id, min(component))
        for line_id, component in components.items()
        if len(component) > 1
    ]


def test_keeps_first_occurrence_and_lines_without_letters(spark):
    texts = [
        "Read our terms of use.\n\nA first story\n---\nread OUR terms, of use",
        "A second tale\n\n---\nRead our terms of use.\r\n",
        "A first story",
        "use of terms our Read",
    ]
    assert collect_sorted_tuples(
        dedup_lines(create_corpus_from_texts(spark, texts)),
        "doc_id",
        "text",
        "dropped_lines",
    ) == [
        (0, "Read our terms of use.\n\nA first story\n---", [4]),
        (1, "A second tale\n\n---\n", [3]),
        (2, "", [0]),
        (3, texts[3], []),
    ]


def test_deduplicates_large_cluster_without_shuffling_all_pairs(spark):
    rng = Random(2)
    boilerplate = generate_text(rng, 150)
    bodies = [generate_text(rng, 12) for _ in range(2000)]
    docs_df = create_corpus_from_texts(
        spark, (f"{body}\n{boilerplate} Page {i}" for i, body in enumerate(bodies))
    )
    with measured(spark) as metrics:
        texts = [
            text
            for _, text in collect_sorted_tuples(dedup_lines(docs_df), "doc_id", "text")
        ]
    assert texts == [f"{bodies[0]}\n{boilerplate} Page 0", *bodies[1:]]
    assert metrics.shuffled < 200 * len(bodies)


def test_preserves_edge_case_rows_and_removes_very_long_near_duplicate(spark):
    long_line = " ".join(f"w{i}" for i in range(40_000))
    rows = [
        *make_edge_case_rows(),
        row(8, long_line),
        row(9, f"Own line\n{long_line} more"),
    ]
    deduped_df = dedup_lines(with_conflicting_columns(create_corpus_df(spark, rows)))
    rows[-1]["text"] = "Own line"
    assert sorted(collect_dicts(deduped_df.select(*rows[0])), key=repr) == sorted(
        rows, key=repr
    )
    assert collect_sorted_tuples(
        deduped_df.select("document", "line", "group").distinct(), "document", "line"
    ) == [("extra", "extra")]


def find_candidate_pairs(spark, texts: list[str]) -> set[tuple[int, int]]:
    lines_df = materialize(
        with_length_stats(
            create_lines_df(spark, texts).withColumnRenamed("raw", "text")
        )
    )
    buckets_df = (
        assign_piece_buckets(lines_df, 0.8)
        .groupBy("bucket")
        .agg(sort_array(collect_list("line")).alias("lines"))
    )
    return {
        pair
        for (line_ids,) in collect_sorted_tuples(buckets_df, "lines")
        for pair in combinations(line_ids, 2)
    }


def test_scratch_tables_are_smaller_than_input_text(spark):
    rng = Random(6)
    texts = [generate_text(rng, 60) for _ in range(2000)]
    with scratch_scope(spark):
        scratch_dir = create_scratch_folder(spark, "probe").rpartition("/")[0]
        assert collect_sorted_tuples(
            dedup_lines(create_corpus_from_texts(spark, texts)), "doc_id", "text"
        ) == list(enumerate(texts))
        _, stored_bytes = HadoopFileSystem(spark, scratch_dir).usage(scratch_dir)
    assert 0 < stored_bytes < sum(map(len, texts))


def test_multi_pass_blocking_pairs_near_duplicates_but_rarely_lines_sharing_only_a_quotation(
    spark,
):
    rng = Random(7)
    quotation = generate_line(rng, 100)
    lines = [
        f"{generate_line(rng, 140)} {quotation} {generate_line(rng, 140)}"
        for _ in range(100)
    ]
    texts = lines + [
        f"{generate_line(rng, 35)}{line[35:-35]}{generate_line(rng, 35)}"
        for line in lines[:5]
    ]
    texts += [add_text_noise(rng, line, "typos") for line in lines[5:10]]
    with session_settings(spark, {KEYS_PER_PASS_SETTING: "3000"}):
        candidate_pairs = find_candidate_pairs(spark, texts)
    assert {(i, 100 + i) for i in range(10)} <= candidate_pairs
    assert len(candidate_pairs) < 5 * len(texts)


def test_extra_passes_add_little_shuffle_volume(spark):
    rng, shuffle_counts = Random(8), []
    lines = [generate_line(rng, 300) for _ in range(1000)]
    texts = lines + [f"{line} 42" for line in lines[:10]]
    for keys_per_pass in ("100000", "20000"):
        conf = {
            KEYS_PER_PASS_SETTING: keys_per_pass,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with session_settings(spark, conf), measured(spark) as metrics:
            assert find_candidate_pairs(spark, texts) == {
                (i, 1000 + i) for i in range(10)
            }
        shuffle_counts.append(metrics.shuffled)
    assert shuffle_counts[1] < shuffle_counts[0] + len(texts) / 2


def test_deduplicates_any_unicode_script_without_broadcasting_lines_table(
    spark, monkeypatch
):
    rng, broadcast_columns = Random(9), []
    alphabets = [
        [chr(first_codepoint + i) for i in range(24)]
        for first_codepoint in (0x61, 0x430, 0x4E00, 0x20000)
    ]
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (79, 80, 81, 400)
    ]
    variants = [
        "".join(char for pos, char in enumerate(line, 1) if pos % 20) for line in lines
    ]
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_columns.append(df.columns) or df
    )
    deduped_df = dedup_lines(
        create_corpus_from_texts(spark, map("\n".join, zip(lines, variants)))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(enumerate(lines))
    assert broadcast_columns == [["document", "dropped_lines"]]


def test_join_uses_multiple_passes_when_input_is_larger_than_lookup_table(spark):
    df = spark.range(400).selectExpr("id", "id % 150 AS line")
    batch_sizes = []

    def process_batch(batch_df):
        batch_sizes.append(batch_df.count())
        return batch_df.groupBy("line").count()

    with session_settings(spark, {ROWS_PER_PASS_SETTING: "1"}):
        counts_df = join_in_passes(df, "line", spark.range(150), process_batch)
    assert collect_sorted_tuples(counts_df, "line", "count") == [
        (line_id, 3 if line_id < 100 else 2) for line_id in range(150)
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) < 200


def test_passes_process_only_their_line_segment_and_cover_all_blocking_keys(spark):
    rng = Random(10)
    texts = [
        generate_line(rng, length) for length in (*range(12, 600, 7), 4000, 20_000)
    ]
    lines_df = materialize(
        with_length_stats(
            create_lines_df(spark, texts).withColumnRenamed("raw", "text")
        )
    )
    bounds = [(0, 1), (-0.3, 0.04), (0.04, 0.5), (0.5, 0.93), (0.93, 1.2)]
    full_ranges, *ranges_by_pass = (
        [(kind, lower, upper) for kind in range(1, 8)] for lower, upper in bounds
    )

    def collect_keys(ranges):
        return collect_sorted_tuples(
            line_pieces._generate_blocking_keys(lines_df, ranges, 0.8),
            "bucket",
            "line",
            "start",
            "before",
            "after",
        )

    def count_blocks(ranges):
        return line_pieces._split_into_blocks(
            lines_df.filter("length >= 4000"), ranges, 0.8
        ).count()

    keys_by_pass = [collect_keys(ranges) for ranges in ranges_by_pass]
    assert sorted(sum(keys_by_pass, [])) == sorted(collect_keys(full_ranges))
    for left_keys, right_keys in combinations(keys_by_pass, 2):
        assert {key[0] for key in left_keys}.isdisjoint(key[0] for key in right_keys)
    assert sum(map(count_blocks, ranges_by_pass)) < 2 * count_blocks(full_ranges)


def test_intermediate_results_are_not_transferred_between_sessions(spark, monkeypatch):
    docs_df = create_corpus_from_texts(
        spark, ["Read our terms of use", "Read our term of use"]
    )
    view_names = []
    original_create_view = type(docs_df).createGlobalTempView
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        type(docs_df),
        "createGlobalTempView",
        lambda df, name: view_names.append(name) or original_create_view(df, name),
    )
    deduped_df = dedup_lines(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "dropped_lines") == [
        (0, []),
        (1, [0]),
    ]
    assert (
        len(view_names) == 2
        and deduped_df.sparkSession is spark
        and spark.conf.getAll == original_conf
    )


def test_rejects_lines_sharing_only_a_sentence_without_full_edit_distance(
    spark, monkeypatch
):
    rng, rows = Random(11), []
    sentence = generate_line(rng, 40)
    for length in (200, 400, 2000):
        for template in ("{0} {1}", "{1} {0}"):
            left, right = (
                template.format(
                    sentence, "".join(rng.choices(ascii_lowercase, k=length))
                )
                for _ in range(2)
            )
            rows.append({"left": left, "right": right})
    monkeypatch.setattr(
        F, "call_function", lambda *_: raise_error("searched in full").cast("int")
    )
    pairs_df = create_df(spark, rows, "left string, right string")
    assert pairs_df.filter(are_similar(col("left"), col("right"), 0.8)).isEmpty()


def test_similarity_is_exact_at_threshold_for_prefix_or_suffix_edits(spark):
    rng, rows = Random(12), []
    for length in (5, 20, 100, 600, 605):
        line = generate_line(rng, length)
        for n_edits in (length // 5, length // 5 + 1, length - 1):
            for filler in ("", "😀" * n_edits):
                for variant in (filler + line[n_edits:], line[:-n_edits] + filler):
                    rows.append(
                        {
                            "left": line,
                            "right": variant,
                            "expected": 5 * n_edits <= length,
                        }
                    )
                    rows.append(
                        {
                            "left": variant,
                            "right": line,
                            "expected": 5 * n_edits <= length,
                        }
                    )
    pairs_df = create_df(spark, rows, "left string, right string, expected boolean")
    assert pairs_df.filter(
        ~are_similar(col("left"), col("right"), 0.8).eqNullSafe(col("expected"))
    ).isEmpty()


def test_pair_sharing_multiple_buckets_is_compared_once(spark, monkeypatch):
    rng = Random(13)
    original_verified = line_dedup._verified
    compared_pairs = []
    lines_df = create_lines_df(spark, [generate_line(rng, 60) for _ in range(3)])
    rows = [
        {"line": line_id, "bucket": bucket, "simhash": [0]}
        for bucket in range(2)
        for line_id in range(bucket, 3)
    ]
    members_df = create_df(spark, rows, "line long, bucket long, simhash array<long>")

    def spy_verified(pairs_df, *args):
        compared_pairs.extend(collect_sorted_tuples(pairs_df, "a", "b"))
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    assert group_similar_lines(
        members_df.withColumn("pieces", line_pieces.empty_pieces()), lines_df, 0.8, 1
    ).isEmpty()
    assert sorted(compared_pairs) == [(0, 1), (0, 2), (1, 2)]


def test_small_outputs_from_many_partitions_are_compacted_into_one_file(spark):
    rng = Random(14)
    lines = [generate_line(rng, 100) for _ in range(100)]
    lines_df = create_lines_df(spark, lines * 2).withColumnRenamed("raw", "text")
    keys_df = line_pieces._find_shared_keys(
        materialize(with_length_stats(lines_df).repartition(20)), 0.8
    )
    filtered_df = join_in_passes(
        spark.range(0, 4000, 1, 40),
        "id",
        spark.range(1),
        lambda batch_df: batch_df.filter("id % 100 = 0"),
    )
    assert collect_sorted_tuples(keys_df.select("line").distinct(), "line") == [
        (i,) for i in range(200)
    ]
    assert collect_sorted_tuples(filtered_df, "id") == [
        (i,) for i in range(0, 4000, 100)
    ]
    assert (len(keys_df.inputFiles()), len(filtered_df.inputFiles())) == (1, 1)


def test_only_buckets_with_more_than_two_lines_are_searched_for_additional_pairs(
    spark, monkeypatch
):
    rng = Random(15)
    original_with_group = line_dedup._with_group
    searched_members = []
    first, second, third = (generate_line(rng, 60) for _ in range(3))
    lines_df = create_lines_df(
        spark, [first, second, f"{second} 42", third, f"{third} 42"]
    )
    line_ids_by_bucket = [(0, 1, 2), (0, 3), (3, 4)]
    rows = [
        {"line": line_id, "bucket": bucket, "simhash": [0]}
        for bucket, line_ids in enumerate(line_ids_by_bucket)
        for line_id in line_ids
    ]
    members_df = create_df(spark, rows, "line long, bucket long, simhash array<long>")

    def spy_with_group(candidates_df, groups_df):
        searched_members.extend(collect_sorted_tuples(candidates_df, "bucket", "line"))
        return original_with_group(candidates_df, groups_df)

    monkeypatch.setattr(line_dedup, "_with_group", spy_with_group)
    groups_df = group_similar_lines(
        members_df.withColumn("pieces", line_pieces.empty_pieces()), lines_df, 0.8, 1
    )
    assert collect_sorted_tuples(groups_df, "line", "group") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 3),
    ]
    assert searched_members == [(0, 1), (0, 2)]


def test_accepts_near_identical_lines_without_computing_edit_distance(
    spark, monkeypatch
):
    rng = Random(16)
    lines = [generate_line(rng, length) for length in (40, 200, 600, 5000)]
    pairs_df = create_df(
        spark,
        [{"left": line, "right": f"7 {line} 42"} for line in lines],
        "left string, right string",
    )
    for name in ("levenshtein", "call_function"):
        monkeypatch.setattr(
            F, name, lambda *_: raise_error("distance computed").cast("int")
        )
    assert pairs_df.filter(are_similar(col("left"), col("right"), 0.8)).count() == len(
        lines
    )


def test_rejects_unrelated_lines_without_greedy_alignment(spark, monkeypatch):
    rng = Random(17)
    rows = [
        {side: generate_line(rng, length) for side in ("left", "right")}
        for length in (200, 700, 3000)
    ]
    monkeypatch.setattr(
        F, "aggregate", lambda *_: raise_error("edit tried").cast("int")
    )
    pairs_df = create_df(spark, rows, "left string, right string")
    assert pairs_df.filter(are_similar(col("left"), col("right"), 0.8)).isEmpty()

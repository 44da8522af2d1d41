"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

Identical lines are combined before the first shuffle. Distinct lines form a candidate pair if they share a bucket,
keyed by SimHash blocks or text segments, and their SimHash Hamming distance is consistent with the allowed edits.
Pairs that also meet the edit similarity threshold become edges, and each connected component keeps its first
occurrence. The line, bucket and group tables grow with the corpus, so they use shuffle joins.
"""

from math import acos, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.documents import evaluate_once, document_key, join_document_results
from tillwatch.llm.edit_similarity import are_similar
from tillwatch.llm.line_hashes import (
    NGRAM_CHARS,
    buckets,
    hamming_distance,
    compute_line_simhashes,
    normalise_line,
)
from tillwatch.llm.line_pieces import (
    join_in_passes,
    empty_pieces,
    assign_piece_buckets,
    pieces_match,
    filter_matched_keys,
    with_length_stats,
)
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import salted_join
from tillwatch.session import bind_to_session, with_sql_settings
from tillwatch.sources.scratch import (
    LOW_DISK_SETTINGS,
    materialize_compacted,
    materialize_low_disk,
    create_scratch_folder,
    scratch_scope,
)

# Run all steps in one session with these settings to avoid rebinding and re-analysing each plan on materialisation.
_SETTINGS = {
    **LOW_DISK_SETTINGS,
    # Nothing here overflows, and ANSI checks add to the code that runs for every character.
    "spark.sql.ansi.enabled": "false",
}


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    hash_words: int = 2,
    dropped_column: str = "dropped_lines",
) -> DataFrame:
    """Remove duplicate lines from `text` and record their zero-based line numbers in `dropped_column`.

    Lines are split on line feeds and compared ignoring case, punctuation and whitespace. Edit similarity is 1
    minus the Levenshtein distance divided by the longer length. The earliest occurrence in the smallest `doc_id`
    (nulls last) is kept. Every match is verified, but candidate generation can miss pairs, especially those with
    evenly spread insertions or deletions; it is tuned for a `min_similarity` of 0.8 or more. Each of the
    `hash_words` 64-bit SimHash words adds six bucket keys per line. Lines are identified by a 64-bit hash.

    Null texts and lines without a letter, mark or digit are always kept. A text becomes empty if all its lines are
    removed. Duplicate rows are treated as one document and get the same result.
    """
    keyed_docs = with_sql_settings(docs.select(document_key(), "text"), _SETTINGS)
    lines = keyed_docs.select("document", posexplode(split("text", "\n")))
    lines = lines.toDF("document", "number", "raw").withColumn("line", xxhash64("raw"))
    members, candidate_lines, exact_duplicates = _find_candidates(
        lines, min_similarity, hash_words
    )
    groups = group_similar_lines(members, candidate_lines, min_similarity, hash_words)

    # Scan the lines again to locate every occurrence of a line that has a duplicate.
    duplicate_groups = (
        groups.union(exact_duplicates.select("line", "line"))
        .groupBy("line")
        .agg(F.min("group"))
    )
    occurrences = materialize_low_disk(
        lines.select("line", struct("document", "number").alias("place"))
    )
    positions = materialize_low_disk(
        salted_join(occurrences, duplicate_groups.toDF("line", "group"), ["line"])
    )
    first_positions = positions.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = salted_join(positions, first_positions, ["group"]).filter(
        "place != first"
    )
    dropped_by_doc = duplicates.groupBy("place.document").agg(
        sort_array(collect_set("place.number")).alias(dropped_column)
    )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), dropped_column
        )
        return array_join(transform(retained_indices, lambda i: doc_lines[i]), "\n")

    deduplicated_text = evaluate_once(split("text", "\n"), rebuild_text)
    text = when(col(dropped_column).isNull(), col("text")).otherwise(deduplicated_text)
    dropped_indices = coalesce(dropped_column, array())
    annotated_docs = join_document_results(
        docs, bind_to_session(dropped_by_doc, docs.sparkSession)
    )
    return annotated_docs.withColumns({"text": text, dropped_column: dropped_indices})


def _find_candidates(
    lines: DataFrame, min_similarity: float, hash_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the bucket members, their texts and the exact duplicate lines. Other intermediate tables are deleted."""
    scratch_dir = create_scratch_folder(lines.sparkSession, "candidates")
    with scratch_scope(lines.sparkSession):
        distinct_lines = lines.groupBy("line").agg(
            first("raw").alias("raw"), (count("*") > 1).alias("repeated")
        )
        texts = materialize_low_disk(
            with_length_stats(
                distinct_lines.select(
                    "line", "repeated", normalise_line("raw").alias("text")
                )
            )
        )
        texts = texts.filter("length > 0")
        piece_members = assign_piece_buckets(texts, min_similarity)
        partitioned_texts = texts.select("line", "text").repartition("line")
        signatures = materialize_compacted(
            compute_line_simhashes(partitioned_texts, hash_words, "text")
        )
        members = assign_simhash_buckets(signatures, hash_words).unionByName(
            piece_members.join(signatures, "line")
        )
        members = materialize_low_disk(members, f"{scratch_dir}/members")
        candidate_lines = texts.selectExpr("line", "text AS raw").join(
            members.select("line").distinct(), "line"
        )
        exact_duplicates = materialize_compacted(
            texts.filter("repeated").select("line"), f"{scratch_dir}/repeated"
        )
        return (
            members,
            materialize_low_disk(candidate_lines, f"{scratch_dir}/compared"),
            exact_duplicates,
        )


def assign_simhash_buckets(signatures: DataFrame, hash_words: int) -> DataFrame:
    """Return one row per `line` and `bucket` shared with another line, with its `simhash` and empty `pieces`."""
    bucket_keys = signatures.select(
        "line", explode(buckets(col("simhash"), hash_words)).alias("bucket")
    )
    members = filter_matched_keys(bucket_keys).join(
        signatures.select("line", "simhash"), "line"
    )
    return materialize_compacted(members.withColumn("pieces", empty_pieces()))


def group_similar_lines(
    members: DataFrame, lines: DataFrame, min_similarity: float, hash_words: int
) -> DataFrame:
    """Cluster members by their `raw` texts, mapping each matched `line` to the smallest line hash in its `group`.

    The first pass compares each line with one representative per bucket, which connects large clusters in linear
    time. The second compares only unchecked pairs that are still in different groups, so the result is the same
    as comparing all pairs within each bucket.
    """
    texts = materialize_low_disk(
        lines.dropDuplicates(["line"]).select(
            "line", normalise_line("raw").alias("text")
        )
    )
    # Expected Hamming distance if the allowed edits occur at random positions, plus two standard deviations.
    num_bits = 64 * hash_words
    max_distance = num_bits * acos(min_similarity**NGRAM_CHARS) / pi + sqrt(num_bits)

    def prefilter_pairs(pairs: DataFrame) -> DataFrame:
        filtered = pairs.filter(
            hamming_distance(col("simhash"), col("other.simhash"), hash_words)
            <= max_distance
        )
        filtered = filtered.filter(
            pieces_match("pieces", "other.pieces", min_similarity)
        )
        canonical_pairs = filtered.select(
            least("line", "other.line").alias("a"),
            greatest("line", "other.line").alias("b"),
        )
        return canonical_pairs.distinct()

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return join_in_passes(
            candidates,
            "b",
            texts,
            lambda batch: _verified(batch, texts, min_similarity),
        )

    representative = F.min(struct("line", "simhash", "pieces")).alias("other")
    representatives = members.groupBy("bucket").agg(
        representative, (count("*") > 2).alias("crowded")
    )
    representative_pairs = salted_join(
        members, materialize_low_disk(representatives), ["bucket"]
    )
    representative_pairs = materialize_low_disk(
        representative_pairs.filter("line != other.line")
    )
    first_pass_pairs = materialize_low_disk(prefilter_pairs(representative_pairs))
    groups = _find_components(verify_pairs(first_pass_pairs))

    # Skip two-line buckets: the first pass already covered their only pair.
    remaining_members = representative_pairs.filter("crowded").drop("other", "crowded")
    cross_group_pairs = prefilter_pairs(
        _generate_cross_group_pairs(_with_group(remaining_members, groups))
    )
    new_links = verify_pairs(
        materialize_low_disk(
            cross_group_pairs.join(first_pass_pairs, ["a", "b"], "left_anti")
        )
    )
    return (
        groups
        if new_links.isEmpty()
        else _find_components(groups.toDF("a", "b").union(new_links))
    )


def _find_components(links: DataFrame) -> DataFrame:
    return materialize_low_disk(connected_components(links).toDF("line", "group"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = salted_join(rows, groups, ["line"], "left")
    return materialize_low_disk(joined.withColumn("group", coalesce("group", "line")))


def _generate_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Pair members of different groups within each bucket, avoiding a self-join of the bucket's largest group."""
    group_sizes = members.groupBy("bucket", "group").count()
    largest_group = F.max(struct("count", "group"))["group"].alias("largest")
    multi_group_buckets = (
        group_sizes.groupBy("bucket")
        .agg(largest_group, count("*").alias("groups"))
        .filter("groups > 1")
    )
    members = materialize_low_disk(
        salted_join(members, materialize_low_disk(multi_group_buckets), ["bucket"])
    )
    other_struct = struct("line", "simhash", "pieces", "group").alias("other")
    smaller_group_members = members.filter("group != largest").select(
        "bucket", other_struct
    )
    return salted_join(members, smaller_group_members, ["bucket"]).filter(
        "group != other.group"
    )


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return pairs (`a`, `b`) whose normalised texts meet `min_similarity`. Bucket representatives are on side `a`."""
    pairs = salted_join(pairs, texts.toDF("a", "text_a"), ["a"]).join(
        texts.toDF("b", "text_b"), "b"
    )
    lengths = length("text_a"), length("text_b")
    length_filter = least(*lengths) >= greatest(*lengths) * min_similarity - 1
    return pairs.filter(
        length_filter & are_similar(col("text_a"), col("text_b"), min_similarity)
    ).select("a", "b")

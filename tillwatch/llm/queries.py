"""Queries that run the corpus operators with production settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding, label).
"""

import os
from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrow_udf,
    col,
    crc32,
    explode,
    format_string,
    lit,
    sequence,
    sha2,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.decontamination import compute_benchmark_overlap
from tillwatch.llm.embedding_dedup import cluster_embeddings
from tillwatch.llm.entities import find_mentions
from tillwatch.llm.language import fit_language_model, identify_languages
from tillwatch.llm.line_dedup import dedup_lines
from tillwatch.llm.mixing import MixConfig, plan_mix, word_count
from tillwatch.llm.pseudonyms import pseudonymise
from tillwatch.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from tillwatch.llm.simhash_dedup import assign_simhash_groups
from tillwatch.llm.token_counts import EDITS_TYPE, Vocabulary, apply_edits, count_tokens
from tillwatch.sources.datasets import dataset_path

SURROGATE_SECRET_SETTING = "spark.tillwatch.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at a cosine similarity threshold of 0.98.

    Returns each vector's links, its cluster, and whether it is the cluster's representative.
    """
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% split marked `held_out` is excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates.

    The secret key is read from the Spark setting `SURROGATE_SECRET_SETTING`. It defaults to a digest of all original
    texts, so that reruns are reproducible and the key cannot be derived without access to the originals.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_SECRET_SETTING, None)
    if not key:
        hash_sums = (
            F.sum(xxhash64(lit(seed), "text").cast("decimal(38, 0)"))
            for seed in range(4)
        )
        key = " ".join(map(str, docs.agg(*hash_sums).first()))
    n_replaced = size("surrogates").cast("long").alias("n_replaced")
    return pseudonymise(docs, key.encode()).select("doc_id", "text", n_replaced)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matching item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return compute_benchmark_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def build_default_mix_config(docs: DataFrame) -> MixConfig:
    """Build the default mix, with a budget of 150% of the corpus word count.

    Sources are sorted by name, nulls last, and their weights cycle through 5, 2 and 1.
    """
    sources = [
        row.source
        for row in docs.select(col("source").cast("string")).distinct().collect()
    ]
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return MixConfig(
        dict(zip(sorted_sources, cycle((5, 2, 1)))), budget_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_default_mix_config(docs), array("source"), word_count())
    source_interval = col("stretches")[0]
    return plan.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        "document.doc_id",
        "size",
        source_interval["source_size"].alias("source_size"),
        source_interval["target"].alias("target"),
        (col("size") * size("draws")).alias("taken"),
        source_interval["source"].alias("source"),
    )


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", size("dropped_lines").cast("long").alias("n_dropped_lines")
    )


def masked_token_counts(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count before and after PII masking, and the number of characters re-encoded.

    The vocabulary is read from `ranks_path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.
    """
    vocabulary = Vocabulary.read(
        ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )

    @arrow_udf(from_arrow_type(EDITS_TYPE))
    def mask_edits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Emit edits in reverse order so that applying one doesn't shift the offsets of the rest.
            mentions = map(reversed, find_mentions(texts))
            yield pa.array(
                [
                    [(start, end, f"[{kind}]") for start, end, kind, _ in spans]
                    for spans in mentions
                ],
                EDITS_TYPE,
            )

    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", mask_edits_udf("text").alias("masks")
    )
    with_counts = count_tokens(docs, vocabulary).withColumn("unmasked", col("n_tokens"))
    return apply_edits(with_counts, col("masks"), vocabulary).select(
        "doc_id",
        col("unmasked").alias("n_tokens"),
        size("masks").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_masked"),
        "encoded_chars",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group at a maximum Hamming distance of 3."""
    groups = assign_simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it meets `MIN_SCORE`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality_model(docs), "score")
    return scored.select("doc_id", "score", (col("score") >= MIN_SCORE).alias("kept"))

"""Benchmark decontamination of training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum word k-gram hash of each window, so a window shared
by two texts yields the same fingerprint at the same offset. Each fingerprint includes its surrounding words, which
lets matches be extended and verified word by word after the join. The texts are read once and never shuffled.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.documents import document_key, join_document_results
from tillwatch.llm.words import TokenizedTexts, hash_uint64, iter_text_slices
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "position": pa.int64(),
        "gram": pa.list_(pa.string()),
        "before": pa.list_(pa.string()),
        "after": pa.list_(pa.string()),
    }
)
_WINNOW_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    ngram_size: int = 6,
    bitmap_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row per row of `docs` describing its overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. Every occurrence of every window
    is found. The output columns are `document`, `doc_id`, `n_words`, `n_hit` (number of matched words), `spans`
    (matched ranges as zero-based, end-exclusive word offsets) and the sorted distinct `item_ids`.

    Null texts have no words. Items with a null ID still match but are omitted from `item_ids`. Duplicate rows get
    the same result. A bitmap of `bitmap_bytes` bytes filters out most non-matching fingerprints before the join;
    neither its size nor `ngram_size` affects the result.
    """
    items = materialize(
        _fingerprint_benchmark_items(benchmark, window_words, ngram_size)
    )
    window_sizes = [row.window for row in items.select("window").distinct().collect()]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(items, bitmap_bytes)
    )

    @arrow_udf(from_arrow_type(_WINNOW_RESULT_TYPE))
    def winnow_documents(texts: pa.Array) -> pa.Array:
        batches = (
            _winnow(batch, window_sizes, ngram_size, bitmap.value)
            for batch in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(batch, _WINNOW_RESULT_TYPE) for batch in batches]
        )

    winnowed = docs.select(document_key(), winnow_documents("text").alias("text"))
    winnowed = materialize(winnowed.select("document", "text.*"))
    fingerprints = winnowed.select("document", inline("fingerprints"))
    hits = _extend_and_aggregate_matches(
        lookup_join(fingerprints, items, ["fingerprint"])
    )
    return winnowed.join(hits, "document", "left").select(
        "document",
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of `docs` that contain any window of a benchmark item."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_words)
    return join_document_results(
        docs, overlap.where("n_hit > 0").select("document").distinct(), "left_anti"
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_words: int, ngram_size: int
) -> DataFrame:
    """Return each item's distinct fingerprints with their context words and the item's `window` size."""

    @arrow_udf(from_arrow_type(_WINNOW_RESULT_TYPE))
    def winnow_items(texts: pa.Array) -> pa.Array:
        winnowed = []
        for batch in iter_text_slices(texts):
            for text, word_count in zip(
                batch, TokenizedTexts(batch, _SEPARATORS).counts
            ):
                winnowed += _winnow(
                    [text],
                    [min(word_count, window_words)] if word_count else [],
                    ngram_size,
                )
        return pa.array(winnowed, _WINNOW_RESULT_TYPE)

    items = benchmark.select("item_id", winnow_items("text").alias("text"))
    window_size = least("text.n_words", lit(window_words)).alias("window")
    items = items.select("item_id", window_size, inline("text.fingerprints"))
    context = struct("gram", "before", "after").alias("item")
    return items.select("fingerprint", "item_id", "window", context).distinct()


def _build_fingerprint_bitmap(items: DataFrame, num_bytes: int) -> np.ndarray:
    """Build a bitmap of `num_bytes` bytes with the bit for each item fingerprint set."""
    bits = items.select((col("fingerprint") % (8 * num_bytes)).alias("bit"))
    masks = (
        bits.groupBy(shiftright("bit", 3).cast("int"))
        .agg(expr("bit_or(shiftleft(1, bit % 8))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bytes, np.uint8)
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    return bitmap


def _winnow(
    texts: list[bytes],
    window_sizes: Collection[int],
    ngram_size: int,
    bitmap: np.ndarray | None = None,
) -> list[dict]:
    """Return each text's word count and its fingerprints for `window_sizes`, filtered by `bitmap` if given."""
    words = TokenizedTexts([text.lower() for text in texts], _SEPARATORS)
    hashes = words.hashes()
    results = [
        {"n_words": word_count, "fingerprints": []} for word_count in words.counts
    ]
    for width in {min(size, ngram_size) for size in window_sizes}:
        # The minima of the shortest windows include those of all longer ones.
        sizes_for_width = [
            size for size in window_sizes if min(size, ngram_size) == width
        ]
        positions, fingerprints = _find_window_minima(
            hashes, words.owner, width, min(sizes_for_width)
        )
        if bitmap is not None:
            bits = fingerprints % (8 * len(bitmap))
            in_bitmap = (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)
            positions = positions[in_bitmap]
            fingerprints = fingerprints[in_bitmap]
        context_size = max(sizes_for_width) - width
        for position, fingerprint in zip(positions.tolist(), fingerprints.tolist()):
            text_index = words.owner[position]
            text_start, text_end = words.first[text_index : text_index + 2]
            record = {
                "fingerprint": fingerprint,
                "position": position - text_start,
                "gram": words.strings(position, position + width),
                "before": words.strings(
                    max(text_start, position - context_size), position
                )[::-1],
                "after": words.strings(
                    position + width, min(text_end, position + width + context_size)
                ),
            }
            results[text_index]["fingerprints"].append(record)
    return results


def _find_window_minima(
    hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams that are the rightmost minimum of a window within one text."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ngram_hashes = hashes[: len(hashes) - ngram_size + 1]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            hash_uint64(ngram_hashes) + hashes[offset : offset + len(ngram_hashes)]
        )
    ngram_hashes = (ngram_hashes >> np.uint64(1)).view(np.int64)

    min_hashes = ngram_hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, window_size - ngram_size + 1):
        candidates = ngram_hashes[offset : offset + num_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[window_size - 1 :]
    )
    is_selected = np.zeros(len(ngram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, ngram_hashes[positions]


def _extend_and_aggregate_matches(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions, keep those that cover a full window, and aggregate them per document."""

    def match_length(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item.{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(is_equal, False), False) - 1

    start = col("position") - match_length("before")
    end = col("position") + F.size("gram") + match_length("after")
    extended = matches.where(col("gram") == col("item.gram")).withColumns(
        {"start": start, "end": end}
    )
    hit_words = extended.where("end - start >= window").selectExpr(
        "document", "item_id", "explode(sequence(start, end - 1)) AS word"
    )
    hits = hit_words.groupBy("document").agg(
        sort_array(collect_set("word")).alias("words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    def span_bounds(step: int) -> Column:
        return F.filter(
            "words",
            lambda position, index: ~get("words", index + step).eqNullSafe(
                position + step
            ),
        )

    spans = zip_with(
        span_bounds(-1),
        span_bounds(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return hits.select(
        "document", F.size("words").alias("n_hit"), spans.alias("spans"), "item_ids"
    )

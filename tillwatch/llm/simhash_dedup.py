"""SimHash near-duplicate detection, using a join on the anchor points of a covering code (Afrati et al., 2012).

The anchors are the codewords of the length-31 Hamming code, whose covering radius is 1. Each fingerprint is
replicated to every anchor within that radius plus the distance threshold, which includes the home (nearest) anchor
of each of its neighbours.

A single code over all 64 bits would need roughly ten thousand replicas per fingerprint. However, if two fingerprints
are within Hamming distance `d`, one of their halves differs in at most `d // 2` bits. Each half is therefore covered
separately with that threshold. For `d = 3` this needs 31 replicas on average, over 2 × 2²⁶ anchors, with no
false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwatch.llm.disjoint_sets import DisjointSets
from tillwatch.llm.documents import document_key, join_document_results
from tillwatch.llm.words import iter_text_slices
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.sources.scratch import materialize

_HASH_SEED = 42
_CHECK_BITS = 5
_CODE_LENGTH = (1 << _CHECK_BITS) - 1
_COVERING_RADIUS = 1


def assign_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the `document` key, `doc_id`, `fingerprint`, `component_id` and `kept` flag for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the smallest ID in the connected
    component, null only if all its IDs are null, and `kept` marks the component's representative. Null and blank
    texts have fingerprint zero, which is matched like any other. Duplicate rows get the same result.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                simhash(text, shingle_words)
                for chunk in iter_text_slices(texts)
                for text in chunk
            ],
            pa.int64(),
        )

    doc_fingerprints = materialize(
        docs.select(document_key(), simhash_udf("text").alias("fingerprint"))
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        build_hamming_edges(unique_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    labelled = unique_fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("keeper"))
    representative_lookup = salted_join(
        labelled, representatives, ["component"]
    ).select("fingerprint", "keeper")
    return salted_join(doc_fingerprints, representative_lookup, ["fingerprint"]).select(
        "document",
        "document.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `assign_simhash_groups`, even if its representative has duplicate rows."""
    doc_counts = (
        assign_simhash_groups(docs, shingle_words, max_distance)
        .groupBy("document", "kept")
        .count()
    )
    duplicates = materialize(doc_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = join_document_results(
        docs, duplicates.select("document"), "left_anti"
    )
    kept_duplicates = duplicates.filter("kept").select("document")
    if kept_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, kept_duplicates, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Only ASCII letters are lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct values of `fingerprint`.

    The edges give the same connected components as all pairs within `max_distance`, but tasks emit only spanning
    forests. An anchor with more than `tile_rows` fingerprints is split into blocks, and each pair of blocks is
    compared in its own tile.
    """
    anchors = concat(*(_nearby_anchors(half, max_distance // 2) for half in (0, 1)))
    replicas = fingerprints.select("fingerprint", inline(anchors))
    block_counts = replicas.groupBy("anchor").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    replicas = lookup_join(
        replicas, materialize(block_counts.filter("parts > 1")), ["anchor"], "left"
    ).fillna({"parts": 1})

    n_blocks = col("parts")
    block_id = pmod(xxhash64("fingerprint"), "parts")
    tile = least(block_id, "other_part") * n_blocks + greatest(block_id, "other_part")
    return (
        replicas.withColumn("other_part", explode(sequence(lit(0), n_blocks - 1)))
        .select(xxhash64("anchor", tile).alias("tile"), "is_home", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_home"))
        .mapInArrow(
            partial(_find_edges_in_tiles, max_distance=max_distance), "a long, b long"
        )
    )


def _nearby_anchors(half: int, threshold: int) -> Column:
    """Return (`anchor`, `is_home`) for each anchor within the covering radius plus `threshold` of a fingerprint half."""
    # XOR with a mask gives a codeword if and only if the mask has the same syndrome as the fingerprint half.
    masks_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(_COVERING_RADIUS + threshold + 1):
        for positions in combinations(range(1, _CODE_LENGTH + 1), weight):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    syndrome_table = from_json(lit(str(masks_by_syndrome)), "array<array<long>>")

    bits = shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(
        (1 << _CODE_LENGTH) - 1
    )
    parity_checks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if bit + 1 >> row & 1)
        for row in range(_CHECK_BITS)
    ]
    syndrome = reduce(
        add,
        (
            bit_count(bits.bitwiseAND(check)) % 2 * (1 << row)
            for row, check in enumerate(parity_checks)
        ),
    )

    def build_anchor(mask: Column) -> Column:
        anchor = bits.bitwiseXOR(mask) * 2 + half
        return struct(
            anchor.alias("anchor"),
            (bit_count(mask) <= _COVERING_RADIUS).alias("is_home"),
        )

    return transform(get(syndrome_table, syndrome), build_anchor)


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint at its home anchor with the subsequent rows in its tile, vectorised across tiles."""
    for table in _rebatch_by_tile(batches):
        tiles, is_home, fingerprints = (column.to_numpy() for column in table.columns)
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        components = DisjointSets(len(tiles))
        home_indices, lag = np.flatnonzero(is_home), 1
        while len(
            home_indices := home_indices[home_indices + lag < tile_ends[home_indices]]
        ):
            differing_bits = (
                fingerprints[home_indices] ^ fingerprints[home_indices + lag]
            ).view(np.uint64)
            matches = home_indices[np.bitwise_count(differing_bits) <= max_distance]
            components.union(matches, matches + lag)
            lag += 1
        non_roots = np.flatnonzero(components.root != np.arange(len(tiles)))
        yield pa.record_batch(
            {
                "a": fingerprints[non_roots],
                "b": fingerprints[components.root[non_roots]],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile crosses a batch boundary."""
    buffered = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)

"""Mix sources to target weights, where a document may belong to several sources.

Token counts are aggregated by membership pattern (a document's set of sources), and a minimum-cost flow decides how
many tokens each pattern contributes to each source. A pattern's documents form a token sequence in seeded order,
repeated once per epoch, and each source is allocated a contiguous range of it. A document is assigned to the range
that contains its midpoint.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from tillwatch.llm.documents import (
    document_key,
    join_document_results,
    deterministic_uniform,
    get_unique_column_name,
    with_struct_fields,
)
from tillwatch.llm.flow import Source, route_tokens, allocate_token_budget
from tillwatch.operators.joins import fits_broadcast, lookup_join
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.scratch import materialize

_SOURCE_RANGE_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_ALLOCATION_TYPE = pa.struct(
    {
        "sources": pa.list_(pa.string()),
        "tape": pa.int64(),
        "stretches": pa.list_(_SOURCE_RANGE_TYPE),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The token budget is `budget_share` times the corpus size, split by `weights`. Sources without a weight get no tokens.
    """

    weights: Mapping[Source, float]
    budget_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))


def plan_mix(
    docs: DataFrame, config: MixConfig, sources: Column, token_count: Column
) -> DataFrame:
    """Plan how many times to sample each document, given its array of `sources` and its `token_count`.

    Returns one row per `document` and set of `sources`, with its row count (`rows`), token count (`size`), its
    pattern's source ranges (`stretches`, including each source's size and target) and `draws` (`mix_source`, `epoch`).

    No document is sampled more than `max_epochs` times, so overlapping sources may together fall short of their
    targets. Otherwise a source misses its target by at most one document per pattern. Null is treated as a regular
    source. Documents with no sources or a null or zero size are never sampled. Duplicate rows are sampled together.
    """
    tokens = greatest(token_count.cast("long"), lit(0))
    doc_sizes = docs.select(
        document_key(),
        _normalise_sources(sources).alias("sources"),
        tokens.alias("size"),
    )
    doc_sizes = doc_sizes.groupBy("document", "sources").agg(
        F.max("size").alias("size"), count("*").alias("rows")
    )
    doc_sizes = materialize(doc_sizes.withColumn("tokens", col("size") * col("rows")))
    docs_with_ranges = lookup_join(
        _with_token_offsets(doc_sizes, config.seed),
        materialize(_allocate_source_ranges(doc_sizes, config)),
        ["sources"],
    )

    def get_epoch_draws(epoch: Column) -> Column:
        midpoint = epoch * col("tape") + col("offset") + shiftright("tokens", 1)
        matching_ranges = F.filter(
            "stretches",
            lambda span: (span["start"] <= midpoint) & (midpoint < span["end"]),
        )
        return transform(
            matching_ranges,
            lambda span: struct(
                span["source"].alias("mix_source"), epoch.alias("epoch")
            ),
        )

    draws = flatten(
        transform(sequence(lit(0), lit(config.max_epochs - 1)), get_epoch_draws)
    )
    draws = when(col("tokens") > 0, draws).otherwise(array())
    return docs_with_ranges.select(
        "document", "sources", "rows", "size", "stretches", draws.alias("draws")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, sources: Column, token_count: Column
) -> DataFrame:
    """Return the mixed corpus: each row of `docs` once per draw in `plan_mix`, with `mix_source` and `epoch` added.

    Documents that share a draw are contiguous in the seeded order, so only the range bounds are joined to the texts.
    This uses a broadcast join, or a salted join if there are too many patterns to broadcast.
    """

    def sort_key(document: Column) -> Column:
        return struct(
            deterministic_uniform(config.seed, document).alias("rank"),
            document.alias("document"),
        )

    ranges_column = get_unique_column_name(docs, "ranges")
    doc_sort_key = sort_key(col("document"))
    ranges = materialize(
        plan_mix(docs, config, sources, token_count)
        .withColumn("draw", explode("draws"))
        .groupBy("sources", "draw")
        .agg(F.min(doc_sort_key).alias("first"), F.max(doc_sort_key).alias("last"))
        .groupBy("sources")
        .agg(collect_list(struct("draw", "first", "last")).alias(ranges_column))
    )
    matching_ranges = F.filter(
        ranges_column,
        lambda bounds: sort_key(document_key()).between(
            bounds["first"], bounds["last"]
        ),
    )
    num_salts = (
        1 if fits_broadcast(ranges) else get_shuffle_partitions(docs.sparkSession)
    )
    salted_ranges = ranges.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    join_key = struct(
        _normalise_sources(sources).alias("sources"),
        pmod(F.hash(document_key()), lit(num_salts)).alias("salt"),
    )
    non_empty_docs = docs.filter(token_count.cast("long") > 0)
    candidates = join_document_results(
        non_empty_docs,
        salted_ranges.select(struct("sources", "salt").alias("key"), ranges_column),
        "inner",
        join_key,
    )
    return with_struct_fields(candidates, explode(matching_ranges["draw"])).drop(
        ranges_column
    )


def _normalise_sources(sources: Column) -> Column:
    return array_sort(array_distinct(coalesce(sources.cast("array<string>"), array())))


def _allocate_source_ranges(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each pattern's total token count (`tape`) and the token ranges allocated to its sources (`stretches`)."""
    totals = doc_sizes.groupBy("sources").agg(F.sum("tokens")).collect()
    pattern_sizes = dict(
        sorted(((tuple(pattern), tokens) for pattern, tokens in totals), key=repr)
    )
    source_sizes = Counter()
    for pattern, tokens in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))

    targets = allocate_token_budget(
        source_sizes,
        config.weights,
        config.budget_share * sum(pattern_sizes.values()),
        config.max_epochs,
    )
    flows = route_tokens(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )

    def build_ranges(source_tokens: dict[Source, int]) -> list[tuple]:
        ends = zip(source_tokens, accumulate(source_tokens.values()))
        return [
            (
                source,
                source_sizes[source],
                targets[source],
                end - source_tokens[source],
                end,
            )
            for source, end in ends
        ]

    allocations = [
        (list(pattern), pattern_sizes[pattern], build_ranges(source_tokens))
        for pattern, source_tokens in flows.items()
    ]
    return doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(allocations, _ALLOCATION_TYPE))
    )


def _with_token_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `offset`, the number of tokens that precede each document within its pattern in the seeded order.

    The cumulative sum is partitioned by rank range to avoid skew when one pattern holds most of the corpus.
    """
    num_ranges = 4 * get_shuffle_partitions(doc_sizes.sparkSession)
    rank = deterministic_uniform(seed, "document")
    ranked = doc_sizes.withColumns({"rank": rank, "range": floor(rank * num_ranges)})

    def sum_preceding_tokens(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("tokens").over(window) - col("tokens")

    range_totals = ranked.groupBy("sources", "range").agg(
        F.sum("tokens").alias("tokens")
    )
    range_starts = range_totals.select(
        "sources",
        "range",
        sum_preceding_tokens(["sources"], ["range"]).alias("range_start"),
    )
    offset = col("range_start") + sum_preceding_tokens(
        ["sources", "range"], ["rank", "document"]
    )
    return ranked.join(range_starts, ["sources", "range"]).withColumn("offset", offset)

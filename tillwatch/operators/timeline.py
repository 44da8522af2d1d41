"""Ordered per-key window operations that stay parallel under data skew.

A window partitioned by user sends all rows of a guest account to one task. A `Timeline` instead range-partitions each
hot key into slices. Boundaries are sampled from the data, so they adapt to any distribution over time. Each slice is
sorted and processed independently, and only a fixed amount of state per slice crosses the boundaries. Other keys
are not split. Results are exact and do not depend on the choice of boundaries.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    explode_outer,
    from_json,
    get,
    lead,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, TimestampType

from tillwatch.events import EVENT_ORDER
from tillwatch.operators.keys import KEY_HASH, with_key_hash
from tillwatch.session import get_shuffle_partitions

SLICE = "_slice"
SLICE_SETTING = "spark.tillwatch.sliceRows"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8

# An aggregate that can be applied to its own partial results, such as F.sum, F.min or F.max.
MergeableAggregate = Callable[[str], Column]


def before(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _repartition_by_key_hash(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_key_hash(rows, columns).repartition(KEY_HASH)


@dataclass(frozen=True)
class SliceBoundaries:
    """Column expressions that locate a row relative to the slice boundaries.

    Attributes:
        busy: Whether the row has a hot key.
        passed: Number of boundaries that sort before the row.
        at_cut: Whether the row is on a boundary.
    """

    busy: Column
    passed: Column
    at_cut: Column

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column without a shuffle. Upper bounds are inclusive, and non-hot keys get a null slice."""
        return rows.withColumn(SLICE, when(self.busy, self.passed))


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window specification, partitioned by `keys` and sorted by `order`.

    These columns must be timestamps, integers, booleans or strings, and the first `order` column must be non-null.
    Rows that are equal in all of them share a slice. `slice_rows` is the target slice size. It defaults to the
    `SLICE_SETTING` config value or, if that is unset, a quarter of an average shuffle partition.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = EVENT_ORDER
    slice_rows: int | None = None

    def cuts(self, rows: DataFrame) -> SliceBoundaries:
        """Compute slice boundaries by eagerly counting `rows` and sampling a few per slice.

        `rows` must be deterministic across reads.
        """
        spark = rows.sparkSession
        slice_size = self.slice_rows or int(spark.conf.get(SLICE_SETTING, "0"))
        slice_size = slice_size or max(
            _SAMPLES_PER_SLICE,
            rows.count() // (_SLICES_PER_TASK * get_shuffle_partitions(spark)),
        )
        stride = min(slice_size, _SAMPLES_PER_SLICE)

        def to_sortable(name: str) -> Column:
            return (
                unix_micros(name).alias(name)
                if rows.schema[name].dataType == TimestampType()
                else col(name)
            )

        key_hash = xxhash64(*self.keys)
        sort_key = struct(
            key_hash.alias(KEY_HASH), *map(to_sortable, self.keys + self.order)
        )
        sample_df = rows.select(sort_key).sample(stride / slice_size, seed=0)
        samples_by_hash = defaultdict(list)
        for (sample,) in sorted(
            sample_df.collect(),
            key=lambda row: [(value is not None, value) for value in row[0]],
        ):
            samples_by_hash[sample[KEY_HASH]].append(sample)
        bounds = dict.fromkeys(
            bound
            for samples in samples_by_hash.values()
            for bound in samples[stride - 1 :: stride]
        )
        bounds_array = from_json(
            lit(json.dumps([bound.asDict() for bound in bounds])),
            ArrayType(sample_df.schema[0].dataType),
        )

        def binary_search_step(index: Column, step: Column) -> Column:
            return when(
                get(bounds_array, index + step - 1) < sort_key, index + step
            ).otherwise(index)

        steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])
        is_hot = key_hash.isin(list({bound[KEY_HASH] for bound in bounds}))
        return SliceBoundaries(
            is_hot,
            aggregate(steps, lit(0), binary_search_step),
            get(bounds_array, col(SLICE)) == sort_key,
        )

    def by_slice(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and slice for `in_slice` and `per_slice`, adding the `SLICE` column if it is missing."""
        return _repartition_by_key_hash(
            rows if SLICE in rows.columns else self.cuts(rows).with_slice(rows),
            [*self.keys, SLICE],
        )

    @property
    def in_slice(self) -> WindowSpec:
        """The window over the rows of one slice."""
        return Window.partitionBy(KEY_HASH, *self.keys, SLICE).orderBy(*self.order)

    def slice_groups(self, rows: DataFrame) -> GroupedData:
        """Group rows by key and slice. Aggregating the output of `by_slice` this way needs no extra shuffle."""
        return rows.groupBy(KEY_HASH, *self.keys, SLICE)

    def by_key(self, summaries: DataFrame) -> DataFrame:
        """Repartition slice summaries by key for `across_slices` and `per_key`."""
        return _repartition_by_key_hash(summaries, self.keys)

    def per_slice(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each slice and repartition the summaries by key."""
        return self.by_key(self.slice_groups(rows).agg(*aggregates))

    @property
    def across_slices(self) -> WindowSpec:
        """The window over the slice summaries of one key."""
        return Window.partitionBy(KEY_HASH, *self.keys).orderBy(SLICE)

    def per_key(self, summaries: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate slice summaries to one row per key."""
        return summaries.groupBy(KEY_HASH, *self.keys).agg(*aggregates).drop(KEY_HASH)


def with_previous(
    rows: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    names: Sequence[str] = ("previous",),
    cuts: SliceBoundaries | None = None,
) -> DataFrame:
    """Add the previous row's `columns` as the struct `previous`, which is null for a key's first row.

    With multiple `names`, the second holds the row at lag 2, and so on. Each name costs one shuffle. The slice
    boundaries in `cuts` may be computed from a subset of the data that is cheaper to read.
    """
    cuts = cuts or timeline.cuts(rows)
    values = struct(*columns)
    for name in names:
        rows = _with_neighbour(rows, timeline, cuts, values, name, lag=1)
        values = col(name)
    return rows


def with_next(rows: DataFrame, timeline: Timeline, columns: Sequence[str]) -> DataFrame:
    """Add the next row's `columns` as the struct `next`, which is null for a key's last row."""
    return _with_neighbour(
        rows, timeline, timeline.cuts(rows), struct(*columns), "next", lag=-1
    )


def _with_neighbour(
    rows: DataFrame,
    timeline: Timeline,
    cuts: SliceBoundaries,
    values: Column,
    name: str,
    lag: int,
) -> DataFrame:
    """Add the adjacent row's `values` as the column `name`.

    Boundary rows are replicated into both adjoining slices. One copy looks up its own neighbour; the other only
    supplies the lag or lead value for the other slice and is then dropped.
    """
    retained_side = 0 if lag > 0 else 1
    sides = when(cuts.at_cut, lit([0, 1]))
    replicated = cuts.with_slice(rows).withColumn("_side", explode_outer(sides))
    replicated = replicated.withColumn(SLICE, col(SLICE) + coalesce("_side", lit(0)))
    lagged = timeline.by_slice(replicated).withColumn(
        name, F.lag(values, lag).over(timeline.in_slice)
    )
    return lagged.filter(
        col("_side").isNull() | (col("_side") == retained_side)
    ).select(*rows.columns, name)


def accumulate(
    rows: DataFrame, timeline: Timeline, aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Replace each named column with its running aggregate per key, including rows tied in the sort order.

    Each slice of a hot key gets one carry-over row holding the aggregate of all preceding slices. That row has null
    order columns, so it sorts first. `rows` is read several times but shuffled only once.
    """
    cuts = timeline.cuts(rows)
    sliced = cuts.with_slice(rows)
    partial_aggs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    slice_summaries = timeline.per_slice(
        with_key_hash(sliced.filter(cuts.busy), [*timeline.keys, SLICE]), *partial_aggs
    )
    carry_over = slice_summaries.select(
        *timeline.keys,
        SLICE,
        *(
            agg_fn(name).over(before(timeline.across_slices)).alias(name)
            for name, agg_fn in aggregates.items()
        ),
    ).dropna(how="all", subset=list(aggregates))
    return (
        timeline.by_slice(sliced.unionByName(carry_over, allowMissingColumns=True))
        .withColumns(
            {
                name: agg_fn(name).over(timeline.in_slice)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(col(timeline.order[0]).isNotNull())
        .select(rows.columns)
    )


def count_adjacent_pairs(
    rows: DataFrame,
    timeline: Timeline,
    value: Column,
    build_predicates: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Count the pairs of adjacent rows that satisfy each predicate, per key.

    `build_predicates` takes the `value` of the previous and current rows and returns named predicates. The result
    has one count per name, plus the key's `first` and `last` value.
    """
    previous = col("_earlier")
    current = col("first")
    counts = {
        name: count_if(previous.isNotNull() & predicate)
        for name, predicate in build_predicates(previous, current).items()
    }

    def with_adjacency_columns(segments: DataFrame, window: WindowSpec) -> DataFrame:
        return segments.withColumns(
            {
                "_earlier": F.lag("last").over(window),
                "_is_last": lead(lit(False), 1, True).over(window),
            }
        )

    endpoints = [
        F.max(when(previous.isNull(), current)).alias("first"),
        F.max(when(col("_is_last"), col("last"))).alias("last"),
    ]
    # Treat each row as a segment with first == last, so the same pairing logic works within and across slices.
    row_segments = timeline.by_slice(rows.withColumn("first", value)).withColumn(
        "last", current
    )
    slice_counts = [count.alias(name) for name, count in counts.items()]
    slice_summaries = timeline.per_slice(
        with_adjacency_columns(row_segments, timeline.in_slice),
        *endpoints,
        *slice_counts,
    )
    total_counts = [(F.sum(name) + count).alias(name) for name, count in counts.items()]
    return timeline.per_key(
        with_adjacency_columns(slice_summaries, timeline.across_slices),
        *endpoints,
        *total_counts,
    )

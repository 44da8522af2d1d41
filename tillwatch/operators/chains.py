"""Matching of ordered event sequences (chains), allowing other events between the steps."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.shop import is_step
from tillwatch.functions.times import to_micros
from tillwatch.operators.timeline import Timeline, before

# Event types in the order in which they must occur.
Chain = tuple[str, ...]


def find_chain_completions(
    events: DataFrame,
    timeline: Timeline,
    chains: Mapping[str, Chain],
    max_duration: timedelta | None = None,
) -> DataFrame:
    """Return one row per key with its `first_time` and the earliest completion time of each named chain.

    If `max_duration` is set, a chain matches only if its last event is at most that long after its first.

    Each slice is aggregated to two values per subchain: its latest start and earliest end within the slice.
    A chain completes in a slice if it matches entirely within it, or if a prefix matched in earlier slices and
    the remaining suffix matches within it. Non-skewed keys have a single slice, so their summary is the final result.
    """
    boundaries = timeline.cuts(events)
    events = boundaries.with_slice(events)
    prefixes = {
        prefix for chain in chains.values() for prefix, _ in _split_chain(chain)
    }
    non_skewed_summary = _summarise_slices(
        events.filter(~boundaries.busy),
        timeline,
        prefixes | set(chains.values()),
        max_duration,
    )
    end_times = [
        timestamp_micros(_column_name("end", chain)).alias(name)
        for name, chain in chains.items()
    ]
    non_skewed_df = non_skewed_summary.select(*timeline.keys, "first_time", *end_times)

    subchains = {
        chain[i:j]
        for chain in chains.values()
        for j in range(len(chain) + 1)
        for i in range(j)
    }
    slices = timeline.by_key(
        _summarise_slices(
            events.filter(boundaries.busy), timeline, subchains, max_duration
        )
    )
    for length_group in _group_by_length(prefixes):
        slices = slices.withColumns(
            {
                _column_name("carried", prefix): F.max(_latest_start(prefix)).over(
                    before(timeline.across_slices)
                )
                for prefix in length_group
            }
        )
    end_times = [
        timestamp_micros(F.min(_earliest_end(chain, max_duration))).alias(name)
        for name, chain in chains.items()
    ]
    return non_skewed_df.union(
        timeline.per_key(slices, F.min("first_time").alias("first_time"), *end_times)
    )


def _summarise_slices(
    events: DataFrame,
    timeline: Timeline,
    subchains: set[Chain],
    max_duration: timedelta | None,
) -> DataFrame:
    event_micros = unix_micros("event_time")

    def get_match_start(subchain: Chain) -> Column:
        if len(subchain) == 1:
            return when(is_step(subchain[0]), event_micros)
        return when(
            is_step(subchain[-1]),
            F.max(_column_name("start", subchain[:-1])).over(before(timeline.in_slice)),
        )

    df = timeline.by_slice(events)
    for length_group in _group_by_length(subchains):
        df = df.withColumns(
            {
                _column_name("start", subchain): get_match_start(subchain)
                for subchain in length_group
            }
        )

    aggs = [F.min("event_time").alias("first_time")]
    for subchain in sorted(subchains):
        start = col(_column_name("start", subchain))
        aggs.append(F.max(start).alias(_column_name("start", subchain)))
        aggs.append(
            F.min(_end_if_within_window(start, event_micros, max_duration)).alias(
                _column_name("end", subchain)
            )
        )
    return timeline.slice_groups(df).agg(*aggs)


def _latest_start(chain: Chain) -> Column:
    """Return the latest start time of matches ending in this slice, including those begun in earlier slices."""
    start = col(_column_name("start", chain))
    for prefix, suffix in _split_chain(chain):
        start = greatest(
            start,
            when(
                col(_column_name("end", suffix)).isNotNull(),
                col(_column_name("carried", prefix)),
            ),
        )
    return start


def _earliest_end(chain: Chain, max_duration: timedelta | None) -> Column:
    """Return the earliest end time of matches ending in this slice, including those begun in earlier slices."""
    end = col(_column_name("end", chain))
    for prefix, suffix in _split_chain(chain):
        end = least(
            end,
            _end_if_within_window(
                col(_column_name("carried", prefix)),
                col(_column_name("end", suffix)),
                max_duration,
            ),
        )
    return end


def _end_if_within_window(
    start: Column, end: Column, max_duration: timedelta | None
) -> Column:
    return when(
        (
            start.isNotNull()
            if max_duration is None
            else end - start <= to_micros(max_duration)
        ),
        end,
    )


def _split_chain(chain: Chain) -> list[tuple[Chain, Chain]]:
    return [(chain[:i], chain[i:]) for i in range(1, len(chain))]


def _group_by_length(chains: Iterable[Chain]) -> list[list[Chain]]:
    """Group chains by ascending length. Longer chains depend on shorter ones, and each group shares a window pass."""
    sorted_chains = sorted(chains, key=lambda chain: (len(chain), chain))
    return [list(length_group) for _, length_group in groupby(sorted_chains, key=len)]


def _column_name(role: str, chain: Chain) -> str:
    return f"_{role}:" + ">".join(chain)

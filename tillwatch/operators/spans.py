"""Gap-based sessionization: consecutive events of a key share an activity span if they are less than `gap` apart.

Two events in the same time bucket of width `gap` always belong to the same span. Events are therefore
pre-aggregated per bucket, and only the buckets are sorted. Even a hot key has at most one row
per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from tillwatch.functions.times import to_micros, time_bucket
from tillwatch.operators.joins import join_by_hash
from tillwatch.operators.keys import KEY_HASH, with_key_hash
from tillwatch.operators.timeline import before


def aggregate_activity_buckets(
    events: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events to one row per key and `bucket`, with `first_time`, `last_time` and the given aggregates."""
    return events.groupBy(*keys, time_bucket("event_time", gap).alias("bucket")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *aggregates
    )


def merge_buckets(
    buckets: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge buckets into one row per span, with `span_start`, `span_end` and the given aggregates.

    A bucket may have several partial rows, such as one per streaming micro-batch.
    """
    spans = _assign_spans_to_buckets(buckets, keys, gap).groupBy(
        KEY_HASH, *keys, "span_start"
    )
    return spans.agg(F.max("last_time").alias("span_end"), *aggregates).drop(KEY_HASH)


def with_span(events: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add `span_number` (1-based per key) and `span_start` to each event."""
    bucket_spans = _assign_spans_to_buckets(
        aggregate_activity_buckets(events, keys, gap), keys, gap
    )
    joined = join_by_hash(
        events.withColumn("bucket", time_bucket("event_time", gap)),
        bucket_spans,
        [*keys, "bucket"],
    )
    return joined.select(*events.columns, "span_number", "span_start")


def _assign_spans_to_buckets(
    buckets: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(KEY_HASH, *keys).orderBy("first_time")
    idle_micros = unix_micros("first_time") - unix_micros(
        F.max("last_time").over(before(window))
    )
    continues_span = coalesce(idle_micros < to_micros(gap), lit(False))
    with_span_starts = with_key_hash(buckets, keys).withColumn(
        "opens_at", when(~continues_span, col("first_time"))
    )
    return with_span_starts.withColumns(
        {
            "span_number": count("opens_at").over(window),
            "span_start": F.max("opens_at").over(window),
        }
    )

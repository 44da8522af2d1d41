"""Event history across all runs, deduplicated so that overlapping runs don't double-count events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
)

from tillwatch.operators.joins import lookup_join, bloom_prefilter
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize

_EVENT_KEY = ["event_id"]


def merge_into_history(lake: Lake, events: DataFrame) -> None:
    """Upsert silver events from one or more runs into the history, keeping the version with the highest run ID.

    Each stored event tracks its source runs, so merges are idempotent and order-independent.

    History IDs are Bloom-filtered against the incoming IDs before any shuffle. Only date partitions affected by a
    duplicate of a stored event are rewritten; all other events are appended.
    """
    history = lake.history
    history.recover()
    incoming = events.withColumns({"run_ids": array("run_id"), "is_new": lit(True)})
    candidates = bloom_prefilter(history.read(), events, _EVENT_KEY).select(
        "event_id", "event_date"
    )
    grouped_by_id = candidates.unionByName(
        events.select(_EVENT_KEY), allowMissingColumns=True
    ).groupBy(_EVENT_KEY)
    id_counts = grouped_by_id.agg(
        count("*").alias("copies"), F.max("event_date").alias("event_date")
    )
    duplicate_ids = materialize(id_counts.filter("copies > 1"))
    matched_partitions = history.partitions_of(
        duplicate_ids.filter("event_date IS NOT NULL")
    )

    def join_duplicate_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, duplicate_ids.select(_EVENT_KEY), _EVENT_KEY, how)

    existing = history.read_partitions(matched_partitions).withColumn(
        "is_new", lit(False)
    )
    merged = materialize(
        _deduplicate_events(
            join_duplicate_ids(incoming.unionByName(existing), "left_semi")
        )
    )
    inserts = join_duplicate_ids(incoming, "left_anti")
    if not matched_partitions:
        history.append(inserts.unionByName(merged))
        return
    # An event must move between partitions atomically, or an interruption could lose its run lineage.
    affected_partitions = matched_partitions | history.partitions_of(merged)
    unchanged = join_duplicate_ids(
        history.read_partitions(affected_partitions), "left_anti"
    )
    history.rewrite(
        unchanged.unionByName(merged.select(history.columns)), affected_partitions
    )
    history.append(inserts)


def read_history(lake: Lake) -> DataFrame:
    """Read the history, adding each event's `first_run_id` and `run_count`."""
    provenance = {
        "first_run_id": array_min("run_ids"),
        "run_count": size("run_ids").cast("long"),
    }
    return lake.history.read().withColumns(provenance).drop("run_ids")


def _deduplicate_events(events: DataFrame) -> DataFrame:
    # An event has at most one version per run, so these window partitions are small.
    dedup_window = Window.partitionBy("event_id").orderBy(
        desc("run_id"), desc("is_new")
    )
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_ids = sort_array(
        array_distinct(flatten(collect_list("run_ids").over(unbounded_window)))
    )
    ranked = events.withColumns(
        {"place": row_number().over(dedup_window), "run_ids": run_ids}
    )
    return ranked.filter(col("place") == 1).drop("place")

"""Previews of a layer's schema and first rows, for manually inspecting a run."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from tillwatch.functions.times import time_bucket
from tillwatch.operators.ranking import top_n_per_group, lookup_run_value

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreviewConfig:
    """Per-run row limit and sort columns for a preview. The first descending column must be a timestamp."""

    count: int
    descending: tuple[str, ...] = ()
    ascending: tuple[str, ...] = ()


PREVIEWS = {
    "bronze": PreviewConfig(
        20,
        descending=("kafka_timestamp", "kafka_offset"),
        ascending=("kafka_partition", "topic"),
    ),
    "silver": PreviewConfig(20, descending=("event_time",), ascending=("event_id",)),
    "funnel": PreviewConfig(50, ascending=("event_date", "step_name")),
    "fraud": PreviewConfig(
        50, ascending=("event_date", "event_time", "event_id", "rule_name")
    ),
}


def preview(layer: str, df: DataFrame) -> DataFrame:
    """Log a layer's schema and return each run's latest rows (bronze and silver) or earliest rows (marts)."""
    config = PREVIEWS[layer]
    log.info("%s schema:\n%s", layer, df.schema.treeString())
    if config.descending:
        df = df.filter(_in_last_hours(df, config.descending[0], config.count))
    top_rows = top_n_per_group(
        df, ["run_id"], [*map(desc, config.descending), *config.ascending], config.count
    )
    return top_rows.select(
        "run_id", "row_position", *df.drop("run_id").columns
    ).orderBy("run_id", "row_position")


def _in_last_hours(df: DataFrame, time_col: str, n: int) -> Column:
    """Return a predicate for the hours containing each run's latest `n` rows, to avoid sorting older rows."""
    newer_row_count = F.sum("count").over(
        Window.partitionBy("run_id").orderBy(desc("hour"))
    ) - col("count")
    hourly_counts = df.groupBy(
        "run_id", time_bucket(time_col, timedelta(hours=1)).alias("hour")
    ).count()
    recent_hours = hourly_counts.withColumn("newer_rows", newer_row_count).filter(
        col("newer_rows") < n
    )
    cutoff_by_run = dict(recent_hours.groupBy("run_id").agg(F.min("hour")).collect())
    # A lower bound shared by all runs can be pushed down to the scan to skip row groups.
    global_cutoff = timestamp_micros(lit(min(cutoff_by_run.values(), default=0)))
    return (col(time_col) >= global_cutoff) & (
        unix_micros(time_col) >= lookup_run_value(cutoff_by_run)
    )

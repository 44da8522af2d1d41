"""Approximate user counts from HyperLogLog sketches. Unlike exact counts, sketches merge across days and runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from tillwatch.events import RUN_DAY_KEY
from tillwatch.functions.measures import percent
from tillwatch.funnel.mart import get_previous_step_value


def daily_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Aggregate events into a `user_sketch` and an exact `event_count` per run, day and step.

    At the default precision a sketch takes at most 16 kB and has a standard error of 0.8%. Only
    sketches are shuffled, never user IDs.
    """
    # Hash the ID first: sketches ignore empty strings, but an empty string is a valid user ID.
    return events.groupBy(*RUN_DAY_KEY, col("event_type").alias("step_name")).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(xxhash64("user_id"), precision).alias("user_sketch"),
    )


def estimate_funnel(sketches: DataFrame) -> DataFrame:
    """Compute the daily funnel with approximate user counts."""
    counts = sketches.withColumn(
        "approx_user_count", hll_sketch_estimate("user_sketch")
    ).drop("user_sketch")
    conversion_rate = percent(
        "approx_user_count", get_previous_step_value("approx_user_count")
    )
    return counts.withColumn("approx_conversion_rate", conversion_rate)


def estimate_user_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users per step across all runs."""
    daily = sketches.groupBy("event_date", "step_name").agg(
        hll_union_agg("user_sketch").alias("user_sketch")
    )
    date_window = Window.partitionBy("step_name").orderBy(unix_date("event_date"))
    merged_sketch = hll_union_agg("user_sketch")
    return daily.select(
        "event_date",
        "step_name",
        hll_sketch_estimate("user_sketch").alias("users_1d"),
        hll_sketch_estimate(merged_sketch.over(date_window.rangeBetween(-6, 0))).alias(
            "users_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(date_window)).alias("users_to_date"),
    )

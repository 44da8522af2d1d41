"""Daily funnel mart: distinct users per step and conversion rate from the previous step.

Steps are counted independently. Users do not have to complete earlier steps, so a conversion rate can exceed 100%.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    unix_date,
    when,
)

from tillwatch.events import FUNNEL_STEPS, RUN_DAY_KEY, VIEW
from tillwatch.functions.measures import is_true, percent, ratio
from tillwatch.functions.shop import is_step, step_order
from tillwatch.operators.ranking import is_latest_date


def count_users_per_step(
    events: DataFrame, keys: Sequence[str] = RUN_DAY_KEY
) -> DataFrame:
    """Return the distinct `user_count` per `keys` and `step_name`, omitting steps with no events.

    Each user's events are pre-aggregated into one row of four flags before the shuffle.
    """
    user_flags = events.groupBy(*keys, "user_id").agg(
        *(bool_or(is_step(step)).alias(step) for step in FUNNEL_STEPS)
    )
    counts = user_flags.groupBy(*keys).agg(
        *(count_if(step).alias(step) for step in FUNNEL_STEPS)
    )
    return counts.unpivot(
        list(keys), list(FUNNEL_STEPS), "step_name", "user_count"
    ).filter(col("user_count") > 0)


def get_previous_step_value(column: str, keys: Sequence[str] = RUN_DAY_KEY) -> Column:
    """Return the value of `column` at the immediately preceding step, or null if that step has no row."""
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy(step_order()).rangeBetween(-1, -1)
    )


def with_conversion(counts: DataFrame, keys: Sequence[str] = RUN_DAY_KEY) -> DataFrame:
    """Add the previous step's user count and the conversion rate from that step, as a percentage."""
    return counts.withColumn(
        "prev_step_user_count", get_previous_step_value("user_count", keys)
    ).withColumn(
        "conversion_rate_from_prev", percent("user_count", "prev_step_user_count")
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel mart rows: user counts and conversion rates per run, day and step."""
    return with_conversion(count_users_per_step(events))


def build_country_funnel(events: DataFrame) -> DataFrame:
    """Build the daily funnel per country. Events with a null country are grouped under `unknown`."""
    keys = ("run_id", "country", "event_date")
    return with_conversion(
        count_users_per_step(events.fillna({"country": "unknown"}), keys), keys
    )


def get_latest_funnel(mart: DataFrame) -> DataFrame:
    """Return the mart rows for each run's latest date, in step order."""
    latest = mart.filter(is_latest_date(mart))
    with_step_order = latest.select(
        "run_id", step_order().alias("step_order"), *mart.drop("run_id").columns
    )
    return with_step_order.orderBy("run_id", "step_order")


def compute_snapshot_trend(snapshots: DataFrame) -> DataFrame:
    """Compare user-days per run and step with the previous snapshot. Expects mart rows with a `snapshot_date`."""
    totals = snapshots.groupBy("run_id", "snapshot_date", "step_name").agg(
        F.sum("user_count").alias("user_days")
    )
    user_days = col("user_days")
    view_user_days = F.max(when(col("step_name") == VIEW, user_days)).over(
        Window.partitionBy("run_id")
    )
    return (
        totals.withColumn("share_of_view", ratio(user_days, view_user_days))
        .withColumn(
            "prev_user_days",
            lag(user_days).over(
                Window.partitionBy("step_name").orderBy("snapshot_date")
            ),
        )
        .withColumn(
            "change_ratio", ratio(user_days - col("prev_user_days"), "prev_user_days")
        )
    )


def detect_conversion_drops(
    counts: DataFrame, baseline_days: int = 7, z_threshold: float = 3.0
) -> DataFrame:
    """Compare daily users per step, summed over all runs, with the count expected from the trailing conversion rate.

    `z_score` is the difference in standard deviations of a Poisson count, and `is_drop` flags scores at or below
    `-z_threshold`. Steps with zero users are included as long as the previous step has users.
    """
    users = {
        step: F.sum(when(col("step_name") == step, col("user_count")).otherwise(0))
        for step in FUNNEL_STEPS
    }
    transitions = [
        struct(
            lit(step).alias("step_name"),
            users[step].alias("user_count"),
            users[prev_step].alias("entered"),
        )
        for prev_step, step in pairwise(FUNNEL_STEPS)
    ]
    daily = (
        counts.groupBy("event_date")
        .agg(array(*transitions).alias("moves"))
        .select("event_date", inline("moves"))
    )
    baseline = (
        Window.partitionBy("step_name")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_rate = ratio(
        F.sum("user_count").over(baseline), F.sum("entered").over(baseline)
    )
    return (
        daily.filter(col("entered") > 0)
        .withColumn("expected_users", col("entered") * baseline_rate)
        .withColumn(
            "z_score",
            ratio(col("user_count") - col("expected_users"), sqrt("expected_users")),
        )
        .withColumn("is_drop", is_true(col("z_score") <= -z_threshold))
        .withColumnRenamed("entered", "prev_step_user_count")
    )

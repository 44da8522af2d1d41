"""Customer analytics: home country, cohort retention and heavy hitters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, trunc, when

from tillwatch.events import PURCHASE, USER_KEY
from tillwatch.functions.measures import ratio
from tillwatch.functions.shop import home_country, is_step
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.keys import key_bucket


def count_foreign_purchases(events: DataFrame) -> DataFrame:
    """Return the home country, total purchase count and foreign purchase count per run and user."""
    foreign_purchase_count = count_if(
        is_step(PURCHASE) & (col("country") != home_country())
    )
    return events.groupBy(*USER_KEY).agg(
        home_country().alias("home_country"),
        count_if(is_step(PURCHASE)).alias("purchase_count"),
        when(home_country().isNotNull(), foreign_purchase_count).alias(
            "away_purchase_count"
        ),
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention across all runs, with cohorts defined by first active week."""
    user_weeks = events.groupBy(
        "user_id", trunc("event_date", "week").alias("week")
    ).agg(bool_or(is_step(PURCHASE)).alias("bought"))
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
    )
    # All members are active in their first week, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts_with_size = cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buying_users",
    )
    return cohorts_with_size.withColumn(
        "retention_rate", ratio("active_users", "cohort_size")
    )


def find_heavy_hitters(
    events: DataFrame, min_percent: float = 1, num_buckets: int = 4096
) -> DataFrame:
    """Return users who account for at least `min_percent` of their run's events, with their exact `event_count`.

    Events are first counted per hash bucket as a pre-filter. A heavy hitter's bucket must also meet the threshold,
    and only a few buckets can, so nearly all other user ids are filtered out before the shuffle.
    """

    def meets_threshold(count_col: str) -> Column:
        return col(count_col) * 100 >= col("run_events") * min_percent

    bucketed_events = events.withColumn("bucket", key_bucket(["user_id"], num_buckets))
    candidate_buckets = (
        bucketed_events.groupBy("run_id", "bucket")
        .count()
        .withColumn("run_events", F.sum("count").over(Window.partitionBy("run_id")))
        .filter(meets_threshold("count"))
    )
    return (
        bucketed_events.join(
            broadcast_if_small(candidate_buckets), ["run_id", "bucket"]
        )
        .groupBy(*USER_KEY)
        .agg(count("*").alias("event_count"), F.max("run_events").alias("run_events"))
        .filter(meets_threshold("event_count"))
    )

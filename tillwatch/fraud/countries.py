"""User country changes, computed directly from silver to cross-check the country rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lag

from tillwatch.events import EVENT_KEY, EVENT_ORDER, PURCHASE, USER_KEY
from tillwatch.fraud.rules import RULE_COLUMNS, country_changed
from tillwatch.functions.measures import ratio
from tillwatch.functions.shop import is_step
from tillwatch.operators.ranking import top_n_per_group, is_latest_date
from tillwatch.operators.timeline import Timeline, with_previous


def _filter_country_changes(history: DataFrame) -> DataFrame:
    changes = history.filter(country_changed())
    return changes.withColumns(
        {"prev_country": col("previous.country"), "current_country": col("country")}
    )


def get_latest_country_changes(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` country changes on each run's latest purchase date, ordered by user and time.

    The previous purchase may be on an earlier date, so each user's last purchase before the latest date is also used.
    """
    purchases = events.filter(is_step(PURCHASE)).select(*RULE_COLUMNS)
    is_latest = is_latest_date(purchases)
    prior_purchases = top_n_per_group(
        purchases.filter(~is_latest),
        USER_KEY,
        [desc(column) for column in EVENT_ORDER],
        1,
    )
    timeline = Timeline(USER_KEY)
    latest_purchases = purchases.filter(is_latest)
    combined = latest_purchases.union(prior_purchases.select(purchases.columns))
    changes = _filter_country_changes(
        with_previous(
            combined, timeline, ["country"], cuts=timeline.cuts(latest_purchases)
        )
    ).filter(is_latest)
    first_changes = top_n_per_group(
        changes, ["run_id"], ["user_id", *EVENT_ORDER], limit
    ).orderBy("run_id", "row_position")
    return first_changes.select(
        *EVENT_KEY,
        "event_date",
        "event_time",
        "user_id",
        "session_id",
        "prev_country",
        "current_country",
        "amount"
    )


def build_country_change_matrix(events: DataFrame) -> DataFrame:
    """Count country changes by origin and destination, and how many return to the country of two purchases ago."""
    history = with_previous(
        events.filter(is_step(PURCHASE)),
        Timeline(USER_KEY),
        ["country"],
        ["previous", "before_that"],
    )
    return (
        _filter_country_changes(history)
        .groupBy("run_id", "prev_country", "current_country")
        .agg(
            count("*").alias("change_count"),
            count_distinct("user_id").alias("user_count"),
            count_if(col("before_that.country") == col("country")).alias(
                "return_count"
            ),
        )
    )


def count_usual_country_changes(events: DataFrame) -> DataFrame:
    """Count, per run, the returning users whose usual country changed since their previous run.

    The usual country is the most frequent one in a user's events, with ties broken alphabetically. Users rarely
    relocate, so a high `moved_share` suggests that the producer is reassigning countries, rather than fraud.
    """
    country_counts = (
        events.filter(col("country").isNotNull())
        .groupBy("user_id", "run_id", "country")
        .count()
    )
    usual_countries = top_n_per_group(
        country_counts, ["user_id", "run_id"], [desc("count"), "country"], 1
    )
    prev_country = col("earlier_country")
    return (
        usual_countries.withColumn(
            "earlier_country",
            lag("country").over(Window.partitionBy("user_id").orderBy("run_id")),
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("located_users"),
            count(prev_country).alias("returning_users"),
            count_if(prev_country != col("country")).alias("moved_users"),
        )
        .withColumn("moved_share", ratio("moved_users", "returning_users"))
    )

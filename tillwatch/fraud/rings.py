"""Detect accounts linked by a shared session ID within a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.events import PURCHASE
from tillwatch.fraud.rules import (
    DEFAULT_RULES,
    RULE_COLUMNS,
    FraudRules,
    flag_purchases,
)
from tillwatch.functions.shop import is_step
from tillwatch.operators.graph import connected_components, find_nearest_sources
from tillwatch.operators.joins import salted_join
from tillwatch.sources.scratch import materialize

_SESSION_ID_KEY = ["run_id", "session_id"]


def find_shared_sessions(events: DataFrame) -> DataFrame:
    """Return one row per run, session ID and user for sessions with multiple users."""
    session_users = events.select(*_SESSION_ID_KEY, "user_id").distinct()
    shared_sessions = (
        session_users.groupBy(_SESSION_ID_KEY).count().filter(col("count") > 1)
    )
    return session_users.join(shared_sessions, _SESSION_ID_KEY, "left_semi")


def group_linked_accounts(
    events: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Group linked users into connected components, with group size and per-user and per-group alert counts."""
    # Linking each session's users to a single hub gives the same components as linking all pairs.
    session_users = materialize(find_shared_sessions(events))
    hubs = session_users.groupBy(_SESSION_ID_KEY).agg(F.min("user_id").alias("a"))
    edges = session_users.join(hubs, _SESSION_ID_KEY).select(
        "a", col("user_id").alias("b")
    )
    components = connected_components(edges).toDF("user_id", "group_id")

    purchases = events.filter(is_step(PURCHASE)).select(*RULE_COLUMNS)
    linked_purchases = materialize(
        salted_join(
            purchases,
            session_users.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
    )
    alert_counts = (
        flag_purchases(linked_purchases, rules)
        .groupBy("user_id")
        .agg(F.sum("alert_count").alias("user_alerts"))
    )
    users = materialize(
        components.join(alert_counts, "user_id", "left").fillna({"user_alerts": 0})
    )
    group_totals = users.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("user_alerts").alias("group_alerts")
    )
    return users.join(group_totals, "group_id").select(
        "user_id", "group_id", "group_size", "user_alerts", "group_alerts"
    )


def compute_hops_to_risky_users(
    events: DataFrame, rules: FraudRules = DEFAULT_RULES, min_alerts: int = 2
) -> DataFrame:
    """Compute each user's hop count to the nearest user with at least `min_alerts` alerts on a single purchase."""
    risky_users = (
        flag_purchases(events, rules)
        .filter(col("alert_count") >= min_alerts)
        .select("user_id")
        .toDF("node")
    )
    memberships = find_shared_sessions(events).withColumnRenamed("user_id", "node")
    return find_nearest_sources(memberships, _SESSION_ID_KEY, risky_users).toDF(
        "user_id", "hops", "nearest_source"
    )

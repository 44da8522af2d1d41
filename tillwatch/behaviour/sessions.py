"""Inactivity-based sessionization, plus audits and summaries of producer-assigned sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    unix_micros,
)

from tillwatch.events import (
    EVENT_KEY,
    EVENT_ORDER,
    SESSION_KEY,
    SESSION_TIMEOUT,
    USER_KEY,
)
from tillwatch.functions.measures import sum_money
from tillwatch.functions.shop import purchase_amount, step_counts
from tillwatch.functions.times import to_micros
from tillwatch.operators.keys import KEY_HASH, is_hot_key, with_key_hash
from tillwatch.operators.spans import with_span
from tillwatch.operators.timeline import Timeline, count_adjacent_pairs
from tillwatch.session import with_sql_settings

# Force sort-based aggregation so `collect_set` builds one session's set at a time. The default ObjectHashAggregate
# holds many sets in memory at once, then falls back to a sort that stores every key twice.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def assign_sessions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Assign each event its user's session number and start time. A gap of `timeout` or more starts a new session."""
    return with_span(
        events.select(*EVENT_KEY, "user_id", "event_time"), USER_KEY, timeout
    ).withColumnsRenamed(
        {"span_number": "session_number", "span_start": "session_start"}
    )


def audit_session_ids(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count per run how often a session id changes before the timeout, persists past it, or is shared by users."""

    def build_pair_conditions(previous: Column, current: Column) -> dict[str, Column]:
        timed_out = unix_micros(current["event_time"]) - unix_micros(
            previous["event_time"]
        ) >= to_micros(timeout)
        same_id = current["session_id"] == previous["session_id"]
        return {
            "pair_count": lit(True),
            "needless_splits": ~timed_out & ~same_id,
            "missed_splits": timed_out & same_id,
        }

    user_pair_counts = count_adjacent_pairs(
        events,
        Timeline(USER_KEY),
        struct("event_time", "session_id"),
        build_pair_conditions,
    )
    run_pair_counts = user_pair_counts.groupBy("run_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("pair_count", "needless_splits", "missed_splits")
        )
    )
    session_id_counts = (
        events.groupBy("run_id", "session_id")
        .agg(count_distinct("user_id").alias("users"))
        .groupBy("run_id")
        .agg(
            count("*").alias("session_ids"),
            count_if(col("users") > 1).alias("shared_session_ids"),
        )
    )
    return run_pair_counts.join(session_id_counts, "run_id")


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Summarise each producer-assigned session: time range, entry and exit types, step counts, products and revenue.

    `count_distinct` shuffles a session's aggregates twice, including one row per product. Most sessions therefore use
    `collect_set` and are shuffled as a single row. Only hot keys, whose product set might not fit in a task's memory,
    use `count_distinct`. Hot keys are detected eagerly by counting events per session. The result is bound to a
    sibling SparkSession.
    """
    is_hot = is_hot_key(events, SESSION_KEY)
    regular_sessions = _aggregate_sessions(
        events.filter(~is_hot), size(collect_set("product_id")).cast("long")
    )
    hot_sessions = _aggregate_sessions(
        events.filter(is_hot), count_distinct("product_id")
    )
    return with_sql_settings(regular_sessions.union(hot_sessions), _SORT_AGGREGATE_CONF)


def _aggregate_sessions(events: DataFrame, product_count: Column) -> DataFrame:
    sortable_event = struct(*EVENT_ORDER, "event_type")
    first_event = F.min(sortable_event)
    last_event = F.max(sortable_event)
    grouped_events = with_key_hash(events, SESSION_KEY).groupBy(KEY_HASH, *SESSION_KEY)
    return grouped_events.agg(
        first_event["event_time"].alias("session_start"),
        last_event["event_time"].alias("session_end"),
        first_event["event_type"].alias("entry_type"),
        last_event["event_type"].alias("exit_type"),
        *step_counts(),
        product_count.alias("product_count"),
        sum_money(purchase_amount()).alias("revenue"),
    ).drop(KEY_HASH)

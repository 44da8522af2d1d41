"""User journeys within a session: event transitions, purchase paths and search attribution."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    sort_array,
    struct,
    substring_index,
    when,
)

from tillwatch.events import EVENT_ORDER, FUNNEL_STEPS, PURCHASE, SEARCH, SESSION_KEY
from tillwatch.functions.measures import sum_money, ratio
from tillwatch.functions.shop import is_step, purchase_amount, search_term, step_order
from tillwatch.operators.joins import salted_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.operators.timeline import (
    Timeline,
    accumulate,
    count_adjacent_pairs,
    with_previous,
)
from tillwatch.sources.scratch import materialize

_STEP_NUMBERS = {step: number for number, step in enumerate(FUNNEL_STEPS, 1)}


def transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions between event types per run, including entries from `start` and exits to `end`."""

    def build_pair_conditions(previous: Column, current: Column) -> dict[str, Column]:
        return {
            f"{source}>{target}": (previous == _STEP_NUMBERS[source])
            & (current == _STEP_NUMBERS[target])
            for source, target in product(FUNNEL_STEPS, repeat=2)
        }

    session_transitions = count_adjacent_pairs(
        events, Timeline(SESSION_KEY), step_order("event_type"), build_pair_conditions
    ).withColumns(
        {
            f"start>{step}": (col("first") == number).cast("long")
            for step, number in _STEP_NUMBERS.items()
        }
        | {
            f"{step}>end": (col("last") == number).cast("long")
            for step, number in _STEP_NUMBERS.items()
        }
    )
    transition_counts = (
        session_transitions.unpivot(
            "run_id",
            session_transitions.drop(*SESSION_KEY, "first", "last").columns,
            "move",
            "times",
        )
        .filter(col("times") > 0)
        .groupBy("run_id", "move")
        .agg(F.sum("times").alias("move_count"), count("*").alias("session_count"))
    )
    outgoing_total = F.sum("move_count").over(
        Window.partitionBy("run_id", "from_state")
    )
    return transition_counts.select(
        "run_id",
        substring_index("move", ">", 1).alias("from_state"),
        substring_index("move", ">", -1).alias("to_state"),
        "move_count",
        "session_count",
    ).withColumn("move_share", ratio("move_count", outgoing_total))


def build_purchase_paths(events: DataFrame) -> DataFrame:
    """Build each converting session's `event_path` through its first purchase, collapsing consecutive repeats.

    Each session's first purchase is found by aggregation, so only the events up to it are sorted. Only the
    collapsed path steps are collected into a list per session.
    """
    sort_key = struct(*EVENT_ORDER)
    first_purchases = (
        events.filter(is_step(PURCHASE))
        .groupBy(*SESSION_KEY)
        .agg(F.min(sort_key).alias("end"))
    )
    events_with_cutoff = salted_join(
        events.select(*SESSION_KEY, *EVENT_ORDER, "event_type"),
        first_purchases,
        SESSION_KEY,
    )
    path_events = materialize(
        events_with_cutoff.filter(sort_key <= col("end")).drop("end")
    )
    path_steps = with_previous(
        path_events, Timeline(SESSION_KEY), ["event_type"]
    ).filter("NOT event_type <=> previous.event_type")
    path = sort_array(collect_list(struct(*EVENT_ORDER, "event_type")))["event_type"]
    return path_steps.groupBy(*SESSION_KEY).agg(
        array_join(path, ">").alias("event_path")
    )


def get_top_purchase_paths(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each run's `top_n` most common paths to a first purchase, with their share of converting sessions."""
    path_counts = materialize(
        build_purchase_paths(events)
        .groupBy("run_id", "event_path")
        .agg(count("*").alias("session_count"))
    )
    run_totals = path_counts.groupBy("run_id").agg(
        F.sum("session_count").alias("buying_sessions")
    )
    top_paths = top_n_per_group(
        path_counts,
        ["run_id"],
        [desc("session_count"), "event_path"],
        top_n,
        "path_rank",
    )
    session_share = ratio("session_count", "buying_sessions").alias("session_share")
    return top_paths.join(run_totals, "run_id").select(
        "run_id", "path_rank", "event_path", "session_count", session_share
    )


def attribute_purchases_to_searches(events: DataFrame) -> DataFrame:
    """Aggregate searches, distinct searchers, purchases and revenue per run and search term.

    Uses last-touch attribution: each purchase is credited to the latest preceding search in its session.
    """
    is_search = is_step(SEARCH)
    is_purchase = is_step(PURCHASE)
    searches_and_purchases = events.filter(is_search | is_purchase).withColumn(
        "last_search",
        when(is_search, struct(*EVENT_ORDER, search_term().alias("term"))),
    )
    attributed_events = accumulate(
        searches_and_purchases, Timeline(SESSION_KEY), {"last_search": F.max}
    ).filter(col("last_search").isNotNull())
    return attributed_events.groupBy(
        "run_id", col("last_search.term").alias("search_term")
    ).agg(
        count_if(is_search).alias("search_count"),
        count_distinct(when(is_search, col("user_id"))).alias("user_count"),
        count_if(is_purchase).alias("purchase_count"),
        sum_money(purchase_amount()).alias("revenue"),
    )

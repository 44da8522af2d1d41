"""Ordered funnels, in which steps must be completed in sequence."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, inline, lit, struct, unix_micros

from tillwatch.events import FUNNEL_STEPS, SESSION_KEY, USER_KEY
from tillwatch.functions.measures import ratio
from tillwatch.functions.shop import step_order
from tillwatch.functions.times import to_utc_date
from tillwatch.funnel.mart import get_previous_step_value
from tillwatch.operators.chains import find_chain_completions
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.timeline import Timeline
from tillwatch.sources.scratch import materialize

_STEP_PREFIXES = {
    step: FUNNEL_STEPS[:position] for position, step in enumerate(FUNNEL_STEPS, 1)
}


def strict_session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each step after completing all earlier ones, per run and session start date."""
    keys = ("run_id", "start_date")
    sessions = find_chain_completions(
        events, Timeline(SESSION_KEY), _STEP_PREFIXES
    ).withColumn("start_date", to_utc_date("first_time"))
    counts = _count_reached(sessions, keys, "session_count")
    return counts.withColumn(
        "conversion_from_prev",
        ratio("session_count", get_previous_step_value("session_count", keys)),
    )


def windowed_user_funnel(
    events: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count the users per run who reach each step in order, across sessions.

    Timestamps must strictly increase and fall inside the conversion window `within`, which starts at a view.
    """
    # Break timestamp ties in reverse step order so that simultaneous events cannot advance a chain.
    timeline = Timeline(USER_KEY, ("event_time", "steps_left", "event_id"))
    users = find_chain_completions(
        events.withColumn("steps_left", -step_order("event_type")),
        timeline,
        _STEP_PREFIXES,
        within,
    )
    viewers = F.max("user_count").over(Window.partitionBy("run_id"))
    return _count_reached(users, ["run_id"], "user_count").withColumn(
        "share_of_viewers", ratio("user_count", viewers)
    )


def _count_reached(
    completions: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    counts = completions.groupBy(*keys).agg(
        *(count(step).alias(step) for step in FUNNEL_STEPS)
    )
    unpivoted = counts.unpivot(list(keys), list(FUNNEL_STEPS), "step_name", count_col)
    return unpivoted.select(
        *keys, "step_name", step_order().alias("step_order"), count_col
    )


def compute_step_durations(events: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 time from a step's first event in a session to the next step."""
    transitions = {
        f"after_{start}": (start, end) for start, end in pairwise(FUNNEL_STEPS)
    }
    start_chains = {start: (start,) for start, _ in transitions.values()}
    duration_structs = [
        struct(
            lit(start).alias("from_step"),
            lit(end).alias("to_step"),
            ((unix_micros(name) - unix_micros(start)) / 1e6).alias("seconds"),
        )
        for name, (start, end) in transitions.items()
    ]
    sessions = find_chain_completions(
        events, Timeline(SESSION_KEY), start_chains | transitions
    )
    durations = materialize(
        sessions.select("run_id", inline(array(*duration_structs))).dropna(
            subset="seconds"
        )
    )

    keys = ["run_id", "from_step", "to_step"]
    means = durations.groupBy(keys).agg(
        count("*").alias("session_count"), avg("seconds").alias("mean_sec")
    )
    quantiles = {"median_sec": Fraction(1, 2), "p90_sec": Fraction(9, 10)}
    return means.join(exact_quantiles(durations, keys, "seconds", quantiles), keys)

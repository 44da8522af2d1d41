"""Tests for funnels on hand-built events, and for sketch estimates against exact counts."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    SECONDS_PER_DAY,
    collect_dicts,
    make_event,
    silver,
    collect_sorted_tuples,
)
from tillwatch.funnel import sketches
from tillwatch.funnel.mart import daily_funnel, get_latest_funnel
from tillwatch.funnel.ordered import strict_session_funnel, windowed_user_funnel
from tillwatch.plans.layers import build_user_sketches
from tillwatch.sources.datasets import read_silver

MEASURES = (
    "step_name",
    "user_count",
    "prev_step_user_count",
    "conversion_rate_from_prev",
)


def make_step_events(step: str, user_count: int, day: int = 0) -> list[dict]:
    return [
        make_event(f"{step}-{day}-{n}", day * SECONDS_PER_DAY, step, user_id=f"u{n}")
        for n in range(user_count)
    ]


def approx_count(expected: int):
    return pytest.approx(expected, rel=0.05, abs=2)


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def events(spark, request):
    return read_silver(spark, request.getfixturevalue(request.param))


def test_conversion_rate_is_null_when_previous_step_is_missing(spark):
    mart = daily_funnel(
        silver(
            spark,
            *make_step_events("view", 3),
            *make_step_events("add_to_cart", 2),
            *make_step_events("purchase", 3),
        )
    )
    assert collect_sorted_tuples(mart, *MEASURES) == [
        ("add_to_cart", 2, None, None),
        ("purchase", 3, 2, 150.0),
        ("view", 3, None, None),
    ]


def test_conversion_rate_rounds_half_up(spark):
    mart = daily_funnel(
        silver(spark, *make_step_events("view", 160), *make_step_events("search", 23))
    )
    assert collect_sorted_tuples(mart, *MEASURES)[0] == ("search", 23, 160, 14.38)


def test_latest_funnel_returns_latest_day_in_step_order_even_if_sparse(spark):
    df = silver(
        spark,
        *make_step_events("search", 5),
        *make_step_events("purchase", 1, day=1),
        *make_step_events("view", 1, day=1),
    )
    assert [
        row["step_name"] for row in collect_dicts(get_latest_funnel(daily_funnel(df)))
    ] == ["view", "purchase"]


def test_strict_funnel_ignores_out_of_order_steps(spark):
    steps = ["search", "view", "add_to_cart", "search", "purchase"]
    df = silver(
        spark,
        *(make_event(f"e{hour}", hour * 3600, step) for hour, step in enumerate(steps)),
    )
    assert collect_sorted_tuples(
        strict_session_funnel(df), "step_order", "session_count"
    ) == [(1, 1), (2, 1), (3, 0), (4, 0)]


def test_conversion_window_can_start_at_later_view(spark):
    steps = {
        0: "view",
        SECONDS_PER_DAY: "view",
        SECONDS_PER_DAY + 1: "search",
        2 * SECONDS_PER_DAY: "add_to_cart",
        2 * SECONDS_PER_DAY + 1e-6: "purchase",
    }
    df = silver(
        spark, *(make_event(f"e{time}", time, step) for time, step in steps.items())
    )
    assert collect_sorted_tuples(
        windowed_user_funnel(df), "step_order", "user_count"
    ) == [(1, 1), (2, 1), (3, 1), (4, 0)]


def test_estimated_funnel_is_close_to_exact_funnel(events):
    key_cols = ("run_id", "event_date", "step_name")
    estimates = sketches.estimate_funnel(sketches.daily_sketches(events))
    row_pairs = zip(
        collect_dicts(estimates.orderBy(*key_cols)),
        collect_dicts(daily_funnel(events).orderBy(*key_cols)),
        strict=True,
    )
    for estimate, exact in row_pairs:
        assert estimate["approx_user_count"] == approx_count(exact["user_count"])
        exact_rate = exact["conversion_rate_from_prev"]
        assert estimate["approx_conversion_rate"] == (
            None if exact_rate is None else pytest.approx(exact_rate, rel=0.1)
        )
    event_counts = (
        events.groupBy("run_id", "event_date", "event_type")
        .count()
        .toDF(*key_cols, "event_count")
    )
    assert_same_rows(estimates.select(event_counts.columns), event_counts)


def test_reach_from_stored_sketches_is_close_to_exact_counts(lake, events):
    users_by_step_day = defaultdict(set)
    for step, day, user_id in collect_sorted_tuples(
        events, "event_type", "event_date", "user_id"
    ):
        users_by_step_day[step, day].add(user_id)

    def count_distinct_users(step: str, start_date: date, end_date: date) -> int:
        return len(
            set().union(
                *(
                    ids
                    for (name, day), ids in users_by_step_day.items()
                    if name == step and start_date <= day <= end_date
                )
            )
        )

    stored_sketches = build_user_sketches(lake, events)
    rows = collect_dicts(sketches.estimate_user_reach(stored_sketches))
    assert len(rows) == len(users_by_step_day)
    for row in rows:
        step, day = row["step_name"], row["event_date"]
        assert row["users_1d"] == approx_count(count_distinct_users(step, day, day))
        assert row["users_7d"] == approx_count(
            count_distinct_users(step, day - timedelta(days=6), day)
        )
        assert row["users_to_date"] == approx_count(
            count_distinct_users(step, date.min, day)
        )
    assert_same_rows(
        sketches.estimate_user_reach(stored_sketches.union(stored_sketches)),
        sketches.estimate_user_reach(stored_sketches),
    )

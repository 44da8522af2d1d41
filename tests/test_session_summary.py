"""Tests for session summaries with incomplete and duplicate events. All rows are synthetic."""

import pytest

from tests.rows import at, make_event, silver, collect_sorted_tuples
from tillwatch.behaviour.sessions import summarise_sessions


@pytest.fixture(params=[0, 1000], ids=["busy", "quiet"])
def summaries(spark, request):
    """Return a summary helper. Test sessions count as hot keys on their own, but not once filler sessions are added."""
    filler_events = [
        make_event(f"e{n}", n, run_id="crowd", session_id=f"s{n}")
        for n in range(request.param)
    ]

    def collect_summaries(*events: dict) -> list[tuple]:
        sessions = summarise_sessions(silver(spark, *events, *filler_events))
        return [
            row
            for row in collect_sorted_tuples(sessions, *sessions.columns)
            if row[0] != "crowd"
        ]

    return collect_summaries


def test_event_counts_include_duplicates_and_product_count_is_distinct(summaries):
    refund = make_event("c", 9, amount=-7.25)
    views = make_event("a", 0, "view"), make_event("b", 5, "view", product_id="")
    assert summaries(refund, *views, refund) == [
        ("r1", "user_1", "s1", at(0), at(9), "view", "purchase", 2, 0, 0, 2, 2, -14.5)
    ]


def test_event_id_breaks_entry_and_exit_ties_across_products(summaries):
    tied_events = (
        make_event("b", 0, "add_to_cart", product_id="prod_1"),
        make_event("c", 0, "search", product_id=None),
        make_event("a", 0, "view", product_id="prod_2"),
    )
    assert summaries(*tied_events) == [
        ("r1", "user_1", "s1", at(0), at(0), "view", "search", 1, 1, 1, 0, 2, 0.0)
    ]


def test_null_keys_form_sessions_with_correct_product_counts(summaries):
    null_keys = {"run_id": None, "user_id": None, "session_id": None}
    events = (
        make_event("a", 0, **null_keys),
        make_event("b", 1, product_id="prod_2", **null_keys),
        make_event("c", 2, session_id=None),
    )
    assert summaries(*events) == [
        (None, None, None, at(0), at(1), "purchase", "purchase", 0, 0, 0, 2, 2, 40.0),
        (
            "r1",
            "user_1",
            None,
            at(2),
            at(2),
            "purchase",
            "purchase",
            0,
            0,
            0,
            1,
            1,
            20.0,
        ),
    ]


def test_null_products_and_amounts_aggregate_to_zero(summaries):
    assert summaries(make_event("a", 0, product_id=None, amount=None)) == [
        ("r1", "user_1", "s1", at(0), at(0), "purchase", "purchase", 0, 0, 0, 1, 0, 0.0)
    ]


def test_null_event_time_sorts_first_and_exit_event_type_can_be_null(summaries):
    events = (
        make_event("a", 0),
        make_event("b", 0, "view", event_time=None),
        make_event("c", 3, None),
    )
    assert summaries(*events) == [
        ("r1", "user_1", "s1", None, at(3), "view", None, 1, 0, 0, 1, 1, 20.0)
    ]


def test_empty_input_returns_no_sessions(spark):
    assert summarise_sessions(silver(spark)).collect() == []

"""Tests for fraud rule boundary conditions and for reports that the SQL specs do not fully cover."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import UTC, datetime
from hashlib import sha256

from tests.comparison import run_sql
from tests.rows import (
    SECONDS_PER_DAY,
    at,
    collect_dicts,
    make_event,
    silver,
    collect_sorted_tuples,
)
from tillwatch.fraud import queries, reports
from tillwatch.fraud.casework import explain_alerts
from tillwatch.fraud.countries import get_latest_country_changes
from tillwatch.fraud.rules import (
    COUNTRY_CHANGED,
    EVIDENCE_FORMATS,
    HIGH_AMOUNT,
    FraudRules,
    raise_alerts,
)
from tillwatch.fraud.velocity import compute_purchase_velocity
from tillwatch.specs import load_spec_sql


def test_purchase_gaps_use_whole_seconds_and_inclusive_thresholds(spark):
    times = {"first": 0.9, "a": 120.1, "b": 241, "c": 541.999, "d": 842}
    alerts = raise_alerts(
        silver(
            spark,
            *(make_event(event_id, time) for event_id, time in times.items()),
            make_event("v", 841, "view"),
        )
    )
    assert collect_sorted_tuples(alerts, "event_id", "severity", "evidence") == [
        ("a", "high", "previous_purchase_gap_sec=120"),
        ("b", "medium", "previous_purchase_gap_sec=121"),
        ("c", "medium", "previous_purchase_gap_sec=300"),
    ]


def test_high_amount_rule_with_default_and_lowered_thresholds(spark):
    amounts = [None, 449.99, 479.99, 480.0, 480.005]
    events = silver(
        spark,
        *(
            make_event(f"e{day}", day * SECONDS_PER_DAY, amount=amount)
            for day, amount in enumerate(amounts)
        ),
    )
    assert collect_sorted_tuples(raise_alerts(events), "evidence", "severity") == [
        ("amount=480.00 threshold=480.00", "high"),
        ("amount=480.01 threshold=480.00", "high"),
    ]
    low_threshold_alerts = raise_alerts(events, FraudRules(amount_threshold=450))
    assert collect_sorted_tuples(low_threshold_alerts, "evidence", "severity")[0] == (
        "amount=479.99 threshold=450.00",
        "medium",
    )


def test_country_change_requires_consecutive_non_null_countries(spark):
    countries = ["KR", None, "US", "us", "us"]
    events = silver(
        spark,
        *(
            make_event(f"e{day}", day * SECONDS_PER_DAY, country=country)
            for day, country in enumerate(countries)
        ),
    )
    assert collect_sorted_tuples(
        raise_alerts(events), "event_id", "rule_name", "evidence"
    ) == [("e3", COUNTRY_CHANGED, "prev_country=US current_country=us")]


def test_rule_lookback_is_partitioned_by_run_and_user(spark):
    events = silver(
        spark,
        make_event("a", 0),
        make_event("b", 1, run_id="r2", country="US"),
        make_event("c", 2, user_id="USER_1"),
    )
    assert raise_alerts(events).isEmpty()


def test_alert_id_is_purchase_hash_and_detected_at_is_build_time(spark):
    started_at = datetime.now(UTC)
    (alert,) = collect_dicts(
        raise_alerts(silver(spark, make_event("e", 0.25, amount=500.0)))
    )
    assert (
        alert["alert_id"]
        == sha256(f"e||{HIGH_AMOUNT}||2026-03-07 00:00:00.25".encode()).hexdigest()
    )
    assert started_at <= alert["detected_at"] <= datetime.now(UTC)


def test_riskiest_users_use_dense_rank(spark):
    amounts = [499.0, 499.0, 498.0, 497.0, 496.0, 495.0, 495.0, 494.0]
    events = silver(
        spark,
        *(
            make_event(f"e{n}", 0, user_id=f"u{n}", amount=amount)
            for n, amount in enumerate(amounts)
        ),
    )
    ranked_users = collect_dicts(
        reports.get_latest_riskiest_users(raise_alerts(events))
    )
    assert [row["risk_rank"] for row in ranked_users] == [1, 1, 2, 3, 4, 5, 5]
    assert [row["user_id"] for row in ranked_users] == [f"u{n}" for n in range(7)]


def test_rule_summary_uses_latest_alert_date_and_volume_uses_latest_purchase_date(
    spark,
):
    events = silver(
        spark,
        make_event("a", 0, amount=500.0),
        make_event("b", SECONDS_PER_DAY, amount=None),
        make_event("c", 2 * SECONDS_PER_DAY, "view"),
    )
    alerts = raise_alerts(events)
    assert collect_sorted_tuples(
        reports.get_latest_rule_summary(alerts), "event_date"
    ) == [(at(0).date(),)]
    volume = reports.get_latest_alert_volume(events, alerts)
    assert collect_sorted_tuples(
        volume,
        "event_date",
        "total_purchase_amount",
        "alert_count",
        "alerted_purchase_pct",
    ) == [(at(SECONDS_PER_DAY).date(), None, 0, 0.0)]


def test_latest_country_changes_look_back_across_days(spark):
    events = silver(
        spark,
        make_event("a", 0, country="JP"),
        make_event("b", 1),
        make_event("c", SECONDS_PER_DAY, country="US"),
    )
    assert collect_sorted_tuples(
        get_latest_country_changes(events), "event_id", "prev_country"
    ) == [("c", "KR")]


def test_rolling_sum_keeps_precision_after_large_amount_leaves_window(spark):
    amounts = {
        0: 1e300,
        SECONDS_PER_DAY: 10.01,
        SECONDS_PER_DAY + 1: 1e17,
        2 * SECONDS_PER_DAY + 2: 10.02,
        2 * SECONDS_PER_DAY + 3: 10.03,
    }
    events = silver(
        spark,
        *(
            make_event(f"e{time}", time, amount=amount)
            for time, amount in amounts.items()
        ),
    )
    totals = [
        total
        for _, total in collect_sorted_tuples(
            compute_purchase_velocity(events), "event_time", "amount_24h"
        )
    ]
    assert totals == [1e300, 1e300, 1e17 + 10.01, 10.02, 20.05]


def test_rolling_sum_keeps_precision_with_large_amounts_of_mixed_magnitude(spark):
    amounts = {0: 1e40, 23 * 3600: 2e18, 25 * 3600: 10.0, 5 * SECONDS_PER_DAY: 3e18}
    events = silver(
        spark,
        *(
            make_event(f"e{time}", time, amount=amount)
            for time, amount in amounts.items()
        ),
    )
    totals = [
        total
        for _, total in collect_sorted_tuples(
            compute_purchase_velocity(events), "event_time", "amount_24h"
        )
    ]
    assert totals == [1e40, 1e40, 2e18, 3e18]


def test_explanations_include_evidence_for_exactly_the_triggered_rules(awkward_events):
    evidence_by_event = defaultdict(dict)
    for alert in collect_dicts(raise_alerts(awkward_events)):
        evidence_by_event[alert["run_id"], alert["event_id"]][alert["rule_name"]] = (
            alert["evidence"]
        )
    explanations = collect_dicts(explain_alerts(awkward_events))
    assert len(explanations) == len(evidence_by_event)
    for row in explanations:
        evidence_by_rule = evidence_by_event[row["run_id"], row["event_id"]]
        assert all(text in row["explanation"] for text in evidence_by_rule.values())
        cited_rules = {
            rule
            for rule, template in EVIDENCE_FORMATS.items()
            if template.partition("%")[0] in row["explanation"]
        }
        assert cited_rules == set(evidence_by_rule)


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    values = defaultdict(list)
    for purchase in run_sql(data_dir, load_spec_sql("purchase_lag")).to_pylist():
        for measure in ("amount", "gap_sec"):
            if purchase[measure] is not None:
                values[purchase["run_id"], measure].append(purchase[measure])
    estimates = collect_dicts(queries.threshold_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values)
    for row in estimates:
        sorted_values = sorted(values[row["run_id"], row["measure_name"]])
        estimate = row["quantile_value"]
        assert row["value_count"] == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= len(sorted_values) * (row["quantile_pct"] + 0.5) / 100
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= len(sorted_values) * (row["quantile_pct"] - 0.5) / 100
        )

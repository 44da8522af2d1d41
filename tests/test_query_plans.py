"""Tests for the physical plan properties that the main jobs need in order to scale."""

import re

import pytest

from tests.rows import make_event, silver
from tests.sessions import session_settings
from tillwatch.behaviour.sessions import summarise_sessions
from tillwatch.cleaning.silver import to_silver
from tillwatch.fraud.reports import get_latest_rule_summary
from tillwatch.fraud.rules import HIGH_AMOUNT, raise_alerts
from tillwatch.funnel.mart import daily_funnel
from tillwatch.plans.layers import build_fraud_mart
from tillwatch.plans.previews import preview
from tillwatch.sources.datasets import read_bronze


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_cleaning_parses_json_once_and_deduplicates_before_single_shuffle(
    spark, awkward_dir, plan
):
    plan_text = plan(to_silver(read_bronze(spark, awkward_dir)))
    assert (
        plan_text.count("from_json"),
        plan_text.count("Exchange"),
        plan_text.count("Python"),
    ) == (1, 1, 0)
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan_text, re.DOTALL)


def test_funnel_scans_four_columns_once_without_joins(awkward_events, plan):
    plan_text = plan(daily_funnel(awkward_events))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert read_schemas == [
        "run_id:string,event_type:string,user_id:string,event_date:date"
    ]
    assert "Join" not in plan_text


def test_unskewed_sessions_use_partial_sort_aggregate_before_single_shuffle(
    spark, plan
):
    views = [
        make_event(f"e{n}", n, "view", session_id=f"s{n // 4}", product_id=f"prod_{n}")
        for n in range(2000)
    ]
    plan_text = plan(summarise_sessions(silver(spark, *views)))
    assert plan_text.count("Exchange") == 1 and re.search(
        r"Exchange.*SortAggregate.*partial_", plan_text, re.DOTALL
    )
    assert "ObjectHashAggregate" not in plan_text


def test_fraud_rules_share_single_purchase_scan(awkward_events, plan):
    plan_text = plan(raise_alerts(awkward_events))
    assert (
        plan_text.count("FileScan") == 1
        and "EqualTo(event_type,purchase)" in plan_text
        and "search_query" not in plan_text
    )
    assert "Exchange" not in plan(
        raise_alerts(awkward_events, rule_names=[HIGH_AMOUNT])
    )


def test_latest_day_report_prunes_date_partitions(lake, awkward_events, plan):
    plan_text = plan(get_latest_rule_summary(build_fraud_mart(lake, awkward_events)))
    assert re.search(r"PartitionFilters: \[.*event_date#\d+ IN", plan_text)


def test_preview_logs_schema_and_pushes_down_time_filter(awkward_events, plan, caplog):
    with caplog.at_level("INFO", "tillwatch"):
        plan_text = plan(preview("silver", awkward_events))
    assert (
        "GreaterThanOrEqual(event_time" in plan_text
        and "event_time: timestamp" in caplog.text
    )

"""Test that every query with a reference SQL spec matches it on realistic and edge-case data."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.sessions import session_settings
from tillwatch.catalog import discover_queries
from tillwatch.operators.timeline import SLICE_SETTING
from tillwatch.specs import list_spec_names, load_spec_sql

QUERIES = discover_queries()
SQL_SPEC_BY_QUERY = {name: name for name in QUERIES if name in list_spec_names()} | {
    "silver_transform": "silver_dedup",
    "stream_silver": "silver_dedup",
    "stream_funnel": "funnel_mart",
    "fraud_mart": "fraud_alerts",
    "stream_fraud_alerts": "fraud_alerts",
    "preview_fraud": "earliest_alerts",
    "alert_explanations": "alerted_purchases",
}
# The SQL specs cannot reproduce build timestamps or free text, so these columns are tested separately.
EXCLUDED_COLUMNS = ("detected_at", "explanation")


@pytest.mark.parametrize("name", SQL_SPEC_BY_QUERY)
def test_query_matches_sql_spec(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).drop(*EXCLUDED_COLUMNS)
    assert_same_rows(result, run_sql(data_dir, load_spec_sql(SQL_SPEC_BY_QUERY[name])))


@pytest.mark.parametrize("slice_rows", ["1", "5", "200000"])
@pytest.mark.parametrize(
    "name",
    [
        "session_funnel",
        "user_funnel_windowed",
        "funnel_step_durations",
        "purchase_paths",
        "purchase_velocity",
        "personal_amount_outliers",
        "search_conversion",
    ],
)
def test_result_is_independent_of_slice_size(spark, awkward_dir, name, slice_rows):
    with session_settings(spark, {SLICE_SETTING: slice_rows}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, load_spec_sql(name))
        )

"""Tests for CSV extracts: file contents, row order and handling of missing data."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import SECONDS_PER_DAY, make_event, silver
from tillwatch.plans import layers
from tillwatch.plans.exports import (
    NothingToExportError,
    Snapshots,
    build_run_catalog,
    export_all,
)
from tillwatch.sources.extracts import write_extract


def test_exports_sorted_files_and_keeps_snapshot_date_for_run_without_marts(
    spark, lake, tmp_path
):
    rows = [
        make_event("a", 0, amount=500.0),
        make_event("b", 0, "add_to_cart"),
        make_event("c", SECONDS_PER_DAY, "view"),
    ]
    events = silver(
        spark,
        *(
            row | {"run_id": run_id}
            for row in rows
            for run_id in ("01", "02", "03", "unlisted")
        )
    )
    lake.silver.write(events)
    layers.build_funnel_mart(lake, events, ["01", "unlisted"])
    layers.build_fraud_mart(lake, events, ["03", "unlisted"])

    export_dir = tmp_path / "extracts"
    export_all(
        lake,
        Snapshots(build_run_catalog(lake, ["00", "01", "02", "03"]), "2026-12-31"),
        str(export_dir),
    )
    assert {
        path.stem: path.read_text().splitlines() for path in export_dir.glob("[!.]*")
    } == {
        "run_snapshot_mapping": [
            "run_id,snapshot_date",
            "01,2026-12-31",
            "02,2027-01-01",
            "03,2027-01-02",
        ],
        "funnel_runs": [
            "run_id,snapshot_date,event_date,step_name,user_count,prev_step_user_count,conversion_rate_from_prev",
            "01,2026-12-31,2026-03-08,view,1,,",
            "01,2026-12-31,2026-03-07,add_to_cart,1,,",
            "01,2026-12-31,2026-03-07,purchase,1,1,100.0",
        ],
        "fraud_rule_summary_runs": [
            "run_id,snapshot_date,event_date,rule_name,alert_count,purchase_events,users,total_amount",
            "03,2027-01-02,2026-03-07,high_amount_purchase,1,1,1,500.0",
        ],
        "suspicious_users_top5_runs": [
            "run_id,snapshot_date,event_date,risk_rank,user_id,alert_count,rule_diversity,severity_score,total_amount",
            "03,2027-01-02,2026-03-07,1,user_1,1,1,2,500.0",
        ],
    }


def test_export_raises_and_writes_nothing_when_run_or_mart_is_missing(
    spark, lake, tmp_path
):
    layers.build_funnel_mart(lake, silver(spark, make_event("a", 0)))
    with pytest.raises(NothingToExportError, match="folder"):
        Snapshots(build_run_catalog(lake, ["other"]))
    with pytest.raises(NothingToExportError, match="fraud"):
        export_all(
            lake, Snapshots(build_run_catalog(lake, ["r1"])), str(tmp_path / "extracts")
        )
    assert not (tmp_path / "extracts").exists()


def test_extract_round_trips_edge_case_text_and_overwrites_only_its_own_file(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    texts = [None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "#1", "우산😀"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert write_extract(df.limit(0), str(tmp_path), "odd", ["id"]).isEmpty()
    assert_same_rows(write_extract(df, str(tmp_path), "odd", ["id"]), df)
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "notes.txt",
        "odd.csv",
    ]

"""End-to-end CLI tests covering the lifecycle of a pipeline run."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    bronze,
    make_bronze_from_event,
    make_event,
    silver,
    collect_sorted_tuples,
)
from tests.sessions import session_settings
from tillwatch.catalog import discover_queries
from tillwatch.cli import main
from tillwatch.sources.topics import KafkaTopic


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""
    monkeypatch.delenv("RUN_ID", raising=False)

    def run_command(name: str, *args) -> str:
        # Commands switch the shared session to UTC, so restore the test time zone afterwards.
        with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main(
                [
                    name,
                    *map(str, args),
                    *([] if name in ("query", "queries") else ["--lake", lake.root]),
                ]
            )
        return capsys.readouterr().out

    return run_command


def test_publish_build_report_and_export(spark, lake, run, tmp_path, monkeypatch):
    events = [
        make_event("a", 0, "view"),
        make_event("b", 10),
        make_event("c", 100, country="US", amount=460.0),
    ]
    lake.silver.write(silver(spark, *events))
    run("publish", "--run-id", "r1", "--topic-folder", tmp_path / "topic")

    monkeypatch.setenv("RUN_ID", "r2")
    run("ingest", "--topic-folder", tmp_path / "topic", "--once")
    assert "raw-events" in run("compact")
    run("build", "--stages", "silver", "funnel", "fraud", "--amount-threshold", 450)
    assert "amount=460.00 threshold=450.00" in run("preview", "fraud")
    assert "multiple_purchase_short_time" in run("report")
    assert "150.0" in run("volume")
    assert "US" in run("country-flow")

    run(
        "export",
        "--runs",
        "r2",
        "--export-dir",
        tmp_path / "extracts",
        "--start-date",
        "2027-01-31",
    )
    assert (
        tmp_path / "extracts/run_snapshot_mapping.csv"
    ).read_text() == "run_id,snapshot_date\nr2,2027-01-31\n"

    run("history")
    statement = "SELECT event_id, count(*) AS alerts FROM event_history JOIN fraud_mart USING (event_id) GROUP BY 1"
    run("sql", statement, "--output", tmp_path / "answer")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "answer")), "event_id", "alerts"
    ) == [("c", 3)]


def test_adopt_refresh_quarantine_and_replay(spark, lake, run, tmp_path):
    bronze_df = bronze(
        spark,
        make_bronze_from_event(1, make_event("a", 0, "Purchase")),
        make_bronze_from_event(2, make_event("b", 10)),
    )
    source_df = bronze_df.drop("run_id").withColumnsRenamed(
        {"kafka_partition": "partition", "kafka_offset": "offset"}
    )
    source_df.write.parquet(str(tmp_path / "stored"))
    for _ in range(2):
        run("adopt", "--run-id", "r1", "--source", tmp_path / "stored")
    assert_same_rows(lake.bronze.read(), bronze_df)

    run("refresh", "--run-id", "r1")
    assert (
        collect_sorted_tuples(lake.silver.read(), "event_id") == [("b",)]
        and lake.read_layer("fraud", "r1").isEmpty()
    )
    assert "bad_event_type" in run("quarantine", "--run-id", "r1")
    assert "inserted" in run("replay", "--run-id", "r1")
    assert collect_sorted_tuples(lake.fraud_mart.read(), "event_id", "evidence") == [
        ("b", "previous_purchase_gap_sec=10")
    ]


def test_report_includes_all_tied_users(spark, lake, run):
    lake.silver.write(
        silver(
            spark,
            *(
                make_event(f"e{n}", 0, amount=500.0, user_id=f"tied_{n}")
                for n in range(150)
            ),
        )
    )
    run("build", "--run-id", "r1", "--stages", "funnel", "fraud")
    assert run("report", "--run-id", "r1").count("tied_") == 150


def test_kafka_starting_offsets_are_earliest_for_build_and_latest_for_ingest(
    run, monkeypatch
):
    def fake_subscribe(topic, _spark):
        raise ConnectionError(topic.starting_offsets)

    monkeypatch.setattr(KafkaTopic, "subscribe", fake_subscribe)
    for command, offsets in (("build", "earliest"), ("ingest", "latest")):
        with pytest.raises(ConnectionError, match=offsets):
            run(command, "--run-id", "r1", "--servers", "broker.invalid:9092")


def test_follow_streams_events_from_directory(spark, lake, run, tmp_path):
    silver(
        spark, make_event("a", 0), make_event("b", 3599), make_event("c", 3600)
    ).write.parquet(str(tmp_path / "inbox"))
    run("follow", "traffic", "--source", tmp_path / "inbox", "--once")
    assert collect_sorted_tuples(lake.traffic.read(), "revenue") == [(20.0,), (40.0,)]


def test_named_queries_are_listed_and_run(run, awkward_dir):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        discover_queries()
    )
    assert "0070" in run("query", "latest_date", awkward_dir)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["build"], "--run-id"),
        (["build", "--run-id", "r1"], "name the topic"),
        (["report", "--run-id", "mistyped"], "has no fraud layer"),
        (["export", "--runs", "r1", "--export-dir", "unused"], "no listed run"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err

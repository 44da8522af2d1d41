"""Tests for the storage jobs: overwrite scope, incremental updates and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    SECONDS_PER_DAY,
    at,
    bronze,
    list_parquet_files,
    make_bronze_from_event,
    make_event,
    create_df,
    make_payload,
    make_bronze_record,
    silver,
    make_topic_record,
    collect_sorted_tuples,
)
from tests.sessions import UNOPTIMISED_CONF, measured, session_settings
from tillwatch.cleaning.silver import to_silver
from tillwatch.fraud.rules import FraudRules, raise_alerts
from tillwatch.funnel.mart import daily_funnel
from tillwatch.plans import layers, refresh
from tillwatch.plans.compaction import compact_bronze
from tillwatch.plans.history import merge_into_history, read_history
from tillwatch.plans.run import process_run
from tillwatch.session import with_sql_settings
from tillwatch.sources import schemas
from tillwatch.sources.bronze import BronzeTable
from tillwatch.sources.lake import MissingLayerError
from tillwatch.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillwatch.sources.table import PartitionedTable
from tillwatch.sources.topics import FolderTopic, KafkaTopic
from tillwatch.specs import load_spec_sql
from tillwatch.streaming.ingest import start_incremental_refresh, start_ingest


class SimulatedCrash(Exception):
    """Simulates a crash of the whole application."""


def stop(*_args, **_options):
    raise SimulatedCrash


def day(day_offset: int) -> str:
    return at(day_offset * SECONDS_PER_DAY).date().isoformat()


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic"))


def write_to_topic(lake, topic, *records):
    records_df = create_df(
        lake.spark,
        [make_topic_record(record) for record in records],
        schemas.TOPIC_RECORDS,
    )
    records_df.repartition(3).write.mode("append").parquet(topic.path)


def publish_and_ingest(lake, topic, *records):
    write_to_topic(lake, topic, *records)
    start_ingest(lake, "r1", topic).awaitTermination()


def test_rebuild_drops_stale_partitions_and_preserves_other_runs(spark, lake):
    purchases = [("a", 0, 480.0), ("b", SECONDS_PER_DAY, 499.0)]
    events = silver(
        spark,
        *(
            make_event(*row[:2], amount=row[2], run_id=run_id)
            for row in purchases
            for run_id in ("007", "8")
        ),
    )
    layers.build_fraud_mart(lake, events)
    other_run_files = list_parquet_files(lake.fraud_mart.folder("8"))

    layers.build_fraud_mart(lake, events, ["007"], FraudRules(amount_threshold=490))
    assert collect_sorted_tuples(lake.fraud_mart.read(), "run_id", "event_id") == [
        ("007", "b"),
        ("8", "a"),
        ("8", "b"),
    ]
    assert lake.fraud_mart.partitions() == {
        ("007", day(1)),
        ("8", day(0)),
        ("8", day(1)),
    }
    layers.build_fraud_mart(lake, events, ["007"], FraudRules(amount_threshold=500))
    assert lake.read_layer("fraud", "007").isEmpty() and not lake.fraud_mart.partitions(
        ["007"]
    )
    assert list_parquet_files(lake.fraud_mart.folder("8")) == other_run_files


def test_rebuild_recovers_from_crash_after_write_without_stale_rows(
    spark, lake, monkeypatch
):
    events = silver(
        spark,
        make_event("a", 0, amount=480.0),
        make_event("b", SECONDS_PER_DAY, amount=499.0),
    )
    layers.build_fraud_mart(lake, events)
    original_write = PartitionedTable.write
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            PartitionedTable, "write", lambda table, df: stop(original_write(table, df))
        )
        layers.build_fraud_mart(lake, events, rules=FraudRules(amount_threshold=490))
    lake.fraud_mart.recover()
    assert collect_sorted_tuples(lake.fraud_mart.read(), "evidence") == [
        ("amount=499.00 threshold=490.00",)
    ]
    assert lake.fraud_mart.partitions() == {("r1", day(1))}


def test_build_silver_writes_one_sorted_file_per_small_partition_and_logs_row_count(
    spark, lake, caplog
):
    event_types = ("view", "purchase", "search")
    records = [
        make_bronze_from_event(
            i, make_event(f"e{i}", i * 997 % (2 * SECONDS_PER_DAY), event_types[i % 3])
        )
        for i in range(300)
    ]
    with session_settings(spark, UNOPTIMISED_CONF), caplog.at_level(
        "INFO", "tillwatch"
    ):
        layers.build_silver(lake, bronze(spark, *records))
    assert "silver: 300 rows written" in caplog.text
    assert len(files := list_parquet_files(lake.root)) == 2
    for path in files:
        arrow_table = pq.ParquetFile(path).read(["event_type", "event_time"])
        assert arrow_table == arrow_table.sort_by(
            [("event_type", "ascending"), ("event_time", "ascending")]
        )


def test_merging_new_events_is_append_only_and_idempotent(spark, lake):
    lake.silver.write(silver(spark, *(make_event(f"e{i}", i) for i in range(2000))))
    existing_files = list_parquet_files(lake.root)
    incoming_df = bronze(spark, make_bronze_from_event(11, make_event("new", 5)))
    with session_settings(spark, UNOPTIMISED_CONF), measured(spark) as metrics:
        refresh.merge_into_silver(lake, incoming_df)
    assert metrics.shuffled < 100
    assert (
        len(files := list_parquet_files(lake.root)) == len(existing_files) + 1
        and existing_files < files
    )
    refresh.merge_into_silver(lake, incoming_df)
    assert list_parquet_files(lake.root) == files and lake.silver.read().count() == 2001


def test_upsert_compacts_partition_with_many_small_files(spark, lake):
    events = silver(spark, *(make_event(f"e{i}", i) for i in range(70)))
    lake.silver.append(
        with_sql_settings(events, {"spark.sql.files.maxRecordsPerFile": "1"})
    )
    assert (
        len(list_parquet_files(lake.root)) == 70
        and spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
    )
    lake.silver.upsert(silver(spark, make_event("new", 0)), ["event_id"])
    assert len(list_parquet_files(lake.root)) == 1 and lake.silver.read().count() == 71


def test_rerun_overwrites_quarantine(spark, lake):
    layers.build_quarantine(
        lake,
        bronze(
            spark,
            make_bronze_record(1, "made-up junk"),
            make_bronze_record(1, "made-up junk"),
        ),
    )
    assert collect_sorted_tuples(lake.quarantine.read(), "reason") == [
        ("not_json_object",)
    ]
    layers.build_quarantine(
        lake, bronze(spark, make_bronze_from_event(2, make_event("a", 0)))
    )
    assert lake.quarantine.read().isEmpty()


def test_recover_completes_upsert_interrupted_before_partition_swap(
    spark, lake, monkeypatch
):
    lake.silver.write(silver(spark, make_event("a", 0), make_event("b", 0)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace_partitions", stop)
        lake.silver.upsert(
            silver(spark, make_event("a", 0, country="US")), ["event_id"]
        )
    assert collect_sorted_tuples(lake.silver.read(), "event_id", "country") == [
        ("a", "KR"),
        ("b", "KR"),
    ]
    lake.silver.recover()
    assert collect_sorted_tuples(lake.silver.read(), "event_id", "country") == [
        ("a", "US"),
        ("b", "KR"),
    ]


def test_incremental_refresh_matches_rebuild_and_rewrites_only_changed_partitions(
    spark, lake, monkeypatch
):
    existing_df = silver(
        spark,
        make_event("untouched", 0, amount=490.0),
        make_event("moved", SECONDS_PER_DAY, amount=490.0),
        make_event("same_day", 3 * SECONDS_PER_DAY, amount=490.0, user_id="user_2"),
        make_event("after_late_one", 3 * SECONDS_PER_DAY + 10),
    )
    lake.silver.write(existing_df)
    layers.build_funnel_mart(lake, existing_df)
    initial_detected_at = dict(
        collect_sorted_tuples(
            layers.build_fraud_mart(lake, existing_df), "event_id", "detected_at"
        )
    )
    tables = (lake.silver, lake.funnel_mart, lake.fraud_mart)
    first_day_files = [
        list_parquet_files(table.folder("r1", day(0))) for table in tables
    ]
    incoming_df = bronze(
        spark,
        make_bronze_from_event(9, make_event("untouched", 0, country="stale")),
        make_bronze_from_event(11, make_event("moved", 2 * SECONDS_PER_DAY, "view")),
        make_bronze_from_event(12, make_event("late", 3 * SECONDS_PER_DAY - 10)),
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "apply_merge", stop)
        refresh.catch_up(lake, incoming_df)
    refresh.catch_up(lake, incoming_df)

    merged_df = lake.silver.read()
    alerts = lake.fraud_mart.read()
    assert collect_sorted_tuples(
        merged_df.filter("event_id = 'moved'"), "event_date"
    ) == [(at(2 * SECONDS_PER_DAY).date(),)]
    assert all(("r1", day(1)) not in table.partitions() for table in tables)
    assert_same_rows(lake.funnel_mart.read(), daily_funnel(merged_df))
    assert_same_rows(
        alerts.drop("detected_at"), raise_alerts(merged_df).drop("detected_at")
    )
    detected_at = dict(collect_sorted_tuples(alerts, "event_id", "detected_at"))
    assert set(detected_at) == {"untouched", "same_day", "after_late_one"}
    assert detected_at["same_day"] == initial_detected_at["same_day"]
    assert [
        list_parquet_files(table.folder("r1", day(0))) for table in tables
    ] == first_day_files

    files_before_replay = list_parquet_files(lake.root)
    refresh.catch_up(lake, incoming_df)
    assert list_parquet_files(lake.root) == files_before_replay


def test_incremental_refresh_builds_missing_marts(spark, lake):
    lake.silver.write(silver(spark, make_event("old", 0, amount=490.0)))
    refresh.catch_up(
        lake,
        bronze(
            spark,
            make_bronze_from_event(11, make_event("new", SECONDS_PER_DAY, "view")),
        ),
    )
    assert collect_sorted_tuples(lake.funnel_mart.read(), "step_name") == [
        ("purchase",),
        ("view",),
    ]
    assert collect_sorted_tuples(lake.fraud_mart.read(), "event_id") == [("old",)]


def test_incremental_refresh_builds_missing_marts_when_silver_is_up_to_date(
    spark, lake
):
    bronze_df = bronze(
        spark, make_bronze_from_event(11, make_event("a", 0, amount=490.0))
    )
    layers.build_silver(lake, bronze_df)
    refresh.catch_up(lake, bronze_df)
    assert (
        lake.funnel_mart.partitions()
        == lake.fraud_mart.partitions()
        == {("r1", day(0))}
    )


def test_incremental_refresh_upserts_events_with_extreme_timestamps(spark, lake):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
        "9999-12-31T23:59:59Z",
    ]
    for version in (1, 2):
        payloads = [
            make_payload(make_event(ts, 0, amount=490.0 + version), event_time=ts)
            for ts in timestamps
        ]
        refresh.catch_up(
            lake,
            bronze(
                spark,
                *(
                    make_bronze_record(10 * version + i, payload)
                    for i, payload in enumerate(payloads)
                ),
            ),
        )
    alerts = lake.fraud_mart.read().withColumn("day", col("event_date").cast("string"))
    assert collect_sorted_tuples(alerts, "day", "amount") == [
        (ts[:10], 492.0) for ts in timestamps
    ]


def test_incremental_refresh_reads_only_new_bronze_files(lake, topic):
    publish_and_ingest(
        lake,
        topic,
        make_bronze_from_event(1, make_event("a", 0)),
        make_bronze_from_event(2, make_event("b", SECONDS_PER_DAY)),
    )
    start_incremental_refresh(lake, "r1").awaitTermination()
    # Corrupt the already processed files to verify that they are not read again.
    for path in list_parquet_files(lake.bronze.landed.folder("r1")):
        path.write_bytes(b"unreadable")
    publish_and_ingest(lake, topic, make_bronze_from_event(3, make_event("b", 10)))
    start_incremental_refresh(lake, "r1").awaitTermination()
    assert collect_sorted_tuples(lake.fraud_mart.read(), "event_id", "evidence") == [
        ("b", "previous_purchase_gap_sec=10")
    ]
    assert collect_sorted_tuples(
        lake.funnel_mart.read(), "event_date", "user_count"
    ) == [(at(0).date(), 1)]


def test_history_merge_is_order_independent(lake, awkward_events, awkward_dir):
    for run_ids in (["late run: 3"], ["0070", "idle"], ["20260308_01"], ["0070"]):
        merge_into_history(lake, awkward_events.filter(col("run_id").isin(run_ids)))
    assert_same_rows(
        read_history(lake), run_sql(awkward_dir, load_spec_sql("run_history_merge"))
    )


def test_history_merge_appends_to_shared_partition_and_preserves_unaffected_files(
    spark, lake
):
    merge_into_history(
        lake,
        silver(
            spark,
            make_event("a", 0),
            make_event("b", SECONDS_PER_DAY),
            make_event("moved", 2 * SECONDS_PER_DAY),
        ),
    )
    first_day_files, shared_day_files = (
        list_parquet_files(lake.history.folder(day(day_offset)))
        for day_offset in (0, 1)
    )
    second_run_events = [
        make_event("c", SECONDS_PER_DAY),
        make_event("moved", 3 * SECONDS_PER_DAY),
        make_event("d", 4 * SECONDS_PER_DAY),
    ]
    merge_into_history(
        lake, silver(spark, *(event | {"run_id": "r2"} for event in second_run_events))
    )
    assert collect_sorted_tuples(
        read_history(lake), "event_id", "run_id", "first_run_id", "run_count"
    ) == [
        ("a", "r1", "r1", 1),
        ("b", "r1", "r1", 1),
        ("c", "r2", "r2", 1),
        ("d", "r2", "r2", 1),
        ("moved", "r2", "r1", 2),
    ]
    assert list_parquet_files(lake.history.folder(day(0))) == first_day_files
    assert list_parquet_files(lake.history.folder(day(1))) > shared_day_files
    assert lake.history.partitions() == {
        (day(day_offset),) for day_offset in (0, 1, 3, 4)
    }


def test_merging_new_run_does_not_shuffle_existing_history(spark, lake):
    merge_into_history(
        lake, silver(spark, *(make_event(f"e{i}", i * 100) for i in range(3000)))
    )
    with session_settings(spark, UNOPTIMISED_CONF), measured(spark) as metrics:
        merge_into_history(
            lake, silver(spark, make_event("new", SECONDS_PER_DAY, run_id="r2"))
        )
    assert metrics.shuffled < 100 and lake.history.read().count() == 3001


def test_process_run_rejects_latest_starting_offsets(lake):
    with pytest.raises(ValueError, match="latest offsets"):
        process_run(lake, "r1", KafkaTopic("broker.invalid:9092"))


def test_compaction_between_ingests_preserves_all_distinct_records(spark, lake, topic):
    first_batch = [
        make_bronze_from_event(offset, make_event(f"e{offset}", 0))
        for offset in range(6)
    ] + [make_bronze_record(6, None, message_key=None)]
    second_batch = [
        make_bronze_record(
            0, "made-up junk at a reused offset", kafka_timestamp=at(SECONDS_PER_DAY)
        )
    ]
    publish_and_ingest(lake, topic, *first_batch, first_batch[0], first_batch[-1])
    expected_silver = to_silver(lake.bronze.read()).toArrow()

    assert len(compact_bronze(lake).inputFiles()) == 1
    assert_same_rows(lake.bronze.read(), bronze(spark, *first_batch))
    assert_same_rows(to_silver(lake.bronze.read()), expected_silver)

    publish_and_ingest(lake, topic, *second_batch, first_batch[1])
    assert_same_rows(
        lake.bronze.read(), bronze(spark, *first_batch, *second_batch, first_batch[1])
    )
    compact_bronze(lake)
    assert_same_rows(lake.bronze.read(), bronze(spark, *first_batch, *second_batch))


def test_bronze_is_unchanged_if_compaction_crashes_or_loses_rows(
    spark, lake, topic, monkeypatch
):
    records = [
        make_bronze_record(1, "{}"),
        make_bronze_record(1, "{}"),
        make_bronze_record(2, "{}"),
    ]
    publish_and_ingest(lake, topic, *records)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BronzeTable, "publish", stop)
        compact_bronze(lake)
    original_write = PartitionedTable.write
    monkeypatch.setattr(
        PartitionedTable,
        "write",
        lambda table, df: original_write(table, df.filter("kafka_offset = 1")),
    )
    with pytest.raises(RuntimeError, match="would lose 1 rows"):
        compact_bronze(lake)
    assert_same_rows(lake.bronze.read(), bronze(spark, *records))


def test_stages_run_individually_and_rerun_is_idempotent(lake, topic):
    write_to_topic(
        lake,
        topic,
        make_bronze_from_event(1, make_event("a", 0, "view")),
        make_bronze_from_event(5, make_event("b", 1, amount=500.0)),
        make_bronze_record(9, None),
    )
    with pytest.raises(MissingLayerError):
        process_run(lake, "r1", stages=["fraud"])
    for stage in ("bronze", "silver", "funnel", "fraud"):
        summary = process_run(lake, "r1", topic, [stage]).toArrow()
    assert [list(row.values())[2:] for row in summary.to_pylist()] == [
        [2, 1, 1, 0, 0, 1, 1, 1]
    ]
    assert_same_rows(process_run(lake, "r1", topic), summary)
    assert [folder.name for folder in Path(lake.root).iterdir() if folder.is_dir()] == [
        "run_id=r1"
    ]


@pytest.mark.parametrize("run_id", [None, "", "../r1"])
def test_process_run_rejects_invalid_run_id(lake, topic, run_id):
    with pytest.raises(ValueError, match="run id"):
        process_run(lake, run_id, topic)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        folder = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert folder.exists()
    assert not folder.exists() and outer_df.count() == 3

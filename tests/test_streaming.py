"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import re
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamReader

from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    SECONDS_PER_DAY,
    at,
    list_parquet_files,
    collect_dicts,
    make_event,
    silver,
    collect_sorted_tuples,
)
from tests.sessions import measured
from tillwatch.cleaning.messages import to_bronze, to_messages
from tillwatch.sources import schemas
from tillwatch.sources.datasets import (
    TOPIC_RUN_ID,
    dataset_path,
    read_dataset,
    stream_parquet,
)
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.table import PartitionedTable
from tillwatch.sources.topics import FolderTopic, KafkaTopic
from tillwatch.specs import load_spec_sql
from tillwatch.streaming import corrections, counters, ingest

# Maps each SQL spec name to (input dataset, stream start function, lake attribute of the output table).
STREAMS = {
    "silver_dedup": ("raw_events", ingest.start_silver, "silver"),
    "funnel_mart": ("clean_events", counters.start_funnel, "funnel_mart"),
    "stream_traffic_windows": ("clean_events", counters.start_traffic, "traffic"),
    "stream_purchase_bursts": ("clean_events", counters.start_bursts, "bursts"),
    "fraud_alerts": ("clean_events", corrections.start_alerts, "fraud_mart"),
    "stream_sessions": ("clean_events", corrections.start_sessions, "sessions"),
    "stream_cart_conversion": (
        "clean_events",
        corrections.start_cart_conversions,
        "cart_conversions",
    ),
}
KAFKA_SCHEMA = """
    key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int
"""


def split_into_unordered_batches(df, num_batches=3):
    """Split the DataFrame into batches by row hash, so arrival order is unrelated to event time."""
    return [
        df.filter(pmod(F.hash(*df.columns), lit(num_batches)) == i)
        for i in range(num_batches)
    ]


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(lake, inbox):
    """Return a helper that appends events to the source directory and runs a stream until they are processed."""

    def append_and_process(start_stream, *events, **options):
        silver(lake.spark, *events).write.mode("append").parquet(inbox)
        start_stream(
            lake, stream_parquet(lake.spark, inbox, schemas.CLEAN_EVENTS), **options
        ).awaitTermination()

    return append_and_process


@pytest.mark.parametrize("statement", STREAMS)
def test_stream_matches_batch_despite_late_data_restarts_and_replays(
    spark, lake, inbox, awkward_dir, monkeypatch, statement
):
    dataset_name, start_stream, table_attr = STREAMS[statement]
    source_df = read_dataset(spark, awkward_dir, dataset_name)
    table = getattr(lake, table_attr)

    def process_batch(batch_df):
        batch_df.write.mode("append").parquet(inbox)
        start_stream(
            lake, stream_parquet(spark, inbox, source_df.schema.toDDL())
        ).awaitTermination()

    def write_then_fail(target, df, original_write):
        original_write(target, df)
        if target is table:
            raise ConnectionError(
                "stopped after the write, before the batch was committed"
            )

    first_batch, second_batch, third_batch = split_into_unordered_batches(source_df)
    process_batch(first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after the write"
    ):
        for method_name in ("write", "append"):
            patch.setattr(
                PartitionedTable,
                method_name,
                partialmethod(
                    write_then_fail,
                    original_write=getattr(PartitionedTable, method_name),
                ),
            )
        process_batch(second_batch)
    process_batch(third_batch)

    expected = run_sql(awkward_dir, load_spec_sql(statement))
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_back_to_back_micro_batches_count_each_user_once(spark, lake, awkward_dir):
    events = stream_parquet(
        spark,
        dataset_path(awkward_dir, "clean_events"),
        schemas.CLEAN_EVENTS,
        files_per_batch=1,
    )
    query = counters.start_funnel(lake, events)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_same_rows(
        lake.funnel_mart.read(), run_sql(awkward_dir, load_spec_sql("funnel_mart"))
    )


def test_ingest_is_exactly_once_across_restarts(spark, lake, inbox, awkward_dir):
    topic = FolderTopic(inbox, files_per_batch=2)
    for batch_df in split_into_unordered_batches(
        read_dataset(spark, awkward_dir, "topic_records"), 2
    ):
        batch_df.write.mode("append").parquet(inbox)
        ingest.start_ingest(lake, TOPIC_RUN_ID, topic).awaitTermination()
    ingest.start_ingest(lake, TOPIC_RUN_ID, topic).awaitTermination()
    assert_same_rows(
        lake.bronze.read(), run_sql(awkward_dir, load_spec_sql("bronze_ingest"))
    )


def test_late_purchase_retracts_alert_and_preserves_other_detection_times(
    lake, deliver
):
    deliver(
        corrections.start_alerts,
        make_event("a", 0, amount=500.0),
        make_event("c", 2000, country="US"),
    )
    initial_alerts = collect_sorted_tuples(
        lake.fraud_mart.read(), "event_id", "detected_at"
    )
    deliver(corrections.start_alerts, make_event("v", 5, "view"))
    deliver(corrections.start_alerts, make_event("b", 1000, country=None))
    assert [event_id for event_id, _ in initial_alerts] == ["a", "c"]
    assert (
        collect_sorted_tuples(lake.fraud_mart.read(), "event_id", "detected_at")
        == initial_alerts[:1]
    )


def test_late_event_merges_two_sessions_across_midnight(lake, deliver):
    deliver(
        corrections.start_sessions,
        make_event("a", SECONDS_PER_DAY - 900),
        make_event("c", SECONDS_PER_DAY + 900),
    )
    assert lake.sessions.read().count() == 2
    deliver(corrections.start_sessions, make_event("b", SECONDS_PER_DAY, "view"))
    assert collect_sorted_tuples(
        lake.sessions.read(),
        "session_start",
        "session_end",
        "event_count",
        "purchase_count",
    ) == [(at(SECONDS_PER_DAY - 900), at(SECONDS_PER_DAY + 900), 3, 2)]


def test_funnel_counts_arbitrarily_late_events(lake, deliver):
    deliver(
        counters.start_funnel,
        make_event("a", 0),
        make_event("b", 500 * SECONDS_PER_DAY),
    )
    deliver(
        counters.start_funnel,
        make_event("c", 0, user_id="user_2"),
        make_event("d", 500 * SECONDS_PER_DAY),
    )
    assert [
        count
        for _, count in collect_sorted_tuples(
            lake.funnel_mart.read(), "event_date", "user_count"
        )
    ] == [2, 1]


@pytest.mark.parametrize("clock_shift_ms", [0, -1000])
def test_user_is_not_double_counted_when_batch_timestamp_does_not_advance(
    lake, deliver, monkeypatch, clock_shift_ms
):
    deliver(counters.start_funnel, make_event("a", 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "recover", None)
        deliver(
            counters.start_funnel,
            make_event("b", 1),
            make_event("c", 2, user_id="user_2"),
        )

    offsets_dir = Path(lake.checkpoint(lake.funnel_mart.name), "offsets")
    timestamp_pattern = r'(?<="batchTimestampMs":)\d+'
    first_timestamp_ms = int(
        re.search(timestamp_pattern, (offsets_dir / "0").read_text())[0]
    )
    patched_offset_log = re.sub(
        timestamp_pattern,
        str(first_timestamp_ms + clock_shift_ms),
        (offsets_dir / "1").read_text(),
    )
    fs = HadoopFileSystem(lake.spark, lake.root)
    fs.publish_text(f"{lake.root}/planned", patched_offset_log)
    fs.copy(f"{lake.root}/planned", str(offsets_dir / "1"))
    deliver(counters.start_funnel)
    assert collect_sorted_tuples(lake.funnel_mart.read(), "user_count") == [(2,)]


def test_late_purchase_triggers_alert_on_next_purchase_days_later(lake, deliver):
    deliver(
        corrections.start_alerts,
        make_event("a", 0),
        make_event("d", 9 * SECONDS_PER_DAY),
        make_event("e", 9 * SECONDS_PER_DAY + 3600),
    )
    deliver(
        corrections.start_alerts, make_event("b", 4 * SECONDS_PER_DAY, country="US")
    )
    assert collect_sorted_tuples(lake.fraud_mart.read(), "event_id", "evidence") == [
        ("b", "prev_country=KR current_country=US"),
        ("d", "prev_country=US current_country=KR"),
    ]


@pytest.mark.parametrize(
    "statement", ["fraud_alerts", "stream_sessions", "stream_cart_conversion"]
)
def test_batch_for_new_day_does_not_recompute_earlier_days_for_same_user(
    lake, deliver, statement
):
    _, start_stream, table_attr = STREAMS[statement]
    event_types = ("add_to_cart", "purchase")
    deliver(
        start_stream,
        *(make_event(f"e{i}", i * 40, event_types[i % 2]) for i in range(6000)),
    )
    existing_files = list_parquet_files(lake.root)
    with measured(lake.spark) as metrics:
        deliver(
            start_stream,
            make_event("cart", 5 * SECONDS_PER_DAY, "add_to_cart"),
            make_event("bought", 5 * SECONDS_PER_DAY + 1, amount=500.0),
        )
    assert existing_files < list_parquet_files(lake.root) and getattr(
        lake, table_attr
    ).has_partition("r1", str(at(5 * SECONDS_PER_DAY).date()))
    # The previous purchase can be on any date, so the alerts stream has to list the user's earlier time buckets.
    assert (
        metrics.shuffled < 1500
        if statement == "fraud_alerts"
        else metrics.scanned < 100
    )


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss(
    spark, monkeypatch
):
    captured_options = {}

    # Stub the connector with a synthetic record that has the Kafka source schema.
    def fake_load(_reader, **options):
        captured_options.update(options)
        return spark.createDataFrame(
            [(None, "é".encode(), "raw-events", 2, 2**33, at(0), 0)], KAFKA_SCHEMA
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    (row,) = collect_dicts(
        to_bronze(KafkaTopic("broker.invalid:9092").subscribe(spark))
    )
    assert list(row.values()) == ["raw-events", 2, 2**33, at(0), None, "é"]
    expected_options = {
        "format": "kafka",
        "subscribe": "raw-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert expected_options.items() <= captured_options.items()


def test_kafka_sink_publishes_bytes_with_acks_all(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append(
            (collect_dicts(writer._df), options)
        ),
    )
    KafkaTopic("broker.invalid:9092").publish(
        to_messages(silver(spark, make_event("a", 0, user_id="é")))
    )
    (([message], options),) = save_calls
    assert (message["topic"], message["key"], message["value"][:11]) == (
        "raw-events",
        "é".encode(),
        b'{"event_id"',
    )
    assert (options["format"], options["kafka.acks"]) == ("kafka", "all")

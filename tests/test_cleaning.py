"""Tests for parsing, validation and deduplication. All payloads are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    bronze,
    make_bronze_from_event,
    collect_dicts,
    make_event,
    make_payload,
    make_bronze_record,
    silver,
    collect_sorted_tuples,
)
from tillwatch.cleaning.audits import find_redelivered_events
from tillwatch.cleaning.drift import detect_schema_drift
from tillwatch.cleaning.messages import to_bronze, to_messages
from tillwatch.cleaning.offsets import find_offset_issues, measure_partition_skew
from tillwatch.cleaning.repair import repair_records
from tillwatch.cleaning.silver import parse_records, rejected_records, to_silver
from tillwatch.functions.payloads import EVENT_FIELDS
from tillwatch.sources.topics import FolderTopic

VALID_PAYLOAD = make_payload(make_event("e", 0))


def parse_column_by_payload(spark, payloads, column):
    parsed_df = parse_records(
        bronze(
            spark,
            *(
                make_bronze_record(offset, payload)
                for offset, payload in enumerate(payloads)
            ),
        )
    )
    return dict(
        zip(
            payloads,
            (
                value
                for _, value in collect_sorted_tuples(parsed_df, "kafka_offset", column)
            ),
            strict=True,
        )
    )


def make_payload_with_fields(fields: str) -> str:
    return f"{VALID_PAYLOAD[:-1]}, {fields}}}"


def test_payload_must_be_single_well_formed_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    malformed += [
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            "}",
            "]",
            f",{VALID_PAYLOAD}",
            VALID_PAYLOAD,
            ",null]",
            ',null] {"a": 1}',
        )
    ]
    malformed += [
        make_payload_with_fields('"amount": NaN'),
        make_payload_with_fields('"amount": 012'),
        make_payload_with_fields('"note": "line\nbreak"'),
    ]
    malformed += [
        make_payload_with_fields(text)
        for text in (
            "1: 2",
            '"a": 1.',
            '"a": .5',
            '"a": -',
            '"a": +1',
            '"a": 1e',
            '"a": 1 2',
        )
    ]
    expected = dict.fromkeys(malformed, "not_json_object") | {
        VALID_PAYLOAD: None,
        f" \n{VALID_PAYLOAD}\t ": None,
    }
    assert parse_column_by_payload(spark, list(expected), "reason") == expected


def test_reports_first_matching_rejection_reason(spark):
    event = make_event("e", 0)
    expected = {
        "{}": "missing_event_id",
        VALID_PAYLOAD.replace("event_id", "Event_Id"): "missing_event_id",
        make_payload(event, event_time=None, event_type="click"): "bad_event_time",
        make_payload(event, event_type=" view", user_id=None): "bad_event_type",
        make_payload(event, event_type=None): "bad_event_type",
        make_payload(event, user_id=None, session_id=None): "missing_user_id",
        make_payload(event, session_id=None): "missing_session_id",
        make_payload(
            event, event_id="", user_id="", session_id="", amount="much"
        ): None,
    }
    assert parse_column_by_payload(spark, list(expected), "reason") == expected


def test_timestamps_must_be_iso_8601_and_default_to_utc(spark):
    expected_time = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
    valid = [
        "2026-03-08T02:30:00+00:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00.000",
    ]
    valid += [
        "2026-03-08T11:30:00+09:00",
        "2026-03-07T19:30:00-0700",
        "2026-03-08T03:30+01",
        "2026-03-08T02:30",
    ]
    valid += ["2026-03-08T02:30:00,0Z"]
    invalid = [
        "2026-03-08",
        "2026-02-30T00:00:00Z",
        "2026-03-08T25:00:00Z",
        " 2026-03-08T02:30:00Z",
        "n/a",
        "",
    ]
    invalid += ["2026-03-08T02:30:00 Asia/Seoul", "2026-3-8T2:30:00Z", 1774833860342]
    timestamps = dict.fromkeys(valid, expected_time) | dict.fromkeys(invalid)
    expected = {
        make_payload(make_event("e", 0), event_time=text): timestamp
        for text, timestamp in timestamps.items()
    }
    assert parse_column_by_payload(spark, list(expected), "event_time") == expected


def test_amount_must_be_json_number_and_uses_last_duplicate_key(spark):
    amounts = {"12": 12.0, "-0.5": -0.5, "4.8e2": 480.0, "1" + "0" * 40: 1e40}
    amounts |= dict.fromkeys(['"12.5"', '"NaN"', "true", "null", '{"value": 1}', "[1]"])
    expected = {
        make_payload_with_fields(f'"amount": {text}'): amount
        for text, amount in amounts.items()
    }
    assert parse_column_by_payload(spark, list(expected), "amount") == expected


def test_non_string_values_in_string_fields_become_json_text(spark):
    products = {
        "77": "77",
        "true": "true",
        '{"id":1}': '{"id":1}',
        "[1,2]": "[1,2]",
        '"\\u00e9 "': "é ",
        "null": None,
    }
    expected = {
        make_payload_with_fields(f'"product_id": {text}'): product
        for text, product in products.items()
    }
    assert parse_column_by_payload(spark, list(expected), "product_id") == expected


@pytest.fixture(params=["ours", "plain"])
def any_session(request, spark):
    if request.param == "ours":
        return spark
    default_session = spark.newSession()
    for name in default_session.conf.getAll:
        if (
            default_session.conf.isModifiable(name)
            and name != "spark.sql.shuffle.partitions"
        ):
            default_session.conf.unset(name)
    return default_session


def test_numeric_literals_in_string_fields_are_preserved_verbatim(any_session):
    literals = ["1.50", "1e3", "-0", "1E+400", '[1.10,{"a":2e0}]']
    literals += ["12345678901234567890.10", "12345678901234567890.20"]
    payloads = [
        make_payload_with_fields(f'"note": "\\"7\\\\", "event_id": {literal}')
        for literal in literals
    ]
    bronze_df = bronze(
        any_session,
        *(
            make_bronze_record(offset, payload)
            for offset, payload in enumerate(payloads)
        ),
    )
    assert collect_sorted_tuples(to_silver(bronze_df), "event_id") == [
        (literal,) for literal in sorted(literals)
    ]


def test_duplicate_keys_in_nested_objects_are_accepted(any_session):
    bronze_df = bronze(
        any_session,
        make_bronze_record(
            1, make_payload_with_fields('"amount": {"n": {"a": 1, "a": 2}}')
        ),
    )
    assert collect_sorted_tuples(to_silver(bronze_df), "event_id", "amount") == [
        ("e", None)
    ]
    assert rejected_records(bronze_df).isEmpty()
    payload = '{"x": {"a": 1, "a": 2}, "y": 1e999, "\\u007a": "true", "t": true, "s": ["s"], "": "{"}'
    assert collect_sorted_tuples(
        detect_schema_drift(bronze(any_session, make_bronze_record(2, payload))),
        "field_name",
        "json_kind",
    ) == [
        ("", "string"),
        ("s", "array"),
        ("t", "boolean"),
        ("x", "object"),
        ("y", "number"),
        ("z", "string"),
    ]


def test_parses_large_payload_with_many_escapes_and_values(spark):
    payload = make_payload(
        make_event("e", 0),
        search_query='"\n' * 50_000,
        extra=["a"] * 50_000 + [1] * 50_000,
    )
    assert collect_sorted_tuples(
        to_silver(bronze(spark, make_bronze_record(1, payload))), "amount"
    ) == [(20.0,)]
    assert (
        detect_schema_drift(bronze(spark, make_bronze_record(1, payload))).count() == 10
    )


def test_deduplication_keeps_highest_ranked_valid_delivery_per_run(spark):
    bronze_df = bronze(
        spark,
        make_bronze_from_event(5, make_event("by_offset", 0, country="won")),
        make_bronze_from_event(
            4, make_event("by_offset", 0), kafka_timestamp=at(9), kafka_partition=9
        ),
        make_bronze_from_event(
            6, make_event("by_time", 0, country="won"), kafka_timestamp=at(1)
        ),
        make_bronze_from_event(6, make_event("by_time", 0), kafka_partition=9),
        make_bronze_from_event(
            7, make_event("by_partition", 0, country="won"), kafka_partition=1
        ),
        make_bronze_from_event(7, make_event("by_partition", 0), topic="z"),
        make_bronze_from_event(8, make_event("by_validity", 0, country="won")),
        make_bronze_from_event(8, make_event("by_validity", 0, country="won")),
        make_bronze_from_event(9, make_event("by_validity", 0, "click")),
        make_bronze_from_event(
            1, make_event("by_offset", 0, run_id="r2", country="won")
        ),
    )
    assert collect_sorted_tuples(to_silver(bronze_df), "country") == [("won",)] * 5


def test_repairs_only_known_payload_errors(spark):
    epoch_seconds = int(at(0).timestamp())
    payloads = [
        make_payload(make_event("id", 0)).replace("event_id", "eventId"),
        make_payload(make_event("seconds", 0), event_time=epoch_seconds),
        make_payload(make_event("millis", 0), event_time=epoch_seconds * 1000),
        make_payload(make_event("type", 0, " Purchase")),
        make_payload(make_event("user", 0, user_id=None)),
        make_payload(make_event("unknown_type", 0, "wishlist")),
        make_payload(make_event("unknown_time", 0), event_time=1774),
        VALID_PAYLOAD[:-1],
    ]
    recovered = to_silver(
        repair_records(
            bronze(
                spark,
                *(
                    make_bronze_record(offset, payload)
                    for offset, payload in enumerate(payloads)
                ),
            )
        )
    )
    expected = silver(
        spark,
        *(
            make_event(event_id, 0)
            for event_id in ("id", "seconds", "millis", "type", "user")
        ),
    )
    assert_same_rows(recovered.select(*EVENT_FIELDS), expected.select(*EVENT_FIELDS))


def test_published_events_round_trip_unchanged(spark, awkward_events, tmp_path):
    events = awkward_events.filter(col("run_id") == "0070")
    topic = FolderTopic(str(tmp_path / "topic"))
    for num_partitions in (2, 5):
        topic.publish(to_messages(events).repartition(num_partitions))
    records = spark.read.parquet(topic.path)
    assert (
        records.select("kafka_partition", "kafka_offset").distinct().count()
        == 2 * events.count()
    )
    bronze_df = to_bronze(records).withColumn("run_id", lit("0070"))
    assert (
        find_offset_issues(bronze_df).isEmpty()
        and measure_partition_skew(bronze_df).filter("straying_keys > 0").isEmpty()
    )
    silver_df = to_silver(bronze_df)
    assert_same_rows(silver_df.select(*EVENT_FIELDS), events.select(*EVENT_FIELDS))


def test_messages_match_producer_format(spark):
    events = silver(
        spark, make_event("a", 0, user_id="", amount=None), make_event("b", 0.25)
    )
    whole_second_msg, subsecond_msg = collect_dicts(
        to_messages(events).orderBy("event_id")
    )
    assert (whole_second_msg["message_key"], whole_second_msg["event_time_text"]) == (
        None,
        "2026-03-07T00:00:00+00:00",
    )
    assert (subsecond_msg["message_key"], subsecond_msg["event_time_text"]) == (
        "user_1",
        "2026-03-07T00:00:00.250000+00:00",
    )
    payload = json.loads(whole_second_msg["message_value"])
    assert list(payload) == list(EVENT_FIELDS)
    assert (payload["event_time"], payload["amount"]) == (
        whole_second_msg["event_time_text"],
        None,
    )


def test_redelivery_audit_handles_hot_key(spark):
    hot_key_rows = [
        make_bronze_from_event(
            offset, make_event("flood", offset % 3), kafka_partition=offset % 2
        )
        for offset in range(100)
    ]
    other_rows = [
        make_bronze_from_event(100 + i, make_event(f"e{i}", 0)) for i in range(200)
    ]
    redelivered_row = make_bronze_from_event(
        50, make_event("e0", 0), kafka_timestamp=at(1)
    )
    audit = find_redelivered_events(
        bronze(
            spark,
            *hot_key_rows,
            *hot_key_rows[:5],
            *other_rows,
            other_rows[1],
            redelivered_row,
        )
    )
    assert collect_sorted_tuples(
        audit,
        "event_id",
        "delivery_count",
        "partition_count",
        "version_count",
        "kept_is_newest",
    ) == [
        ("e0", 2, 1, 1, False),
        ("flood", 100, 2, 3, True),
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    bronze_df = bronze(
        spark,
        make_bronze_record(1, '{"amount": 1, "amount": "1", "Amount": null}'),
        make_bronze_record(2, "[1]"),
    )
    assert collect_sorted_tuples(
        detect_schema_drift(bronze_df),
        "field_name",
        "json_kind",
        "field_status",
        "record_count",
    ) == [
        ("Amount", "null", "unknown_field", 1),
        ("amount", "string", "wrong_kind", 1),
    ]


def test_offset_ranges_are_not_split_at_block_boundaries(spark):
    original_rows = [
        make_bronze_record(offset, None) for offset in (*range(1, 11), 3, 20, 22)
    ]
    reused_offset_rows = [
        make_bronze_record(offset, None, kafka_timestamp=at(1))
        for offset in (*range(2, 11), 22)
    ]
    issues = find_offset_issues(
        bronze(spark, *original_rows, *reused_offset_rows), block_size=4
    )
    assert collect_sorted_tuples(issues, "first_offset", "last_offset", "issue") == [
        (2, 10, "reused"),
        (11, 19, "missing"),
        (21, 21, "missing"),
        (22, 22, "reused"),
    ]

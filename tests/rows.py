"""Helpers for building small test DataFrames. All IDs and payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.payloads import EVENT_FIELDS
from tillwatch.sources import schemas

START_TIME = datetime(2026, 3, 7, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_event(
    event_id: str, seconds: float, event_type: str = "purchase", **overrides
) -> dict:
    """Build a silver event timestamped `seconds` after `START_TIME`."""
    return {
        "run_id": "r1",
        "event_id": event_id,
        "event_time": at(seconds),
        "event_type": event_type,
        "user_id": "user_1",
        "session_id": "s1",
        "product_id": "prod_1",
        "search_query": None,
        "amount": 20.0,
        "country": "KR",
        "kafka_topic": "raw-events",
        "kafka_partition": 0,
        "kafka_offset": 10,
        "kafka_timestamp": at(seconds),
        "event_date": at(seconds).date(),
    } | overrides


def make_payload(event: dict, **overrides) -> str:
    return json.dumps(
        {name: event[name] for name in EVENT_FIELDS} | overrides,
        default=datetime.isoformat,
    )


def make_bronze_record(offset: int, raw_json: str | None, **overrides) -> dict:
    """Build a bronze record with the given Kafka offset and raw payload."""
    return {
        "run_id": "r1",
        "topic": "raw-events",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": at(0),
        "message_key": "user_1",
        "raw_json": raw_json,
    } | overrides


def make_bronze_from_event(offset: int, event: dict, **overrides) -> dict:
    """Build a bronze record with `event` as its JSON payload."""
    return make_bronze_record(
        offset, make_payload(event), run_id=event["run_id"], **overrides
    )


def make_topic_record(row: dict) -> dict:
    """Build the source topic record for a bronze row."""
    key, value = (
        None if row[name] is None else row[name].encode()
        for name in ("message_key", "raw_json")
    )
    return dict(
        row,
        record_timestamp=row["kafka_timestamp"],
        timestamp_type=0,
        record_key=key,
        record_value=value,
    )


def create_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def silver(spark: SparkSession, *events: dict) -> DataFrame:
    return create_df(spark, list(events), schemas.CLEAN_EVENTS)


def bronze(spark: SparkSession, *records: dict) -> DataFrame:
    return create_df(spark, list(records), schemas.RAW_EVENTS)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Sort by `columns` and collect their values as tuples."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.orderBy(*columns).select(*columns))
    ]


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))

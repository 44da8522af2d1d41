"""Parse, validate and deduplicate bronze records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from tillwatch.events import FUNNEL_STEPS
from tillwatch.functions.measures import is_true
from tillwatch.functions.payloads import (
    EVENT_FIELDS,
    json_number,
    json_text,
    parse_event,
)
from tillwatch.functions.times import parse_iso, to_utc_date
from tillwatch.operators.projection import with_column_barrier
from tillwatch.operators.ranking import top_n_per_group

# Deduplication keeps the delivery of each event that ranks highest by these columns.
DEDUP_ORDER_COLUMNS = (
    "kafka_offset",
    "kafka_timestamp",
    "kafka_partition",
    "kafka_topic",
)


def parse_records(bronze: DataFrame) -> DataFrame:
    """Add the nine event fields to every bronze row, plus a rejection `reason` that is null for valid rows."""
    payload = col("_payload")
    parsed = with_column_barrier(bronze, "_payload", parse_event("raw_json"))
    parsed = with_column_barrier(parsed, "_time", parse_iso(payload["event_time"]))
    typed_columns = {
        "event_time": col("_time"),
        "amount": json_number(payload["amount"]),
    }
    return (
        parsed.withColumns(
            {
                name: typed_columns.get(name, json_text(payload[name]))
                for name in EVENT_FIELDS
            }
        )
        .withColumn("reason", _rejection_reason(payload))
        .drop("_payload", "_time")
    )


def _rejection_reason(payload: Column) -> Column:
    return (
        when(payload.isNull(), "not_json_object")
        .when(col("event_id").isNull(), "missing_event_id")
        .when(col("event_time").isNull(), "bad_event_time")
        .when(~is_true(col("event_type").isin(*FUNNEL_STEPS)), "bad_event_type")
        .when(col("user_id").isNull(), "missing_user_id")
        .when(col("session_id").isNull(), "missing_session_id")
    )


def get_valid_records(bronze: DataFrame) -> DataFrame:
    """Return the valid bronze rows in the silver schema, including duplicates and redeliveries."""
    valid_records = parse_records(bronze).filter(col("reason").isNull())
    return valid_records.select(
        "run_id",
        *EVENT_FIELDS,
        col("topic").alias("kafka_topic"),
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        to_utc_date("event_time").alias("event_date"),
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze to the highest-ranking valid delivery per run and event.

    Validation runs first, so an invalid redelivery cannot replace a valid event.
    """
    order_by = [desc(column) for column in DEDUP_ORDER_COLUMNS]
    return top_n_per_group(
        get_valid_records(bronze), ["event_id", "run_id"], order_by, 1
    ).drop("row_position")


def rejected_records(bronze: DataFrame) -> DataFrame:
    """Return the distinct records that fail validation, with the first `reason` that applies."""
    return (
        parse_records(bronze)
        .filter(col("reason").isNotNull())
        .select(*bronze.columns, "reason")
        .distinct()
    )

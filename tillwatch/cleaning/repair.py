"""Repair rejected records that have an unambiguous fix, so they can be replayed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get_json_object,
    lower,
    timestamp_millis,
    trim,
    when,
)

from tillwatch.cleaning.silver import parse_records
from tillwatch.events import RECORD_KEY
from tillwatch.functions.payloads import serialise_event
from tillwatch.functions.times import format_iso


def repair_records(rejected: DataFrame) -> DataFrame:
    """Fix known producer errors in rejected records and return them as bronze rows for revalidation.

    Handles an ID sent as `eventId`, an epoch timestamp, an event type with padding or the wrong case,
    and a user ID present only in the message key. No values are imputed.
    """
    repaired = parse_records(rejected).withColumns(
        {
            "event_id": coalesce("event_id", get_json_object("raw_json", "$.eventId")),
            "event_time": coalesce(
                "event_time",
                _parse_epoch_timestamp(get_json_object("raw_json", "$.event_time")),
            ),
            "event_type": lower(trim("event_type")),
            "user_id": coalesce("user_id", "message_key"),
        }
    )
    return repaired.select(
        *RECORD_KEY,
        "message_key",
        serialise_event(format_iso("event_time")).alias("raw_json")
    )


def _parse_epoch_timestamp(text: Column) -> Column:
    """Parse 10 digits as epoch seconds and 13 as epoch milliseconds. Covers times between 2001 and 2286."""
    millis_per_unit = when(text.rlike(r"\A\d{10}\z"), 1000).when(
        text.rlike(r"\A\d{13}\z"), 1
    )
    return timestamp_millis(text.try_cast("long") * millis_per_unit)

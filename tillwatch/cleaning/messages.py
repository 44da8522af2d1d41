"""Convert events to Kafka messages, and Kafka records to bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from tillwatch.events import EVENT_KEY, EVENT_TOPIC
from tillwatch.functions.payloads import serialise_event
from tillwatch.functions.times import format_iso


def to_messages(events: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """Serialise each clean event as a message in the producer's format, keyed by user."""
    return events.withColumn("event_time_text", format_iso("event_time")).select(
        *EVENT_KEY,
        lit(topic).alias("topic"),
        nullif("user_id", lit("")).alias("message_key"),
        "event_time_text",
        serialise_event(col("event_time_text")).alias("message_value"),
    )


def to_bronze(records: DataFrame) -> DataFrame:
    """Decode record keys and values as UTF-8, without parsing or filtering. Supports streaming DataFrames."""
    return records.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        col("record_timestamp").alias("kafka_timestamp"),
        col("record_key").cast("string").alias("message_key"),
        col("record_value").cast("string").alias("raw_json"),
    )

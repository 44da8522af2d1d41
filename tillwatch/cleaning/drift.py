"""Schema drift detection: payload fields that the fixed event schema drops or parses incorrectly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    try_element_at,
    when,
)

from tillwatch.events import RECORD_KEY
from tillwatch.functions.payloads import EVENT_FIELDS, infer_field_types
from tillwatch.operators.projection import with_column_barrier


def detect_schema_drift(bronze: DataFrame) -> DataFrame:
    """Return the record count, first-seen time and status of each top-level field and JSON type, per run.

    Payloads have few distinct schemas, so records are aggregated by schema first, and only the schemas
    are exploded into fields.
    """
    fields = col("fields")
    parsed = with_column_barrier(
        bronze, "fields", infer_field_types("raw_json")
    ).filter(fields.isNotNull())
    records = parsed.select(
        *RECORD_KEY, fields["name"].alias("names"), fields["kind"].alias("kinds")
    ).distinct()
    schema_counts = records.groupBy("run_id", "names", "kinds").agg(
        count("*").alias("record_count"),
        F.min("kafka_timestamp").alias("first_seen_at"),
    )

    name = col("field_name")
    position = col("place")
    has_later_duplicate = array_contains(
        F.slice("names", position + 2, size("names")), name
    )
    return (
        schema_counts.select("*", posexplode("names").alias("place", "field_name"))
        .filter(~has_later_duplicate)
        .withColumn("json_kind", get("kinds", position))
        .groupBy(
            "run_id",
            "field_name",
            "json_kind",
            _field_status(name, col("json_kind")).alias("field_status"),
        )
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )


def _field_status(name: Column, json_type: Column) -> Column:
    expected_types = map_from_arrays(
        lit(list(EVENT_FIELDS)), lit(list(EVENT_FIELDS.values()))
    )
    expected_type = try_element_at(expected_types, name)
    return (
        when(expected_type.isNull(), "unknown_field")
        .when((json_type == expected_type) | (json_type == "null"), "expected")
        .otherwise("wrong_kind")
    )

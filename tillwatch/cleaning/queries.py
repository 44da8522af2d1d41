"""Named queries that run the cleaning stages and audits over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cleaning import audits, silver
from tillwatch.cleaning.drift import detect_schema_drift
from tillwatch.cleaning.messages import to_bronze
from tillwatch.cleaning.offsets import find_offset_issues, measure_partition_skew
from tillwatch.sources.datasets import read_bronze, read_dataset, read_silver


def bronze_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into bronze rows in a single batch, without writing them."""
    return to_bronze(read_dataset(spark, data_dir, "topic_records"))


def silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed fields of each bronze row and its rejection reason, if any."""
    return silver.parse_records(read_bronze(spark, data_dir)).drop("raw_json")


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid records before deduplication."""
    return silver.get_valid_records(read_bronze(spark, data_dir))


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid records into one silver row per event, without writing them."""
    return silver.to_silver(read_bronze(spark, data_dir))


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's duplicate, rejected, superseded and retained bronze rows."""
    return audits.reconcile_layers(read_bronze(spark, data_dir))


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once and report conflicts between their deliveries."""
    return audits.find_redelivered_events(read_bronze(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing or reused offsets in bronze."""
    return find_offset_issues(read_bronze(spark, data_dir))


def partition_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure row and user skew across the topic's partitions."""
    return measure_partition_skew(read_bronze(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payload fields and their JSON types with the event schema."""
    return detect_schema_drift(read_bronze(spark, data_dir))


def event_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean events that violate the producer's field rules, per day."""
    return audits.count_field_violations(read_silver(spark, data_dir))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day by their delay in reaching the topic."""
    return audits.profile_event_delays(read_silver(spark, data_dir))

"""Streaming jobs as queries on a data directory. Each runs to completion in a temporary lake and returns its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.sources.datasets import TOPIC_RUN_ID, dataset_path, stream_dataset
from tillwatch.sources.lake import Lake
from tillwatch.sources.topics import FolderTopic
from tillwatch.streaming import corrections, counters, ingest


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_id: str = TOPIC_RUN_ID
) -> DataFrame:
    """Stream the topic into bronze and return the run's rows."""
    lake = Lake.temporary(spark)
    ingest.start_ingest(
        lake, run_id, FolderTopic(dataset_path(data_dir, "topic_records"))
    ).awaitTermination()
    return lake.bronze.read([run_id])


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after upserting the stream of bronze rows."""
    lake = Lake.temporary(spark)
    ingest.start_silver(
        lake, stream_dataset(spark, data_dir, "raw_events")
    ).awaitTermination()
    return lake.silver.read()


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel mart built from the stream of clean events."""
    return _run_to_completion(spark, data_dir, counters.start_funnel).funnel_mart.read()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per step and revenue for each run and hour."""
    return (
        _run_to_completion(spark, data_dir, counters.start_traffic)
        .traffic.read()
        .drop("event_date")
    )


def stream_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding ten-minute windows in which a user made at least three purchases."""
    return (
        _run_to_completion(spark, data_dir, counters.start_bursts)
        .bursts.read()
        .drop("event_date")
    )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud mart built from the stream of clean events."""
    return _run_to_completion(
        spark, data_dir, corrections.start_alerts
    ).fraud_mart.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user sessions, including open ones, using a 30-minute inactivity timeout."""
    return (
        _run_to_completion(spark, data_dir, corrections.start_sessions)
        .sessions.read()
        .drop("batch_id", "event_date")
    )


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart addition with the purchase that followed within 30 minutes, if any."""
    return (
        _run_to_completion(spark, data_dir, corrections.start_cart_conversions)
        .cart_conversions.read()
        .drop("event_date")
    )


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Lake, DataFrame], StreamingQuery],
) -> Lake:
    lake = Lake.temporary(spark)
    start_query(
        lake, stream_dataset(spark, data_dir, "clean_events")
    ).awaitTermination()
    return lake

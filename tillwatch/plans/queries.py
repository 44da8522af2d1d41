"""Batch jobs exposed as queries over a data directory. Each writes to a temporary lake and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tillwatch.cleaning.merge import SilverDelta
from tillwatch.cleaning.messages import to_messages
from tillwatch.cleaning.repair import repair_records
from tillwatch.cleaning.silver import DEDUP_ORDER_COLUMNS, to_silver
from tillwatch.events import EVENT_KEY, RUN_DAY_KEY
from tillwatch.fraud.rules import FraudRules
from tillwatch.operators.ranking import get_latest_dates, collect_run_ids
from tillwatch.plans import exports, history, layers, refresh
from tillwatch.plans.previews import preview
from tillwatch.plans.run import process_run
from tillwatch.sources.datasets import (
    TOPIC_RUN_ID,
    dataset_path,
    read_bronze,
    read_dataset,
    read_silver,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize, create_scratch_folder
from tillwatch.sources.topics import FolderTopic


def run_end_to_end(
    spark: SparkSession, data_dir: str, run_id: str = TOPIC_RUN_ID
) -> DataFrame:
    """Process one run from the topic through to both marts and return its daily summary."""
    return process_run(
        Lake.temporary(spark),
        run_id,
        FolderTopic(dataset_path(data_dir, "topic_records")),
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all silver events to a folder-backed topic and return the messages."""
    messages = to_messages(read_silver(spark, data_dir))
    FolderTopic(f"{create_scratch_folder(spark, 'topic')}/records").publish(messages)
    return messages


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return each run's silver layer from bronze, partitioned by date."""
    return layers.build_silver(Lake.temporary(spark), read_bronze(spark, data_dir))


def silver_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the silver job writes for each run by reading back its output files."""
    return (
        silver_transform(spark, data_dir)
        .groupBy("run_id")
        .agg(count("*").alias("row_count"))
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each run's rejected bronze records and return them with their rejection reasons."""
    return layers.build_quarantine(Lake.temporary(spark), read_bronze(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair known data quality issues in quarantined records and return the recovered silver events."""
    return to_silver(repair_records(silver_quarantine(spark, data_dir)))


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest silver event date as a freshness check."""
    return get_latest_dates(read_silver(spark, data_dir))


def fraud_mart_rerun(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    gap_limit_sec: int = 60,
    amount_threshold: float = 450.0,
) -> DataFrame:
    """Rebuild the fraud mart for one run (the last by default) with different thresholds.

    Returns alert and user counts for the whole mart, per run, date, rule and severity.
    """
    lake = Lake.temporary(spark)
    events = read_silver(spark, data_dir)
    layers.build_fraud_mart(lake, events)
    rebuild_run_ids = (
        sorted(lake.fraud_mart.runs())[-1:] if run_id is None else [run_id]
    )
    updated_rules = FraudRules(
        gap_limit_sec=gap_limit_sec, amount_threshold=amount_threshold
    )
    layers.build_fraud_mart(lake, events, rebuild_run_ids, updated_rules)
    return (
        lake.fraud_mart.read()
        .groupBy(*RUN_DAY_KEY, "rule_name", "severity")
        .agg(count("*").alias("alert_count"), count_distinct("user_id").alias("users"))
    )


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze records into silver and return the result with each event's merge action."""
    lake = Lake.temporary(spark)
    lake.silver.write(read_silver(spark, data_dir))
    return refresh.merge_into_silver(lake, read_bronze(spark, data_dir))


def funnel_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the funnel mart for dates affected by the bronze records and return it with the previous user counts."""
    lake = Lake.temporary(spark)
    events = read_silver(spark, data_dir)
    join_keys = [*RUN_DAY_KEY, "step_name"]
    old_counts = materialize(
        layers.build_funnel_mart(lake, events).select(
            *join_keys, col("user_count").alias("old_user_count")
        )
    )
    funnel_events = events.select(
        *EVENT_KEY, *DEDUP_ORDER_COLUMNS, "event_date", "event_type", "user_id"
    )
    refresh.refresh_funnel_mart(
        lake, _compute_silver_delta(funnel_events, read_bronze(spark, data_dir))
    )
    return lake.funnel_mart.read().join(old_counts, join_keys, "left")


def fraud_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fraud mart from the bronze records and return the new, updated and retracted alerts."""
    lake = Lake.temporary(spark)
    events = read_silver(spark, data_dir)
    layers.build_fraud_mart(lake, events)
    return refresh.refresh_fraud_mart(
        lake, _compute_silver_delta(events, read_bronze(spark, data_dir))
    )


def _compute_silver_delta(events: DataFrame, bronze: DataFrame) -> SilverDelta:
    return SilverDelta.between(
        events.filter(col("run_id").isin(collect_run_ids(bronze))), bronze
    )


def run_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from earlier runs, upsert the last run, and return one row per event across all runs."""
    lake = Lake.temporary(spark)
    events = read_silver(spark, data_dir)
    in_last_run = col("run_id").isin(collect_run_ids(events)[-1:])
    history.merge_into_history(lake, events.filter(~in_last_run))
    history.merge_into_history(lake, events.filter(in_last_run))
    return history.read_history(lake)


def run_snapshot_mapping(
    spark: SparkSession, data_dir: str, start_date: str = exports.FIRST_SNAPSHOT_DATE
) -> DataFrame:
    """Return the CSV extract that maps each exported run to its snapshot date."""
    snapshots = exports.Snapshots(
        read_dataset(spark, data_dir, "run_catalog"), start_date
    )
    return exports.export_mapping(snapshots, create_scratch_folder(spark, "extracts"))


def funnel_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV extract of the exported runs' funnel marts."""
    lake = Lake.temporary(spark)
    snapshots = exports.Snapshots(read_dataset(spark, data_dir, "run_catalog"))
    layers.build_funnel_mart(
        lake, read_silver(spark, data_dir), snapshots.runs_with(exports.HAS_FUNNEL)
    )
    return exports.export_funnels(
        lake, snapshots, create_scratch_folder(spark, "extracts")
    )


def runs_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual alerts underlying the extracts, for all exported runs, with their snapshot dates."""
    return exports.read_snapshot_alerts(
        *_prepare_exported_fraud_marts(spark, data_dir)
    ).drop("detected_at")


def fraud_rule_summary_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV extract of alert counts and amounts per exported run, date and rule."""
    return exports.export_rule_summaries(
        *_prepare_exported_fraud_marts(spark, data_dir),
        create_scratch_folder(spark, "extracts"),
    )


def suspicious_users_top5_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV extract of the user-days in each exported run's top five risk ranks."""
    return exports.export_risky_users(
        *_prepare_exported_fraud_marts(spark, data_dir),
        create_scratch_folder(spark, "extracts"),
    )


def _prepare_exported_fraud_marts(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, exports.Snapshots]:
    lake = Lake.temporary(spark)
    snapshots = exports.Snapshots(read_dataset(spark, data_dir, "run_catalog"))
    layers.build_fraud_mart(
        lake, read_silver(spark, data_dir), snapshots.runs_with(exports.HAS_FRAUD)
    )
    return lake, snapshots


def preview_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent bronze rows of each run."""
    return preview("bronze", read_bronze(spark, data_dir))


def preview_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent silver events of each run."""
    events = read_silver(spark, data_dir)
    return preview("silver", events).select("row_position", *events.columns)


def preview_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of each run's stored funnel mart."""
    return preview(
        "funnel",
        layers.build_funnel_mart(Lake.temporary(spark), read_silver(spark, data_dir)),
    )


def preview_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 earliest alerts in each run's stored fraud mart."""
    return preview(
        "fraud",
        layers.build_fraud_mart(Lake.temporary(spark), read_silver(spark, data_dir)),
    )

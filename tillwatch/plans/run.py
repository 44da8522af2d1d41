"""End-to-end pipeline for a single run, from the topic to the funnel and fraud marts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillwatch.events import PURCHASE, RUN_DAY_KEY, STEP_LABELS
from tillwatch.fraud.rules import DEFAULT_RULES, FraudRules
from tillwatch.functions.shop import is_step
from tillwatch.plans import layers
from tillwatch.sources.lake import Lake, require_run_id
from tillwatch.sources.topics import KafkaTopic, Topic
from tillwatch.streaming.ingest import start_ingest

STAGES = ("bronze", "silver", "funnel", "fraud")


def process_run(
    lake: Lake,
    run_id: str,
    topic: Topic | None = None,
    stages: Collection[str] = STAGES,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Execute the selected stages in pipeline order and return a summary of the run's stored data.

    Each stage reads only persisted upstream output, so it can be rerun independently.
    Only `bronze` needs the topic; it ingests the available records and stops.
    """
    run_ids = [require_run_id(run_id)]
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    if "bronze" in stages:
        if topic is None:
            raise ValueError("the bronze stage needs a topic")
        if isinstance(topic, KafkaTopic) and topic.starting_offsets == "latest":
            raise ValueError(
                "a build stops at the topic's latest offsets, so it cannot also start there"
            )
        start_ingest(lake, run_id, topic).awaitTermination()
    if "silver" in stages:
        layers.build_silver(lake, lake.read_layer("bronze", run_id), run_ids)
    if "funnel" in stages:
        layers.build_funnel_mart(lake, lake.read_layer("silver", run_id), run_ids)
    if "fraud" in stages:
        layers.build_fraud_mart(lake, lake.read_layer("silver", run_id), run_ids, rules)
    return summarise_run(lake, run_id)


def summarise_run(lake: Lake, run_id: str) -> DataFrame:
    """Return event, funnel user and fraud alert counts for each date in a run's silver data."""
    group_keys = list(RUN_DAY_KEY)
    step_user_counts = [
        F.max(when(col("step_name") == step, col("user_count"))).alias(f"{label}_users")
        for step, label in STEP_LABELS.items()
    ]
    event_counts = (
        lake.silver.read([run_id])
        .groupBy(group_keys)
        .agg(
            count("*").alias("event_count"),
            count_if(is_step(PURCHASE)).alias("purchase_count"),
        )
    )
    funnel = lake.funnel_mart.read([run_id]).groupBy(group_keys).agg(*step_user_counts)
    alert_counts = (
        lake.fraud_mart.read([run_id])
        .groupBy(group_keys)
        .agg(
            count("*").alias("alert_count"),
            count_distinct("event_id").alias("alerted_purchase_count"),
        )
    )
    return (
        event_counts.join(funnel, group_keys, "left")
        .join(alert_counts, group_keys, "left")
        .fillna(0)
        .orderBy("event_date")
    )

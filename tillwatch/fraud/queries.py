"""Fraud queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.events import EVENT_KEY, PURCHASE
from tillwatch.fraud import (
    casework,
    countries,
    outliers,
    reports,
    rings,
    rules,
    trends,
    tuning,
    velocity,
)
from tillwatch.functions.shop import is_step
from tillwatch.plans import layers
from tillwatch.sources.datasets import read_dataset, read_silver
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases from all runs with their user, product, amount and country."""
    purchase_events = read_silver(spark, data_dir).filter(is_step(PURCHASE))
    return purchase_events.select(
        *EVENT_KEY,
        "event_date",
        "event_time",
        "user_id",
        "session_id",
        "product_id",
        "amount",
        "country",
    )


def purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule inputs: each purchase with the time and country of the user's previous purchase."""
    return rules.build_purchase_history(read_silver(spark, data_dir)).select(
        *EVENT_KEY,
        "user_id",
        "event_time",
        "amount",
        "country",
        col("previous.event_time").alias("prev_event_time"),
        col("previous.country").alias("prev_country"),
        "gap_sec",
    )


def fraud_alerts(
    spark: SparkSession, data_dir: str, rule_names: Sequence[str] = rules.RULE_NAMES
) -> DataFrame:
    """Compute alerts from silver for the given rules (all by default), omitting `detected_at`. Alerts are not persisted."""
    return rules.raise_alerts(read_silver(spark, data_dir), rule_names=rule_names).drop(
        "detected_at"
    )


def fraud_short_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases within 300 seconds of the user's previous purchase."""
    return fraud_alerts(spark, data_dir, [rules.SHORT_TIME])


def fraud_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases with an amount of 480 or more."""
    return fraud_alerts(spark, data_dir, [rules.HIGH_AMOUNT])


def fraud_country_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases whose country differs from that of the user's previous purchase."""
    return fraud_alerts(spark, data_dir, [rules.COUNTRY_CHANGED])


def fraud_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud alert mart, write it partitioned by run and date, and read it back."""
    return layers.build_fraud_mart(Lake.temporary(spark), read_silver(spark, data_dir))


def fraud_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts, purchases, users and total amount per rule on each run's latest alert date."""
    return reports.get_latest_rule_summary(fraud_mart(spark, data_dir))


def alert_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts, purchases and users per rule on each run's latest alert date."""
    return fraud_rule_summary(spark, data_dir).drop("total_amount")


def suspicious_users_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users in the top five risk ranks on each run's latest alert date."""
    return reports.get_latest_riskiest_users(fraud_mart(spark, data_dir))


def fraud_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert and purchase volume on each run's latest purchase date."""
    return reports.get_latest_alert_volume(
        read_silver(spark, data_dir), fraud_mart(spark, data_dir)
    )


def country_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 country changes on each run's latest purchase date."""
    return countries.get_latest_country_changes(read_silver(spark, data_dir))


def country_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate country changes between purchases by origin and destination."""
    return countries.build_country_change_matrix(read_silver(spark, data_dir))


def usual_country_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users whose usual country changed since their previous run, a sign of bad producer data."""
    return countries.count_usual_country_changes(read_silver(spark, data_dir))


def fraud_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alerted purchases and revenue, with the cumulative alerted percentage."""
    return trends.compute_daily_alert_volume(read_silver(spark, data_dir))


def alert_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's daily alert rate, flagging rates more than twice that of the preceding week."""
    return trends.detect_rate_spikes(read_silver(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchases by the combination of rules they trigger."""
    return tuning.summarise_rule_combinations(read_silver(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume over a grid of gap limits and amount thresholds."""
    return tuning.sweep_thresholds(read_silver(spark, data_dir))


def threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of purchase amounts and of gaps between purchases."""
    return tuning.compute_purchase_quantiles(read_silver(spark, data_dir))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the purchase labels."""
    return tuning.compute_rule_precision_recall(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "purchase_labels")
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one human-readable explanation per alerted purchase."""
    return casework.explain_alerts(read_silver(spark, data_dir))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's alerts into cases so that a burst of alerts is reviewed once."""
    return casework.group_alerts_into_cases(read_silver(spark, data_dir))


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of ten alerts per run, rule and severity."""
    return casework.stratified_sample(materialize(fraud_alerts(spark, data_dir)))


def alert_verdict_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily alerted purchases by review status: confirmed, cleared or open."""
    return casework.compute_review_backlog(
        read_silver(spark, data_dir), read_dataset(spark, data_dir, "purchase_labels")
    )


def duplicate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical purchases by the same user in quick succession, with the amount charged for the duplicates."""
    return casework.find_duplicate_charges(read_silver(spark, data_dir))


def purchase_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the user's rolling purchase counts, spend and distinct country count."""
    return velocity.compute_purchase_velocity(read_silver(spark, data_dir))


def personal_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases more than three standard deviations above the mean of the user's prior purchases."""
    return outliers.find_amount_outliers(read_silver(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts connected through shared sessions, with their alert counts."""
    return rings.group_linked_accounts(read_silver(spark, data_dir))


def risk_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-session hops from each account to the nearest one that triggered multiple rules on one purchase."""
    return rings.compute_hops_to_risky_users(read_silver(spark, data_dir))

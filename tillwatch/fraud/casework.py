"""Prepare fraud alerts for analyst review."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    transform,
    when,
)

from tillwatch.events import EVENT_KEY, PURCHASE, RUN_DAY_KEY, USER_KEY
from tillwatch.fraud.labels import get_latest_labels
from tillwatch.fraud.rules import (
    COUNTRY_CHANGED,
    DEFAULT_RULES,
    HIGH,
    HIGH_AMOUNT,
    MEDIUM,
    RULE_NAMES,
    SHORT_TIME,
    FraudRules,
    flag_purchases,
    build_purchase_history,
    severity_weight,
)
from tillwatch.functions.measures import round_to_cents, sum_money, ratio
from tillwatch.functions.shop import is_step
from tillwatch.functions.times import format_iso
from tillwatch.operators.projection import with_column_barrier
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.operators.spans import aggregate_activity_buckets, merge_buckets

_RULE_DESCRIPTIONS = {
    SHORT_TIME: "It came soon after another purchase",
    HIGH_AMOUNT: "Its amount reaches the limit",
    COUNTRY_CHANGED: "It was made from another country than the one before",
}


def explain_alerts(events: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per flagged purchase, with its triggered rules, previous purchase and a readable explanation."""
    findings = sort_array(array_compact(rules.findings()))
    purchases = with_column_barrier(
        build_purchase_history(events, "event_id"), "findings", findings
    )
    severities = col("findings.severity")
    score = aggregate(
        severities,
        lit(0).cast("long"),
        lambda acc, level: acc + severity_weight(level == HIGH),
    )
    return purchases.filter(size("findings") > 0).select(
        *EVENT_KEY,
        "user_id",
        array_join("findings.rule_name", ",").alias("rule_names"),
        when(array_contains(severities, HIGH), HIGH)
        .otherwise(MEDIUM)
        .alias("top_severity"),
        score.alias("severity_score"),
        col("previous.event_id").alias("prev_event_id"),
        col("previous.event_time").alias("prev_event_time"),
        _build_explanation().alias("explanation"),
    )


def _build_explanation() -> Column:
    descriptions = map_from_arrays(
        lit(list(_RULE_DESCRIPTIONS)), lit(list(_RULE_DESCRIPTIONS.values()))
    )

    def format_finding(finding: Column) -> Column:
        return format_string(
            "%s (%s).", descriptions[finding["rule_name"]], finding["evidence"]
        )

    prefix = format_string(
        "Purchase %s by %s at %s was flagged.",
        "event_id",
        "user_id",
        format_iso("event_time"),
    )
    prev_text = format_string(
        "The one before was %s at %s.",
        "previous.event_id",
        format_iso("previous.event_time"),
    )
    suffix = when(
        col("previous").isNull(), "It is the user's first in this run."
    ).otherwise(prev_text)
    return concat_ws(" ", prefix, transform("findings", format_finding), suffix)


def group_alerts_into_cases(
    events: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    gap_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each user's alerts into cases. A case ends after `gap_duration` without alerts."""
    score = sum(
        when(col(name), severity_weight(rules.is_severe(name))).otherwise(0)
        for name in RULE_NAMES
    )
    buckets = aggregate_activity_buckets(
        flag_purchases(events, rules).filter(col("alert_count") > 0),
        USER_KEY,
        gap_duration,
        F.sum("alert_count").alias("alert_count"),
        count("*").alias("purchase_count"),
        F.sum(score).alias("severity_score"),
        F.sum("amount").alias("amount"),
        *(bool_or(name).alias(name) for name in RULE_NAMES),
    )
    cases = merge_buckets(
        buckets,
        USER_KEY,
        gap_duration,
        F.sum("alert_count").alias("alert_count"),
        F.sum("purchase_count").alias("purchase_count"),
        sum(bool_or(name).cast("long") for name in RULE_NAMES).alias("rule_diversity"),
        F.sum("severity_score").alias("severity_score"),
        sum_money().alias("amount_at_risk"),
    )
    return cases.withColumnsRenamed(
        {"span_start": "case_start", "span_end": "case_end"}
    )


def stratified_sample(alerts: DataFrame, per_stratum: int = 10) -> DataFrame:
    """Sample alerts deterministically per run, rule and severity, with inverse-probability weights.

    Alert IDs are hashes, so taking the smallest gives a pseudo-random sample. `alerts` is scanned twice.
    """
    stratum_keys = ["run_id", "rule_name", "severity"]
    stratum_sizes = alerts.groupBy(stratum_keys).agg(count("*").alias("stratum_size"))
    weight = ratio("stratum_size", least("stratum_size", lit(per_stratum)))
    return (
        top_n_per_group(alerts, stratum_keys, ["alert_id"], per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(
            "run_id",
            "alert_id",
            "rule_name",
            "severity",
            "event_id",
            "user_id",
            "evidence",
            "stratum_size",
        )
        .withColumn("sample_weight", weight)
    )


def compute_review_backlog(
    events: DataFrame, labels: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Count the flagged purchases that are confirmed, cleared or awaiting review, per run and day."""
    is_fraud = col("is_fraud")
    return (
        flag_purchases(events, rules)
        .filter(col("alert_count") > 0)
        .join(get_latest_labels(labels), "event_id", "left")
        .groupBy(*RUN_DAY_KEY)
        .agg(
            count("*").alias("alerted_purchase_count"),
            count_if(is_fraud).alias("confirmed_count"),
            count_if(~is_fraud).alias("cleared_count"),
            count_if(is_fraud.isNull()).alias("open_count"),
            sum_money(when(is_fraud.isNull(), col("amount"))).alias("open_amount"),
        )
    )


def find_duplicate_charges(
    events: DataFrame, gap_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find sequences of purchases with the same user, product and amount, spaced less than `gap_duration` apart.

    These are caused by double clicks and bots. `excess_amount` is the total of all purchases after the first.
    """
    keys = (*USER_KEY, "product_id", "amount")
    purchases = events.filter(
        is_step(PURCHASE) & col("product_id").isNotNull() & (col("amount") > 0)
    )
    buckets = aggregate_activity_buckets(
        purchases, keys, gap_duration, count("*").alias("purchase_count")
    )
    return (
        merge_buckets(
            buckets, keys, gap_duration, F.sum("purchase_count").alias("purchase_count")
        )
        .filter(col("purchase_count") > 1)
        .withColumnsRenamed(
            {"span_start": "first_bought_at", "span_end": "last_bought_at"}
        )
        .withColumn(
            "excess_amount", round_to_cents(col("amount") * (col("purchase_count") - 1))
        )
    )

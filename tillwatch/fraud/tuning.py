"""Rule threshold tuning: rule overlap, threshold sweeps, quantiles, precision and recall."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from tillwatch.events import USER_KEY
from tillwatch.fraud.labels import get_latest_labels
from tillwatch.fraud.rules import (
    COUNTRY_CHANGED,
    DEFAULT_RULES,
    HIGH_AMOUNT,
    RULE_NAMES,
    SHORT_TIME,
    FraudRules,
    flag_purchases,
    build_purchase_history,
)
from tillwatch.functions.measures import sum_money, percent, ratio


def summarise_rule_combinations(
    events: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate purchases, users and total amount per run and combination of triggered rules, including none."""
    short_names = {
        SHORT_TIME: "short_time",
        HIGH_AMOUNT: "high_amount",
        COUNTRY_CHANGED: "country_changed",
    }
    flagged = flag_purchases(events, rules).withColumnsRenamed(short_names)
    return flagged.groupBy("run_id", *short_names.values()).agg(
        count("*").alias("purchase_count"),
        count_distinct("user_id").alias("user_count"),
        sum_money().alias("total_amount"),
    )


def sweep_thresholds(
    events: DataFrame,
    gap_limits: Sequence[int] = (60, 120, 300, 600),
    amount_thresholds: Sequence[int] = (400, 450, 480, 495),
) -> DataFrame:
    """Compute each run's alert volume for every combination of the given thresholds.

    All combinations are aggregated as separate columns in one pass to avoid cross joining purchases with the grid.
    """
    user_aggs, grid_aggs = [], []
    for index, (gap_limit, threshold) in enumerate(
        product(gap_limits, amount_thresholds)
    ):
        rules = FraudRules(gap_limit_sec=gap_limit, amount_threshold=threshold)
        alert_count = sum(
            condition.cast("long") for condition in rules.conditions().values()
        )
        alerts_col = f"alerts_{index}"
        alerted_col = f"alerted_{index}"
        user_aggs += [
            F.sum(alert_count).alias(alerts_col),
            count_if(alert_count > 0).alias(alerted_col),
        ]
        grid_aggs.append(
            struct(
                lit(gap_limit).alias("gap_limit_sec"),
                lit(threshold).alias("amount_threshold"),
                F.sum("purchases").alias("purchase_count"),
                F.sum(alerts_col).alias("alert_count"),
                F.sum(alerted_col).alias("alerted_purchase_count"),
                count_if(col(alerted_col) > 0).alias("alerted_users"),
            )
        )
    user_stats = (
        build_purchase_history(events)
        .groupBy(*USER_KEY)
        .agg(count("*").alias("purchases"), *user_aggs)
    )
    run_stats = user_stats.groupBy("run_id").agg(array(*grid_aggs).alias("settings"))
    return run_stats.select("run_id", inline("settings")).withColumn(
        "alerted_purchase_pct", percent("alerted_purchase_count", "purchase_count")
    )


def compute_purchase_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 90, 96, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Approximate each run's purchase amount and gap quantiles, with a relative rank error of at most 1/`accuracy`."""
    history = build_purchase_history(events).withColumn(
        "gap_sec", col("gap_sec").cast("double")
    )
    values = history.unpivot(
        "run_id", ["amount", "gap_sec"], "measure_name", "value"
    ).dropna(subset="value")
    measures = values.groupBy("run_id", "measure_name").agg(
        count("*").alias("value_count"),
        percentile_approx("value", [pct / 100 for pct in percentiles], accuracy).alias(
            "quantiles"
        ),
    )
    quantile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    quantiles = measures.select(
        "*", explode(quantile_map).alias("quantile_pct", "quantile_value")
    )
    return quantiles.select(
        "run_id", "measure_name", "quantile_pct", "value_count", "quantile_value"
    )


def compute_rule_precision_recall(
    events: DataFrame, labels: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision and recall for each rule and for `any_rule` over each run's labelled purchases."""
    is_flagged = col("flagged")
    is_fraud = col("is_fraud")
    true_positives = count_if(is_flagged & is_fraud)
    return (
        flag_purchases(events, rules)
        .withColumn("any_rule", col("alert_count") > 0)
        .join(get_latest_labels(labels), "event_id")
        .unpivot(
            ["run_id", "is_fraud"], [*RULE_NAMES, "any_rule"], "rule_name", "flagged"
        )
        .groupBy("run_id", "rule_name")
        .agg(
            true_positives.alias("true_alerts"),
            count_if(is_flagged & ~is_fraud).alias("false_alerts"),
            count_if(~is_flagged & is_fraud).alias("missed_frauds"),
            ratio(true_positives, count_if(is_flagged)).alias("alert_precision"),
            ratio(true_positives, count_if(is_fraud)).alias("fraud_recall"),
        )
    )

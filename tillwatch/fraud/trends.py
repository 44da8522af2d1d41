"""Daily alert volume trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, when

from tillwatch.events import RUN_DAY_KEY
from tillwatch.fraud.rules import DEFAULT_RULES, RULE_NAMES, FraudRules, flag_purchases
from tillwatch.functions.measures import is_true, sum_money, percent, ratio


def compute_daily_alert_volume(
    events: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate alerted purchases and revenue per run and date, with the run's cumulative alerted percentage."""
    has_alert = col("alert_count") > 0
    daily_stats = (
        flag_purchases(events, rules)
        .groupBy(*RUN_DAY_KEY)
        .agg(
            count("*").alias("purchase_count"),
            F.sum("alert_count").alias("alert_count"),
            count_if(has_alert).alias("alerted_purchase_count"),
            sum_money().alias("revenue"),
            sum_money(when(has_alert, col("amount"))).alias("alerted_revenue"),
        )
    )
    running_window = Window.partitionBy("run_id").orderBy("event_date")
    running_pct = percent(
        F.sum("alerted_purchase_count").over(running_window),
        F.sum("purchase_count").over(running_window),
    )
    return daily_stats.withColumns(
        {
            "alerted_purchase_pct": percent("alerted_purchase_count", "purchase_count"),
            "running_alerted_pct": running_pct,
        }
    )


def detect_rate_spikes(
    events: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    baseline_days: int = 7,
    spike_factor: float = 2.0,
) -> DataFrame:
    """Compute each rule's daily alert rate across runs, flagging rates above `spike_factor` times the trailing baseline."""
    daily_counts = (
        flag_purchases(events, rules)
        .groupBy("event_date")
        .agg(
            count("*").alias("purchase_count"),
            *(count_if(name).alias(name) for name in RULE_NAMES)
        )
        .unpivot(
            ["event_date", "purchase_count"],
            list(RULE_NAMES),
            "rule_name",
            "alert_count",
        )
    )
    baseline_window = (
        Window.partitionBy("rule_name")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return daily_counts.select(
        "event_date",
        "rule_name",
        "purchase_count",
        "alert_count",
        ratio("alert_count", "purchase_count").alias("alert_rate"),
        ratio(
            F.sum("alert_count").over(baseline_window),
            F.sum("purchase_count").over(baseline_window),
        ).alias("baseline_rate"),
    ).withColumn(
        "is_spike", is_true(col("alert_rate") > spike_factor * col("baseline_rate"))
    )

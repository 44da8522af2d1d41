"""Reports on the fraud mart. All rely on its grain: at most one alert per purchase and rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from tillwatch.events import PURCHASE, RUN_DAY_KEY
from tillwatch.fraud.rules import HIGH, severity_weight
from tillwatch.functions.measures import sum_money, percent
from tillwatch.functions.shop import is_step
from tillwatch.operators.ranking import top_n_by_dense_rank, is_latest_date

# Users are ranked by these scores, highest first.
RISK_RANK_COLUMNS = ("severity_score", "alert_count", "total_amount")


def summarise_alerts_by_rule(alerts: DataFrame) -> DataFrame:
    """Aggregate alert, purchase and user counts and total amount per run, date and rule."""
    return alerts.groupBy(*RUN_DAY_KEY, "rule_name").agg(
        F.count("*").alias("alert_count"),
        F.count("*").alias("purchase_events"),
        count_distinct("user_id").alias("users"),
        sum_money().alias("total_amount"),
    )


def get_latest_rule_summary(alerts: DataFrame) -> DataFrame:
    """Return the rule summary for each run's latest alert date, ordered by descending alert count."""
    return summarise_alerts_by_rule(alerts.filter(is_latest_date(alerts))).orderBy(
        "run_id", desc("alert_count"), "rule_name"
    )


def rank_user_days_by_risk(alerts: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each run's user-days with a dense risk rank up to `max_rank`. Ties can yield more than `max_rank` rows.

    A purchase with two alerts contributes its amount twice.
    """
    scored = alerts.groupBy(*RUN_DAY_KEY, "user_id").agg(
        F.count("*").alias("alert_count"),
        count_distinct("rule_name").alias("rule_diversity"),
        F.sum(severity_weight(col("severity") == HIGH)).alias("severity_score"),
        sum_money().alias("total_amount"),
    )
    top_ranked = top_n_by_dense_rank(
        scored, ["run_id"], RISK_RANK_COLUMNS, max_rank, "risk_rank"
    )
    return top_ranked.select(
        *RUN_DAY_KEY, "risk_rank", *scored.drop(*RUN_DAY_KEY).columns
    )


def get_latest_riskiest_users(alerts: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the riskiest users on each run's latest alert date, ordered by rank."""
    return rank_user_days_by_risk(
        alerts.filter(is_latest_date(alerts)), max_rank
    ).orderBy("run_id", "risk_rank", "user_id")


def get_latest_alert_volume(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compare alert and purchase volume on each run's latest purchase date to check for over-detection."""
    purchases = events.filter(is_step(PURCHASE))
    is_latest = is_latest_date(purchases)
    purchase_stats = (
        purchases.filter(is_latest)
        .groupBy(*RUN_DAY_KEY)
        .agg(
            F.count("*").alias("purchase_count"),
            count_distinct("user_id").alias("purchase_users"),
            F.round(F.sum("amount"), 2).alias("total_purchase_amount"),
        )
    )
    alert_counts = {
        "alert_count": F.count("*"),
        "alerted_purchase_count": count_distinct("event_id"),
        "alerted_users": count_distinct("user_id"),
    }
    alert_stats = (
        alerts.filter(is_latest)
        .groupBy(*RUN_DAY_KEY)
        .agg(*(count.alias(name) for name, count in alert_counts.items()))
    )
    return (
        purchase_stats.join(alert_stats, list(RUN_DAY_KEY), "left")
        .fillna(0, subset=list(alert_counts))
        .withColumn("alert_per_purchase_pct", percent("alert_count", "purchase_count"))
        .withColumn(
            "alerted_purchase_pct", percent("alerted_purchase_count", "purchase_count")
        )
    )

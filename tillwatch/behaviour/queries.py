"""User behaviour queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.behaviour import customers, journeys, products, sessions, value
from tillwatch.sources.datasets import read_silver


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a user session using a 30-minute inactivity timeout."""
    return sessions.assign_sessions(read_silver(spark, data_dir))


def session_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit producer-assigned session ids against the 30-minute inactivity timeout."""
    return sessions.audit_session_ids(read_silver(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time range, funnel step counts, products, revenue and exit event."""
    return sessions.summarise_sessions(read_silver(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within sessions, including entries and exits."""
    return journeys.transitions(read_silver(spark, data_dir))


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's 20 most common paths to a session's first purchase."""
    return journeys.get_top_purchase_paths(read_silver(spark, data_dir))


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to the latest preceding search in the session."""
    return journeys.attribute_purchases_to_searches(read_silver(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewers, cart users, buyers and revenue per product."""
    return products.compute_product_conversion(read_silver(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were added to a cart and not purchased within 24 hours."""
    return products.find_abandoned_carts(read_silver(spark, data_dir))


def home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home country and foreign purchase count."""
    return customers.count_foreign_purchases(read_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts for each weekly cohort of new users."""
    return customers.compute_weekly_retention(read_silver(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least 1% of a run's events, such as crawlers and shared logins."""
    return customers.find_heavy_hitters(read_silver(spark, data_dir)).withColumnRenamed(
        "event_count", "approx_event_count"
    )


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a purchase from each state, such as a product view or add-to-cart."""
    return value.compute_purchase_probabilities(read_silver(spark, data_dir))

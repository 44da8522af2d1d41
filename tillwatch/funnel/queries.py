"""Funnel queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.funnel import mart, ordered, sketches
from tillwatch.plans import exports, layers
from tillwatch.sources.datasets import read_dataset, read_silver
from tillwatch.sources.lake import Lake


def funnel_step_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per run, day and step directly from the silver layer."""
    return mart.count_users_per_step(read_silver(spark, data_dir))


def funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily funnel mart, write it partitioned by run and day, and read it back."""
    return layers.build_funnel_mart(Lake.temporary(spark), read_silver(spark, data_dir))


def funnel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel mart rows for each run's latest date, in step order."""
    return mart.get_latest_funnel(funnel_mart(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel for each country."""
    return mart.build_country_funnel(read_silver(spark, data_dir))


def funnel_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exported run's funnel with the previous snapshot."""
    snapshots = exports.Snapshots(read_dataset(spark, data_dir, "run_catalog"))
    counts = mart.count_users_per_step(read_silver(spark, data_dir))
    return mart.compute_snapshot_trend(snapshots.tag(counts, exports.HAS_FUNNEL))


def conversion_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily users per step, flagging significant drops from the trailing 7-day conversion rate."""
    return mart.detect_conversion_drops(funnel_step_users(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach view, search, cart and purchase in that order."""
    return ordered.strict_session_funnel(read_silver(spark, data_dir))


def user_funnel_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each step in order within a 24-hour conversion window."""
    return ordered.windowed_user_funnel(read_silver(spark, data_dir))


def funnel_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive funnel steps within sessions."""
    return ordered.compute_step_durations(read_silver(spark, data_dir))


def funnel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel with approximate user counts, which are much cheaper than exact ones."""
    return sketches.estimate_funnel(
        sketches.daily_sketches(read_silver(spark, data_dir))
    )


def user_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative users per step from stored daily sketches."""
    return sketches.estimate_user_reach(
        layers.build_user_sketches(Lake.temporary(spark), read_silver(spark, data_dir))
    )

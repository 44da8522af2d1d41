"""Detect purchase amount outliers relative to each user's history, which a fixed threshold would miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    first,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from tillwatch.functions.measures import ratio
from tillwatch.functions.shop import purchase_amount
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.operators.timeline import SLICE, Timeline, before
from tillwatch.sources.scratch import materialize


def find_amount_outliers(
    events: DataFrame, min_history: int = 5, z_threshold: float = 3.0
) -> DataFrame:
    """Return purchases more than `z_threshold` standard deviations above the mean of the user's prior purchases.

    History spans all runs, with events deduplicated by keeping the highest `run_id`. A high-volume user's history
    is split into prior slices and the preceding rows of the current slice. Their means and squared deviations are
    merged directly to avoid the catastrophic cancellation that raw sums of squares can cause.
    """
    timeline = Timeline(("user_id",))
    purchases = materialize(_deduplicate_purchases_across_runs(events))
    boundaries = timeline.cuts(purchases)
    sliced = boundaries.with_slice(purchases)
    with_prior_stats = sliced.join(
        broadcast_if_small(_compute_prior_slice_stats(sliced.filter(boundaries.busy))),
        ["user_id", SLICE],
        "left",
    )
    slice_window = before(timeline.in_slice)
    partial_stats = timeline.by_slice(with_prior_stats).withColumns(
        {
            "near_count": F.count("*").over(slice_window),
            "near_mean": avg("amount").over(slice_window),
            "near_variance": var_pop("amount").over(slice_window),
            "low": least("far_low", F.min("amount").over(slice_window)),
            "high": greatest("far_high", F.max("amount").over(slice_window)),
        }
    )

    n_prior = _coalesce_zero(col("far_count"))
    n_current = col("near_count")
    count = n_prior + n_current
    mean = ratio(
        _coalesce_zero(n_prior * col("far_mean"))
        + _coalesce_zero(n_current * col("near_mean")),
        count,
    )
    between_group_term = ratio(
        (col("near_mean") - col("far_mean")) ** 2 * n_prior * n_current, count
    )
    sum_sq_dev = (
        _coalesce_zero(col("far_squares"))
        + _coalesce_zero(n_current * col("near_variance"))
        + _coalesce_zero(between_group_term)
    )
    return (
        partial_stats.filter((count >= min_history) & (col("low") < col("high")))
        .select(
            "event_id",
            "user_id",
            "event_time",
            "amount",
            count.alias("prior_count"),
            mean.alias("prior_mean"),
            sqrt(ratio(sum_sq_dev, count - 1)).alias("prior_stddev"),
        )
        .withColumn("z_score", ratio(col("amount") - col("prior_mean"), "prior_stddev"))
        .filter((col("z_score") > z_threshold) & ~isnan("z_score"))
    )


def _deduplicate_purchases_across_runs(events: DataFrame) -> DataFrame:
    # A duplicate of any event type with a higher run_id supersedes a purchase, but only purchase fields need shuffling.
    purchase = when(
        purchase_amount().isNotNull(), struct("user_id", "event_time", "amount")
    )
    event_versions = events.select("event_id", "run_id", purchase.alias("purchase"))
    latest = top_n_per_group(event_versions, ["event_id"], [desc("run_id")], 1)
    return latest.filter(col("purchase").isNotNull()).select("event_id", "purchase.*")


def _compute_prior_slice_stats(purchases: DataFrame) -> DataFrame:
    """Compute count, mean, sum of squared deviations, min and max of amounts in prior slices, per user and slice."""
    slice_stats = purchases.groupBy("user_id", SLICE).agg(
        F.count("*").alias("count"),
        avg("amount").alias("mean"),
        var_pop("amount").alias("variance"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )
    user_window = Window.partitionBy("user_id").orderBy(SLICE)
    prior_window = before(user_window)
    # Centre on the mean of the user's first slice to keep the squared terms small.
    count = col("count")
    offset = col("mean") - col("origin")
    prior_count = F.sum(count).over(prior_window)
    offset_sum = F.sum(count * offset).over(prior_window)
    sum_sq_dev = (
        F.sum(count * (col("variance") + offset**2)).over(prior_window)
        - offset_sum**2 / prior_count
    )
    return slice_stats.withColumn("origin", first("mean").over(user_window)).select(
        "user_id",
        SLICE,
        prior_count.alias("far_count"),
        (col("origin") + offset_sum / prior_count).alias("far_mean"),
        sum_sq_dev.alias("far_squares"),
        F.min("low").over(prior_window).alias("far_low"),
        F.max("high").over(prior_window).alias("far_high"),
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))

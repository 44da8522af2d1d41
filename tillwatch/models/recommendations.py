"""Recommendations of products that a user has not yet interacted with.

Products that users browse consecutively are grouped into clusters (the `shelf` column). A user's interest in a
cluster is the number of its products they have interacted with, and is distributed over its products in proportion
to popularity. The full catalogue is treated as an extra cluster in which every user has a baseline interest.

The ranking within a cluster is the same for all users, so a user's best unseen products are near the top of each
cluster. This gives the exact top N without a cross join of users and products.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwatch.behaviour.products import PRODUCT_STEPS, filter_product_events
from tillwatch.events import SESSION_KEY
from tillwatch.functions.measures import is_true
from tillwatch.models.holdout import get_holdout_start
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.operators.timeline import Timeline, accumulate, with_next
from tillwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

_INTERACTION_KEY = ["user_id", "product_id"]
_CATALOGUE = "catalogue"


@dataclass(frozen=True)
class Recommendations:
    """Recommended products, plus counts of users with a holdout hit for the model and for a popularity baseline."""

    suggestions: DataFrame
    hits: int
    popularity_hits: int


def recommend_products(
    events: DataFrame, count: int = 10, popularity_weight: float = 5.0
) -> Recommendations:
    """Recommend `count` products to every user with product interactions before the last week, across all runs.

    `popularity_weight` is the weight of global popularity, expressed as an equivalent number of seen products.
    """
    interactions = filter_product_events(events, *PRODUCT_STEPS)
    is_holdout = col("event_date") >= get_holdout_start(events)
    train_df = interactions.filter(~is_holdout)
    seen_products = materialize(train_df.select(_INTERACTION_KEY).distinct())
    rankings = materialize(_rank_cluster_products(train_df, seen_products))

    candidates = materialize(
        _generate_candidates(seen_products, rankings, count, popularity_weight)
    )
    top_candidates = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], count, "suggestion_rank"
    )
    suggestions = materialize(
        top_candidates.select("user_id", "suggestion_rank", "product_id")
    )
    baseline = top_n_per_group(
        candidates.filter("is_popular"),
        ["user_id"],
        [desc("overall_share"), "product_id"],
        count,
    )

    hits, popularity_hits = (
        _count_hits(df, interactions.filter(is_holdout))
        for df in (suggestions, baseline)
    )
    log.info(
        "suggestions: %d users with a hit, against %d for the most popular products",
        hits,
        popularity_hits,
    )
    return Recommendations(suggestions, hits, popularity_hits)


def _cluster_products(train_df: DataFrame, popularity: DataFrame) -> DataFrame:
    """Link each product to its nearest neighbour by session co-occurrence and return the connected components."""
    transitions = with_next(train_df, Timeline(SESSION_KEY), ["product_id"])
    current_id = col("product_id")
    next_id = col("next.product_id")
    symmetric_pairs = array(
        *(
            struct(a.alias("a"), b.alias("b"))
            for a, b in ((current_id, next_id), (next_id, current_id))
        )
    )
    cooccurrences = (
        transitions.filter(current_id != next_id)
        .select("user_id", inline(symmetric_pairs))
        .groupBy("a", "b")
        .agg(count_distinct("user_id").alias("together"))
        .join(popularity.withColumnRenamed("product_id", "b"), "b")
    )
    # Popular products co-occur with everything, so normalise the counts by popularity.
    similarity = col("together") / sqrt("users")
    nearest_neighbours = top_n_per_group(
        cooccurrences, ["a"], [similarity.desc(), "b"], 1
    ).select("a", "b")
    return connected_components(nearest_neighbours).toDF("product_id", "shelf")


def _rank_cluster_products(train_df: DataFrame, seen_products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (`place`) and user `share` in its cluster and in the full catalogue."""
    popularity = materialize(
        seen_products.groupBy("product_id").agg(F.count("*").alias("users"))
    )
    cluster_id = concat(lit("near "), coalesce("shelf", "product_id"))
    memberships = materialize(
        popularity.join(
            _cluster_products(train_df, popularity), "product_id", "left"
        ).select(
            "product_id",
            "users",
            explode(array(cluster_id, lit(_CATALOGUE))).alias("shelf"),
        )
    )
    cluster_totals = memberships.groupBy("shelf").agg(
        F.sum("users").alias("shelf_users")
    )
    by_popularity = Timeline(("shelf",), ("obscurity", "product_id"))
    ranked_df = accumulate(
        memberships.withColumns(
            {"obscurity": -col("users"), "place": lit(1).cast("long")}
        ),
        by_popularity,
        {"place": F.sum},
    )
    return ranked_df.join(cluster_totals, "shelf").select(
        "shelf",
        "place",
        "product_id",
        (col("users") / col("shelf_users")).alias("share"),
        try_divide("users", lit(seen_products.count())).alias("overall_share"),
    )


def _generate_candidates(
    seen_products: DataFrame, rankings: DataFrame, count: int, popularity_weight: float
) -> DataFrame:
    """Return unseen products with a `score`, including each user's top `count` by score and by popularity.

    The top `depth` ranks of a cluster contain `count` unseen products, even if they include all the user's seen ones.
    The score at that rank, in any cluster, is therefore a lower bound for pruning candidates. Every user joins to
    the same top catalogue ranks, which skews the join, so those rows are broadcast if they fit and salted otherwise.
    """
    interests = (
        lookup_join(seen_products, rankings, ["product_id"])
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("interest"))
    )
    interests = materialize(interests)
    is_catalogue = col("shelf") == _CATALOGUE
    depth = col("interest") + count
    top_products = materialize(
        rankings.filter(col("place") <= interests.agg(F.max(depth)).first()[0])
    )

    cluster_interest = when(is_catalogue, 0).otherwise(col("interest"))
    score = cluster_interest * col("share") + popularity_weight * col("overall_share")
    score_threshold = F.max(score).over(Window.partitionBy("user_id")).alias("bar")
    cutoff_products = lookup_join(
        interests.withColumn("place", depth), top_products, ["shelf", "place"], "left"
    )
    thresholds = materialize(
        cutoff_products.select("user_id", "shelf", "interest", score_threshold)
    )
    return (
        lookup_join(
            thresholds.withColumn("place", explode(sequence(lit(1), depth))),
            top_products,
            ["shelf", "place"],
        )
        .filter(is_catalogue | ~is_true(score < col("bar")))
        .groupBy(_INTERACTION_KEY)
        .agg(
            F.max(score).alias("score"),
            F.max("overall_share").alias("overall_share"),
            bool_or(is_catalogue).alias("is_popular"),
        )
        .join(seen_products, _INTERACTION_KEY, "left_anti")
    )


def _count_hits(recommendations: DataFrame, holdout_df: DataFrame) -> int:
    return (
        recommendations.join(holdout_df, _INTERACTION_KEY, "left_semi")
        .select("user_id")
        .distinct()
        .count()
    )

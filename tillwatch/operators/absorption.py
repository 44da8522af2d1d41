"""Markov chain absorption probabilities, estimated from observed transition counts."""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.session import bind_to_session, with_sql_settings
from tillwatch.sources.scratch import materialize

_SUCCESS_NODE = -1
_EDGES_PER_TASK = 250_000
_ITERATIONS_PER_PASS = 8
_HISTORY_SIZE = 6
_ESTIMATE_COLUMNS = ("next_plain", "next_blend")


def compute_absorption_probabilities(
    transitions: DataFrame, success_state: str, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the probability (`chance`) of reaching `success_state` from every `state`.

    `transitions` holds a `count` per (`state`, `next_state`) pair. A state's probability is the count-weighted
    mean over its next states, where `success_state` is 1 and null, which ends a walk, is 0. The result also
    includes each state's `visits`. States that cannot reach success get exactly 0.

    The edges are partitioned once and cached, so iterations shuffle only the probabilities.
    """
    states, links = _build_transition_graph(materialize(transitions), success_state)
    links = _compress_paths(links)
    num_partitions = links.count() // _EDGES_PER_TASK + 2
    # Disable AQE: every iteration has the same data size, so replanning would only add overhead.
    links = with_sql_settings(
        links,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )
    links = links.repartition("next_node").sortWithinPartitions("next_node").persist()
    try:
        probabilities = _solve(
            bind_to_session(states.select("node", "exits"), links.sparkSession),
            links,
            tolerance,
        )
    finally:
        links.unpersist()
    return (
        states.filter(col("node") != _SUCCESS_NODE)
        .join(probabilities, "node")
        .select("state", "visits", "chance")
    )


def _build_transition_graph(
    transitions: DataFrame, success_state: str
) -> tuple[DataFrame, DataFrame]:
    """Return the states with their `node` IDs and the edges with their transition probabilities (`share`).

    Self-transitions cancel out of the equations and are excluded from `exits`. Success is an absorbing node
    whose only edge is a self-loop, so its probability stays fixed.
    """
    is_exit = ~col("next_state").eqNullSafe(col("state"))
    success_df = transitions.sparkSession.range(
        _SUCCESS_NODE, _SUCCESS_NODE + 1, numPartitions=1
    ).toDF("node")
    states = materialize(
        transitions.groupBy("state")
        .agg(
            F.sum("count").alias("visits"),
            F.sum(when(is_exit, col("count"))).alias("exits"),
        )
        .withColumn("node", monotonically_increasing_id())
        .unionByName(
            success_df.withColumn("state", lit(success_state)), allowMissingColumns=True
        )
    )
    links = (
        transitions.filter(is_exit)
        .join(states, "state")
        .join(
            states.select("state", "node").toDF("next_state", "next_node"), "next_state"
        )
        .select("node", "next_node", (col("count") / col("exits")).alias("share"))
    )
    return states, materialize(links.union(success_df.select("node", "node", lit(1.0))))


def _compress_paths(links: DataFrame) -> DataFrame:
    """Bypass nodes with a single successor using pointer jumping. Each pass doubles the jump length."""
    link_aggs = [F.min(column).alias(column) for column in ("next_node", "share")]
    out_degrees = (
        links.filter(col("node") != _SUCCESS_NODE)
        .groupBy("node")
        .agg(*link_aggs, F.count("*").alias("links"))
    )
    jumps = materialize(out_degrees.filter("links = 1").drop("links"))

    def apply_jumps(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df,
            jumps.select(links.columns).toDF("next_node", "landing", "kept"),
            ["next_node"],
            "left",
        )
        return joined_df.select(
            "node",
            coalesce("landing", "next_node").alias("next_node"),
            coalesce(col("share") * col("kept"), "share").alias("share"),
            col("landing").isNotNull().alias("jumped"),
        )

    # This many doublings fully compress every acyclic path. Any remaining jumps follow a cycle.
    for _ in range(jumps.count().bit_length()):
        jumps = materialize(apply_jumps(jumps))
        if jumps.filter("jumped").isEmpty():
            break
    return materialize(apply_jumps(links).drop("jumped"))


def _solve(states: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Run fixed-point iteration on two estimates until either has all residuals within `tolerance`.

    Each pass runs several iterations and materializes the result. The `plain` estimate continues from its previous
    value and is guaranteed to converge. The other combines its last few passes to cancel their residuals (Anderson
    acceleration). That is much faster when walks stay in cycles for long; the plain estimate is the fallback.
    """
    plain = accelerated = (col("node") == _SUCCESS_NODE).cast("double")
    for pass_index in count():
        slots = range(min(pass_index + 1, _HISTORY_SIZE))
        value_column, error_column = (
            f"value_{pass_index % _HISTORY_SIZE}",
            f"error_{pass_index % _HISTORY_SIZE}",
        )
        next_estimates = _advance(states.select("node", plain, accelerated), links)
        updates = {"plain": col("next_plain"), value_column: col("next_blend")}
        updates |= {
            "plain_error": col("next_plain") - plain,
            error_column: col("next_blend") - accelerated,
        }
        joined_df = states.join(next_estimates, "node", "left").fillna(
            0.0, list(_ESTIMATE_COLUMNS)
        )
        states = materialize(joined_df.withColumns(updates).drop(*_ESTIMATE_COLUMNS))

        unconverged_aggs = [
            count_if(F.abs(column) > tolerance)
            for column in ("plain_error", error_column)
        ]
        gram_aggs = [
            expr(f"sum(exits * error_{i} * error_{j})")
            for i, j in combinations_with_replacement(slots, 2)
        ]
        plain_unconverged, accelerated_unconverged, *inner_products = states.agg(
            *unconverged_aggs, *gram_aggs
        ).first()
        if not (plain_unconverged and accelerated_unconverged):
            converged_column = "plain" if accelerated_unconverged else value_column
            return states.select(
                "node",
                least(greatest(converged_column, lit(0.0)), lit(1.0)).alias("chance"),
            )
        weights = _solve_mixing_weights(len(slots), inner_products)
        plain = col("plain")
        accelerated = sum(col(f"value_{slot}") * float(weights[slot]) for slot in slots)


def _advance(estimates: DataFrame, links: DataFrame) -> DataFrame:
    weighted_sums = [
        F.sum(col("share") * col(name)).alias(name) for name in _ESTIMATE_COLUMNS
    ]
    for _ in range(_ITERATIONS_PER_PASS):
        successors = estimates.toDF("next_node", *_ESTIMATE_COLUMNS).hint("merge")
        estimates = (
            links.join(successors, "next_node").groupBy("node").agg(*weighted_sums)
        )
    return estimates.hint("merge")


def _solve_mixing_weights(size: int, inner_products: list[float]) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimise the combined residual."""
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = inner_products
    gram += np.triu(gram, 1).T
    # The residuals shrink by orders of magnitude, so normalise them before solving.
    scale = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(gram / np.outer(scale, scale) + 1e-12 * np.eye(size), 1 / scale)
        / scale
    )
    return weights / weights.sum()

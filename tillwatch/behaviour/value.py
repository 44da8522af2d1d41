"""Markov chain model of the probability that a view or add-to-cart leads to a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tillwatch.events import PURCHASE, SESSION_KEY
from tillwatch.functions.shop import is_step
from tillwatch.operators.absorption import compute_absorption_probabilities
from tillwatch.operators.timeline import Timeline, with_next


def count_state_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions from `state` to `next_state`, which is null at the end of a session.

    A state combines an event type and a product, such as `view:prod_7`. All purchases map to the single absorbing
    state `purchase`, whose outgoing transitions are excluded.
    """
    state_name = concat("event_type", lit(":"), coalesce("product_id", lit("")))
    state_visits = events.withColumn(
        "state", when(is_step(PURCHASE), PURCHASE).otherwise(state_name)
    )
    transitions = with_next(state_visits, Timeline(SESSION_KEY), ["state"]).filter(
        col("state") != PURCHASE
    )
    return transitions.groupBy("state", col("next.state").alias("next_state")).count()


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute each state's visit count and probability of reaching a purchase, modelling sessions as a Markov chain."""
    return compute_absorption_probabilities(
        count_state_transitions(events), PURCHASE
    ).toDF("state_name", "visit_count", "purchase_probability")

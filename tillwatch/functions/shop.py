"""Column expressions for cleaned events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    find_in_set,
    get,
    lit,
    lower,
    pmod,
    regexp_replace,
    right,
    split_part,
    trim,
    when,
)

from tillwatch.events import FUNNEL_STEPS, HOME_COUNTRIES, PURCHASE, STEP_LABELS


def is_step(step: str) -> Column:
    """Return whether the event type equals `step`."""
    return col("event_type") == step


def step_order(step_name: Column | str = "step_name") -> Column:
    """Return the 1-based position of a step in the funnel."""
    return find_in_set(step_name, lit(",".join(FUNNEL_STEPS)))


def step_counts() -> list[Column]:
    """Return aggregate expressions for view_count, search_count, cart_count and purchase_count."""
    return [
        count_if(is_step(step)).alias(f"{label}_count")
        for step, label in STEP_LABELS.items()
    ]


def purchase_amount() -> Column:
    """Return the amount for purchases and null for other events, even if they have an amount."""
    return when(is_step(PURCHASE), col("amount"))


def home_country(user_id: Column | str = "user_id") -> Column:
    """Map the numeric suffix of an ID like `user_17` to a home country, or null if there is no such suffix."""
    id_suffix = split_part(user_id, lit("_"), lit(2))
    # The suffix could overflow any integer type. Its last two digits are enough to compute it modulo 4.
    country_index = pmod(
        right(id_suffix, lit(2)).try_cast("int") - 1, lit(len(HOME_COUNTRIES))
    )
    return when(
        id_suffix.rlike(r"\A[0-9]+\z"), get(lit(list(HOME_COUNTRIES)), country_index)
    )


def search_term(query: Column | str = "search_query") -> Column:
    """Normalise a search query by lowercasing, trimming and collapsing whitespace. Null becomes an empty string."""
    return trim(regexp_replace(lower(coalesce(query, lit(""))), r"\s+", " "))

"""Product analytics: view-to-purchase conversion and cart abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    struct,
    unix_micros,
    when,
)

from tillwatch.events import (
    CART,
    EVENT_ORDER,
    PURCHASE,
    SESSION_KEY,
    STEP_LABELS,
    USER_KEY,
    VIEW,
)
from tillwatch.functions.measures import is_true, sum_money, ratio
from tillwatch.functions.shop import is_step, purchase_amount
from tillwatch.functions.times import to_micros, time_bucket
from tillwatch.operators.joins import broadcast_if_small, join_by_hash
from tillwatch.operators.timeline import Timeline, accumulate

USER_PRODUCT_KEY = (*USER_KEY, "product_id")
PRODUCT_STEPS = (VIEW, CART, PURCHASE)
CART_ABANDONMENT_TIMEOUT = timedelta(minutes=30)


def filter_product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null `product_id`."""
    return events.filter(
        col("event_type").isin(*event_types) & col("product_id").isNotNull()
    )


def compute_product_conversion(events: DataFrame) -> DataFrame:
    """Compute distinct view, cart and purchase users, conversion rates and revenue per run and product."""
    user_product_activity = (
        filter_product_events(events, *PRODUCT_STEPS)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            *(bool_or(is_step(step)).alias(step) for step in PRODUCT_STEPS),
            F.sum(purchase_amount()).alias("spent"),
        )
    )
    product_metrics = user_product_activity.groupBy("run_id", "product_id").agg(
        *(count_if(step).alias(f"{STEP_LABELS[step]}_users") for step in PRODUCT_STEPS),
        sum_money("spent").alias("revenue"),
    )
    return product_metrics.withColumns(
        {
            "cart_rate": ratio("cart_users", "view_users"),
            "purchase_rate": ratio("purchase_users", "cart_users"),
        }
    )


def find_abandoned_carts(
    events: DataFrame, wait: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each session's cart products that the user did not purchase within `wait` of the last add-to-cart.

    `wait_complete` is false if the run ended before `wait` elapsed.

    With time buckets of width `wait`, the window spans the end of one bucket and the start of the next. Only the
    last purchase in the first bucket and the first purchase in the second matter, so each cart row joins at most
    one row.
    """
    wait_micros = to_micros(wait)
    carts = (
        filter_product_events(events, CART)
        .groupBy(*SESSION_KEY, "product_id")
        .agg(count("*").alias("add_count"), F.max("event_time").alias("last_added_at"))
        .withColumn("bucket", time_bucket("last_added_at", wait))
    )
    purchase_bucket = time_bucket("event_time", wait)
    purchased_at_micros = unix_micros("event_time")
    purchases = (
        filter_product_events(events, PURCHASE)
        .withColumn(
            "bucket", explode(array(purchase_bucket, purchase_bucket - wait_micros))
        )
        .groupBy(*USER_PRODUCT_KEY, "bucket")
        .agg(
            F.max(when(col("bucket") == purchase_bucket, purchased_at_micros)).alias(
                "last_in_bucket"
            ),
            F.min(when(col("bucket") != purchase_bucket, purchased_at_micros)).alias(
                "first_in_next"
            ),
        )
    )
    run_end_times = events.groupBy("run_id").agg(
        unix_micros(F.max("event_time")).alias("run_end")
    )

    added_at_micros = unix_micros("last_added_at")
    is_purchased = (col("last_in_bucket") >= added_at_micros) | (
        col("first_in_next") <= added_at_micros + wait_micros
    )
    return (
        join_by_hash(carts, purchases, [*USER_PRODUCT_KEY, "bucket"], "left")
        .filter(~is_true(is_purchased))
        .join(broadcast_if_small(run_end_times), "run_id")
        .withColumn("wait_complete", col("run_end") >= added_at_micros + wait_micros)
        .select(
            *SESSION_KEY, "product_id", "add_count", "last_added_at", "wait_complete"
        )
    )


def cart_matches(
    events: DataFrame, wait: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Match each add-to-cart event to the user's first purchase of that product at or after it.

    The purchase columns are null unless the delay is less than `wait`. A running minimum in reverse time order
    finds the next purchase without a self-join.
    """
    carts_and_purchases = filter_product_events(events, CART, PURCHASE).withColumns(
        {
            "countdown": -unix_micros("event_time"),
            "is_cart": is_step(CART),
            "next_purchase": when(is_step(PURCHASE), struct(*EVENT_ORDER)),
        }
    )
    reverse_timeline = Timeline(USER_PRODUCT_KEY, ("countdown", "is_cart", "event_id"))
    carts = accumulate(
        carts_and_purchases, reverse_timeline, {"next_purchase": F.min}
    ).filter("is_cart")
    delay_micros = unix_micros("next_purchase.event_time") - unix_micros("event_time")
    matched_purchase = when(delay_micros < to_micros(wait), col("next_purchase"))
    return carts.select(
        "run_id",
        col("event_id").alias("cart_event_id"),
        "user_id",
        "product_id",
        col("event_time").alias("cart_time"),
        matched_purchase["event_id"].alias("purchase_event_id"),
        matched_purchase["event_time"].alias("purchase_time"),
    )

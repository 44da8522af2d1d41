"""Streaming results that late events can update or retract: fraud alerts, sessions and cart conversions.

Spark's session windows and stream-stream joins need a watermark and drop late data. These streams instead use the
batch operators to recompute results in the time range around each incoming event, then write the diff. Results
outside that range are neither recomputed nor rewritten, even for the same user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.behaviour.products import (
    CART_ABANDONMENT_TIMEOUT,
    USER_PRODUCT_KEY,
    cart_matches,
    filter_product_events,
)
from tillwatch.events import (
    CART,
    EVENT_KEY,
    EVENT_ORDER,
    PURCHASE,
    SESSION_TIMEOUT,
    USER_KEY,
)
from tillwatch.fraud.rules import DEFAULT_RULES, RULE_COLUMNS, FraudRules, raise_alerts
from tillwatch.functions.measures import is_true
from tillwatch.functions.shop import is_step
from tillwatch.functions.times import to_micros, time_bucket, to_utc_date
from tillwatch.operators.joins import join_by_hash, bloom_prefilter
from tillwatch.operators.spans import aggregate_activity_buckets, merge_buckets
from tillwatch.plans.refresh import apply_diff
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.journal import Reach, record_batch
from tillwatch.streaming.runner import start_foreach_batch

_ALERT_BUCKET = timedelta(minutes=10)


def start_alerts(
    lake: Lake,
    events: DataFrame,
    every: str | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the fraud mart. A late purchase can add, update or retract alerts on the user's next purchase."""
    mart = lake.fraud_mart

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_purchases = materialize(batch)
        run_ids = Reach.of(new_purchases).run_ids
        journal = record_batch(lake, mart.name, new_purchases, batch_id)
        mart.recover(run_ids)
        if not mart.partitions(run_ids) and batch_id == 0:
            mart.write(raise_alerts(new_purchases, rules))
            return
        context_purchases = materialize(
            _select_purchases_around_batch(
                bloom_prefilter(journal.read(run_ids), new_purchases, USER_KEY),
                batch_id,
            )
        )
        affected = context_purchases.filter("is_affected")
        existing, recomputed = (
            join_by_hash(alerts, affected, EVENT_KEY, "left_semi")
            for alerts in (
                Reach.of(affected).read(mart, "event_time"),
                raise_alerts(context_purchases, rules),
            )
        )
        apply_diff(mart, existing, recomputed, ["alert_id"], ignore=["detected_at"])

    purchases = events.filter(is_step(PURCHASE)).select(*RULE_COLUMNS)
    return start_foreach_batch(
        purchases, process_batch, lake.checkpoint(mart.name), every
    )


def _select_purchases_around_batch(purchases: DataFrame, batch_id: int) -> DataFrame:
    """Return each user's purchases in the batch's time buckets and in the previous and next non-empty buckets.

    Rows in the batch's buckets and the next ones are flagged `is_affected`. The previous bucket may be days earlier,
    so the buckets are first identified from user keys and timestamps only.
    """
    purchases = purchases.withColumn("bucket", time_bucket("event_time", _ALERT_BUCKET))
    buckets = purchases.groupBy(*USER_KEY, "bucket").agg(
        bool_or(col("batch_id") == batch_id).alias("touched")
    )
    user_window = Window.partitionBy(*USER_KEY).orderBy("bucket")
    follows_batch, precedes_batch = (
        is_true(lag("touched", offset).over(user_window)) for offset in (1, -1)
    )
    flagged_buckets = buckets.withColumns(
        {"is_affected": col("touched") | follows_batch, "precedes": precedes_batch}
    )
    return join_by_hash(
        purchases,
        flagged_buckets.filter("is_affected OR precedes"),
        [*USER_KEY, "bucket"],
    )


def start_sessions(
    lake: Lake,
    events: DataFrame,
    every: str | None = None,
    timeout: timedelta = SESSION_TIMEOUT,
) -> StreamingQuery:
    """Maintain user sessions, including open ones. A late event can extend a session or merge two.

    Each batch is merged with the adjacent stored sessions, so no journal is needed. Each session records the ID of the
    last batch that updated it, which makes replays idempotent.
    """
    table = lake.sessions
    counts = {
        "event_count": F.count("*"),
        "purchase_count": count_if(is_step(PURCHASE)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        measures = (count.alias(name) for name, count in counts.items())
        new_buckets = materialize(
            aggregate_activity_buckets(batch, USER_KEY, timeout, *measures)
        )
        time_ranges = Reach.of(new_buckets, "first_time", "last_time").widened(timeout)
        table.recover(time_ranges.run_ids)
        adjacent_sessions = table.read(time_ranges.run_ids).filter(
            time_ranges.meets("session_start", "session_end")
        )
        existing = materialize(
            bloom_prefilter(adjacent_sessions, new_buckets, USER_KEY)
        )

        existing_spans = existing.withColumnsRenamed(
            {"session_start": "first_time", "session_end": "last_time"}
        )
        is_new = col("batch_id").isNull()
        is_replayed = col("batch_id") == batch_id
        totals = [
            coalesce(F.sum(when(is_replayed, col(name))), F.sum(name)).alias(name)
            for name in counts
        ]
        last_batch_id = (
            when(bool_or(is_new), batch_id)
            .otherwise(F.max("batch_id"))
            .alias("batch_id")
        )
        recomputed = (
            merge_buckets(
                existing_spans.unionByName(new_buckets, allowMissingColumns=True),
                USER_KEY,
                timeout,
                *totals,
                last_batch_id
            )
            .withColumnsRenamed(
                {"span_start": "session_start", "span_end": "session_end"}
            )
            .withColumn("event_date", to_utc_date("session_start"))
        )
        apply_diff(
            table, existing, recomputed, [*USER_KEY, "session_start"], at_once=True
        )

    return start_foreach_batch(
        events.select(*USER_KEY, "event_time", "event_type"),
        process_batch,
        lake.checkpoint(table.name),
        every,
    )


def start_cart_conversions(
    lake: Lake,
    events: DataFrame,
    every: str | None = None,
    wait: timedelta = CART_ABANDONMENT_TIMEOUT,
) -> StreamingQuery:
    """Match each cart addition to its subsequent purchase, regardless of arrival order.

    With time buckets of width `wait`, an event affects carts in its own bucket and the previous one. Those carts can
    match purchases up to the bucket after the event's.
    """
    table = lake.cart_conversions

    def compute_conversions(df: DataFrame) -> DataFrame:
        return cart_matches(df, wait).withColumn("event_date", to_utc_date("cart_time"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch)
        time_ranges = Reach.of(new_events).widened(2 * wait)
        journal = record_batch(lake, table.name, new_events, batch_id)
        table.recover(time_ranges.run_ids)
        if not table.partitions(time_ranges.run_ids) and batch_id == 0:
            table.write(compute_conversions(new_events))
            return

        def filter_to_nearby_buckets(
            df: DataFrame, time_column: str, bucket_offsets: Sequence[int]
        ) -> DataFrame:
            bucket_array = array(
                *(
                    time_bucket("event_time", wait) + offset * to_micros(wait)
                    for offset in bucket_offsets
                )
            )
            buckets = new_events.select(
                *USER_PRODUCT_KEY, explode(bucket_array).alias("bucket")
            ).distinct()
            bucketed = df.withColumn("bucket", time_bucket(time_column, wait))
            return join_by_hash(bucketed, buckets, buckets.columns, "left_semi").drop(
                "bucket"
            )

        context_events = materialize(
            filter_to_nearby_buckets(
                time_ranges.read(journal, "event_time"), "event_time", (-1, 0, 1)
            )
        )
        existing = filter_to_nearby_buckets(
            time_ranges.read(table, "cart_time"), "cart_time", (-1, 0)
        )
        recomputed = filter_to_nearby_buckets(
            compute_conversions(context_events), "cart_time", (-1, 0)
        )
        apply_diff(table, existing, recomputed, ["cart_event_id"])

    product_events = filter_product_events(events, CART, PURCHASE).select(
        *USER_PRODUCT_KEY, *EVENT_ORDER, "event_date", "event_type"
    )
    return start_foreach_batch(
        product_events, process_batch, lake.checkpoint(table.name), every
    )

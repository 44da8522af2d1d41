"""Point-in-time purchase velocity features per user, for use in rules and models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from tillwatch.events import EVENT_KEY, PURCHASE, USER_KEY
from tillwatch.fraud.rules import build_purchase_history
from tillwatch.functions.measures import round_to_cents
from tillwatch.functions.shop import is_step
from tillwatch.functions.times import to_micros, time_bucket
from tillwatch.operators.joins import salted_join
from tillwatch.operators.spans import aggregate_activity_buckets, merge_buckets
from tillwatch.operators.timeline import Timeline, accumulate
from tillwatch.sources.scratch import materialize

_DAY = timedelta(hours=24)
# Window bounds are inclusive, so a purchase expires one microsecond after the window duration has elapsed.
_EXPIRY_OFFSET_5M = timedelta(minutes=5, microseconds=1)
_EXPIRY_OFFSET_24H = _DAY + timedelta(microseconds=1)

_USER_TIME_KEY = (*USER_KEY, "event_time")
_METRIC_TYPES = {
    "purchases_5m": "long",
    "purchases_24h": "long",
    "amount_24h": "double",
    "countries_24h": "long",
}


def compute_purchase_velocity(events: DataFrame) -> DataFrame:
    """Return each purchase with the user's rolling purchase counts (5m, 24h), spend (24h) and distinct countries (24h).

    A sliding window frame would rescan a full day of a high-volume user's purchases for every row, so this uses
    cumulative sums of deltas instead. Counts are incremented on window entry and decremented on expiry. Amounts are
    never subtracted, because a very large one would leave residual floating-point error. Each window's amount is
    instead a prefix sum of the current day plus a suffix sum of the previous day.
    """
    purchases = events.filter(is_step(PURCHASE))
    timestamp_totals = purchases.groupBy(*_USER_TIME_KEY).agg(
        F.count("*").alias("count"), F.sum("amount").alias("amount")
    )
    deltas = _build_purchase_deltas(timestamp_totals).unionByName(
        _build_country_deltas(purchases), allowMissingColumns=True
    )
    timeline = Timeline((*USER_KEY, "ledger"), ("place",))
    running_totals = accumulate(
        materialize(deltas), timeline, dict.fromkeys(_METRIC_TYPES, F.sum)
    ).filter("is_read")
    window_totals = running_totals.groupBy(*_USER_TIME_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_TYPES)
    )

    gaps = build_purchase_history(purchases).select(
        *EVENT_KEY, "user_id", "event_time", "gap_sec"
    )
    gaps = materialize(gaps.withColumnRenamed("gap_sec", "seconds_from_prev"))
    features = salted_join(gaps, window_totals, _USER_TIME_KEY).select(
        *gaps.columns, *_METRIC_TYPES
    )
    return features.withColumn("amount_24h", round_to_cents("amount_24h"))


def _build_delta_entry(
    sort_key: Column,
    partition_key: Column | None = None,
    is_read: bool = False,
    **deltas: Column | int
) -> Column:
    """Build a delta struct for an amount partition, or for the count partition if `partition_key` is None.

    If `is_read` is set, the running total at this entry contributes to the metrics for its event time.
    """
    return struct(
        lit(partition_key).cast("long").alias("ledger"),
        sort_key.alias("place"),
        lit(is_read).alias("is_read"),
        *(
            lit(deltas.get(name, 0)).cast(data_type).alias(name)
            for name, data_type in _METRIC_TYPES.items()
        ),
    )


def _build_purchase_deltas(timestamp_totals: DataFrame) -> DataFrame:
    event_micros = unix_micros("event_time")
    count = col("count")
    amount = col("amount")
    day_micros = to_micros(_DAY)
    # Use each day's first two epoch microseconds as the keys of its prefix-sum and suffix-sum partitions.
    prefix_key = time_bucket("event_time", _DAY)
    suffix_key = prefix_key + 1
    deltas = array(
        _build_delta_entry(
            event_micros, is_read=True, purchases_5m=count, purchases_24h=count
        ),
        _build_delta_entry(
            event_micros + to_micros(_EXPIRY_OFFSET_5M), purchases_5m=-count
        ),
        _build_delta_entry(
            event_micros + to_micros(_EXPIRY_OFFSET_24H), purchases_24h=-count
        ),
        _build_delta_entry(event_micros, prefix_key, is_read=True, amount_24h=amount),
        _build_delta_entry(-event_micros, suffix_key, amount_24h=amount),
        _build_delta_entry(
            day_micros - event_micros, suffix_key - day_micros, is_read=True
        ),
    )
    return timestamp_totals.select(*_USER_TIME_KEY, inline(deltas))


def _build_country_deltas(purchases: DataFrame) -> DataFrame:
    """Build distinct country count deltas: +1 when a country enters the window, -1 after 24 hours with no purchase there."""
    keys = (*USER_KEY, "country")
    purchases_with_country = purchases.filter(col("country").isNotNull())
    country_spans = merge_buckets(
        aggregate_activity_buckets(purchases_with_country, keys, _EXPIRY_OFFSET_24H),
        keys,
        _EXPIRY_OFFSET_24H,
    )
    deltas = array(
        _build_delta_entry(unix_micros("span_start"), countries_24h=1),
        _build_delta_entry(
            unix_micros("span_end") + to_micros(_EXPIRY_OFFSET_24H), countries_24h=-1
        ),
    )
    return country_spans.select(*USER_KEY, inline(deltas))

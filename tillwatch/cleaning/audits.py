"""Data quality audits for the bronze-to-silver cleaning step."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillwatch.cleaning.silver import (
    DEDUP_ORDER_COLUMNS,
    parse_records,
    get_valid_records,
)
from tillwatch.events import (
    AMOUNT_RANGE,
    EVENT_KEY,
    HOME_COUNTRIES,
    PURCHASE,
    RECORD_KEY,
    RUN_DAY_KEY,
    SEARCH,
)
from tillwatch.functions.measures import is_true
from tillwatch.functions.payloads import EVENT_FIELDS
from tillwatch.functions.shop import is_step
from tillwatch.functions.times import to_micros, to_utc_date
from tillwatch.operators.keys import is_hot_key
from tillwatch.sources.scratch import materialize

# Exclusive upper bound of each bucket. A delay falls into the first bucket that matches.
DELAY_BUCKETS = {
    "early": timedelta(0),
    "under_minute": timedelta(minutes=1),
    "under_hour": timedelta(hours=1),
    "under_day": timedelta(days=1),
}


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Break down each run's bronze row count into duplicate, rejected, superseded and silver rows."""
    valid_event_id = when(col("reason").isNull(), col("event_id")).alias("usable_id")
    record_counts = parse_records(bronze).groupBy(*RECORD_KEY, valid_event_id).count()
    return record_counts.groupBy("run_id").agg(
        F.sum("count").alias("bronze_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        (count("*") - count("usable_id")).alias("rejected_records"),
        (count("usable_id") - count_distinct("usable_id")).alias("superseded_records"),
        count_distinct("usable_id").alias("silver_rows"),
    )


def find_redelivered_events(bronze: DataFrame) -> DataFrame:
    """Find events with multiple valid deliveries, how they differ, and whether deduplication keeps the latest."""
    # Versions are compared only within one event, so a 64-bit hash is enough. xxhash64 skips nulls,
    # so null flags are hashed too.
    version_hash = xxhash64(
        *EVENT_FIELDS, *(col(name).isNull() for name in EVENT_FIELDS)
    ).alias("version")
    deliveries = materialize(
        get_valid_records(bronze).select(*EVENT_KEY, *DEDUP_ORDER_COLUMNS, version_hash)
    )
    # Most events are delivered once, so filter them out with a plain count before the costlier distinct counts.
    # Hot keys bypass the filter: they are known duplicates and would skew the join.
    join_keys = ["event_id", "run_id"]
    is_hot = is_hot_key(deliveries, join_keys)
    non_hot = deliveries.filter(~is_hot)
    duplicates = non_hot.join(
        non_hot.groupBy(join_keys).count().filter(col("count") > 1),
        join_keys,
        "left_semi",
    )
    retained_timestamp = F.max(struct(*DEDUP_ORDER_COLUMNS))["kafka_timestamp"]
    return (
        duplicates.unionByName(deliveries.filter(is_hot))
        .groupBy(*EVENT_KEY)
        .agg(
            count_distinct(*DEDUP_ORDER_COLUMNS).alias("delivery_count"),
            count_distinct("kafka_topic", "kafka_partition").alias("partition_count"),
            count_distinct("version").alias("version_count"),
            F.min("kafka_timestamp").alias("first_delivered_at"),
            F.max("kafka_timestamp").alias("last_delivered_at"),
            (retained_timestamp == F.max("kafka_timestamp")).alias("kept_is_newest"),
        )
        .filter(col("delivery_count") > 1)
    )


def count_field_violations(events: DataFrame) -> DataFrame:
    """Count the clean events that violate each of the producer's field rules, per day and event type."""
    is_search = is_step(SEARCH)
    is_purchase = is_step(PURCHASE)
    violations = {
        "bad_product": col("product_id").isNotNull() == is_search,
        "bad_query": col("search_query").isNull() == is_search,
        "bad_amount": col("amount").isNull() == is_purchase,
        "amount_out_of_range": is_purchase & ~col("amount").between(*AMOUNT_RANGE),
        "bad_country": ~is_true(col("country").isin(*HOME_COUNTRIES)),
    }
    return events.groupBy(*RUN_DAY_KEY, "event_type").agg(
        count("*").alias("event_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )


def profile_event_delays(events: DataFrame) -> DataFrame:
    """Profile event-to-Kafka delays per day, to show how long daily marts must accept late-arriving data."""
    delay_micros = unix_micros("kafka_timestamp") - unix_micros("event_time")
    buckets = [
        when(delay_micros < to_micros(limit), name)
        for name, limit in DELAY_BUCKETS.items()
    ]
    return events.groupBy(
        *RUN_DAY_KEY, coalesce(*buckets, lit("day_or_more")).alias("delay_band")
    ).agg(
        count("*").alias("event_count"),
        count_if(is_step(PURCHASE)).alias("purchase_count"),
        count_if(to_utc_date("kafka_timestamp") > col("event_date")).alias(
            "later_day_count"
        ),
        (F.max(delay_micros) / 1e6).alias("max_delay_sec"),
    )

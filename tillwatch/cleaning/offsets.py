"""Kafka partition audits: missing or reused offsets, and key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillwatch.functions.measures import is_true, ratio
from tillwatch.functions.times import round_down
from tillwatch.operators.timeline import SLICE, Timeline, with_previous
from tillwatch.sources.scratch import materialize

KAFKA_PARTITION_KEY = ("run_id", "topic", "kafka_partition")
_VALID_STATE = "sound"


def find_offset_issues(bronze: DataFrame, block_size: int = 1 << 18) -> DataFrame:
    """Find the maximal contiguous ranges of offsets that are `missing`, or `reused` with different timestamps.

    A partition may hold billions of offsets, so it is sorted in blocks of `block_size`.
    """
    is_reused = F.min("kafka_timestamp") != F.max("kafka_timestamp")
    offsets = bronze.groupBy(
        *KAFKA_PARTITION_KEY, col("kafka_offset").alias("offset")
    ).agg(is_reused.alias("reused"))
    blocks = offsets.withColumn(SLICE, round_down(col("offset"), block_size))
    timeline = Timeline(KAFKA_PARTITION_KEY, ("offset",))

    # Each range extends from one state boundary up to, but not including, the next.
    boundaries = with_previous(
        materialize(_find_state_boundaries(blocks, timeline)),
        timeline,
        ["offset", "state"],
    )
    return boundaries.filter(col("previous.state") != _VALID_STATE).select(
        *KAFKA_PARTITION_KEY,
        col("previous.state").alias("issue"),
        col("previous.offset").alias("first_offset"),
        (col("offset") - 1).alias("last_offset"),
        (col("offset") - col("previous.offset")).alias("offset_count"),
    )


def _find_state_boundaries(offsets: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the offsets whose `state` differs from that of the previous offset.

    Within a block, each contiguous range with the same state gets a start marker and an exclusive end marker.
    If a range is only split by a block boundary, the two markers share an offset and cancel out.
    """
    offset = col("offset")
    is_reused = col("reused")
    offset_state = struct(offset, is_reused)

    def in_same_range(neighbour: Column, step: int) -> Column:
        return is_true(
            (neighbour["offset"] == offset + step) & (neighbour["reused"] == is_reused)
        )

    neighbours = timeline.by_slice(offsets).withColumns(
        {
            "below": lag(offset_state).over(timeline.in_slice),
            "above": lead(offset_state).over(timeline.in_slice),
        }
    )
    markers = array(
        when(
            ~in_same_range(col("below"), -1),
            struct(offset.alias("at"), lit(True).alias("begins")),
        ),
        when(
            ~in_same_range(col("above"), 1),
            struct((offset + 1).alias("at"), lit(False).alias("begins")),
        ),
    )
    next_range_reused = col("begun")
    prev_range_reused = col("ended")
    return (
        neighbours.select(*KAFKA_PARTITION_KEY, is_reused, inline(markers))
        .filter(col("at").isNotNull())
        .groupBy(*KAFKA_PARTITION_KEY, col("at").alias("offset"))
        .agg(
            F.max(when(col("begins"), is_reused)).alias("begun"),
            F.max(when(~col("begins"), is_reused)).alias("ended"),
        )
        .filter(~next_range_reused.eqNullSafe(prev_range_reused))
        .withColumn(
            "state",
            when(next_range_reused.isNull(), "missing")
            .when(next_range_reused, "reused")
            .otherwise(_VALID_STATE),
        )
    )


def measure_partition_skew(bronze: DataFrame) -> DataFrame:
    """Measure how each run's rows and message keys are distributed across Kafka partitions.

    A high `top_key_share` indicates a hot key: one user dominates the partition. `straying_keys` counts keys
    that also occur in another partition, so their offsets cannot determine which delivery is newer.
    """
    key_counts = bronze.groupBy("message_key", *KAFKA_PARTITION_KEY).count()
    has_key = col("message_key").isNotNull()
    partitions_per_key = count("*").over(
        Window.partitionBy("message_key", "run_id", "topic")
    )
    partition_stats = (
        key_counts.withColumn("homes", partitions_per_key)
        .groupBy(*KAFKA_PARTITION_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (col("homes") > 1)).alias("straying_keys"),
            ratio(F.max(when(has_key, col("count"))), F.sum("count")).alias(
                "top_key_share"
            ),
        )
    )
    topic_row_count = F.sum("row_count").over(Window.partitionBy("run_id", "topic"))
    return partition_stats.withColumn("row_share", ratio("row_count", topic_row_count))

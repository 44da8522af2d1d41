"""Streaming aggregations backed by Spark's state store: the daily funnel, hourly traffic and purchase bursts.

Each batch is pre-aggregated before the shuffle and updates state only for its own keys. There is no watermark, so
state is never evicted. To bound its size, use a separate lake, and therefore a separate checkpoint, for each run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tillwatch.events import FUNNEL_STEPS, PURCHASE, RUN_DAY_KEY, USER_KEY
from tillwatch.functions.measures import sum_money
from tillwatch.functions.shop import is_step, purchase_amount, step_counts
from tillwatch.functions.times import to_utc_date
from tillwatch.funnel.mart import with_conversion
from tillwatch.sources.lake import Lake
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import PartitionedTable
from tillwatch.streaming.runner import start_foreach_batch

_STEP_KEY = [*RUN_DAY_KEY, "step_name"]
_USER_DAY_KEY = [*RUN_DAY_KEY, "user_id"]
_COUNTS_SCHEMA = "run_id string, event_date date, step_name string, user_count bigint, batch_id bigint"


def start_funnel(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the funnel mart with exact distinct user counts.

    The state holds event counts per user, day and step. A user is new at a step if all those events are in the current
    batch. Only new users are added to the stored totals, so batch cost does not grow with the day's volume.
    """
    totals_table = lake.table(
        "funnel_tally", _COUNTS_SCHEMA, levels=("run_id", "table")
    )
    # Unlike dropDuplicates, an aggregation combines a high-volume user's events before the shuffle.
    running_counts = events.groupBy(_USER_DAY_KEY).agg(
        *(count_if(is_step(step)).alias(step) for step in FUNNEL_STEPS)
    )
    negated_counts = events.select(
        *_USER_DAY_KEY, *(-is_step(step).cast("long") for step in FUNNEL_STEPS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_user_counts = materialize(_count_new_users(batch))
        partitions = lake.funnel_mart.partitions_of(new_user_counts)
        if not partitions:
            return
        totals_table.recover()
        existing = totals_table.read({run_id for run_id, _ in partitions}).filter(
            lake.funnel_mart.within(partitions)
        )
        totals = materialize(_accumulate_arrivals(existing, new_user_counts, batch_id))
        totals_table.change(totals, existing, _STEP_KEY)
        lake.funnel_mart.write(with_conversion(totals))

    return start_foreach_batch(
        running_counts.union(negated_counts),
        process_batch,
        lake.checkpoint(lake.funnel_mart.name),
        every,
    )


def _count_new_users(counts: DataFrame) -> DataFrame:
    """Count new users per step as `arrived`: those whose running count comes entirely from the current batch."""
    is_new = [
        ((F.sum(step) == 0) & (F.max(step) > 0)).alias(step) for step in FUNNEL_STEPS
    ]
    users_by_day = counts.groupBy(_USER_DAY_KEY).agg(*is_new).groupBy(*RUN_DAY_KEY)
    new_user_counts = users_by_day.agg(
        *(count_if(step).alias(step) for step in FUNNEL_STEPS)
    )
    return new_user_counts.unpivot(
        list(RUN_DAY_KEY), list(FUNNEL_STEPS), "step_name", "arrived"
    ).filter("arrived > 0")


def _accumulate_arrivals(
    existing: DataFrame, new_user_counts: DataFrame, batch_id: int
) -> DataFrame:
    """Add new user counts to the totals. Each row records its last batch ID, so replays are not double-counted."""
    increment = when(col("batch_id") == batch_id, 0).otherwise(col("arrived"))
    joined = existing.join(new_user_counts, _STEP_KEY, "full").fillna(
        0, subset=["user_count", "arrived"]
    )
    return joined.withColumns(
        {
            "user_count": col("user_count") + increment,
            "batch_id": lit(batch_id).cast("long"),
        }
    )


def start_traffic(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts per step and revenue for each run and UTC hour."""
    revenue = sum_money(purchase_amount()).alias("revenue")
    hourly_traffic = events.groupBy("run_id", window("event_time", "1 hour")).agg(
        *step_counts(), revenue
    )
    return _start_window_sink(lake, lake.traffic, hourly_traffic, ["run_id"], every)


def start_bursts(
    lake: Lake, events: DataFrame, every: str | None = None, min_purchases: int = 3
) -> StreamingQuery:
    """Track ten-minute windows, sliding every five minutes, in which a user makes at least `min_purchases` purchases."""
    windows = (
        events.filter(is_step(PURCHASE))
        .groupBy(*USER_KEY, window("event_time", "10 minutes", "5 minutes"))
        .agg(count("*").alias("purchase_count"), sum_money().alias("total_amount"))
    )
    # Counts only increase, so a stored burst never needs to be retracted.
    return _start_window_sink(
        lake,
        lake.bursts,
        windows.filter(col("purchase_count") >= min_purchases),
        USER_KEY,
        every,
    )


def _start_window_sink(
    lake: Lake,
    table: PartitionedTable,
    windows: DataFrame,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    start = col("window.start")
    end = col("window.end")
    output = windows.withColumns(
        {"window_start": start, "window_end": end, "event_date": to_utc_date(start)}
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        table.recover()
        table.upsert(materialize(batch), [*keys, "window_start"])

    return start_foreach_batch(
        output.select(table.columns), upsert_batch, lake.checkpoint(table.name), every
    )

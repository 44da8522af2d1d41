"""Compute the upserts needed to merge newly ingested records into silver."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillwatch.cleaning.silver import DEDUP_ORDER_COLUMNS, to_silver
from tillwatch.events import EVENT_KEY, PURCHASE, RUN_DAY_KEY, USER_KEY
from tillwatch.functions.shop import is_step
from tillwatch.operators.joins import INSERTED, UPDATED, join_by_hash, bloom_prefilter
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Partition


@dataclass(frozen=True)
class SilverDelta:
    """The events that a merge inserts or updates in `stored`.

    `changes` holds the rows to upsert. Its `replaced` struct locates the old row and is null for inserts.
    """

    stored: DataFrame
    changes: DataFrame

    @classmethod
    def between(cls, stored: DataFrame, bronze: DataFrame) -> "SilverDelta":
        """Clean `bronze` and keep the events that are new or rank strictly above their stored row.

        The changes are projected to the columns of `stored`, so callers should pass only the columns they need.
        Stored events with no incoming match are filtered out before the shuffle.
        """
        rank = struct(*DEDUP_ORDER_COLUMNS)
        incoming = materialize(to_silver(bronze).select(stored.columns))
        existing = bloom_prefilter(stored, incoming, EVENT_KEY).select(
            *EVENT_KEY,
            rank.alias("stored_rank"),
            struct("event_date", "event_type", "user_id").alias("replaced")
        )
        joined = incoming.join(existing, ["event_id", "run_id"], "left")
        upserts = joined.filter(
            col("stored_rank").isNull() | (rank > col("stored_rank"))
        )
        return cls(stored, materialize(upserts.select(*stored.columns, "replaced")))

    def new_rows(self) -> DataFrame:
        """Return the rows to upsert."""
        return self.changes.drop("replaced")

    def replaced_rows(self) -> DataFrame:
        """Return the event key, date, type and user of the stored rows being replaced."""
        return self.changes.filter(col("replaced").isNotNull()).select(
            *EVENT_KEY, "replaced.*"
        )

    def merged(self) -> DataFrame:
        """Return silver with the upserts applied."""
        return join_by_hash(
            self.stored, self.replaced_rows(), EVENT_KEY, "left_anti"
        ).unionByName(self.new_rows())

    def actions(self) -> DataFrame:
        """Return the `merge_action` of each changed event: inserted or updated."""
        action = when(col("replaced").isNull(), INSERTED).otherwise(UPDATED)
        return self.changes.select(*EVENT_KEY, action.alias("merge_action"))

    @cached_property
    def days(self) -> list[Partition]:
        """The (run_id, event_date) partitions in which an event is added, removed or updated."""
        days = (
            self._both_sides()
            .select(*RUN_DAY_KEY)
            .distinct()
            .select("run_id", col("event_date").cast("string"))
        )
        return sorted(tuple(day) for day in days.collect())

    @property
    def run_ids(self) -> list[str]:
        """The IDs of the runs affected by the merge."""
        return sorted({run_id for run_id, _ in self.days})

    def buyers(self) -> DataFrame:
        """Return the users, per run, with an added, removed or updated purchase."""
        return self._both_sides().filter(is_step(PURCHASE)).select(*USER_KEY).distinct()

    def _both_sides(self) -> DataFrame:
        old_rows = self.replaced_rows()
        return old_rows.unionByName(self.changes.select(old_rows.columns))

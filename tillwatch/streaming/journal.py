"""A journal of a stream's micro-batches, partitioned by date so later batches can read only the partitions they need."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros

from tillwatch.functions.times import to_micros
from tillwatch.sources.lake import Lake
from tillwatch.sources.table import PartitionedTable

_MICROS_PER_DAY = to_micros(timedelta(days=1))
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def record_batch(
    lake: Lake, name: str, batch: DataFrame, batch_id: int
) -> PartitionedTable:
    """Add a materialized `batch` to the named journal and return the table. A replay replaces its earlier rows."""
    batch = batch.withColumn("batch_id", lit(batch_id).cast("long"))
    journal = lake.table(f"{name}_journal", batch.schema.toDDL())
    journal.recover()
    previous_attempt = journal.read_partitions(journal.partitions_of(batch)).filter(
        col("batch_id") == batch_id
    )
    journal.change(
        batch,
        previous_attempt.select("batch_id", *journal.partition_columns).distinct(),
        ["batch_id"],
    )
    return journal


@dataclass(frozen=True)
class Reach:
    """Time ranges covered by a set of rows: one (run_id, start, end) per run and day, in epoch microseconds."""

    stretches: list[tuple[str, int, int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        start_column: str = "event_time",
        end_column: str = "event_time",
    ) -> "Reach":
        by_day = df.groupBy(
            "run_id", floor(unix_micros(start_column) / _MICROS_PER_DAY).alias("day")
        )
        return cls(
            by_day.agg(F.min(unix_micros(start_column)), F.max(unix_micros(end_column)))
            .drop("day")
            .collect()
        )

    def widened(self, margin: timedelta) -> "Reach":
        """Return a copy with each time range extended by `margin` at both ends."""
        return Reach(
            [
                (run_id, start - to_micros(margin), end + to_micros(margin))
                for run_id, start, end in self.stretches
            ]
        )

    @property
    def run_ids(self) -> set[str]:
        return {run_id for run_id, _, _ in self.stretches}

    def meets(self, start_column: str, end_column: str) -> Column:
        """Return a predicate for rows whose interval overlaps any time range. Scans use it to skip row groups."""

        def overlaps(run_id: str, start: int, end: int) -> Column:
            start, end = (timestamp_micros(lit(micros)) for micros in (start, end))
            return (
                (col("run_id") == run_id)
                & (col(start_column) <= end)
                & (col(end_column) >= start)
            )

        return reduce(
            or_, (overlaps(*time_range) for time_range in self.stretches), lit(False)
        )

    def read(self, table: PartitionedTable, time_column: str) -> DataFrame:
        """Read rows whose `time_column` is in any time range. The table must be partitioned by that column's date."""
        partitions = {
            (run_id, date.fromordinal(day).isoformat())
            for run_id, start, end in self.stretches
            for day in range(
                max(_EPOCH_ORDINAL + start // _MICROS_PER_DAY, 1),
                min(_EPOCH_ORDINAL + end // _MICROS_PER_DAY, date.max.toordinal()) + 1,
            )
        }
        return table.read_partitions(partitions).filter(
            self.meets(time_column, time_column)
        )

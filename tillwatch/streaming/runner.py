"""Helpers for starting streaming queries.

With `every` set to a trigger interval such as "1 minute", a query runs until it is stopped. Otherwise,
it processes all available data and terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import bind_to_session, with_sql_settings
from tillwatch.sources.scratch import scratch_scope

STATE_PARTITIONS_SETTING = "spark.tillwatch.statePartitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new and updated rows to `process_batch`.

    After a restart, the last batch may be replayed with the same ID, so `process_batch` must be idempotent.

    Every batch opens and commits every state partition, however small, so the default is one partition per core.
    Override it with `spark.tillwatch.statePartitions`. The count is fixed when the query first starts.
    These settings apply to a dedicated Spark session, so the query is not listed in `spark.streams`.
    `process_batch` is a regular batch workload and runs in the caller's session.
    """
    spark = stream.sparkSession
    state_settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_DEFAULTS.items()
    }
    state_settings[_SHUFFLE_PARTITIONS_SETTING] = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(bind_to_session(batch, spark), batch_id)

    writer = with_sql_settings(stream, state_settings).writeStream
    return start(
        writer.outputMode("update").foreachBatch(process_batch_with_cleanup),
        checkpoint,
        every,
    )

"""Helpers for temporarily overriding Spark session config and collecting task metrics."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

# Use many shuffle partitions and disable AQE coalescing, skew join splitting and broadcast joins,
# so that row distribution across tasks depends only on the query plan.
UNOPTIMISED_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillwatch.broadcastBytes": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass
class ReadMetrics:
    """Total input records scanned and shuffle records read per task."""

    scanned: int = 0
    tasks: list[int] = field(default_factory=list)

    @property
    def shuffled(self) -> int:
        return sum(self.tasks)

    @property
    def largest_task(self) -> int:
        return max(self.tasks)


@contextmanager
def measured(spark: SparkSession) -> Iterator[ReadMetrics]:
    """Yield read metrics for tasks that finish within the block, populated on exit from a temporary event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ReadMetrics()
    log_conf = jvm.org.apache.spark.SparkConf(False)
    log_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "work").read_bytes().splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics.scanned += task_metrics["Input Metrics"]["Records Read"]
                metrics.tasks.append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )

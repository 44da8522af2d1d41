"""Event topics: a Kafka topic, a Parquet directory that emulates one, or messages stored by another job.

All produce records with the `schemas.TOPIC_RECORDS` schema. The first two can also publish messages with the string
columns topic, message_key and message_value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tillwatch.events import EVENT_TOPIC
from tillwatch.operators.timeline import Timeline, accumulate
from tillwatch.sources import schemas
from tillwatch.sources.datasets import stream_parquet
from tillwatch.sources.files import HadoopFileSystem
from tillwatch.sources.scratch import materialize


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic",
        col("message_key").cast("binary").alias("key"),
        col("message_value").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    `records_per_task` splits a high-volume partition into multiple tasks, and `records_per_batch` limits the
    micro-batch size while the stream catches up.
    """

    servers: str
    name: str = EVENT_TOPIC
    starting_offsets: str = "latest"
    records_per_task: int = 1_000_000
    records_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. Offsets that have expired or were reset are skipped, not treated as errors."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": self.records_per_task,
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = self.records_per_batch
        return spark.readStream.load(format="kafka", **options).withColumnsRenamed(
            {
                "partition": "kafka_partition",
                "offset": "kafka_offset",
                "timestamp": "record_timestamp",
                "timestampType": "timestamp_type",
                "key": "record_key",
                "value": "record_value",
            }
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery and `acks=all`. The cleaning stage deduplicates them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        _to_kafka_records(messages).write.save(format="kafka", mode="append", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for replays and for running without a broker."""

    path: str
    files_per_batch: int | None = None
    partitions: int = 8

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly appended records."""
        return stream_parquet(
            spark, self.path, schemas.TOPIC_RECORDS, self.files_per_batch
        )

    def publish(self, messages: DataFrame) -> None:
        """Append messages with sequential offsets, hash-partitioned by key, or by value if the key is null."""
        partition = pmod(xxhash64(coalesce("key", "value")), lit(self.partitions)).cast(
            "int"
        )
        routing_columns = {
            "kafka_partition": partition,
            "sent": monotonically_increasing_id(),
        }
        partitioned = materialize(
            _to_kafka_records(messages).withColumns(routing_columns)
        ).withColumn("count", lit(1).cast("long"))
        numbered = accumulate(
            partitioned,
            Timeline(("topic", "kafka_partition"), ("sent",)),
            {"count": F.sum},
        )
        last_offset = lit(self._last_offsets(messages.sparkSession))[
            col("kafka_partition")
        ]
        records = numbered.select(
            "topic",
            "kafka_partition",
            (last_offset + col("count")).alias("kafka_offset"),
            date_trunc("millisecond", current_timestamp()).alias("record_timestamp"),
            lit(0).alias("timestamp_type"),
            col("key").alias("record_key"),
            col("value").alias("record_value"),
        )
        records.write.mode("append").parquet(self.path)

    def _last_offsets(self, spark: SparkSession) -> list[int]:
        max_offsets = {}
        if HadoopFileSystem(spark, self.path).exists(self.path):
            records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(self.path)
            max_offsets = dict(
                records.groupBy("kafka_partition").max("kafka_offset").collect()
            )
        return [max_offsets.get(partition, -1) for partition in range(self.partitions)]


@dataclass(frozen=True)
class StoredMessages:
    """Topic messages stored by another job with the `schemas.STORED_MESSAGES` schema."""

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly appended messages."""
        return stream_parquet(spark, self.path, schemas.STORED_MESSAGES).select(
            "topic",
            col("partition").alias("kafka_partition"),
            col("offset").alias("kafka_offset"),
            col("kafka_timestamp").alias("record_timestamp"),
            lit(0).alias("timestamp_type"),
            col("message_key").cast("binary").alias("record_key"),
            col("raw_json").cast("binary").alias("record_value"),
        )


Topic = KafkaTopic | FolderTopic | StoredMessages

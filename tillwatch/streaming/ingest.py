"""Streaming ingestion from the topic into bronze, and from bronze into silver and the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from tillwatch.cleaning.messages import to_bronze
from tillwatch.fraud.rules import DEFAULT_RULES, FraudRules
from tillwatch.plans.refresh import catch_up, merge_into_silver
from tillwatch.sources.lake import Lake, require_run_id
from tillwatch.sources.topics import Topic
from tillwatch.streaming.runner import start, start_foreach_batch


def start_ingest(
    lake: Lake, run_id: str, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Append every topic record to the run's bronze directory, exactly once.

    Each run has its own checkpoint, so a new run is not blocked by the offsets of an earlier one.
    """
    output_path = lake.bronze.landed.folder(require_run_id(run_id))
    writer = (
        to_bronze(topic.subscribe(lake.spark))
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return start(
        writer.outputMode("append"),
        lake.checkpoint(lake.bronze.landed.name, run_id),
        every,
    )


def summarize_ingest_progress(bronze: DataFrame) -> DataFrame:
    """Summarize bronze per Kafka partition. Row and distinct offset counts match unless the topic was re-created."""
    return bronze.groupBy("topic", "kafka_partition").agg(
        count("*").alias("stored_rows"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.sum(coalesce(octet_length("raw_json"), lit(0))).alias("payload_bytes"),
    )


def start_silver(
    lake: Lake, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of bronze rows into silver.

    The silver table is the only state, so corrections are applied no matter how late they arrive. Merging a batch
    is idempotent.
    """
    checkpoint = lake.checkpoint(lake.silver.name)
    return start_foreach_batch(
        bronze,
        lambda batch, _batch_id: merge_into_silver(lake, batch),
        checkpoint,
        every,
    )


def start_incremental_refresh(
    lake: Lake, run_id: str, every: str | None = None, rules: FraudRules = DEFAULT_RULES
) -> StreamingQuery:
    """Incrementally refresh silver and both marts for a run, reading only bronze files added since the last batch."""
    bronze = lake.bronze.stream(require_run_id(run_id))
    checkpoint = lake.checkpoint("catch_up", run_id)
    return start_foreach_batch(
        bronze, lambda batch, _batch_id: catch_up(lake, batch, rules), checkpoint, every
    )

"""Compaction of small ingested files into larger files partitioned by ingest date."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from tillwatch.events import RECORD_KEY
from tillwatch.functions.times import to_utc_date
from tillwatch.operators.joins import join_by_hash
from tillwatch.sources.lake import Lake


def compact_bronze(lake: Lake, run_ids: Sequence[str] | None = None) -> DataFrame:
    """Compact files landed since the last compaction, dropping exact duplicate rows, and return all compacted rows.

    New files are published only after verifying that they contain every record. Landed files are never modified
    or deleted, so ingestion can run concurrently and an interruption at any point causes no data loss.
    """
    bronze = lake.bronze
    run_ids = bronze.runs() if run_ids is None else run_ids
    backlog = {
        run_id: files
        for run_id in run_ids
        if (files := bronze.uncovered_files(run_id, bronze.generations(run_id)))
    }
    if backlog:
        generation = uuid4().hex
        landed = reduce(
            DataFrame.unionByName,
            (bronze.read_landed(run_id, files) for run_id, files in backlog.items()),
        )
        pending = _find_missing_rows(landed, bronze.read_compacted(list(backlog)))
        bronze.compacted.write(
            pending.distinct().withColumns(
                {
                    "generation": lit(generation),
                    "ingest_date": to_utc_date("kafka_timestamp"),
                }
            )
        )
        written = bronze.compacted.read(list(backlog)).filter(
            col("generation") == generation
        )
        if missing_count := _find_missing_rows(pending, written).count():
            raise RuntimeError(
                f"compaction would lose {missing_count} rows; the landed files stay in use"
            )
        for run_id, files in backlog.items():
            bronze.publish(run_id, generation, files)
    return bronze.read_compacted(run_ids)


def _find_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the `source` rows missing from `target`, matching on record key and payload hash."""
    content_hash = xxhash64("message_key", col("message_key").isNull(), "raw_json")
    hashed_source, target = (
        df.withColumn("content", content_hash) for df in (source, target)
    )
    return join_by_hash(
        hashed_source, target, [*RECORD_KEY, "content"], "left_anti"
    ).drop("content")


def summarise_storage(compacted: DataFrame) -> DataFrame:
    """Summarise record counts, payload bytes and offset ranges per run, ingest date and Kafka topic partition."""
    return compacted.groupBy("run_id", "ingest_date", "topic", "kafka_partition").agg(
        count("*").alias("record_count"),
        count_if(col("raw_json").isNull()).alias("null_payloads"),
        F.sum(coalesce(octet_length("raw_json"), lit(0))).alias("payload_bytes"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )

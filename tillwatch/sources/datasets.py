"""Readers for input tables. Each is a `<name>.parquet` file or directory in the data folder and contains all runs."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.files import HadoopFileSystem

# Default run ID that queries assign to topic records, which have none of their own.
TOPIC_RUN_ID = "20260410_01"

_SCHEMAS = {
    "topic_records": schemas.TOPIC_RECORDS,
    "raw_events": schemas.RAW_EVENTS,
    "clean_events": schemas.CLEAN_EVENTS,
    "purchase_labels": schemas.PURCHASE_LABELS,
    "run_catalog": schemas.RUN_CATALOG,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages for all runs."""
    return read_dataset(spark, data_dir, "raw_events")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned events for all runs."""
    return read_dataset(spark, data_dir, "clean_events")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_parquet(spark, dataset_path(data_dir, name), _SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Create a streaming DataFrame from a directory of incoming Parquet files or a single Parquet file."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

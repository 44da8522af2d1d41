"""Helpers for creating a Spark session, reading its configuration and applying isolated per-job overrides."""

from collections.abc import Mapping
from contextlib import suppress
from functools import lru_cache
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings applied to table writes, regardless of how the session was created.
WRITE_SETTINGS = {
    # Unlike the default INT96, this type has statistics for data skipping, and other engines read it as an instant.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "tillwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. The master and resources come from `settings` or spark-submit.

    Any other session also works, since results do not depend on the session time zone or ANSI mode.
    """
    defaults = {
        **WRITE_SETTINGS,
        "spark.sql.session.timeZone": "UTC",
        # Streaming and iterative jobs reuse more plans than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Capturing the Python call site of every column expression costs more than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def with_sql_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a sibling session that applies `settings` on top of its current SQL configuration.

    The caller's session is not modified, so other jobs sharing it are unaffected.
    """
    spark = df.sparkSession
    current_settings = spark.conf.getAll
    if settings.items() <= current_settings.items():
        return df
    return bind_to_session(
        df,
        _get_sibling_session(
            spark, frozenset({**current_settings, **settings}.items())
        ),
    )


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind `df` to another session in the same application through a global temporary view."""
    if df.sparkSession is spark:
        return df
    view_name = f"tillwatch_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=16)
def _get_sibling_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - session.conf.getAll.items():
        # Static configs cannot be set at runtime and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session

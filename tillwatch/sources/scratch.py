"""Scratch storage for intermediate results, in the shared folder configured by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import WRITE_SETTINGS, bind_to_session, with_sql_settings
from tillwatch.sources.files import HadoopFileSystem

LOW_DISK_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    # Without this, shuffle files remain on disk until garbage collection runs on the driver.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    if scope_dir := _scope_folder.get():
        return HadoopFileSystem(spark, scope_dir).new_folder(scope_dir, label)
    parent = _get_scratch_root(spark)
    return HadoopFileSystem(spark, parent).session_folder(parent, f"tillwatch-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on successful exit, so they don't accumulate in long-running jobs."""
    parent = _get_scratch_root(spark)
    with HadoopFileSystem(spark, parent).work_folder(
        parent, "tillwatch-scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `df` once, write it to shared storage as Parquet and read it back.

    This truncates lineage and tolerates executor loss. Unlike a checkpoint, the result supports
    column pruning and provides accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_low_disk(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `materialize`, but with zstd compression and eager shuffle file cleanup for disk-intensive steps."""
    return bind_to_session(
        materialize(with_sql_settings(df, LOW_DISK_SETTINGS), path), df.sparkSession
    )


def materialize_compacted(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like `materialize_low_disk`, but for highly selective steps that would otherwise write many small files.

    Rows are rebalanced by the first column, so the number of files scales with the output size.
    """
    return materialize_low_disk(df.hint("rebalance", df.columns[0]), path)

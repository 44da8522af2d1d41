"""Optimizer barrier for expensive expressions that should be evaluated only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown on it, e.g. to avoid repeated JSON parsing.

    Spark pushes a filter below a plain projection by inlining the expression once per reference. It cannot do so
    through a generator, so this uses one that yields exactly one row. Other filters are still pushed to the scan.
    """
    return df.withColumn(name, explode(array(expr)))

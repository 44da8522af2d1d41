"""Shared helpers for corpus operators: building the document key and joining results back to documents.

A corpus is a DataFrame with `doc_id` and `text`. Rows that are null-safe equal on both columns are the same document
and get the same result. Rows that share only the ID are different documents. Operators pass other columns through,
but overwrite any that have the same name as a result column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillwatch.operators.joins import fits_broadcast
from tillwatch.sources.scratch import materialize


def document_key() -> Column:
    """Build the `document` key column. It is never null and sorts by `doc_id`, with null IDs last."""
    id_missing = col("doc_id").isNull().alias("id_missing")
    return struct(id_missing, "doc_id", xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join `docs` to `results` on `key`, which defaults to the document key.

    The first column of `results` is the join key and must be unique. Small results are broadcast to avoid
    shuffling the texts. Larger ones require one shuffle of the texts.
    """
    key_col = get_unique_column_name(docs, "document")
    results = materialize(results).withColumnRenamed(results.columns[0], key_col)
    keyed_docs = docs.withColumn(key_col, document_key() if key is None else key)
    keyed_docs = keyed_docs.drop(
        *(column for column in results.columns if column != key_col)
    )
    return keyed_docs.join(
        broadcast(results) if fits_broadcast(results) else results, key_col, how
    ).drop(key_col)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns."""
    name = get_unique_column_name(docs, "result")
    nested = docs.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every element of an array."""
    return transform(array(value), func)[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seed` and `columns`."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)

"""Join helpers for long join keys, skewed keys, size-checked broadcasts and table diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwatch.operators.keys import KEY_HASH, is_hot_key, key_bucket, with_key_hash
from tillwatch.session import get_shuffle_partitions

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

BROADCAST_SETTING = "spark.tillwatch.broadcastBytes"
_BROADCAST_BYTES = 32 << 20
_BLOOM_FILTER_CELLS = 1 << 21


def join_by_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as `left.join(right, keys, how)`, with a key hash as the leading sort key for large inputs."""
    return (
        with_key_hash(left, keys)
        .join(with_key_hash(right, keys), [KEY_HASH, *keys], how)
        .drop(KEY_HASH)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Eagerly evaluate a DataFrame of narrow rows and mark it for broadcast if it has at most `max_rows` rows.

    A larger DataFrame is returned unchanged and uses a shuffle join. Spark cannot predict how small an
    aggregate will be, and would start shuffling the large side before the size is known.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's size, measured eagerly as JSON, is within `BROADCAST_SETTING`."""
    max_bytes = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, salting hot keys to spread them across all tasks.

    `how` is inner, left, left_semi or left_anti. The keys of `df` are counted eagerly, so they should be cheap to read.
    The salt is a hash of the row, which keeps task retries deterministic. Identical rows therefore share a partition.
    """
    _require_same_types(df, lookup_df, keys)
    num_salts = (
        when(is_hot_key(df, keys), get_shuffle_partitions(df.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64("*"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized `lookup_df`, using a broadcast join if it fits and `salted_join` otherwise."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(
        bloom_prefilter(df, lookup_df, keys) if how in ("inner", "left_semi") else df,
        lookup_df,
        keys,
        how,
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df`, without shuffling it, to the rows whose keys occur in `lookup_df`, plus a few false positives.

    Broadcasts a Bloom filter of the keys in `lookup_df`, using at most `_BLOOM_FILTER_CELLS` longs. The false
    positive rate is about 1% at ten million keys and increases beyond that.
    """
    _require_same_types(df, lookup_df, keys)
    cell = key_bucket(keys, _BLOOM_FILTER_CELLS)
    hash_sql = f"xxhash64(1, {', '.join(keys)})"
    mask = expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(4)
        )
    )
    bloom_df = lookup_df.groupBy(cell.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom_df),
        (cell == col("_cell")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    left_types, right_types = (
        [df.schema[key].dataType.simpleString() for key in keys] for df in (left, right)
    )
    if left_types != right_types:
        raise TypeError(
            f"keys of the types {left_types} and {right_types} would not hash alike; cast one side"
        )


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that differ between two snapshots, with a `change_type` of inserted, updated or deleted.

    Deleted rows carry their old values; inserted and updated rows carry their new values. The comparison is
    null-safe and excludes the columns in `ignore`.
    """
    value_columns = [column for column in new_df.columns if column not in keys]
    compare_columns = [column for column in value_columns if column not in ignore]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*value_columns).alias(name))

    old_row, new_row = col("_old"), col("_new")
    is_unchanged = struct(
        *(old_row[column].alias(column) for column in compare_columns)
    ).eqNullSafe(struct(*(new_row[column].alias(column) for column in compare_columns)))
    change_type = (
        when(old_row.isNull(), INSERTED)
        .when(new_row.isNull(), DELETED)
        .when(~is_unchanged, UPDATED)
    )
    return (
        join_by_hash(
            pack_values(old_df, "_old"), pack_values(new_df, "_new"), keys, "full"
        )
        .select(
            *keys,
            change_type.alias("change_type"),
            coalesce(new_row, old_row).alias("_row"),
        )
        .filter(col("change_type").isNotNull())
        .select(*keys, "change_type", "_row.*")
    )

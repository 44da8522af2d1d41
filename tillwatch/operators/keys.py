"""Key hashing utilities for faster sorting and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from tillwatch.session import get_shuffle_partitions

KEY_HASH = "_hash"
_MAX_BUCKETS = 1 << 16


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `KEY_HASH` column to use as the leading sort column wherever Spark sorts by `keys`.

    Sorting is fast when the eight-byte prefix of the first column distinguishes rows. Run IDs and user IDs
    have common prefixes, so without the hash nearly every comparison would fall back to the full key.
    """
    return df.withColumn(KEY_HASH, xxhash64(*keys))


def key_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the key's hash bucket ID, from 0 to `num_buckets` - 1."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key frequent enough to cause a straggler task, with few false positives.

    Eagerly counts rows in a fixed number of hash buckets. A bucket is hot if it has more than a quarter
    of an average task's rows and more than twice the rows of an average bucket.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = min(_MAX_BUCKETS, 256 * num_partitions)
    bucket = key_bucket(keys, num_buckets)
    max_hot_buckets = min(4 * num_partitions, num_buckets // 2)
    # The rollup adds a grand total row with a null bucket.
    bucket_sizes = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .rollup("bucket")
        .agg(F.sum("count").alias("size"))
    )
    top_buckets = dict(bucket_sizes.orderBy(desc("size")).take(max_hot_buckets + 1))
    total_rows = top_buckets.pop(None, 0)
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in top_buckets.items()
            if size * max_hot_buckets > total_rows
        ]
    )

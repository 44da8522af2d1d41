"""Exact quantiles for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from tillwatch.operators.joins import broadcast_if_small

# Bins are logarithmic, so even the full range of doubles needs at most about 1.5 million bins per group.
_BINS_PER_FACTOR_E = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile per group as the value at position ceil(n * probability) in ascending order.

    A histogram locates the narrow bin containing each position, and only the distinct values in those bins are
    sorted. `df` is read twice and must have no nulls in `value_col`.
    """
    value = col(value_col)
    binned = df.withColumn(
        "bin", floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_FACTOR_E)
    )

    group_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
    )
    positions_in_bin = [
        struct(
            lit(name).alias("quantile"),
            (_quantile_position(col("total"), probability) - col("below")).alias(
                "place"
            ),
        )
        for name, probability in quantiles.items()
    ]
    target_bins = (
        histogram.select(*keys, "bin", "count", inline(array(*positions_in_bin)))
        .filter(col("place").between(1, col("count")))
        .drop("count")
    )

    candidates = binned.join(broadcast_if_small(target_bins), [*keys, "bin"]).groupBy(
        *keys, "quantile", "place", value_col
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "quantile").orderBy(value_col)
    )
    return (
        candidates.count()
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("place"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("quantile") == name, value)).alias(name)
                for name in quantiles
            )
        )
    )


def _quantile_position(total: Column, probability: Fraction) -> Column:
    return ceil(total * probability.numerator / probability.denominator)

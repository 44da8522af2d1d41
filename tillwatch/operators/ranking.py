"""Top-N and latest-date selection per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, map_from_arrays, try_element_at

from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "row_position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position_col`.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= n)


def top_n_by_dense_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return rows with the `n` highest distinct `score_cols` combinations per group, dense-ranked in `rank_col`.

    Ranks distinct scores rather than rows, so any number of tied rows stays distributed across tasks.
    `df` is eagerly materialized so that it is computed only once.
    """
    df = materialize(df)
    dense_rank = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(*map(desc, score_cols))
    )
    top_scores = (
        df.select(*keys, *score_cols)
        .distinct()
        .withColumn(rank_col, dense_rank)
        .filter(col(rank_col) <= n)
    )
    return df.join(broadcast_if_small(top_scores), [*keys, *score_cols])


def get_latest_dates(df: DataFrame) -> DataFrame:
    """Return the latest event_date for each run."""
    return df.groupBy("run_id").agg(F.max("event_date").alias("event_date"))


def is_latest_date(df: DataFrame) -> Column:
    """Return a predicate matching each run's latest event_date in `df`.

    Eagerly collects one date per run and inlines the dates as literals, so a scan can prune
    the partitions and row groups of all other dates.
    """
    latest_dates = dict(get_latest_dates(df).collect())
    return col("event_date").isin(list(latest_dates.values())) & (
        col("event_date") == lookup_run_value(latest_dates)
    )


def lookup_run_value(values_by_run: Mapping[str, object]) -> Column:
    """Look up the value for each row's run_id, returning null if there is none."""
    if not values_by_run:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(values_by_run)), lit(list(values_by_run.values()))),
        col("run_id"),
    )


def collect_run_ids(df: DataFrame) -> list[str]:
    """Collect the distinct run IDs in `df` as a sorted list."""
    return sorted(row.run_id for row in df.select("run_id").distinct().collect())

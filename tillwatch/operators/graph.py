"""Connected components and shortest-path distances, implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates the query plan and limits recomputation after an
executor loss to one iteration. High-degree nodes are handled by partial aggregation and adaptive skew joins.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.operators.keys import key_bucket
from tillwatch.sources.scratch import materialize, create_scratch_folder

_EDGES_PER_FILE = 250_000
_ROWS_PER_BUCKET = 500_000
_MIN_BUCKETS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node of its `component`.

    Self-loops are ignored. Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each iteration
    maps every node to the node with the smallest hash within two hops. A star contracts in one iteration, and
    even long paths are expected to take a logarithmic number of iterations on a shrinking graph.
    """
    mappings = []
    edges = materialize(_normalise_edges(edges))
    while num_edges := edges.count():
        # The graph shrinks quickly, so scale the file count to avoid thousands of small files in later iterations.
        num_files = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            num_edges // _EDGES_PER_FILE,
        )
        mapping = _compute_contraction_mapping(edges, len(mappings), num_files)
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "target"), endpoint)
                .withColumn(endpoint, col("target"))
                .drop("target")
            )
        edges = materialize(_normalise_edges(edges).coalesce(num_files))
    if not mappings:
        return edges.toDF("node", "component")

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = mapping.join(roots.toDF("target", "root"), "target", "left")
        roots = joined_df.select("node", coalesce("root", "target").alias("target"))
    roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return salted_join(roots, component_ids, ["target"]).select("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _compute_contraction_mapping(
    edges: DataFrame, seed: int, num_files: int
) -> DataFrame:
    priorities = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("target")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*priorities).alias("offer")
    )
    # Materialize this side first: Spark only splits a skewed join key when both sides come directly from a shuffle.
    one_hop_minima = materialize(
        candidates.groupBy("node")
        .agg(F.min("offer"))
        .toDF("neighbour", "offer")
        .coalesce(num_files)
    )
    neighbours = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    mapping = (
        neighbours.join(one_hop_minima, "neighbour")
        .groupBy("node")
        .agg(F.min("offer")["target"].alias("target"))
    )
    return materialize(mapping.coalesce(num_files))


def find_nearest_sources(
    memberships: DataFrame, group_keys: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and distance in `hops`. Ties go to the smallest source.

    Nodes are one hop apart if they share the same `group_keys` values in `memberships`. The breadth-first search
    alternates between nodes and groups, so large groups are never expanded into all node pairs. It runs one iteration
    per hop, reads only the membership buckets that contain the frontier, and visits each group once.
    """
    spark = memberships.sparkSession
    group_keys = list(group_keys)
    scratch_dir = create_scratch_folder(spark, "distances")
    memberships = materialize(memberships.select(*group_keys, "node"))
    lookup_groups = _build_bucketed_join(memberships, ["node"])
    lookup_members = _build_bucketed_join(memberships, group_keys)
    frontier = materialize(
        sources.select("node", col("node").alias("source")).distinct(),
        f"{scratch_dir}/hops=0",
    )
    previous_frontier = frontier.limit(0)
    frontier_groups = memberships.limit(0)
    min_source = F.min("source").alias("source")
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        # The graph is undirected, so a revisited group can only come from the previous iteration, and a revisited
        # node from one of the last two layers.
        frontier_groups = materialize(
            lookup_groups(frontier)
            .groupBy(group_keys)
            .agg(min_source)
            .join(frontier_groups, group_keys, "left_anti")
        )
        next_frontier = (
            lookup_members(frontier_groups)
            .groupBy("node")
            .agg(min_source)
            .join(frontier.union(previous_frontier), "node", "left_anti")
        )
        previous_frontier = frontier
        frontier = materialize(next_frontier, f"{scratch_dir}/hops={hops}")
    layers = spark.read.schema(frontier.withColumn("hops", lit(0)).schema).parquet(
        scratch_dir
    )
    return layers.select("node", "hops", "source")


def _build_bucketed_join(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Write `df` partitioned by a hash bucket of `keys` and return a function that joins to it with partition pruning."""
    spark = df.sparkSession
    bucket = key_bucket(keys, max(_MIN_BUCKETS, df.count() // _ROWS_PER_BUCKET))
    path = f"{create_scratch_folder(spark, 'buckets')}/rows"
    bucketed_df = df.withColumn("_bucket", bucket)
    bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
    stored_df = spark.read.schema(bucketed_df.schema).parquet(path)

    def join(lookup_df: DataFrame) -> DataFrame:
        bucket_ids = [
            bucket_id for (bucket_id,) in lookup_df.select(bucket).distinct().collect()
        ]
        return lookup_join(
            stored_df.filter(col("_bucket").isin(bucket_ids)).drop("_bucket"),
            lookup_df,
            keys,
        )

    return join

"""Near-duplicate detection for embeddings, using HNSW indexes over shards of bounded size.

Exact duplicates are merged first. Each label's remaining vectors are hash-partitioned into shards, and an HNSW graph
is built and materialized per shard. Every vector then queries every shard of its label, with one task per shard pair.
A task widens its beam until it meets the recall target, verifies cosine similarities in double precision, and returns
link counts and a spanning forest instead of pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.disjoint_sets import DisjointSets
from tillwatch.llm.hnsw import SmallWorld
from tillwatch.operators.graph import connected_components
from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.sources.scratch import materialize

# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_MARGIN = 1e-4
_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Indexing and recall check settings. A task holds two shards, so lower `shard_rows` for very high dimensions."""

    shard_rows: int = 50_000
    degree: int = 12
    build_beam: int = 32
    first_beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.99
    seed: int = 0


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Cluster near-duplicate `vectors` (`vec_id`, `embedding`, `label`) into connected components.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` and `kept`. Two vectors are linked if they
    have the same label and dimension and a cosine similarity of at least `min_cosine`. `component_id` is the smallest
    ID in the component, and `kept` is true if it equals the row's `vec_id`.

    Vectors that are unlabelled, null or zero, or contain null or non-finite values, are never linked. Every row
    counts as a vector, even with a duplicate or null ID; a null ID is kept only if its component has no other ID.
    """
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), "label", embedding)) for seed in (0, 1))
    )
    vectors = vectors.select(
        "vec_id", "embedding", "label", when(is_valid, digest).alias("node")
    )

    id_to_node = materialize(vectors.select("vec_id", "node"))
    space = struct("label", F.size(embedding).alias("length")).alias("space")
    nodes = (
        vectors.filter(is_valid)
        .groupBy("node", space, "embedding")
        .agg(count("*").alias("copies"))
    )
    matches = materialize(
        query_shards(index_shards(materialize(nodes), settings), min_cosine, settings)
    )

    components = connected_components(matches.select("node", "root").toDF("a", "b"))
    min_ids = (
        id_to_node.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"))
    )
    node_stats = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .join(min_ids, "node")
    )
    node_stats = node_stats.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    node_stats = materialize(node_stats)
    component_ids = node_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    valid_rows = salted_join(
        id_to_node.filter("node IS NOT NULL"),
        salted_join(node_stats, component_ids, ["component"]),
        ["node"],
    )
    invalid_rows = id_to_node.filter("node IS NULL").select("vec_id", lit(0), "vec_id")
    clusters = valid_rows.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def index_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Shard the `nodes` of each `space` and materialize an HNSW index per shard.

    Adds `shard`, `shards` (the shard count), `position` and `links` (the node's neighbors on each layer).
    """
    shard_counts = nodes.groupBy("space").agg(
        ceil(count("*") / settings.shard_rows).alias("shards")
    )
    sharded = lookup_join(nodes, materialize(shard_counts), ["space"]).withColumn(
        "shard", pmod(xxhash64("node"), "shards")
    )

    def build_index(shard: pa.Table) -> pa.Table:
        # Node IDs are hashes, so sorting by them gives the random insertion order that the graph needs.
        shard = shard.sort_by("node")
        layers = SmallWorld.build(
            _to_unit_vectors(shard), settings.degree, settings.build_beam
        ).layers
        links = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(shard))
        ]
        shard = shard.append_column("position", pa.array(np.arange(len(shard))))
        return shard.append_column(
            "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
        )

    index_cols = {
        "position": lit(None).cast("long"),
        "links": lit(None).cast("array<array<int>>"),
    }
    return materialize(
        sharded.groupBy("space", "shard").applyInArrow(
            build_index, sharded.withColumns(index_cols).schema
        )
    )


def query_shards(
    index: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Query each `node` against every shard of its space, returning its `links` count and union-find `root` in each."""

    def link_shard_pair(table: pa.Table) -> pa.Table:
        return _ShardPair(table, min_cosine, settings).link()

    paired = index.withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
    paired = paired.withColumn(
        "pair", least("shard", "other") * col("shards") + greatest("shard", "other")
    )
    return paired.groupBy("space", "pair").applyInArrow(
        link_shard_pair, "node string, links long, root string"
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpack_graph_layers(links: pa.ChunkedArray) -> list[np.ndarray]:
    level_counts = pc.list_value_length(links).to_numpy()
    layer_sizes = (
        np.count_nonzero(level_counts > level) for level in range(level_counts[0])
    )
    return [
        pc.list_flatten(pc.list_element(links[:size], level))
        .to_numpy()
        .reshape(size, -1)
        for level, size in enumerate(layer_sizes)
    ]


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, min_cosine: float, settings: GraphSettings
) -> int | None:
    """Double the beam width until recall against brute force meets the target. Return None if a full scan is needed.

    Sampled queries rarely have a near-duplicate to miss, so the check adds an equal number of synthetic queries:
    shard vectors rotated in a random direction until their similarity to the original is just above `min_cosine`.
    """
    rng = np.random.default_rng(settings.seed)
    samples = rng.choice(graph.vectors, settings.audit_queries)
    orthogonal = rng.normal(size=samples.shape)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_MARGIN
    )
    angle = np.arccos(min(1.0, min_cosine + _ROUNDING_MARGIN))
    probes = np.vstack(
        [
            rng.choice(queries, len(samples)),
            samples * np.cos(angle) + orthogonal * np.sin(angle),
        ]
    )

    # The upper bound excludes self-matches, which would inflate recall for queries from the same shard.
    def count_links(cosines: np.ndarray) -> np.ndarray:
        return np.count_nonzero((cosines >= min_cosine) & (cosines < 1 - 1e-6), axis=-1)

    expected = np.array(
        [count_links(graph.vectors @ probe) for probe in probes.astype(np.float32)]
    )
    beam_width = settings.first_beam
    while beam_width < len(graph.vectors):
        _, cosines = graph.search(probes, beam_width)
        unsaturated = cosines[:, -1] < min_cosine - _ROUNDING_MARGIN
        if (
            count_links(cosines)[unsaturated].sum()
            >= settings.min_recall * expected[unsaturated].sum()
        ):
            return beam_width
        beam_width *= 2
    return None


class _ShardPair:
    """Finds links between two shards or within one. Row indices span both shards, and each link is counted once."""

    def __init__(self, rows: pa.Table, min_cosine: float, settings: GraphSettings):
        self.rows = rows.sort_by([("shard", "ascending"), ("position", "ascending")])
        self.min_cosine = min_cosine
        self.settings = settings
        self.vectors, self.copies = (
            _to_unit_vectors(self.rows),
            self.rows["copies"].to_numpy(),
        )
        self.shards = np.split(
            np.arange(len(rows)),
            np.flatnonzero(np.diff(self.rows["shard"].to_numpy())) + 1,
        )
        self.links = (self.copies - 1) * (len(self.shards) == 1)
        self.sets = DisjointSets(len(rows))
        self.crowded = np.zeros(len(rows), bool)

    def link(self) -> pa.Table:
        directions = list(zip(self.shards, reversed(self.shards)))
        pairs = np.unique(
            np.vstack(
                [self._search(queries, targets) for queries, targets in directions]
            ),
            axis=0,
        )
        self._count(*pairs[~self.crowded[pairs].any(axis=1)].T)
        for queries, targets in directions:
            self._scan(queries[self.crowded[queries]], targets)
        nodes = self.rows["node"]
        return pa.table(
            {"node": nodes, "links": self.links, "root": nodes.take(self.sets.root)}
        )

    def _search(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Search the graph and return the verified pairs.

        A query whose beam is saturated with matches may have more, so it is flagged in `crowded` for a full scan.
        """
        graph = SmallWorld(
            self.vectors[targets],
            _unpack_graph_layers(self.rows["links"].take(targets)),
        )
        beam_width = tune_beam_width(
            graph, self.vectors[queries], self.min_cosine, self.settings
        )
        if beam_width is None:
            self.crowded[queries] = True
            return np.zeros((0, 2), np.int64)
        pairs = []
        for block in _split_into_blocks(queries, beam_width * self.vectors.shape[1]):
            neighbors, cosines = graph.search(self.vectors[block], beam_width)
            is_candidate = cosines >= self.min_cosine - _ROUNDING_MARGIN
            self.crowded[block] = is_candidate[:, -1]
            left = block[np.nonzero(is_candidate)[0]]
            right = targets[neighbors[is_candidate]]
            verified = (
                (self.vectors[left] * self.vectors[right]).sum(axis=1)
                >= self.min_cosine
            ) & (left != right)
            pairs.append(np.sort(np.column_stack([left, right])[verified], axis=1))
        return np.vstack(pairs)

    def _scan(self, queries: np.ndarray, targets: np.ndarray) -> None:
        """Scan the whole shard for `crowded` queries. If both vectors are flagged, the lower index counts the link."""
        vectors = self.vectors[targets]
        saturated = self.crowded[targets]
        for block in _split_into_blocks(queries, len(targets)):
            linked = (self.vectors[block] @ vectors.T >= self.min_cosine) & (
                ~saturated | (block[:, None] < targets)
            )
            left, right = np.nonzero(linked)
            self._count(block[left], targets[right])

    def _count(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        self.sets.union(left, right)


def _split_into_blocks(rows: np.ndarray, cells_per_row: int) -> list[np.ndarray]:
    block_size = max(1, _BLOCK_CELLS // cells_per_row)
    return [
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    ]

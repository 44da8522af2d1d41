"""A hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Insertions and searches run in batches of a few hundred vectors so that each hop is vectorised with NumPy.
"""

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256


class SmallWorld:
    """An HNSW graph over unit `vectors`, which must be in random order.

    `layers[level][node]` lists the node's neighbours, padded with `NO_NODE`. Level 0 contains all nodes and each
    higher level is a prefix of the one below, so node 0 is the entry point for every search.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph with `degree` edges per inserted vector, allowing twice as many on level 0."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        layers = [
            np.full((size, degree * (1 + (not level))), NO_NODE, np.int32)
            for level, size in enumerate(layer_sizes)
        ]
        graph, num_inserted = cls(vectors, layers), 1
        for level in reversed(range(len(layer_sizes))):
            while num_inserted < layer_sizes[level]:
                end = min(
                    layer_sizes[level], num_inserted + min(_BATCH_SIZE, num_inserted)
                )
                graph._insert(np.arange(num_inserted, end), level, degree, beam)
                num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam` nodes found per unit query, nearest first, and their float32 cosine similarities."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            results.append(self._search_layer(batch, self._descend(batch, 0), 0, beam))
        nodes, scores = zip(*results)
        return np.concatenate(nodes), np.concatenate(scores)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above `level` and return each query's entry point for that level."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = self._search_layer(queries, entry_points, upper_level, 1)[0][
                :, 0
            ]
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        adjacency = self.layers[level]
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        scores = self._cosines(queries, nodes)
        pending = nodes != NO_NODE
        # The extra last column is a sentinel slot indexed by NO_NODE (-1).
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        active = np.arange(len(queries))
        visited[active, entry_points] = visited[:, NO_NODE] = True

        while len(active := active[pending[active].any(axis=1)]):
            best_idx = pending[active].argmax(axis=1)
            pending[active, best_idx] = False
            neighbours = adjacency[nodes[active, best_idx]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            candidates = (
                neighbours,
                self._cosines(queries[active], neighbours),
                neighbours != NO_NODE,
            )
            merged = [
                np.hstack([current[active], new])
                for current, new in zip((nodes, scores, pending), candidates)
            ]
            order = np.argsort(-merged[1], axis=1, kind="stable")[:, :beam]
            nodes[active], scores[active], pending[active] = (
                np.take_along_axis(array, order, 1) for array in merged
            )
        return nodes, scores

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.einsum(
            "qnd,qd->qn", self.vectors.take(nodes, axis=0), queries
        )
        return np.where(nodes == NO_NODE, np.float32(-np.inf), dot_products)

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        vectors = self.vectors[new_nodes]
        # Nodes in the same batch are not yet reachable through the graph, so add them as candidates directly.
        batch_neighbours = new_nodes[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, : degree + 1]
        ]
        batch_neighbours[batch_neighbours == new_nodes[:, None]] = NO_NODE
        entry_points = self._descend(vectors, top_level)
        for level in range(top_level, -1, -1):
            candidates, _ = self._search_layer(vectors, entry_points, level, beam)
            entry_points = candidates[:, 0]
            neighbours = self._spread(
                new_nodes, np.hstack([candidates, batch_neighbours]), degree
            )
            self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(self.layers[level], new_nodes, neighbours)

    def _link_back(
        self, adjacency: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges from `neighbours` to `new_nodes`, pruning lists that exceed the maximum degree."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.lexsort((columns, neighbours[rows, columns]))
        sources = new_nodes[rows[order]]
        targets = neighbours[rows, columns][order]
        nodes, first_idx, inverse_idx = np.unique(
            targets, return_index=True, return_inverse=True
        )
        rank = np.arange(len(targets)) - first_idx[inverse_idx]
        max_degree = adjacency.shape[1]
        candidates = np.full((len(nodes), rank.max() + 1), NO_NODE, np.int32)
        candidates[inverse_idx, rank] = sources

        merged = -np.sort(
            -np.hstack([adjacency[nodes], candidates[:, :max_degree]]), axis=1
        )
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = NO_NODE
        merged = -np.sort(-merged, axis=1)
        adjacency[nodes] = merged[:, :max_degree]
        degrees = (merged != NO_NODE).sum(axis=1)
        rows_to_prune = np.argsort(degrees)[np.count_nonzero(degrees <= max_degree) :]
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            batch = rows_to_prune[start : start + _BATCH_SIZE]
            adjacency[nodes[batch]] = self._spread(
                nodes[batch], merged[batch, : degrees[batch].max()], max_degree
            )

    def _spread(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select the `k` nearest candidates, preferring those closer to the node than to any already selected."""
        scores = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        dominated = candidates == NO_NODE
        for column in range(candidates.shape[1] - 1):
            dominated[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~dominated[:, column, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(dominated, axis=1, kind="stable")[:, :k], 1
        )

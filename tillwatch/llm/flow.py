"""Per-source token quotas, and a min-cost flow solver that fills them when sources overlap.

The network has one node per source and per membership pattern, so its size depends on the mix configuration
rather than the corpus size. Tokens flow from a pattern to any of its sources. Each pattern has an increasing
marginal cost, so repetition is spread as evenly as the overlaps allow.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Segments per epoch in the piecewise-linear approximation of a pattern's cost, size * epochs**2.
PIECES_PER_EPOCH = 16


def allocate_token_budget(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = dict.fromkeys(source_sizes, 0.0)
    weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights.values())
    for source in sorted(
        weights, key=lambda source: source_sizes[source] / weights[source]
    ):
        target = min(
            remaining_budget * weights[source] / remaining_weight,
            max_epochs * source_sizes[source],
        )
        targets[source] = float(target)
        remaining_budget -= target
        remaining_weight -= weights[source]
    return targets


def route_tokens(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute how many tokens each pattern supplies to each of its sources, as a min-cost max-flow.

    Uses successive shortest paths. Only edges into patterns have a cost, so a path's cost is that of its first edge.
    Shortest paths are therefore found by adding the capacity segments of all patterns in order of increasing cost.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in pattern_sizes}
    unmet_demand = defaultdict(int, quotas)
    patterns_by_source = defaultdict(list)
    for pattern in pattern_sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    # A pattern with no path to an unfilled quota never regains one, nor does any pattern reachable from it.
    pruned: set[Pattern] = set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward edges in order. Each later pattern diverts flow from the previous edge's source."""
        paths = {start: []}
        visited_sources = set()
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                path = [*paths[pattern], (pattern, source)]
                if unmet_demand[source]:
                    return path
                if source not in visited_sources:
                    visited_sources.add(source)
                    for neighbour in patterns_by_source[source]:
                        if (
                            flows[neighbour][source]
                            and neighbour not in paths
                            and neighbour not in pruned
                        ):
                            paths[neighbour] = path
                            queue.append(neighbour)
        pruned.update(paths)
        return []

    for segment in range(1, max_epochs * PIECES_PER_EPOCH + 1):
        for start, size in pattern_sizes.items():
            residual = size * segment // PIECES_PER_EPOCH - sum(flows[start].values())
            while (
                residual
                and start not in pruned
                and (path := find_augmenting_path(start))
            ):
                reverse_edges = [
                    (pattern, source)
                    for (_, source), (pattern, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    residual,
                    unmet_demand[path[-1][1]],
                    *(flows[pattern][source] for pattern, source in reverse_edges),
                )
                for pattern, source in path:
                    flows[pattern][source] += bottleneck
                for pattern, source in reverse_edges:
                    flows[pattern][source] -= bottleneck
                unmet_demand[path[-1][1]] -= bottleneck
                residual -= bottleneck
    return flows

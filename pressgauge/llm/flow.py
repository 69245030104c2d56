"""Min-cost flow from membership patterns to source quotas, for one group of overlapping sources."""

from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise
from math import inf

# Segments per epoch in the piecewise-linear convex cost. A pattern's cost per word increases after each segment.
STEPS_PER_EPOCH = 16

# Word counts below this tolerance are treated as rounding errors.
FLOW_TOLERANCE = 1e-6

# Nodes are numbered in order: sink, sources, patterns. Each maps its neighbours to residual capacities in words.
SINK = 0
ResidualGraph = list[dict[int, float]]


def solve_word_flow(
    sizes: Mapping[Hashable, float],
    members: Mapping[Hashable, Sequence[Hashable]],
    quotas: Mapping[Hashable, float],
    max_epochs: int,
) -> dict[tuple[Hashable, Hashable], float]:
    """Return the word count for each (pattern, source) in the maximum flow that minimises document repetition.

    A pattern of ``sizes[pattern]`` words can supply any source in its ``members``, for up to ``max_epochs`` epochs in
    total. Only drawing from a pattern has a cost, so successive shortest paths reduces to opening the arcs of each cost
    in turn and augmenting with a maximum flow. This may reassign a shared pattern to another source. The maximum flow
    is computed with blocking flows (Dinitz, 1970), so one search of the network covers all patterns.
    """
    source_nodes = {source: node for node, source in enumerate(quotas, SINK + 1)}
    patterns = dict(enumerate(sizes, SINK + 1 + len(source_nodes)))
    residual: ResidualGraph = [{} for _ in range(1 + len(source_nodes) + len(patterns))]
    for source, node in source_nodes.items():
        residual[node][SINK], residual[SINK][node] = quotas[source], 0.0
    for node, pattern in patterns.items():
        for source in members[pattern]:
            (
                residual[node][source_nodes[source]],
                residual[source_nodes[source]][node],
            ) = (inf, 0.0)

    for _ in range(max_epochs * STEPS_PER_EPOCH):
        supplies = {
            node: sizes[pattern] / STEPS_PER_EPOCH for node, pattern in patterns.items()
        }
        while supplies:
            supplies = _push_blocking_flow(residual, supplies)
    arcs = (
        (node, pattern, source)
        for node, pattern in patterns.items()
        for source in members[pattern]
    )
    flows = {
        (pattern, source): residual[source_nodes[source]][node]
        for node, pattern, source in arcs
    }
    return {arc: flow for arc, flow in flows.items() if flow > FLOW_TOLERANCE}


def _push_blocking_flow(
    residual: ResidualGraph, supplies: dict[int, float]
) -> dict[int, float]:
    """Saturate all shortest paths to the sink and return the remaining supply of the nodes that could reach it."""
    level_graph = _build_level_graph(residual)
    remaining = {}
    for start, supply in supplies.items():
        path = [start] if start in level_graph else []
        while path and supply > FLOW_TOLERANCE:
            heads = level_graph[path[-1]]
            if path[-1] == SINK:
                bottleneck = min(
                    supply, *[residual[tail][head] for tail, head in pairwise(path)]
                )
                for tail, head in pairwise(path):
                    residual[tail][head] -= bottleneck
                    residual[head][tail] += bottleneck
                supply, path = supply - bottleneck, [start]
            elif not heads:
                path.pop()
            elif residual[path[-1]][heads[-1]] > FLOW_TOLERANCE and (
                heads[-1] == SINK or level_graph[heads[-1]]
            ):
                path.append(heads[-1])
            else:
                heads.pop()
        if supply > FLOW_TOLERANCE and start in level_graph:
            remaining[start] = supply
    return remaining


def _build_level_graph(residual: ResidualGraph) -> dict[int, list[int]]:
    """Map each node that can reach the sink to its neighbours that are one step closer to the sink."""
    level_graph, level = {}, {SINK: []}
    while level:
        level_graph |= level
        previous_level, level = level, {}
        for head in previous_level:
            for tail in residual[head]:
                if tail not in level_graph and residual[tail][head] > FLOW_TOLERANCE:
                    level.setdefault(tail, []).append(head)
    return level_graph

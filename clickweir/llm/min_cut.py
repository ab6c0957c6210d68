"""Exact binary labelling using a minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes that forms the source side of a minimum cut.

    A positive terminal weight is a node's capacity from the source (the cost of excluding it), and a negative
    one gives its capacity to the sink (the cost of including it). Cutting an edge ``(node, node, capacity)``
    costs its capacity. Flow is augmented along shortest paths until the sink is unreachable from the source.
    """
    excess = list(terminal_weights)
    residual = [defaultdict(int) for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents, deficit_nodes = dict.fromkeys(queue), []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (deficit_nodes if excess[neighbour] < 0 else queue).append(
                        neighbour
                    )
        if not deficit_nodes:
            return set(queue)
        for deficit_node in deficit_nodes:
            _augment(deficit_node, parents, excess, residual)


def _augment(
    deficit_node: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict],
) -> None:
    path = []
    node = deficit_node
    flow = -excess[deficit_node]
    while flow and (parent := parents[node]) is not None:
        flow = min(flow, residual[parent][node])
        path.append((parent, node))
        node = parent
    if flow and (flow := min(flow, excess[node])):
        excess[node] -= flow
        excess[deficit_node] += flow
        for parent, child in path:
            residual[parent][child] -= flow
            residual[child][parent] += flow

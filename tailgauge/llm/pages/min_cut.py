"""Minimum s-t cut for graphs in which every node is connected to either the source or the sink."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one an edge from the node to
    the sink. `edges` holds undirected (node, node, capacity) tuples. Flow is augmented along shortest paths. A node
    that cannot reach the sink will never reach it again, so later searches skip it.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment(node, parents, excess, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment(
    end: int, parents: dict[int, int], excess: list[int], residual: list[dict[int, int]]
) -> None:
    path_edges, start = [], end
    while parents[start] != start:
        path_edges.append((parents[start], start))
        start = parents[start]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path_edges))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path_edges:
        residual[a][b] -= flow
        residual[b][a] += flow

"""Brute-force connected components using all-pairs comparison."""

from collections.abc import Callable, Mapping
from itertools import combinations


def find_connected_components(
    nodes: Mapping[int, object], has_edge: Callable[..., bool]
) -> dict[int, tuple]:
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbours = {node_id: set() for node_id in nodes}
    for left_id, right_id in combinations(nodes, 2):
        if has_edge(nodes[left_id], nodes[right_id]):
            neighbours[left_id].add(right_id)
            neighbours[right_id].add(left_id)
    component_ids = {}
    for root_id in sorted(nodes):
        stack = [root_id]
        while stack:
            if (node_id := stack.pop()) not in component_ids:
                component_ids[node_id] = root_id
                stack += neighbours[node_id]
    return {
        node_id: (len(neighbours[node_id]), component_ids[node_id]) for node_id in nodes
    }

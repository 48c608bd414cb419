"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict


def find_connected_components(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    root_by_node = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node

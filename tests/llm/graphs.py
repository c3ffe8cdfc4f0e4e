"""Connected components in plain Python."""

from __future__ import annotations

from collections.abc import Iterable


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((node_id for node_id in ids if node_id is not None), default=None)

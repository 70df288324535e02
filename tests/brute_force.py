"""Brute-force reference implementations of clustering. They compare all pairs, so only suit small test data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

EARTH_RADIUS_METRES = 6_371_000


def groups(members_and_labels) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in members_and_labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def great_circle_metres(point1, point2) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    haversine = math.sin((lat2 - lat1) / 2) ** 2
    haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_METRES * math.asin(min(1.0, math.sqrt(haversine)))


def find_proximity_groups(points: dict) -> set[frozenset]:
    pairs = combinations(points, 2)
    return find_connected_components(
        points,
        ((a, b) for a, b in pairs if great_circle_metres(points[a], points[b]) <= 150),
    )

import heapq
from collections import defaultdict
from itertools import count

import numpy as np

from roadzones.plans import networks
from tests.support import plane
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, enumerate_intervals
from tests.support.elements import get_latest_versions
from tests.support.world import MAIN_ROAD_CLASSES


def group_by_shared_location(locations):
    """Map each key to its connected component, where keys that share a location are connected."""
    first_key = {}
    roots = plane.components(
        locations,
        [
            (key, first_key.setdefault(loc, key))
            for key in locations
            for loc in locations[key]
        ],
    )
    members = defaultdict(list)
    for key, root in roots.items():
        members[root].append(key)
    return {key: members[root] for key, root in roots.items()}


def dijkstra(lines, seeds):
    """Return shortest-path distances keyed by stored vertex, starting from ``(distance, vertex)`` seeds."""
    neighbours = defaultdict(list)
    tiebreaker = count()
    distances = {}
    for line in lines:
        for a, b, length in zip(
            line.stored[0], line.stored[0][1:], np.abs(np.diff(line.line))
        ):
            neighbours[a].append((b, length))
            neighbours[b].append((a, length))
    queue = sorted(
        (distance, next(tiebreaker), vertex)
        for distance, vertex in seeds
        if vertex in neighbours
    )
    while queue:
        distance, _, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour, length in neighbours[vertex]:
                heapq.heappush(queue, (distance + length, next(tiebreaker), neighbour))
    return distances


def test_connected_slow_zones(run, world):
    groups = group_by_shared_location(
        {
            r.fid: r.stored[0]
            for r in world.relevant
            if not r.is_main or r in world.exact.triggered
        }
    )
    expected = [
        (fid, min(group), len(group), sum(world.by_fid[m].length for m in group))
        for fid, group in groups.items()
    ]
    assert_rows_equal(run(networks.connected_slow_zones), expected)


def test_road_network_islands(run, data_dir):
    ways = {
        key: way
        for key, way in get_latest_versions(read_rows(data_dir, "osm_ways")).items()
        if "highway" in way["tags"]
    }
    groups = group_by_shared_location(
        {
            key: refs
            for key, way in ways.items()
            if (refs := set(way["refs"] or []) - {None})
        }
    )
    expected = [
        (
            key,
            min(group),
            len(group),
            any(ways[m]["tags"]["highway"] in MAIN_ROAD_CLASSES for m in group),
        )
        for key, group in groups.items()
    ]
    assert_rows_equal(run(networks.road_network_islands), expected)


def test_network_zone_extension(run, world):
    triggered = world.exact.triggered
    seeds = [
        (max(start - m, m - end, 0), vertex)
        for road, intervals in triggered.items()
        for vertex, m in zip(road.stored[0], plane.cumulative_lengths(road.line))
        for start, end in intervals
    ]
    distances = dijkstra(world.relevant, seeds)
    expected = []
    for road in world.relevant:
        extensions = [
            (m, m, 150 - distances.get(vertex, np.inf))
            for vertex, m in zip(road.stored[0], plane.cumulative_lengths(road.line))
        ]
        extensions += [(start, end, 150) for start, end in triggered.get(road, [])]
        covered = [
            (max(start - buffer, 0), min(end + buffer, road.length))
            for start, end, buffer in extensions
            if buffer > 0
        ]
        expected += [(road.fid, *interval) for interval in enumerate_intervals(covered)]
    assert_rows_equal(run(networks.network_zone_extension), expected)


def test_distance_to_zebra_crossing(run, world):
    excluded_classes = (None, "motorway", "motorway_link", "trunk", "trunk_link")
    lines = [
        f
        for f in world.features
        if f.layer == "line" and f.highway not in excluded_classes
    ]
    distances = dijkstra(
        lines,
        [(0.0, vertex) for f in world.features if f.is_zebra for vertex in f.stored[0]],
    )
    vertices = np.concatenate([line.line for line in lines])
    network_distances = np.array(
        [distances.get(vertex, np.inf) for line in lines for vertex in line.stored[0]]
    )
    expected = []
    for facility in world.facilities:
        access_distances = np.abs(vertices - facility.line[0])
        total_distances = (access_distances + network_distances)[
            access_distances <= 100
        ]
        status = (
            "no_access"
            if not len(total_distances)
            else "ok" if total_distances.min() < np.inf else "unreachable"
        )
        expected.append(
            (facility.fid, status, total_distances.min() if status == "ok" else None)
        )
    assert_rows_equal(run(networks.distance_to_zebra_crossing), expected)

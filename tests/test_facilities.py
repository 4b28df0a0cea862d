from collections import defaultdict

import numpy as np

from roadzones.plans import facilities
from tests.support import plane
from tests.support.compare import assert_rows_equal
from tests.support.world import find_pairs_within_distance


def test_nearest_main_road(run, world):
    main_roads = [road for road in world.roads if road.is_main]
    start_points = np.array([road.line[0] for road in main_roads])
    expected = []
    for facility in world.facilities:
        pairs = find_pairs_within_distance(
            [facility], main_roads, np.abs(start_points - facility.line[0]).min() + 1
        )
        min_distance = min(distance for _, _, distance in pairs)
        road = min(
            (road for _, road, distance in pairs if distance <= min_distance + 0.001),
            key=lambda road: road.fid,
        )
        expected.append(
            (facility.fid, road.fid, road.highway, road.maxspeed, min_distance)
        )
    assert max(row[-1] for row in expected) > 200_000
    assert_rows_equal(run(facilities.nearest_main_road_per_facility), expected)


def test_protection_status(run, world):
    roads_by_facility = defaultdict(list)
    for facility, road, _ in find_pairs_within_distance(
        world.facilities, world.roads, 50
    ):
        roads_by_facility[facility].append(road)
    expected = []
    for facility in world.facilities:
        roads = roads_by_facility[facility]
        n_slow = sum(road.is_slow for road in roads)
        n_unknown = sum(road.maxspeed is None for road in roads)
        n_fast = len(roads) - n_slow - n_unknown
        status = (
            "no_road"
            if not roads
            else "exposed" if n_fast else "unknown" if n_unknown else "protected"
        )
        limits = [road.maxspeed for road in roads if road.maxspeed]
        max_limit = max(
            (
                int(text)
                for text in limits
                if text.isascii() and text.isdigit() and len(text) <= 3
            ),
            default=None,
        )
        expected.append(
            (
                facility.fid,
                facility.row["amenity"],
                facility.row["leisure"],
                n_slow,
                n_unknown,
                n_fast,
                status,
                max_limit,
            )
        )
    assert_rows_equal(run(facilities.facility_protection_status), expected)


def test_detects_duplicate_facilities(run, world):
    expected = [
        (
            a.fid,
            b.fid,
            "_".join(sorted([a.layer, b.layer])),
            None if None in (a.name, b.name) else a.name == b.name,
        )
        for a, b, _ in find_pairs_within_distance(world.facilities, world.facilities, 1)
        if a.fid < b.fid
        and all(a.row[key] == b.row[key] for key in ("amenity", "leisure"))
    ]
    assert_rows_equal(run(facilities.facilities_mapped_twice), expected)


def test_clusters_match_reference_dbscan(run, world):
    points = {f.fid: f.line[0] for f in world.features if f.is_facility or f.is_zebra}
    neighbours = {
        fid: {other for other in points if abs(points[other] - point) <= 150}
        for fid, point in points.items()
    }
    core_fids = {fid for fid in points if len(neighbours[fid]) >= 4}
    cluster_by_fid = plane.components(
        core_fids, [(a, b) for a in core_fids for b in neighbours[a] & core_fids]
    )
    expected = [
        (
            fid,
            min(map(cluster_by_fid.get, neighbour_fids & core_fids), default=None),
            (
                "core"
                if fid in core_fids
                else "border" if neighbour_fids & core_fids else "alone"
            ),
            len(neighbour_fids),
        )
        for fid, neighbour_fids in neighbours.items()
    ]
    assert {row[2] for row in expected} == {"core", "border", "alone"}
    assert_rows_equal(run(facilities.facility_clusters), expected)

from collections import defaultdict

import numpy as np

from roadzones.plans import corridors, layer_upkeep, roads, simplifying
from tests.support import plane
from tests.support.compare import assert_rows_equal
from tests.support.projection import to_degrees
from tests.support.world import split_streets_into_runs, streets


def vertices(ring):
    return [{"x": v.real, "y": v.imag} for v in ring]


def test_reprojection_is_accurate_to_a_hundredth_of_a_millimetre(run, world):
    expected = [
        (
            f.fid,
            f.row["geom"]["kind"],
            [vertices(to_degrees(r)) for r in f.stored],
            [vertices(r) for r in f.rings],
            *f.box,
        )
        for f in world.features
    ]
    rows = run(layer_upkeep.reproject_layers)
    assert_rows_equal(rows, expected, tolerance=1e-5)
    assert_rows_equal(
        [(row["fid"], row["rings_4326"]) for row in rows],
        [row[0:3:2] for row in expected],
        tolerance=1e-10,
    )


def test_relevant_roads(run, world):
    expected = [
        (
            r.fid,
            r.row["osm_id"],
            r.name,
            r.highway,
            r.maxspeed,
            r.length,
            vertices(r.line),
        )
        for r in world.relevant
    ]
    assert_rows_equal(run(roads.relevant_roads), expected)


def test_speed_rule_verdicts(run, world):
    groups = defaultdict(list)
    for road in world.roads:
        groups[road.highway, road.maxspeed, road.is_relevant, not road.is_slow].append(
            road.length
        )
    assert_rows_equal(
        run(roads.speed_rule_verdicts),
        [(*key, len(lengths), sum(lengths)) for key, lengths in groups.items()],
    )


def test_street_chains(run, world):
    expected = []
    for is_ring, chain in streets(world.roads):
        offsets = np.cumsum([0, *(road.length for road, _ in chain)])
        street_id = min(road.fid for road, _ in chain)
        expected += [
            (r.fid, street_id, is_ring, n + 1, is_reversed, offsets[n], offsets[-1])
            for n, (r, is_reversed) in enumerate(chain)
        ]
    assert_rows_equal(run(roads.street_chains), expected)


def corridor_runs(world, predicate):
    """Return ``(road, piece_no, start, end, run_length, is_whole)`` tuples for the runs matching ``predicate``."""
    main_roads = [road for road in world.relevant if road.is_main]
    triggered_edges = world.exact.triggered_edges(main_roads)
    covered = {
        road: plane.merge_and_filter_intervals(
            plane.intervals_near_edges(road.line, *triggered_edges, 150)
        )
        for road in main_roads
    }
    intervals_by_road = defaultdict(list)
    for is_covered, is_enclosed, is_whole, parts in split_streets_into_runs(
        main_roads, covered
    ):
        run_length = sum(end - start for _, start, end in parts)
        for road, start, end in (
            parts if predicate(is_covered, is_enclosed, run_length) else ()
        ):
            intervals_by_road[road].append((start, end, run_length, is_whole))
    return [
        (road, n, *interval)
        for road, intervals in intervals_by_road.items()
        for n, interval in enumerate(sorted(intervals), 1)
    ]


def test_corridor_gaps(run, world):
    gaps = corridor_runs(
        world,
        lambda is_covered, is_enclosed, length: is_enclosed
        and not is_covered
        and length < 500,
    )
    assert_rows_equal(
        run(corridors.corridor_gap_fill), [(road.fid, *rest) for road, *rest, _ in gaps]
    )


def test_short_corridors(run, world):
    short_runs = corridor_runs(
        world, lambda is_covered, _, length: is_covered and length < 299.99
    )
    assert_rows_equal(
        run(corridors.short_corridors),
        [(road.fid, n, road.name, *rest) for road, n, *rest in short_runs],
    )


def douglas_peucker_count(line, tolerance):
    errors = plane.gap(line[1:-1], line[0], line[-1])
    if not len(errors) or errors.max() <= tolerance:
        return 0
    split_index = errors.argmax() + 1
    return (
        1
        + douglas_peucker_count(line[: split_index + 1], tolerance)
        + douglas_peucker_count(line[split_index:], tolerance)
    )


def test_simplified_roads_preserve_junctions_and_stay_within_tolerance(run, world):
    context_roads = [feature for feature in world.features if feature.is_context]
    fids_by_vertex = defaultdict(set)
    for road in context_roads:
        for vertex in road.stored[0]:
            fids_by_vertex[vertex].add(road.fid)
    rows = run(simplifying.simplify_context_roads)
    assert_rows_equal(
        [list(row.values())[:3] for row in rows],
        [(r.fid, e, len(r.line)) for r in context_roads for e in (2, 10, 50)],
    )
    for row in rows:
        road, indices, tolerance = (
            world.by_fid[row["fid"]],
            [position - 1 for position in row["kept"]],
            row["max_error_m"],
        )
        required_indices = sorted(
            {
                0,
                len(road.line) - 1,
                *(
                    n
                    for n, v in enumerate(road.stored[0])
                    if len(fids_by_vertex[v]) > 1
                ),
            }
        )
        assert indices == sorted({*indices, *required_indices})
        assert all(
            plane.gap(road.line[a:b], road.line[a], road.line[b]).max() <= tolerance
            for a, b in zip(indices, indices[1:])
        )
        interior_counts = (
            douglas_peucker_count(road.line[a : b + 1], tolerance)
            for a, b in zip(required_indices, required_indices[1:])
        )
        assert len(indices) <= len(required_indices) + sum(interior_counts)

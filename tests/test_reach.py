from collections import Counter, defaultdict

import numpy as np

from roadzones.plans import dwellings, reach, scenarios
from tests.support import plane
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, enumerate_intervals
from tests.support.world import RADII, find_pairs_within_distance


def test_road_trigger_box_pairs(run, world):
    road_bboxes = np.array([road.box for road in world.relevant])
    expected = []
    for trigger, kind in (
        (feature, kind) for feature in world.features for kind in feature.types
    ):
        search_bbox = trigger.box + RADII[kind] * np.array([-1, -1, 1, 1])
        for i in np.flatnonzero(plane.boxes_intersect(search_bbox, road_bboxes)):
            overlap = np.prod(
                np.minimum(search_bbox, road_bboxes[i])[2:]
                - np.maximum(search_bbox, road_bboxes[i])[:2]
            )
            expected.append((world.relevant[i].fid, trigger.fid, kind, overlap))
    assert_rows_equal(run(reach.road_trigger_box_pairs), expected)


def test_road_trigger_distances(run, world):
    expected = [
        (road.fid, t.fid, kind, t.layer, distance)
        for road, t, kind, distance in world.in_reach(world.relevant)
    ]
    assert_rows_equal(run(reach.road_trigger_distances), expected, tolerance=1e-5)


def test_road_trigger_segments(run, world):
    expected = [
        (
            road.fid,
            t.fid,
            kind,
            road.name,
            len(plane.merge_and_filter_intervals(intervals)),
            plane.total(intervals),
            intervals[0][0],
            intervals[-1][1],
        )
        for road, t, kind, intervals in world.exact.segments
    ]
    assert_rows_equal(run(reach.road_trigger_segments), expected)


def test_merged_trigger_stretches(run, world):
    groups = defaultdict(list)
    for road, _, kind, intervals in world.exact.segments:
        groups[road.fid, kind].append(intervals)
    expected = [
        (
            *key,
            n,
            low,
            high,
            sum(
                any(low <= start <= high for start, _ in intervals)
                for intervals in segments
            ),
        )
        for key, segments in groups.items()
        for n, low, high in enumerate_intervals(
            interval for intervals in segments for interval in intervals
        )
    ]
    assert_rows_equal(run(reach.merged_trigger_stretches), expected)


def test_road_trigger_flags(run, world):
    crossings = [feature for feature in world.features if feature.is_zebra]
    nearby_road_sets = [
        {road for road, _, _ in find_pairs_within_distance(world.roads, *search_args)}
        for search_args in (
            (world.facilities, 50),
            (crossings, 50),
            (world.dwellings, 15),
        )
    ]
    assert_rows_equal(
        run(reach.road_trigger_flags),
        [
            (r.fid, r.highway, *(r in roads for roads in nearby_road_sets))
            for r in world.roads
        ],
    )


def test_sole_reason_triggers(run, world):
    segments_by_road = defaultdict(dict)
    for road, trigger, kind, intervals in world.exact.segments:
        if road.is_main and kind == trigger.types[0]:
            segments_by_road[road][trigger] = intervals
    covered_lengths = Counter()
    exclusive_lengths = Counter()
    for segments in segments_by_road.values():
        for trigger, intervals in segments.items():
            other_intervals = plane.merged(
                span
                for other, spans in segments.items()
                if other is not trigger
                for span in spans
            )
            covered_lengths[trigger] += plane.total(intervals)
            exclusive_lengths[trigger] += plane.total(
                plane.merged(other_intervals + intervals)
            ) - plane.total(other_intervals)
    expected = [
        (t.fid, RADII[t.types[0]], covered_lengths[t], length)
        for t, length in exclusive_lengths.items()
        if length > 0.01
    ]
    assert_rows_equal(run(reach.sole_reason_triggers), expected)


def test_scenario_triggered_length(run, world, data_dir):
    rules = read_rows(data_dir, "scenario_rules")
    covered = defaultdict(list)
    for rule in (rule for rule in rules if 0 < rule["radius_m"] <= 1000):
        matching_features = [
            f
            for f in world.features
            if f.tags.get(rule["tag_key"]) == rule["tag_value"]
        ]
        for road, feature, _ in find_pairs_within_distance(
            world.relevant, matching_features, rule["radius_m"]
        ):
            covered[rule["scenario"], road] += road.reached_by(
                feature, rule["radius_m"]
            )
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for scenario, road in (
        (name, road)
        for name in {rule["scenario"] for rule in rules}
        for road in world.relevant
    ):
        length = plane.total(plane.merge_and_filter_intervals(covered[scenario, road]))
        totals = expected[scenario, road.highway]
        totals[:] = (
            totals[0] + (length > 0),
            totals[1] + length,
            totals[2] + road.length,
        )
    assert_rows_equal(
        run(scenarios.scenario_triggered_length),
        [(*key, *totals) for key, totals in expected.items()],
    )


def test_setback_quantile_rank_error_is_within_one_percent(run, world):
    setbacks = defaultdict(dict)
    for road, dwelling, distance in sorted(
        find_pairs_within_distance(world.roads, world.dwellings, 100),
        key=lambda pair: -pair[2],
    ):
        setbacks[road.highway][dwelling] = distance
    rows = run(dwellings.approx_setback_quantiles)
    expected = [
        (highway, pct, len(distances))
        for highway, distances in setbacks.items()
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert_rows_equal([list(row.values())[:3] for row in rows], expected)
    for row in rows:
        distances = np.array(list(setbacks[row["highway"]].values()))
        assert 100 * (distances <= row["setback_m"] + 1e-3).mean() >= row["pct"] - 1
        assert 100 * (distances < row["setback_m"] - 1e-3).mean() <= row["pct"] + 1


def test_approx_exposed_dwelling_count_is_within_five_percent(run, world):
    groups = defaultdict(list)
    for road, dwelling, _ in find_pairs_within_distance(
        world.relevant, world.dwellings, 15
    ):
        for level in ("highway_maxspeed", "highway", "maxspeed", "all"):
            groups[
                level,
                *(
                    getattr(road, name) if name in level else None
                    for name in ("highway", "maxspeed")
                ),
            ].append(dwelling)
    rows = [tuple(row.values()) for row in run(dwellings.approx_exposed_dwellings)]
    assert_rows_equal(
        [row[:4] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for row in rows:
        distinct_count = len(set(groups[row[:3]]))
        assert abs(row[4] - distinct_count) <= max(2, 0.05 * distinct_count)

from collections import defaultdict

import numpy as np
import pytest

from roadzones.plans import explaining, triggers
from roadzones.plans.inputs import read_features
from tests.support import areas, plane
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.world import NOISE, RADII, SOCIAL, find_pairs_within_distance


def test_buffer_polygons_approximate_exact_buffers(run, world):
    rows = run(triggers.trigger_buffer_polygons)
    assert_rows_equal(
        [list(row.values())[:2] for row in rows],
        [(f.fid, trigger_type) for f in world.features for trigger_type in f.types],
    )
    for row in rows:
        feature = world.by_fid[row["fid"]]
        radius = RADII[row["trigger_type"]]
        rings = [plane.as_complex(ring) for ring in row["rings"]]
        start, end = plane.get_edges(rings)
        assert all(ring[0] == ring[-1] and len(ring) > 3 for ring in rings)
        assert not plane.crossings(rings, rings).any()
        assert all(plane.contains_points(rings[:1], hole[0]) for hole in rings[1:])
        distances = plane.distances_to_geometry(
            feature.rings, np.concatenate([start, (start + end) / 2]), feature.filled
        )
        assert np.abs(distances / radius - 1).max() < 0.005
        assert row["area_m2"] == pytest.approx(sum(map(plane.area_of, rings)))
        assert row["area_m2"] == pytest.approx(
            areas.zone_area([(feature, radius)]), rel=0.01
        )
    hole_counts = {row["fid"]: len(row["rings"]) - 1 for row in rows}
    assert (hole_counts[20], hole_counts[40]) == (1, 1)


def test_dissolved_zones_match_reference_and_have_valid_outlines(
    spark, world, data_dir, tmp_path
):
    features_by_radius = {
        r: [f for f in world.features if f.types and RADII[f.types[0]] == r]
        for r in RADII.values()
    }
    overlapping_pairs = (
        pair
        for a, b in ((15, 15), (15, 50), (50, 50))
        for pair in find_pairs_within_distance(
            features_by_radius[a], features_by_radius[b], a + b
        )
    )
    zone_id_by_fid = plane.components(
        [f.fid for f in world.features if f.types],
        [(a.fid, b.fid) for a, b, _ in overlapping_pairs],
    )
    members_by_zone = defaultdict(list)
    for fid, zone_id in zone_id_by_fid.items():
        members_by_zone[zone_id] += [
            (world.by_fid[fid], trigger_type)
            for trigger_type in world.by_fid[fid].types
        ]

    rows = collect_rows(
        triggers.dissolve_triggers(
            read_features(spark, data_dir), f"{tmp_path}/outlines"
        )
    )
    expected_counts = [
        (
            zone_id,
            *(
                sum(trigger_type == target_type for _, trigger_type in members)
                for target_type in (SOCIAL, NOISE)
            ),
        )
        for zone_id, members in members_by_zone.items()
    ]
    assert_rows_equal([list(row.values())[:3] for row in rows], expected_counts)

    parts_by_ring = defaultdict(list)
    ring_areas_by_zone = defaultdict(list)
    for part in collect_rows(
        spark.read.parquet(f"{tmp_path}/outlines").orderBy("part_no")
    ):
        parts_by_ring[part["zone_id"], part["ring_id"], part["is_hole"]].append(
            plane.as_complex(part["vertices"])
        )
    for (zone_id, _, is_hole), parts in parts_by_ring.items():
        assert all(
            abs(part[0] - previous_part[-1]) < 1e-3
            for previous_part, part in zip(parts[-1:] + parts, parts)
        )
        ring_areas_by_zone[zone_id].append(plane.area_of(np.concatenate(parts)))
        assert is_hole == (ring_areas_by_zone[zone_id][-1] < 0)
    for row in rows:
        expected_area = areas.zone_area(
            [
                (feature, RADII[trigger_type])
                for feature, trigger_type in members_by_zone[row["zone_id"]]
            ]
        )
        assert row["area_m2"] == pytest.approx(expected_area, rel=0.01)
        assert row["area_m2"] == pytest.approx(
            sum(ring_areas_by_zone[row["zone_id"]]), rel=1e-5
        )
        assert sum(area > 0 for area in ring_areas_by_zone[row["zone_id"]]) == 1


def test_mask_areas_are_within_reference_bounds(run, world):
    def compute_reference_areas(reference):
        zone_intervals = areas.compute_scanline_intervals(
            *reference.triggered_edges(reference.roads), 150 * reference.scale, 1
        )
        boundary_points = (
            reference.rim[np.unique(np.round(reference.rim / 8), return_index=True)[1]]
            if reference.scale > 1
            else reference.rim
        )
        erosion_intervals = areas.compute_scanline_intervals(
            boundary_points, boundary_points, 250 * (2 - reference.scale), 4
        )
        dilated_intervals = areas.compute_scanline_intervals(*reference.grown, 4)
        union_areas = areas.area_by_grid_cell(
            {
                row: plane.merged(dilated_intervals[row] + erosion_intervals[row])
                for row in {*dilated_intervals, *erosion_intervals}
            },
            4,
        )
        erosion_areas = areas.area_by_grid_cell(erosion_intervals, 4)
        return areas.area_by_grid_cell(zone_intervals, 1), defaultdict(
            float,
            {cell: area - erosion_areas[cell] for cell, area in union_areas.items()},
        )

    rows_by_cell = {
        (row["cell_x"], row["cell_y"]): row
        for row in run(explaining.gap_fill_mask_area)
    }
    assert all(
        0 <= row["zone_m2"] <= row["mask_m2"] <= 1e6 and row["mask_m2"] > 0
        for row in rows_by_cell.values()
    )
    for column, lower_bounds, upper_bounds in zip(
        ("zone_m2", "mask_m2"), *map(compute_reference_areas, world.bounds)
    ):
        for cell in {*rows_by_cell, *lower_bounds}:
            assert (
                lower_bounds[cell] - 1
                <= rows_by_cell.get(cell, {}).get(column, 0)
                <= upper_bounds[cell] + 1
            ), (column, cell)

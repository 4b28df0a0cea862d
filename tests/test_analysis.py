"""Test the analysis and its reports against the reference implementation, with a 0.5% distance tolerance."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadzones.plans import (
    areas,
    eligibility,
    explaining,
    publishing,
    refreshing,
    tiling,
)
from roadzones.plans.analysis import Analysis
from roadzones.sources.tables import Layers
from tests.support import plane
from tests.support.builders import read_rows
from tests.support.compare import (
    assert_intervals_within_bounds,
    assert_result_within_bounds,
    assert_rows_equal,
    enumerate_intervals,
    collect_rows,
)
from tests.support.projection import (
    EARTH_RADIUS_M,
    from_metres,
    to_degrees,
    to_mercator,
    to_metres,
)
from tests.support.world import Feature, ReferenceDataset, is_valid

REASONS = {
    "residential": "Noise protection",
    "social": "Social facilities",
    "noise": "Noise protection",
    "gapfill": "Gap filling / Zone expansion",
}


def possible_categories(road, bounds):
    categories = list(REASONS)
    strict_index, relaxed_index = (
        categories.index(analysis.category(road)) for analysis in bounds
    )
    return categories[relaxed_index : strict_index + 1]


def assert_lengths_within_bounds(lengths, bounds):
    strict, relaxed = (
        {road.fid: plane.total(intervals) for road, intervals in analysis.kept.items()}
        for analysis in bounds
    )
    assert set(strict) <= set(lengths) <= set(relaxed)
    assert all(
        strict.get(fid, 0) - 1e-3 <= length <= relaxed[fid] + 1e-3
        for fid, length in lengths.items()
    )


def kept_lines(outcome):
    return [
        (road, from_metres(plane.cut(road.line, *interval)))
        for road, intervals in outcome.kept.items()
        for interval in intervals
    ]


def test_eligible_segments_match_reference(run, world):
    rows = run(eligibility.eligible_segments)
    assert_result_within_bounds(rows, world, world.bounds)
    assert all(
        row["justification"] == REASONS.get(row["highway"], REASONS["gapfill"])
        for row in rows
    )


def test_study_area_matches_reference(run, world):
    selected = world.selected_by(vars(eligibility.STUDY_AREA))
    assert selected.relevant
    assert_result_within_bounds(
        run(eligibility.eligible_segments_default_area), world, selected.bounds
    )


def test_documented_rules_match_reference(run, world):
    rows = run(eligibility.eligible_segments_documented_rules)
    assert_result_within_bounds(rows, world, world.documented_bounds)
    for row in rows:
        allowed_categories = possible_categories(
            world.by_fid[row["fid"]], world.documented_bounds
        )
        assert row["justification"] in map(REASONS.get, allowed_categories)


def test_areas_are_analysed_independently(run, world, data_dir):
    rows_by_area = defaultdict(list)
    for row in run(areas.eligible_segments_per_area):
        rows_by_area[row["area_id"]].append(row)
    for area in filter(is_valid, read_rows(data_dir, "analysis_areas")):
        assert_result_within_bounds(
            rows_by_area.pop(area["area_id"], []), world, world.selected_by(area).bounds
        )
    assert not rows_by_area


def test_triggers_missed_at_area_edge(run, world, data_dir):
    pairs = world.in_reach(world.relevant)
    missed = defaultdict(list)
    for area in filter(is_valid, read_rows(data_dir, "analysis_areas")):
        selected = world.selected_by(area).by_fid
        for road, trigger, kind, distance in pairs:
            if road.fid in selected and trigger.fid not in selected:
                missed[area["area_id"], trigger.fid, kind].append(distance)
    assert_rows_equal(
        run(areas.triggers_missed_at_area_edge),
        [(*key, len(distances), min(distances)) for key, distances in missed.items()],
    )


def test_extended_zones(run, world):
    triggered = world.exact.triggered_edges(world.relevant)
    covered = {
        r: (
            plane.intervals_near_edges(r.line, *triggered, 150)
            if r.is_main
            else [(0, r.length)]
        )
        for r in world.relevant
    }
    expected = [
        (road.fid, n, road.highway, *interval)
        for road, intervals in covered.items()
        for n, *interval in enumerate_intervals(intervals)
    ]
    assert_rows_equal(run(explaining.extended_zone_stretches), expected)


def test_mask_candidates(run, world):
    actual = defaultdict(list)
    for row in sorted(run(explaining.mask_candidates), key=lambda row: row["from_m"]):
        intervals = actual[world.by_fid[row["road_fid"]]]
        assert row["piece_no"] == len(intervals) + 1 and (
            not intervals or intervals[-1][1] < row["from_m"]
        )
        intervals.append((row["from_m"], row["to_m"]))
    assert_intervals_within_bounds(
        world.bounds[0].candidates, actual, world.bounds[1].candidates
    )


def test_dropped_parallel_roads(run, world):
    strict, relaxed = world.bounds
    dropped = {
        world.by_fid[row["fid"]]: row for row in run(explaining.dropped_parallel_roads)
    }
    assert (
        strict.candidates.keys() - relaxed.kept.keys()
        <= set(dropped)
        <= relaxed.candidates.keys() - strict.kept.keys()
    )
    for road, row in dropped.items():
        low, high = (
            plane.total(analysis.candidates.get(road, [])) for analysis in world.bounds
        )
        assert low - 1e-3 <= row["length_m"] <= high + 1e-3
        assert row["same_name_nearby"] in [
            road in analysis.candidates and analysis.has_namesake(road, 650, False)
            for analysis in world.bounds
        ]


@pytest.mark.parametrize(
    "query", [explaining.categorize_eligible_segments, publishing.map_popup_attributes]
)
def test_segment_categories(run, world, query):
    rows = {world.by_fid[row["fid"]]: row for row in run(query)}
    assert set(world.bounds[0].kept) <= set(rows) <= set(world.bounds[1].kept)
    for road, row in rows.items():
        assert row["category"] in possible_categories(road, world.bounds)
        assert row["reason"] == REASONS[row["category"]]


def test_rule_set_comparison(run, world):
    rows = run(explaining.rule_set_comparison)
    for column, bounds in (
        ("default_m", world.bounds),
        ("documented_m", world.documented_bounds),
    ):
        assert_lengths_within_bounds(
            {row["fid"]: row[column] for row in rows if row[column]}, bounds
        )
    for row in rows:
        road = world.by_fid[row["fid"]]
        cause = (
            "no_maxspeed"
            if road.maxspeed is None
            else "already_slow" if road.is_slow else "spatial_rules"
        )
        rule_sets = [name for name in ("default", "documented") if row[f"{name}_m"]]
        assert (row["verdict"], row["cause"]) == (
            ("both", None) if len(rule_sets) == 2 else (f"{rule_sets[0]}_only", cause)
        )
        assert (row["highway"], row["maxspeed"]) == (road.highway, road.maxspeed)


def test_map_extent(run, world):
    rows = {
        row.pop("scope"): np.array(list(row.values()))
        for row in run(publishing.eligible_map_extent)
    }
    strict, relaxed = map(kept_lines, world.bounds)
    assert {"all", *(road.highway for road, _ in strict)} <= set(rows)
    for scope, values in rows.items():
        lines_in_scope = (
            [
                (road, to_degrees(line))
                for road, line in road_lines
                if scope in ("all", road.highway)
            ]
            for road_lines in (strict, relaxed)
        )
        limits = [
            [
                len(dict(road_lines)),
                *plane.bounding_box([line for _, line in road_lines]),
            ]
            for road_lines in lines_in_scope
        ]
        assert np.all(np.min(limits, axis=0) - 1e-9 <= values) and np.all(
            values <= np.max(limits, axis=0) + 1e-9
        )


def test_eligible_geojson_round_trip(run, world):
    result = []
    for row in run(publishing.export_eligible_geojson):
        feature = json.loads(row.pop("feature"))
        assert (
            feature["type"],
            feature["geometry"]["type"],
            row.pop("geometry_type"),
        ) == ("Feature", *["MultiLineString"] * 2)
        assert feature["properties"] == {"id": feature["properties"]["id"], **row}
        lines = [
            to_mercator(np.array(line) @ [1, 1j])
            for line in feature["geometry"]["coordinates"]
        ]
        geom = [[{"x": v.real, "y": v.imag} for v in line] for line in lines]
        result.append(
            {
                **feature["properties"],
                "geom": geom,
                "length_m": sum(
                    plane.polyline_length(to_metres(line)) for line in lines
                ),
            }
        )
    assert_result_within_bounds(result, world, world.bounds)


def test_context_roads_geojson_round_trip(run, world):
    expected = []
    for road in (feature for feature in world.features if feature.is_context):
        properties = {
            name: road.row[name] for name in ("fid", "osm_id", "name", "highway")
        }
        coordinates = [[v.real, v.imag] for v in to_degrees(road.stored[0])]
        feature = {
            "type": "Feature",
            "geometry": {"type": "LineString", "coordinates": coordinates},
            "properties": properties,
        }
        expected.append(
            (*properties.values(), len(coordinates), *coordinates[0], feature)
        )
    rows = [
        {**row, "feature": json.loads(row["feature"])}
        for row in run(publishing.export_context_roads_geojson)
    ]
    assert_rows_equal(rows, expected, tolerance=1e-8)


def tile_lengths(lines):
    lengths = Counter()
    for zoom, (a, b) in (
        (zoom, edge) for zoom in range(10, 16) for edge in zip(*plane.get_edges(lines))
    ):
        start, end = (
            np.conj(v / (np.pi * EARTH_RADIUS_M) + 1 - 1j) * 2 ** (zoom - 1)
            for v in (a, b)
        )
        spans = (start.real, end.real), (start.imag, end.imag)
        breakpoints = sorted(
            {
                0,
                1,
                *(
                    (n - p) / (q - p)
                    for p, q in spans
                    for n in range(int(min(p, q)) + 1, int(max(p, q)) + 1)
                ),
            }
        )
        for low, high in zip(breakpoints, breakpoints[1:]):
            midpoint = start + (low + high) / 2 * (end - start)
            lengths[zoom, int(midpoint.real), int(midpoint.imag)] += (high - low) * abs(
                b - a
            )
    return +lengths


def test_tiles_contain_exactly_the_intersecting_lines(spark, world, data_dir, tmp_path):
    layers = Layers.read(spark, data_dir)
    result_df = Analysis(layers).result()
    features = [("roads", f.fid, f.stored) for f in world.features if f.is_context]
    features += [
        ("eligible", row["fid"], [plane.as_complex(line) for line in row["geom"]])
        for row in collect_rows(result_df)
    ]
    tiles = defaultdict(dict)
    for layer, fid, lines in features:
        for tile, length in tile_lengths(lines).items():
            tiles[layer, *tile][fid] = length

    summary_df = tiling.write_tile_pyramid(result_df, layers.lines, f"{tmp_path}/tiles")
    assert_rows_equal(
        collect_rows(summary_df),
        [
            (*tile, len(lengths), sum(lengths.values()))
            for tile, lengths in tiles.items()
        ],
    )
    written = []
    files = collect_rows(spark.read.text(f"{tmp_path}/tiles", wholetext=True))
    assert len(files) == len(tiles)
    for row in files:
        for feature in json.loads(row["value"])["features"]:
            length = sum(
                plane.polyline_length(to_mercator(np.array(line) @ [1, 1j]))
                for line in feature["geometry"]["coordinates"]
            )
            written.append(
                (
                    row["layer"],
                    row["zoom"],
                    row["tile_x"],
                    row["tile_y"],
                    feature["properties"]["fid"],
                    length,
                )
            )
    assert_rows_equal(
        written,
        [
            (*tile, *entry)
            for tile, lengths in tiles.items()
            for entry in lengths.items()
        ],
        tolerance=0.01,
    )


def test_refreshed_result_matches_edited_map(run, world, data_dir):
    valid_edits = [
        row
        for row in read_rows(data_dir, "feature_edits")
        if None not in (row["fid"], row["edited_at"])
        and (row["op"] == "delete" or (row["op"] == "upsert" and row["geom"]))
    ]
    latest_edits = {
        row["fid"]: row
        for row in sorted(
            valid_edits, key=lambda row: (row["edited_at"], row["edit_id"])
        )
    }
    edited_dataset = ReferenceDataset(
        [f for f in world.features if f.fid not in latest_edits]
        + [Feature(row) for row in latest_edits.values() if row["op"] == "upsert"]
    )
    rows = run(refreshing.refresh_eligible_segments)
    for column, dataset in (("old_length_m", world), ("new_length_m", edited_dataset)):
        assert_lengths_within_bounds(
            {row["fid"]: row[column] for row in rows if row[column] is not None},
            dataset.bounds,
        )
    for row in rows:
        assert row["change"] == (
            "added"
            if not row["old_length_m"]
            else "stays" if row["new_length_m"] else "removed"
        )
        road = (world if row["change"] == "removed" else edited_dataset).by_fid[
            row["fid"]
        ]
        assert (row["name"], row["highway"]) == (road.name, road.highway)

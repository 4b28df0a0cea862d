"""Test polygon repair, carriageway merging and tag checks on scenarios with known expected results."""

import numpy as np
import pytest

from roadzones.plans.carriageways import (
    merge_dual_carriageways,
    merge_avenue_carriageways,
)
from roadzones.plans.elements import assemble_relation_polygons
from roadzones.plans.repair import repair_broken_areas
from roadzones.plans.tag_checks import misread_speed_limits, near_miss_triggers
from tests.support import plane
from tests.support.builders import (
    ORIGIN,
    node,
    point,
    read_rows,
    rectangle,
    relation,
    road,
    way,
    write_tables,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.projection import to_degrees, to_metres


def test_repairs_each_geometry_defect(run, tmp_path):
    corners = [*rectangle(0j, 100 + 100j), *rectangle(20 + 20j, 40 + 40j)]
    ways = [
        way(1, [1, 2, 3, 4, 1], building="house"),
        way(2, [1, 2, 3, 4], building="house"),
        way(3, [1, 2, 4, 3, 1], amenity="school"),
        way(4, [99, 1, 2, 98, 3, 99], landuse="grass"),
        way(5, [1, 2, 99, 1], building="house"),
        way(6, [1, 2, 3], natural="coastline"),
        *(
            way(10 + n, refs)
            for n, refs in enumerate([[1, 2], [4, 3], [5, 6, 7, 8, 5], [2, 3, 4, 1]])
        ),
    ]
    relations = [
        relation(1, [10, 11, 12], amenity="hospital"),
        relation(2, [13, 99]),
        relation(3, [10, 13]),
        relation(4, [99]),
    ]
    nodes = [node(n, corner) for n, corner in enumerate(corners, 1)]
    rows = run(
        repair_broken_areas,
        write_tables(tmp_path, osm_nodes=nodes, osm_ways=ways, osm_relations=relations),
    )
    columns = (
        "osm_id",
        "part_no",
        "was_incomplete",
        "was_open",
        "was_crossing",
        "is_trigger",
        "area_m2",
    )
    expected = [
        (2, 1, False, True, False, True, 10_000.0, 1),
        (3, 1, False, False, True, True, 2500.0, 1),
        (3, 2, False, False, True, True, 2500.0, 1),
        (4, 1, True, False, False, False, 5000.0, 1),
        (-1, 1, False, True, False, True, 9600.0, 2),
        (-2, 1, True, False, False, False, 10_000.0, 1),
    ]
    assert_rows_equal(
        [(*map(row.get, columns), len(row["geom"]["rings"])) for row in rows],
        expected,
        tolerance=2,
    )


def test_quarantines_tiny_loop_and_keeps_polygon(spark, tmp_path):
    nodes = [
        node(n, corner)
        for n, corner in enumerate([0j, 100.5 + 0j, 100 - 0.5j, 100 + 100j, 100j], 1)
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        osm_nodes=nodes,
        osm_ways=[way(1, [1, 2, 3, 4, 5, 1], building="house")],
    )
    assert_rows_equal(
        collect_rows(
            repair_broken_areas(spark, input_dir, f"{tmp_path}/out").select("area_m2")
        ),
        [(10_000.0,)],
        2,
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "osm_id", "reason", "area_m2"
    )
    assert_rows_equal(
        collect_rows(quarantine_df), [(1, "a loop is too small", 0.125)], 0.02
    )


def test_assembles_and_repairs_relations_with_thousands_of_members(run, tmp_path):
    node_count, rng = 6000, np.random.default_rng(0)
    nodes = [
        node(n, 9000 * np.exp(2j * np.pi * n / node_count)) for n in range(node_count)
    ]
    ways = [
        way(n, [n, n + 1, (n + 2) % node_count][:: rng.choice([1, -1])])
        for n in range(0, node_count, 2)
    ]
    ways += [
        way(node_count + n, [n, n + 1, n + 2][:: rng.choice([1, -1])])
        for n in range(0, node_count, 3)
    ]
    way_ids = rng.permutation([row["id"] for row in ways]).tolist()
    relations = [
        relation(1, [n for n in way_ids if n < node_count]),
        relation(2, [n for n in way_ids if n >= node_count]),
    ]
    input_dir = write_tables(
        tmp_path, osm_nodes=nodes, osm_ways=ways, osm_relations=relations
    )
    circle_area = np.pi * 9000**2
    expected = [
        (-1, None, "ok", 1, 0, circle_area),
        (-2, None, "open", None, None, None),
    ]
    assert_rows_equal(
        run(assemble_relation_polygons, input_dir), expected, tolerance=100
    )
    repaired = run(repair_broken_areas, input_dir)
    assert_rows_equal(
        [(row["osm_id"], row["area_m2"]) for row in repaired],
        [(-2, circle_area)],
        tolerance=100,
    )


def test_repaired_rings_are_closed_and_simple(run):
    rows = run(repair_broken_areas)
    assert all(
        any(row[defect] for row in rows)
        for defect in ("was_incomplete", "was_open", "was_crossing")
    )
    for ring in (
        to_degrees(plane.as_complex(ring))
        for row in rows
        for ring in row["geom"]["rings"]
    ):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
        assert not plane.crossings([ring], [ring]).any()


def test_merges_carriageways_and_snaps_side_roads_to_centre_line(run, tmp_path):
    roads = [
        road(1, 0, 300, name="Allee", oneway="yes"),
        road(2, 300, 1000, name="Allee", oneway="yes"),
        road(3, 1000 + 20j, 610 + 20j, 20j, name="Allee", oneway="yes"),
        road(4, 610 + 20j, 610 + 210j, name="Gasse", highway="residential"),
        road(5, 1000 - 30j, -30j, name="Nebenweg", oneway="yes"),
        road(6, 5000j, 1000 + 5000j, name="Spur", oneway="yes"),
        road(7, 5020j, 1000 + 5020j, name="Spur", oneway="yes"),
    ]
    rows = {
        row["fid"]: row
        for row in run(merge_dual_carriageways, write_tables(tmp_path, roads))
    }
    expected = [
        (1, "centre_line", 3, 300.0),
        (2, "centre_line", 3, 700.0),
        (3, "absorbed", 1, 0.0),
        (4, "single", None, 200.0),
        *((fid, "single", None, 1000.0) for fid in (5, 6, 7)),
    ]
    assert_rows_equal(
        [
            [row[name] for name in ("fid", "role", "partner_fid", "length_m")]
            for row in rows.values()
        ],
        expected,
    )
    assert rows[3]["separation_m"] == pytest.approx(20)
    assert np.allclose(
        (
            to_metres(plane.as_complex(rows[1]["lines"][0] + rows[2]["lines"][0]))
            - ORIGIN
        ).imag,
        10,
    )
    assert rows[1]["lines"][0][-1] == rows[2]["lines"][0][0]
    assert rows[5]["lines"] == roads[4]["geom"]["rings"]


def build_one_way_roads(*lines, name="Allee"):
    return [(vertices, {"name": name, "oneway": "yes"}) for vertices in lines]


def circle(radius, direction):
    return (
        radius * np.exp(direction * 2j * np.pi * (np.arange(73) % 72) / 72)
    ).tolist()


# Each case lists its roads in ID order and the expected total length in metres after merging.
STREET_CASES = {
    "the short side has the lower id": (
        build_one_way_roads([0, 520], [1000 + 20j, 20j]),
        1000,
    ),
    "the long side has the lower id": (
        build_one_way_roads([1000 + 20j, 20j], [0, 520]),
        1000,
    ),
    "a partner only in the middle": (
        build_one_way_roads([300, 700], [1000 + 20j, 20j]),
        1000,
    ),
    "two streets without a name": (
        build_one_way_roads([0, 1000], [1000 + 60j, 60j], name=None),
        2000,
    ),
    "two streets with an empty name": (
        build_one_way_roads([0, 1000], [1000 + 60j, 60j], name=""),
        2000,
    ),
    "both sides drift east": (
        build_one_way_roads([0, 12 + 1000j], [20 + 1000j, 32]),
        1000,
    ),
    "the lower id changes sides": (
        build_one_way_roads([0, 400], [1000 + 20j, 20j], [400, 1000]),
        1000,
    ),
    "a side lane is not swallowed": (
        build_one_way_roads([1000 + 10j, 10j], [0, 1000], [40j, 1000 + 40j]),
        2000,
    ),
    "a ring road": (
        build_one_way_roads(circle(300, 1), circle(320, -1)),
        2 * np.pi * 310,
    ),
}


@pytest.fixture(scope="module")
def merged_streets(spark, tmp_path_factory):
    roads = [
        road(
            10 * case_index + n,
            *(vertex + 5000j * case_index for vertex in vertices),
            **tags,
        )
        for case_index, (case_roads, _) in enumerate(STREET_CASES.values())
        for n, (vertices, tags) in enumerate(case_roads, 1)
    ]
    input_dir = write_tables(tmp_path_factory.mktemp("streets"), avenue_lines=roads)
    return collect_rows(merge_avenue_carriageways(spark, input_dir))


@pytest.mark.parametrize("scene", STREET_CASES)
def test_merged_length_counts_each_street_exactly_once(merged_streets, scene):
    rows = [
        row
        for row in merged_streets
        if row["fid"] // 10 == list(STREET_CASES).index(scene)
    ]
    geometry_length = sum(
        plane.polyline_length(to_metres(plane.as_complex(line)))
        for row in rows
        for line in row["lines"]
    )
    assert sum(row["length_m"] for row in rows) == pytest.approx(
        geometry_length, abs=0.01
    )
    assert geometry_length == pytest.approx(STREET_CASES[scene][1], abs=12)


def test_absorbed_roads_are_near_an_output_line_with_the_same_name(run, data_dir):
    rows = run(merge_avenue_carriageways)
    source_by_fid = {row["fid"]: row for row in read_rows(data_dir, "avenue_lines")}
    assert (
        0.5
        < sum(row["length_m"] for row in rows)
        / sum(row["old_length_m"] for row in rows)
        < 0.8
    )
    for row in (row for row in rows if row["absorbed_m"]):
        output_lines = [
            to_metres(plane.as_complex(line))
            for r in rows
            if r["name"] == row["name"]
            for line in r["lines"]
        ]
        starts, ends = np.concatenate(
            [line[:-1] for line in output_lines]
        ), np.concatenate([line[1:] for line in output_lines])
        vertices = to_metres(
            plane.as_complex(source_by_fid[row["fid"]]["geom"]["rings"][0])
        )
        assert max(plane.gap(vertex, starts, ends).min() for vertex in vertices) < 40


def test_merging_keeps_every_road_and_absorbs_only_one_ways(run, world):
    rows = run(merge_dual_carriageways)
    assert_rows_equal(
        [(row["fid"], row["old_length_m"]) for row in rows],
        [(r.fid, r.length) for r in world.roads],
    )
    assert all(
        world.by_fid[row["fid"]].tags.get("oneway")
        for row in rows
        if row["role"] == "absorbed"
    )


def test_detects_low_speed_limits_in_nonstandard_formats(run, tmp_path):
    misread_values = [
        " 30",
        "30.0",
        "３０",
        "30 km/h",
        "15 mph",
        "de:zone:30",
        "DE:zone30",
        "20; 30",
    ]
    other_values = [
        None,
        "",
        "30",
        "030",
        "walk",
        "50",
        "30 mph",
        "30;50",
        "30d",
        "signals",
        "9" * 20,
    ]
    roads = [
        road(fid, 0, 100, maxspeed=value)
        for fid, value in enumerate(misread_values + other_values, 1)
    ]
    assert {
        row["maxspeed"]
        for row in run(misread_speed_limits, write_tables(tmp_path, roads))
    } == set(misread_values)


def test_detects_near_misses_and_excludes_valid_triggers(run, tmp_path):
    points = [
        point(1, 0j, amenity="School"),
        point(2, 0j, amenity="cafe; kindergarten"),
        point(3, 0j, amenity="school", building="house "),
        point(
            4,
            0j,
            amenity="social_facility",
            **{"social_facility:for": "senior;disabled"},
        ),
        point(5, 0j, highway="crossing", crossing="Zebra"),
        point(6, 0j, amenity="driving_school"),
        point(7, 0j, amenity="School", leisure="playground"),
        point(8, 0j),
    ]
    actual = [
        (row["fid"], row["rule"])
        for row in run(near_miss_triggers, write_tables(tmp_path, points))
    ]
    assert_rows_equal(
        actual,
        [
            (1, "facility"),
            (2, "facility"),
            (3, "dwelling"),
            (4, "facility"),
            (5, "zebra"),
        ],
    )

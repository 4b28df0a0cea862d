"""Test spatial operators on small edge cases, using cells and tiles small enough to split the geometries."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadzones.functions.geometry import RINGS_TYPE
from roadzones.functions.utm import UtmZone
from roadzones.operators.carving import CapsuleUnion
from roadzones.operators.containment import points_in_polygons
from roadzones.operators.dissolve import dissolve_zones
from roadzones.operators.grid import bbox_join, split_edges_by_cell
from roadzones.operators.intervals import (
    find_interval_gaps,
    merge_intervals,
    union_intervals,
)
from roadzones.operators.morphology import Mask, area_by_cell, clip_to_mask, close_gaps
from roadzones.operators.overlay import clip_to_zones, hatch_polygons
from roadzones.operators.shapes import reproject
from roadzones.sources.tables import read_table
from tests.support import areas, plane
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.projection import to_mercator

CAPSULE_SCHEMA = (
    "owner bigint, x1 double, y1 double, x2 double, y2 double, radius double"
)


def ring(*vertices):
    return [(complex(v).real, complex(v).imag) for v in vertices]


def lines(spark, *paths):
    rows = [
        (
            n,
            [
                (*v, float(m))
                for v, m in zip(ring(*p), plane.cumulative_lengths(np.array(p)))
            ],
        )
        for n, p in enumerate(paths)
    ]
    return spark.createDataFrame(
        rows, "fid bigint, path array<struct<x:double,y:double,m:double>>"
    )


@pytest.mark.parametrize(
    ("srid", "degrees", "metres"),
    [
        (25832, 8.7875 + 53.0709j, 485762.428 + 5880178.721j),
        (25832, 8.8282 + 53.0769j, 488490.939 + 5880838.868j),
        (25832, 9 + 0j, 500_000),
        (32733, 15 + 0j, 500_000 + 10_000_000j),
    ],
)
def test_utm_conversion_matches_known_coordinates(srid, degrees, metres):
    assert abs(UtmZone(srid).from_mercator(to_mercator(degrees)) - metres) < 0.002
    assert (
        abs(UtmZone(srid).to_mercator(np.complex128(metres)) - to_mercator(degrees))
        < 0.002
    )


def test_reprojection_round_trip_preserves_geometry(spark, data_dir):
    reprojected = layer = read_table(spark, data_dir, "map_polygons")
    for srids in ((3857, 25833), (25833, 4326), (4326, 3857)):
        reprojected = reproject(reprojected, *srids)
    assert_rows_equal(
        collect_rows(reprojected.select("fid", "geom")),
        collect_rows(layer.select("fid", "geom")),
        tolerance=1e-4,
    )


@pytest.mark.parametrize("cell_size", [0.5, 300])
def test_bbox_join_returns_each_pair_once_for_any_box_size(spark, cell_size):
    rng = np.random.default_rng(1)
    corners = rng.integers(-40, 40, (120, 2))
    boxes = np.hstack(
        [corners, corners + rng.choice([0, 1, 20, 900, 10**7], (120, 2))]
    ).astype(float)
    df = spark.createDataFrame(
        enumerate(boxes.tolist()),
        "a int, bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>",
    )
    pairs = bbox_join(
        df.filter("a < 60"), df.filter("a >= 60").withColumnRenamed("a", "b"), cell_size
    )
    expected = [
        (a, b)
        for a in range(60)
        for b in range(60, 120)
        if plane.boxes_intersect(boxes[a], boxes[b])
    ]
    assert_rows_equal(collect_rows(pairs.select("a", "b")), expected)


def test_edge_on_grid_line_is_assigned_to_one_cell(spark):
    edges = spark.createDataFrame(
        [(10.0, 5.0, 10.0, -10.0), (0.0, 0.0, 20.0, 20.0)], ["x1", "y1", "x2", "y2"]
    )
    segments = split_edges_by_cell(edges, 10).select("cell_x", "cell_y", "y1", "y2")
    assert_rows_equal(
        collect_rows(segments),
        [(1, 0, 5.0, 0.0), (1, -1, 0.0, -10.0), (0, 0, 0.0, 10.0), (1, 1, 10.0, 20.0)],
    )


def test_points_in_polygons_includes_boundary_and_excludes_holes(spark):
    staircase = [v for n in range(20) for v in (n + n * 1j, n + 1 + n * 1j)]
    rings = [
        np.array([*staircase, 20 + 20j, 20j, 0]),
        np.array([2 + 10j, 6 + 10j, 6 + 15j, 2 + 15j, 2 + 10j]),
    ]
    points = [complex(x, y) for x in range(-1, 22) for y in range(-1, 22)]
    polygons = spark.createDataFrame(
        [([ring(*r.tolist()) for r in rings],)], f"rings {RINGS_TYPE}"
    )
    contained = points_in_polygons(
        spark.createDataFrame(ring(*points), ["x", "y"]), polygons, 4
    )
    assert_rows_equal(
        collect_rows(contained),
        ring(
            *(
                point
                for point in points
                if plane.distances_to_geometry(rings, point, filled=True) < 1e-9
            )
        ),
    )


@pytest.mark.parametrize(("cell_size", "max_lines"), [(7, 100), (1000, 0)])
def test_clipping_is_independent_of_cell_size_and_hatching(spark, cell_size, max_lines):
    polygon_rings = [
        ring(300 - 80j, 700 - 80j, 700 + 80j, 300 + 80j, 300 - 80j),
        ring(450 - 30j, 550 - 30j, 550 + 30j, 450 + 30j, 450 - 30j),
    ]
    zones = [
        ("tangent", [ring(100 + 50j)], False, 50.0),
        ("parallel", [ring(200 + 6j, 220 + 6j)], False, 10.0),
        ("grounds", polygon_rings, True, 10.0),
    ]
    zones = hatch_polygons(
        spark.createDataFrame(
            zones, f"zone string, rings {RINGS_TYPE}, filled boolean, radius double"
        ),
        max_lines,
    )
    intervals = merge_intervals(
        clip_to_zones(lines(spark, [0, 210, 210, 1024]), zones, cell_size), ["zone"]
    )
    expected = [
        ("tangent", 100.0, 100.0),
        ("parallel", 192.0, 228.0),
        ("grounds", 290.0, 460.0),
        ("grounds", 540.0, 710.0),
    ]
    assert_rows_equal(
        collect_rows(intervals.select("zone", "from_m", "to_m")),
        expected,
        tolerance=1e-9,
    )


def test_interval_union_and_gaps(spark):
    rng = np.random.default_rng(2)
    starts = rng.integers(0, 3000, 600).astype(float)
    intervals = list(
        zip(starts.tolist(), (starts + rng.choice([0, 0.3, 1, 4, 17], 600)).tolist())
    )
    df = spark.createDataFrame(intervals, ["from_m", "to_m"]).withColumn(
        "line", expr("int(from_m < 0)")
    )
    merged = plane.merged(intervals)
    assert_rows_equal(
        collect_rows(union_intervals(df, ["line"]).drop("line")), merged, tolerance=0
    )
    assert_rows_equal(
        collect_rows(find_interval_gaps(df, ["line"]).drop("line")),
        [(a[1], b[0]) for a, b in zip(merged, merged[1:])],
        tolerance=0,
    )


lattice_points = st.builds(complex, st.integers(0, 12), st.integers(0, 12))


@given(
    st.lists(
        st.tuples(lattice_points, lattice_points, st.sampled_from([1.0, 2.0, 2.5])),
        min_size=1,
        max_size=25,
    )
)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
def test_capsule_union_handles_shared_vertices_edges_and_tangents(capsules):
    start, end, radius = (10 * np.array(values) for values in zip(*capsules))
    union = CapsuleUnion(
        np.zeros(len(start), int),
        start,
        end,
        radius,
        np.random.default_rng(3).random(len(start)),
    )
    _, sizes, vertices = union.paths()
    rings = np.split(vertices, np.cumsum(sizes)[:-1])
    assert all(path[0] == path[-1] for path in rings)
    assert (
        np.abs((plane.gap(vertices[:, None], start, end) - radius).min(axis=1)).max()
        < 1e-3
    )

    def reference_area(rows):
        return (
            sum(
                map(
                    plane.total,
                    areas.compute_scanline_intervals(
                        start[rows], end[rows], radius[rows], 0.25
                    ).values(),
                )
            )
            * 0.25
        )

    assert sum(map(plane.area_of, rings)) == pytest.approx(
        reference_area(slice(None)), rel=0.004
    )
    assert reference_area(union.needed) == pytest.approx(reference_area(slice(None)))
    indices = range(len(start))
    axes = [[np.array(endpoints)] for endpoints in zip(start, end)]
    intersecting_pairs = [
        (i, j)
        for i in indices
        for j in range(i)
        if plane.distance(axes[i], axes[j]) <= radius[i] + radius[j] + 1e-9
    ]
    assert plane.components(indices, zip(*union.overlaps)) == plane.components(
        indices, intersecting_pairs
    )


def test_pruning_dense_tiles_preserves_union(spark):
    rng = np.random.default_rng(4)
    start = np.concatenate(
        [rng.normal(0, 30, (3000, 2)), rng.uniform(-900, 900, (150, 2))]
    )
    rows = [
        (n, *a, *b, 15.0)
        for n, (a, b) in enumerate(
            zip(start.tolist(), (start + rng.normal(0, 9, start.shape)).tolist())
        )
    ]
    capsules = spark.createDataFrame(rows, CAPSULE_SCHEMA)

    def summarize(dissolved):
        components = plane.components(
            range(len(rows)), [tuple(link) for link in dissolved.links.collect()]
        )
        return components, dissolved.outline.agg(F.sum("area_m2")).first()[0]

    (components, area), (pruned_components, pruned_area) = map(
        summarize,
        (
            dissolve_zones(capsules, 5000),
            dissolve_zones(capsules, 200, max_per_tile=300),
        ),
    )
    assert pruned_components == components and len(set(components.values())) > 50
    assert pruned_area == pytest.approx(area, rel=1e-4)


def test_area_by_cell_reports_full_coverage_for_interior_cells(spark):
    disc = spark.createDataFrame([(1, 3.0, -4.0, 3.0, -4.0, 50.0)], CAPSULE_SCHEMA)
    cell_areas = {
        (row.cell_x, row.cell_y): row.area_m2
        for row in area_by_cell(dissolve_zones(disc, 30).outline, 10).collect()
    }
    assert cell_areas[0, 0] == cell_areas[-2, 1] == 100 and (5, 4) not in cell_areas
    assert sum(cell_areas.values()) == pytest.approx(np.pi * 50**2, rel=0.002)


def test_saved_mask_can_be_reloaded_to_clip_lines(spark, tmp_path):
    zones = spark.createDataFrame(
        [(1, x, 0.0, x, 0.0, 150.0) for x in (500.0, 1000.0)], CAPSULE_SCHEMA
    )
    close_gaps(zones, 250).write(str(tmp_path))
    clipped = clip_to_mask(
        lines(spark, [0, 2000], [900j, 2000 + 900j]), Mask.read(spark, str(tmp_path))
    )
    assert_rows_equal(collect_rows(clipped), [(0, 350.0, 1150.0)])

"""Clip lines to buffers without constructing the buffer polygons.

A capsule is convex, so it intersects an edge in a single interval. That interval's endpoints are the
edge's outermost intersections with the capsule's two circles and two straight sides.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadzones.functions import geometry as g
from roadzones.operators.containment import clip_to_polygons
from roadzones.operators.grid import point_cell_key, edge_join
from roadzones.operators.proximity import CELL_M
from roadzones.operators.shapes import (
    with_derived_columns,
    filter_without_pushdown,
    line_edges,
    columns_except,
    shape_edges,
)
from roadzones.runtime import concurrently

MAX_HATCH_LINES = 2000


def _circle_crossings(end: int) -> dict[str, str]:
    offset_x = f"(u{end} - x1)"
    offset_y = f"(v{end} - y1)"
    return {
        f"_foot{end}": f"({offset_x} * _dx + {offset_y} * _dy) / _square",
        f"_off{end}": f"{offset_x} * _dy - {offset_y} * _dx",
        f"_room{end}": f"radius * radius * _square - _off{end} * _off{end}",
        f"_half{end}": f"IF(_room{end} >= 0, sqrt(_room{end}) / _square, NULL)",
    }


def _side_crossing(name: str, sign: str) -> dict[str, str]:
    axis_projection = (
        f"(x1 - u1 + _at{name} * _dx) * _du + (y1 - v1 + _at{name} * _dy) * _dv"
    )
    return {
        f"_at{name}": f"try_divide({sign}radius * sqrt(_axis) - _across, _du * _dy - _dv * _dx)",
        f"_along{name}": axis_projection,
        name: f"IF(_along{name} >= 0 AND _along{name} <= _axis, _at{name}, NULL)",
    }


def clip_to_capsules(
    edges: DataFrame,
    capsules: DataFrame,
    cell_size: float = CELL_M,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return one row per measured edge and intersecting capsule, with the interval inside the capsule."""
    pairs = edge_join(edges, capsules, cell_size, on)
    output_columns = columns_except(pairs, "cell", "u1", "v1", "u2", "v2")
    intersections = with_derived_columns(
        pairs,
        _dx="x2 - x1",
        _dy="y2 - y1",
        _du="u2 - u1",
        _dv="v2 - v1",
        _square="_dx * _dx + _dy * _dy",
        _axis="_du * _du + _dv * _dv",
        _across="_du * (y1 - v1) - _dv * (x1 - u1)",
        **_circle_crossings(1),
        **_circle_crossings(2),
        **_side_crossing("_port", "+"),
        **_side_crossing("_starboard", "-"),
        _first="least(_foot1 - _half1, _foot2 - _half2, _port, _starboard)",
        _last="greatest(_foot1 + _half1, _foot2 + _half2, _port, _starboard)",
        _start="greatest(_first, 0D)",
    )
    reference_cell = point_cell_key(
        "x1 + least(_start, 1D) * _dx",
        "y1 + least(_start, 1D) * _dy",
        g.double(cell_size),
    )
    return filter_without_pushdown(
        intersections,
        f"_first <= 1 AND _last >= 0 AND cell = {reference_cell}",
        output_columns,
        from_m=g.interpolate("m1", "m2", "_start"),
        to_m=g.interpolate("m1", "m2", "_last"),
    )


def hatch_polygons(zones: DataFrame, max_lines: float = MAX_HATCH_LINES) -> DataFrame:
    """Replace polygon interiors with horizontal hatch lines, so the capsules of ``rings`` cover the whole zone.

    The lines are less than two radii apart, and most buildings need none. A polygon that would need
    more than ``max_lines`` stays ``filled``.
    """
    spacing = "(1.9D * radius)"
    width, height = (
        f"(array_max(rings[0].{axis}) - array_min(rings[0].{axis}))" for axis in "xy"
    )
    with_line_count = with_derived_columns(
        zones,
        _lines=f"IF(filled AND {width} > {spacing}, floor({height} / {spacing}), 0)",
    )
    edges = g.edge_array("rings")
    scanline_ys = (
        f"transform(sequence(1, _lines), k -> array_min(rings[0].y) + k * {spacing})"
    )
    crossed_edges = "filter(edges, e -> (e.y1 > y) != (e.y2 > y))"
    intersection = g.point("e.x1 + (y - e.y1) / (e.y2 - e.y1) * (e.x2 - e.x1)", "y")
    intersections = f"sort_array(transform({crossed_edges}, e -> {intersection}))"
    spans = "filter(transform(walls, (wall, i) -> slice(walls, i + 1, 2)), (span, i) -> i % 2 = 0)"
    hatch_lines = f"flatten(transform(transform({scanline_ys}, y -> {intersections}), walls -> {spans}))"
    exceeds_limit = "false" if math.isinf(max_lines) else f"_lines > {max_lines}"
    return with_line_count.selectExpr(
        *columns_except(zones, "rings", "filled"),
        f"IF(_lines = 0 OR {exceeds_limit}, rings, concat(rings, transform(array({edges}), edges -> {hatch_lines})[0])) AS rings",
        f"{exceeds_limit} AS filled",
    )


def clip_to_zones(
    lines: DataFrame,
    zones: DataFrame,
    cell_size: float = CELL_M,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the parts of lines within ``radius`` of each shape, including polygon interiors.

    The result is measured edges with an interval and the attributes of both sides. A pair's intervals
    overlap; combine them with ``merge_intervals``. Both inputs are read repeatedly. Zones hatched by
    ``hatch_polygons`` need one join; any that are still ``filled`` need a second.
    """
    edges = line_edges(lines)
    polygons = zones.filter("filled")
    clipped, all_hatched = concurrently(
        lines.sparkSession,
        lambda: clip_to_capsules(edges, shape_edges(zones), cell_size, on),
        polygons.isEmpty,
    )
    if not all_hatched:
        clipped = clipped.unionByName(
            clip_to_polygons(edges, polygons, 4 * cell_size, on)
        )
    return clipped.drop("radius")

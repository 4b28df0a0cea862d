"""Spatial joins on the exact distance between whole shapes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadzones.functions import geometry as g
from roadzones.operators.containment import points_in_polygons
from roadzones.operators.grid import OTHER_EDGE_COLUMNS, edge_join
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    with_derived_columns,
    filter_without_pushdown,
    columns_except,
    shape_edges,
)
from roadzones.runtime import concurrently

CELL_M = 128.0


def edge_distance(
    edge: Sequence[str] = EDGE_COLUMNS, other_edge: Sequence[str] = OTHER_EDGE_COLUMNS
) -> str:
    """Return a SQL expression for the minimum distance between two edges, by default those of a joined row."""
    endpoint_distances = (
        g.distance_to_edge(*endpoint, *target)
        for source, target in ((edge, other_edge), (other_edge, edge))
        for endpoint in (source[:2], source[2:])
    )
    return f"IF({g.edges_cross(edge, other_edge)}, 0D, least({', '.join(endpoint_distances)}))"


def with_edge_distance(pairs: DataFrame) -> DataFrame:
    """Add ``gap``, the minimum distance between a joined row's two edges, reusing common subexpressions."""
    terms = {"_dx": "x2 - x1", "_dy": "y2 - y1", "_du": "u2 - u1", "_dv": "v2 - v1"}
    squared_distances = []
    for (a, b), (c, d) in (("xy", "uv"), ("uv", "xy")):
        terms[f"_per{c}"] = g.filled(f"1 / nullif(_d{c} * _d{c} + _d{d} * _d{d}, 0)")
        for end in (1, 2):
            offset_x = f"({a}{end} - {c}1)"
            offset_y = f"({b}{end} - {d}1)"
            prefix = f"_{a}{end}"
            terms[f"{prefix}_side"] = f"_d{c} * {offset_y} - _d{d} * {offset_x}"
            terms[f"{prefix}_share"] = g.clamp(
                f"({offset_x} * _d{c} + {offset_y} * _d{d}) * _per{c}"
            )
            terms[f"{prefix}_east"] = f"{offset_x} - {prefix}_share * _d{c}"
            terms[f"{prefix}_north"] = f"{offset_y} - {prefix}_share * _d{d}"
            squared_distances.append(
                f"{prefix}_east * {prefix}_east + {prefix}_north * {prefix}_north"
            )
    distance = f"IF(_x1_side * _x2_side < 0 AND _u1_side * _u2_side < 0, 0D, sqrt(least({', '.join(squared_distances)})))"
    return with_derived_columns(pairs, **terms, gap=distance).select(
        *pairs.columns, "gap"
    )


def _find_enclosed_shapes(
    shapes: DataFrame, polygons: DataFrame, cell_size: float, on: Sequence[str]
) -> DataFrame:
    """Find shapes whose first vertex is inside a polygon. Any other intersecting shape must cross its outline."""
    first_vertices = shapes.selectExpr(
        *columns_except(shapes, "rings", "filled"),
        "rings[0][0].x AS x",
        "rings[0][0].y AS y",
    )
    contained = points_in_polygons(
        first_vertices, polygons.filter("filled"), cell_size, on
    )
    return contained.drop("x", "y").withColumn("distance_m", lit(0.0))


def find_proximity_matches(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_M, on: Sequence[str] = ()
) -> DataFrame:
    """Find all pairs of shapes within the right shape's ``radius``. Most pairs produce several rows.

    The minimum ``distance_m`` over a pair's rows is the distance between the two shapes. Use this
    instead of ``distance_join`` when the result is aggregated anyway. Both inputs are read repeatedly.
    """
    output_columns = [
        *columns_except(left, "rings", "filled"),
        *columns_except(right, "rings", "filled", *on),
    ]

    def find_outline_matches() -> DataFrame:
        pairs = with_edge_distance(
            edge_join(shape_edges(left), shape_edges(right), cell_size, on)
        )
        return filter_without_pushdown(
            pairs, "gap <= radius", output_columns, distance_m="gap"
        )

    match_fns = [find_outline_matches]
    if "filled" in right.columns:
        match_fns.append(lambda: _find_enclosed_shapes(left, right, cell_size, on))
    if "filled" in left.columns:
        match_fns.append(lambda: _find_enclosed_shapes(right, left, cell_size, on))
    return reduce(DataFrame.unionByName, concurrently(left.sparkSession, *match_fns))


def distance_join(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_M, on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of shapes within the right shape's ``radius``, with their ``distance_m``.

    The distance is 0 inside a polygon. Each side's attributes must form a unique key.
    """
    matches = find_proximity_matches(left, right, cell_size, on)
    return matches.groupBy(*columns_except(matches, "distance_m")).agg(
        F.min("distance_m").alias("distance_m")
    )


def edges_within(edges: str, other_edges: str, radius: str) -> str:
    """Return a SQL predicate that checks whether two arrays of edges come within ``radius`` of each other."""
    a, b = (tuple(f"{edge}.{name}" for name in EDGE_COLUMNS) for edge in "ab")
    bbox_prefilter = " AND ".join(
        f"least({p}.{axis}1, {p}.{axis}2) - greatest({q}.{axis}1, {q}.{axis}2) <= {radius}"
        for axis in "xy"
        for p, q in ("ab", "ba")
    )
    return f"exists({edges}, a -> exists({other_edges}, b -> {bbox_prefilter} AND {edge_distance(a, b)} <= {radius}))"

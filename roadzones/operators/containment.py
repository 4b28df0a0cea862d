"""Point-in-polygon joins and line clipping. A polygon includes its boundary and excludes its holes.

Each polygon is split into horizontal bands that hold only the edges passing through them. Horizontal
ray casting stays within one band, so a large polygon becomes many small, independent rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadzones.functions import geometry as g
from roadzones.operators.grid import bbox_join
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    with_derived_columns,
    filter_without_pushdown,
    columns_except,
)

_EDGES_PER_BAND = 12


def _build_packed_bands(polygons: DataFrame) -> DataFrame:
    """Split polygons into horizontal bands.

    Most polygons have one band and no join match, so single-band polygons stay as rings until ``_unpack_bands``.
    """
    keep_cols = columns_except(polygons, "rings", "filled")
    bands = with_derived_columns(
        polygons,
        _box=g.bbox("rings"),
        _bands=f"ceil(least(size(flatten(rings)) / {_EDGES_PER_BAND}, sqrt(size(flatten(rings)))))",
        _whole="IF(_bands = 1, rings, NULL)",
        _edges=f"IF(_bands = 1, NULL, {g.edge_array('rings')})",
    ).selectExpr(
        *keep_cols,
        "_box",
        "_whole",
        "_edges",
        "_bands",
        "explode(sequence(1, _bands)) AS _band",
    )
    ymin, ymax = (
        g.interpolate("_box.ymin", "_box.ymax", f"(({k}) / _bands)")
        for k in ("_band - 1", "_band")
    )
    band_edges = "filter(_edges, e -> least(e.y1, e.y2) <= bbox.ymax AND greatest(e.y1, e.y2) >= bbox.ymin)"
    return with_derived_columns(
        bands, bbox=g.box("_box.xmin", ymin, "_box.xmax", ymax)
    ).selectExpr(
        *keep_cols,
        "bbox",
        "_whole",
        f"{band_edges} AS edges",
        "_band = _bands AS is_top",
    )


def _unpack_bands(bands: DataFrame) -> DataFrame:
    return bands.selectExpr(
        "* EXCEPT (_whole, edges)",
        f"coalesce(edges, {g.edge_array('_whole')}) AS edges",
    )


def polygon_bands(polygons: DataFrame) -> DataFrame:
    """Replace ``rings`` with one row per band, holding its ``bbox``, ``edges`` and ``is_top`` flag."""
    return _unpack_bands(_build_packed_bands(polygons))


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return one row per point ``x, y`` and containing polygon, with the attributes of both."""
    with_bbox = with_derived_columns(points, bbox=g.box("x", "y", "x", "y"))
    pairs = _unpack_bands(
        bbox_join(with_bbox, _build_packed_bands(polygons), cell_size, on).filter(
            "y < other_bbox.ymax OR is_top"
        )
    )
    is_inside = f"{g.contains_point('edges', 'x', 'y')} OR {g.point_on_boundary('edges', 'x', 'y')}"
    return filter_without_pushdown(
        pairs,
        is_inside,
        columns_except(pairs, "x", "y", "bbox", "other_bbox", "edges", "is_top"),
        x="x",
        y="y",
    )


def clip_to_polygons(
    edges: DataFrame, polygons: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return the intervals of measured edges inside each polygon.

    Intervals for the same edge and polygon may touch but never overlap.
    """
    with_bbox = with_derived_columns(
        edges,
        bbox=g.box(
            "least(x1, x2)", "least(y1, y2)", "greatest(x1, x2)", "greatest(y1, y2)"
        ),
    )
    pairs = bbox_join(with_bbox, _build_packed_bands(polygons), cell_size, on)
    pairs = _unpack_bands(pairs.filter("bbox.ymin < other_bbox.ymax OR is_top"))
    keep_cols = columns_except(pairs, "bbox", "other_bbox", "edges", "is_top")

    # Containment can only change where the polygon boundary crosses the edge or has a vertex on it.
    start_side, end_side = (
        g.turn(*EDGE_COLUMNS, f"e.x{end}", f"e.y{end}") for end in (1, 2)
    )
    cut_fraction = f"""CASE WHEN abs({start_side}) <= {g.EPSILON} * (m2 - m1) THEN {g.closest_point_fraction("e.x1", "e.y1", *EDGE_COLUMNS)}
                       WHEN {start_side} * {end_side} < 0 THEN try_divide(
                           {g.turn("e.x1", "e.y1", "e.x2", "e.y2", "x1", "y1")}, {end_side} - {start_side}) END"""
    pairs = with_derived_columns(
        pairs,
        _bottom="try_divide(other_bbox.ymin - y1, y2 - y1)",
        _top="try_divide(other_bbox.ymax - y1, y2 - y1)",
        _enters="greatest(0D, least(_bottom, _top))",
        _leaves="least(1D, greatest(_bottom, _top))",
        _close=f"""filter(edges, e -> least(e.x1, e.x2) <= bbox.xmax + {g.EPSILON}
                                      AND greatest(e.x1, e.x2) >= bbox.xmin - {g.EPSILON})""",
    )
    inner_cuts = f"filter(transform(_close, e -> {cut_fraction}), t -> t > _enters AND t < _leaves)"
    pieces = with_derived_columns(
        pairs, _cuts=f"concat(array(_enters), sort_array({inner_cuts}), array(_leaves))"
    ).selectExpr(
        *keep_cols,
        "edges",
        "_close",
        f"inline({g.vertex_pairs('_cuts')}) AS (_from, _to)",
    )
    pieces = with_derived_columns(
        pieces,
        _x="x1 + (_from + _to) / 2 * (x2 - x1)",
        _y="y1 + (_from + _to) / 2 * (y2 - y1)",
    )
    return filter_without_pushdown(
        pieces,
        f"_to > _from AND ({g.contains_point('edges', '_x', '_y')} OR {g.point_on_boundary('_close', '_x', '_y')})",
        keep_cols,
        from_m=g.interpolate("m1", "m2", "_from"),
        to_m=g.interpolate("m1", "m2", "_to"),
    )

"""Assemble points, lines and polygons from OSM nodes and ways."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, map_filter, when

from roadzones.functions import crs, tags
from roadzones.functions import geometry as g
from roadzones.operators.ordering import get_latest_records
from roadzones.operators.shapes import with_derived_columns
from roadzones.runtime import materialize

DEGENERATE_RING_REASON = "fewer than three distinct positions"


def current(elements: DataFrame) -> DataFrame:
    """Deduplicate elements by id, keeping the latest version."""
    return get_latest_records(elements, ["id"], "version")


def is_placed() -> Column:
    """Return whether a node's coordinates are within web map bounds. Never NULL."""
    return expr("coalesce(abs(lon) <= 180 AND abs(lat) <= 85, false)")


def promote_tags(df: DataFrame, keys: Sequence[str] = tags.TAG_COLUMNS) -> DataFrame:
    """Move the given tags into columns, and leave the rest in ``tags``."""
    remaining_tags = map_filter(tags.tags_or_empty(), lambda key, _: ~key.isin(*keys))
    return df.withColumns(
        {**{key: tags.tag(key) for key in keys}, "tags": remaining_tags}
    )


def select_valid_nodes(nodes: DataFrame) -> DataFrame:
    """Given current nodes, return ``ref, x, y`` in degrees for those with a valid position."""
    return nodes.filter(is_placed()).selectExpr("id AS ref", "lon AS x", "lat AS y")


def checkpoint_node_positions(nodes: DataFrame) -> DataFrame:
    """Checkpoint the result of ``select_valid_nodes``.

    Spark only splits a skewed join, such as on a node referenced by very many ways, if neither side comes
    directly from an aggregation.
    """
    return materialize(select_valid_nodes(nodes))


def with_nodes(ways: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``nodes``, the ordered ``(place, ref, x, y)`` of a way's resolved refs, and ``n_skipped``, the unresolved count."""
    refs = ways.selectExpr("id", "posexplode(refs) AS (place, ref)")
    sorted_nodes = expr("sort_array(collect_list(struct(place, ref, x, y))) AS nodes")
    resolved_df = ways.join(
        refs.join(positions, "ref").groupBy("id").agg(sorted_nodes), "id", "left"
    )
    resolved_df = resolved_df.withColumn("nodes", expr("coalesce(nodes, array())"))
    return with_derived_columns(
        resolved_df, n_skipped="coalesce(array_size(refs), 0) - size(nodes)"
    )


def _vertices() -> Column:
    return expr(crs.ring_to_mercator(g.remove_repeated_points("nodes")))


def build_points(nodes: DataFrame) -> DataFrame:
    """Build points with ``x, y`` in EPSG:3857 from tagged nodes. Invalid rows get a rejection ``reason``."""
    return promote_tags(nodes.filter(tags.tag_count() > 0)).select(
        col("id").alias("osm_id"),
        *tags.TAG_COLUMNS,
        "tags",
        when(is_placed(), expr(crs.mercator_x("lon"))).alias("x"),
        when(is_placed(), expr(crs.mercator_y("lat"))).alias("y"),
        when(expr("lon IS NULL OR lat IS NULL"), "no position")
        .when(~is_placed(), "position out of range")
        .alias("reason"),
    )


def is_line_way() -> Column:
    return (tags.tag_count() > 0) & ~tags.is_area_way()


def build_lines(ways: DataFrame) -> DataFrame:
    """Build ``vertices`` for tagged non-area ways from ``with_nodes``. Invalid rows get a rejection ``reason``."""
    lines = promote_tags(ways.filter(is_line_way()))
    has_length = expr("exists(nodes, v -> v.x != nodes[0].x OR v.y != nodes[0].y)")
    return lines.select(
        col("id").alias("osm_id"),
        *tags.TAG_COLUMNS,
        "tags",
        "n_skipped",
        _vertices().alias("vertices"),
        when(~has_length, "fewer than two vertices").alias("reason"),
    )


def build_polygons(ways: DataFrame) -> DataFrame:
    """Build a ``ring`` for each area way from ``with_nodes``. Invalid rows get a rejection ``reason``."""
    other_nodes = "filter(nodes, v -> v.x != nodes[0].x OR v.y != nodes[0].y)"
    has_three_points = expr(
        f"exists(array({other_nodes}), rest -> exists(rest, v -> v.x != rest[0].x OR v.y != rest[0].y))"
    )
    return promote_tags(ways.filter(tags.is_area_way())).select(
        col("id").alias("osm_id"),
        *tags.TAG_COLUMNS,
        "tags",
        _vertices().alias("ring"),
        when(col("n_skipped") > 0, "a node is absent or has no position")
        .when(~has_three_points, DEGENERATE_RING_REASON)
        .alias("reason"),
    )


def to_layer(
    df: DataFrame,
    element_type: str,
    geom_type: str,
    rings: str,
    *extra_cols: str,
    number: str = "osm_id",
) -> DataFrame:
    """Convert built features to a layer. The low two bits of ``fid`` encode ``element_type``, since ids overlap across types."""
    geom = f"named_struct('kind', '{geom_type}', 'srid', {crs.WEB_MERCATOR}, 'rings', {rings})"
    fid = f"shiftleft({number}, 2) + {('node', 'way', 'relation').index(element_type)}"
    return df.selectExpr(
        f"{fid} AS fid",
        "osm_id",
        *tags.TAG_COLUMNS,
        "tags",
        f"{geom} AS geom",
        *extra_cols,
    )


def point_layer(points: DataFrame) -> DataFrame:
    return to_layer(points, "node", "Point", "array(array(struct(x, y)))")


def line_layer(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return to_layer(lines, "way", "LineString", "array(vertices)", *extra_cols)


def polygon_layer(polygons: DataFrame) -> DataFrame:
    return to_layer(polygons, "way", "Polygon", "array(ring)")

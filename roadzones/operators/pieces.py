"""Aggregate a line's intervals into a ``pieces`` array and convert them back to geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadzones.functions import geometry as g
from roadzones.functions import utm


def collect_pieces() -> Column:
    """Aggregate one road's intervals into a sorted ``pieces`` array."""
    return expr("sort_array(collect_list(struct(from_m, to_m))) AS pieces")


def pieces_length() -> Column:
    return expr("aggregate(pieces, 0D, (total, s) -> total + (s.to_m - s.from_m))")


def piece_rings_expr() -> str:
    """Return a SQL expression for the rings of a line's ``pieces``, in metric coordinates."""
    return f"transform(pieces, s -> {g.cut('path', 's.from_m', 's.to_m')})"


def with_multiline_geom(lines: DataFrame, metric_srid: int) -> DataFrame:
    """Add ``geom``, the ``rings`` of the ``pieces`` as a MultiLineString in EPSG:3857.

    Only endpoints created by clipping use reprojected coordinates. All other vertices are exactly as stored.
    """
    start_vertex = "IF(s.from_m <= 0, stored[0], ring[0])"
    end_vertex = "IF(s.to_m >= length_m, element_at(stored, -1), element_at(ring, -1))"
    interior_vertices = (
        "filter(stored, (v, k) -> path[k].m > s.from_m AND path[k].m < s.to_m)"
    )
    line = f"IF(s.from_m <= 0 AND s.to_m >= length_m, stored, concat(array({start_vertex}), {interior_vertices}, array({end_vertex})))"
    reprojected = lines.withColumn("geom", utm.rings_to_mercator("rings", metric_srid))
    return reprojected.withColumn(
        "geom", expr(f"zip_with(pieces, geom, (s, ring) -> {line})")
    )

"""Locate the speed limit signs needed if every eligible segment were limited to 30 km/h."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr

from roadzones.functions import crs, tags
from roadzones.operators.selection import select_roads
from roadzones.plans.analysis import Analysis
from roadzones.sources.tables import Layers


def find_sign_sites(result_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``lon, lat, site, road_fid`` for each point where an eligible segment meets one with a higher limit.

    ``site`` is 'mid_road' where a segment ends between two vertices, and 'junction' otherwise.
    ``road_fid`` is the smallest ``fid`` among the eligible roads at that point.
    """
    eligible_vertices = result_df.selectExpr(
        "fid", "inline(flatten(geom))", "true AS limited", "false AS stored"
    )
    fast_roads = select_roads(lines).filter(~tags.is_slow(tags.tag("maxspeed")))
    source_vertices = fast_roads.selectExpr(
        "fid", "inline(geom.rings[0])", "false", "true"
    )
    grouped_vertices = (
        eligible_vertices.join(fast_roads, "fid", "left_semi")
        .union(source_vertices)
        .groupBy("x", "y", "fid")
    )
    candidate_sites = (
        grouped_vertices.agg(
            bool_or("limited").alias("limited"), bool_or("stored").alias("stored")
        )
        .groupBy("x", "y")
        .agg(
            expr("min(IF(limited, fid, NULL)) AS road_fid"),
            expr("bool_or(NOT stored) AS cut"),
            expr("bool_or(NOT limited) AS meets_fast"),
        )
    )
    return candidate_sites.filter(
        "road_fid IS NOT NULL AND (cut OR meets_fast)"
    ).selectExpr(
        f"{crs.longitude('x')} AS lon",
        f"{crs.latitude('y')} AS lat",
        "IF(cut, 'mid_road', 'junction') AS site",
        "road_fid",
    )


def speed_sign_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign locations where a new 30 km/h limit would begin or end."""
    layers = Layers.read(spark, data_dir)
    return find_sign_sites(Analysis(layers).result(), layers.lines)

"""Trigger features (schools, crossings, dwellings) that justify a lower speed limit, and their buffer zones."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    row_number,
)

from roadzones.operators.chains import order_chains, pair_endpoints
from roadzones.operators.components import connected_components
from roadzones.operators.dissolve import buffer_polygons, dissolve_zones
from roadzones.operators.overlay import hatch_polygons
from roadzones.operators.selection import (
    distinct_triggers,
    match_trigger_rules,
    trigger_zones,
)
from roadzones.operators.shapes import as_shapes, shape_edges, stacked
from roadzones.operators.skew import repartition_fixed, with_group_totals
from roadzones.plans.inputs import read_features
from roadzones.rules import NOISE, SOCIAL
from roadzones.runtime import materialize, new_folder, store

_TILE_M = 2000.0


def trigger_objects(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one row per feature and matching rule: 'facility', 'zebra' or 'dwelling'."""
    triggers = match_trigger_rules(read_features(spark, data_dir)).selectExpr(
        "fid",
        "rule",
        "layer",
        "osm_id",
        "trigger_type",
        "int(radius) AS radius_m",
        "geom",
    )
    return store(triggers, folder or new_folder(spark, "triggers")).drop("geom")


def trigger_buffer_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigger's buffer zone as one polygon in the metric CRS, for maps and other tools."""
    zones = trigger_zones(read_features(spark, data_dir)).select(
        "fid", "trigger_type", "radius", "geom"
    )
    # Buffering multiplies the vertex count by about twenty, so the scan's partitions are too coarse.
    return buffer_polygons(as_shapes(repartition_fixed(zones, "fid")))


def _outline_rings(paths: DataFrame) -> DataFrame:
    """Stitch paths split at tile boundaries into rings, and identify holes by winding order."""
    is_closed = expr("vertices[0] = element_at(vertices, -1)")
    closed_rings = paths.filter(is_closed).selectExpr(
        "zone_id",
        "piece AS ring_id",
        "area_m2 < 0 AS is_hole",
        "1L AS part_no",
        "vertices",
    )
    open_paths = paths.filter(~is_closed)
    endpoints = open_paths.selectExpr(
        "zone_id",
        "piece",
        "posexplode(array(vertices[0], element_at(vertices, -1))) AS (side, spot)",
    ).selectExpr(
        "*",
        "side = 1 AS at_tail",
        "struct(rint(spot.x * 100), rint(spot.y * 100)) AS place",
    )
    endpoints = endpoints.withColumn(
        "turn",
        row_number().over(
            Window.partitionBy("zone_id", "place", "side").orderBy("spot")
        ),
    )
    chain_order = order_chains(
        open_paths.selectExpr("piece", "1D AS length"),
        pair_endpoints(endpoints, "zone_id", "place", "turn"),
    )
    parts = with_group_totals(
        materialize(open_paths.join(chain_order, "piece")),
        ["chain"],
        "piece",
        ring_m2=(F.sum, "area_m2"),
    )
    return closed_rings.union(
        parts.selectExpr("zone_id", "chain", "ring_m2 < 0", "seq_no", "vertices")
    )


def dissolve_triggers(features: DataFrame, outline_path: str) -> DataFrame:
    """Dissolve overlapping trigger zones and return ``zone_id, n_social, n_noise, area_m2``.

    Outlines are written as ``zone_id, ring_id, is_hole, part_no, vertices``. A ring that spans
    several tiles is stored in consecutive parts, so a city-sized outline does not end up in one row.
    """
    triggers = materialize(
        hatch_polygons(distinct_triggers(features), math.inf).withColumnRenamed(
            "trigger_fid", "owner"
        )
    )
    outline, links = dissolve_zones(
        shape_edges(triggers.select("owner", "radius", "rings")), _TILE_M
    )
    components = connected_components(links).toDF("owner", "zone_id")

    def with_zone_id(df: DataFrame) -> DataFrame:
        return df.join(components, "owner", "left").withColumn(
            "zone_id", coalesce("zone_id", "owner")
        )

    paths = materialize(
        with_zone_id(outline).withColumn("piece", monotonically_increasing_id())
    )
    store(_outline_rings(paths), outline_path)

    contributions = stacked(
        with_zone_id(triggers).select("zone_id", "trigger_type", "copies"),
        paths.select("zone_id", "area_m2"),
    )
    return contributions.groupBy("zone_id").agg(
        expr(f"sum(IF(trigger_type = '{SOCIAL}', copies, 0)) AS n_social"),
        expr(f"sum(IF(trigger_type = '{NOISE}', copies, 0)) AS n_noise"),
        F.sum("area_m2").alias("area_m2"),
    )


def dissolved_zones(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one row per connected protected area, keyed by its lowest ``fid``, and write the outlines."""
    return dissolve_triggers(
        read_features(spark, data_dir), folder or new_folder(spark, "zone-outlines")
    )

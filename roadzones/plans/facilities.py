"""Proximity reports for schools, care facilities, playgrounds and their nearby roads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.density import density_clusters
from roadzones.operators.nearest import nearest_join
from roadzones.operators.proximity import distance_join
from roadzones.operators.selection import select_facilities, select_roads
from roadzones.operators.shapes import as_anchors, as_shapes, buffer_zones
from roadzones.plans.inputs import (
    distinct_road_shapes,
    read_features,
    read_lines,
    read_places,
)
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import materialize_all

SAME_PLACE_M = 1
CLUSTER_RADIUS_M = 150
CLUSTER_MIN_FEATURES = 4


def _read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read facilities with a geometry fingerprint, ``site``, so distances are computed once per distinct geometry."""
    return select_facilities(read_places(spark, data_dir)).withColumn(
        "site", expr(g.fingerprint("geom.rings"))
    )


def _distinct_site_shapes(facilities: DataFrame, *attributes: str) -> DataFrame:
    return as_shapes(facilities.select("site", *attributes, "geom").distinct())


def nearest_main_road_per_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's nearest main road, with no distance limit. Break ties within 1 mm by lowest ``fid``."""
    facilities = _read_facilities(spark, data_dir)
    main_roads = read_lines(spark, data_dir).filter(tags.is_main_road())
    sites, roads = materialize_all(
        _distinct_site_shapes(facilities),
        distinct_road_shapes(main_roads, "highway", "maxspeed"),
    )
    nearest = nearest_join(
        sites, roads.select("road_fid", "rings"), "site", "road_fid"
    ).join(roads, "road_fid")
    return (
        facilities.select("fid", "site")
        .join(nearest, "site", "left")
        .selectExpr(
            "fid AS facility_fid", "road_fid", "highway", "maxspeed", "distance_m"
        )
    )


def facility_protection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each facility by the speed limits within 50 m: 'protected', 'exposed', 'unknown' or 'no_road'."""
    facilities = _read_facilities(spark, data_dir)
    sites, roads = materialize_all(
        buffer_zones(_distinct_site_shapes(facilities), DEFAULT_RULES.social_radius_m),
        distinct_road_shapes(select_roads(read_lines(spark, data_dir)), "maxspeed"),
    )
    maxspeed = col("maxspeed")
    speed_conditions = {
        "n_slow": tags.is_slow(maxspeed),
        "n_unknown": maxspeed.isNull(),
        "n_fast": maxspeed.isNotNull() & ~tags.is_slow(maxspeed),
    }
    site_stats = (
        distance_join(roads, sites)
        .groupBy("site")
        .agg(
            *(
                F.sum(when(condition, col("copies"))).alias(name)
                for name, condition in speed_conditions.items()
            ),
            F.max(
                when(maxspeed.rlike(r"\A[0-9]{1,3}\z"), maxspeed.try_cast("int"))
            ).alias("top_speed"),
        )
    )
    status = """CASE WHEN n_fast > 0 THEN 'exposed' WHEN n_unknown > 0 THEN 'unknown'
                     WHEN n_slow > 0 THEN 'protected' ELSE 'no_road' END"""
    return (
        facilities.join(site_stats, "site", "left")
        .fillna(0, list(speed_conditions))
        .selectExpr(
            "fid AS facility_fid",
            "amenity",
            "leisure",
            *speed_conditions,
            f"{status} AS status",
            "top_speed",
        )
    )


def facilities_mapped_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-type facilities within 1 m, such as a school mapped as both a point and a polygon."""
    # A struct join key makes the comparison of amenity and leisure null-safe.
    facilities = _read_facilities(spark, data_dir).withColumn(
        "use", struct("amenity", "leisure")
    )
    sites, left = materialize_all(
        _distinct_site_shapes(facilities, "use"),
        facilities.selectExpr("use", "site", "struct(fid, geom.kind, name) AS one"),
    )
    site_pairs = distance_join(
        sites,
        buffer_zones(sites.withColumnRenamed("site", "other_site"), SAME_PLACE_M),
        on=["use"],
    )
    right = left.selectExpr("use", "site AS other_site", "one AS other")
    pairs = (
        site_pairs.join(left, ["use", "site"])
        .join(right, ["use", "other_site"])
        .filter("one.fid < other.fid")
    )
    return pairs.selectExpr(
        "one.fid AS low_fid",
        "other.fid AS high_fid",
        "lower(concat(least(one.kind, other.kind), '_', greatest(one.kind, other.kind))) AS pairing",
        "one.name = other.name AS same_name",
    )


def facility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities and crossings by density to find where an area-wide zone is preferable to corridors."""
    features = read_features(spark, data_dir).filter(
        tags.is_facility() | tags.is_zebra()
    )
    clustered = density_clusters(
        as_anchors(features.select("fid", "geom")),
        CLUSTER_RADIUS_M,
        CLUSTER_MIN_FEATURES,
    )
    return clustered.select("fid", "cluster_id", "membership", "n_neighbours")

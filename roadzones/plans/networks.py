"""Road network analysis: connected components and shortest-path distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.components import link_by_shared_columns, with_component
from roadzones.operators.grid import edge_join
from roadzones.operators.intervals import (
    number_intervals,
    premerge_intervals,
    union_intervals,
)
from roadzones.operators.paths import network_distances, network_edges
from roadzones.operators.proximity import CELL_M
from roadzones.operators.selection import select_facilities, select_zebra_crossings
from roadzones.operators.shapes import as_anchors, as_lines, buffer_zones, stacked
from roadzones.operators.skew import with_group_totals
from roadzones.plans.analysis import Analysis
from roadzones.plans.elements import read_current
from roadzones.runtime import materialize, materialize_all
from roadzones.sources.tables import Layers

# Highway types that are closed to pedestrians.
NOT_WALKABLE = ("motorway", "motorway_link", "trunk", "trunk_link")
ACCESS_M = 100


def connected_slow_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group residential and triggered roads by shared vertices into components that could be signposted as zones."""
    analysis = Analysis(Layers.read(spark, data_dir))
    triggered = analysis.main_roads.join(
        analysis.triggered.select("fid").distinct(), "fid", "left_semi"
    )
    roads = materialize(
        analysis.residential_roads.unionByName(triggered).select(
            "fid", "length_m", "stored"
        )
    )
    links = link_by_shared_columns(
        roads.selectExpr("fid", "inline(stored)"), "fid", "x", "y"
    )
    components = materialize(
        with_component(roads.drop("stored"), "fid", links, "zone_id")
    )
    totals = {"zone_roads": (F.sum, lit(1)), "zone_length_m": (F.sum, "length_m")}
    return with_group_totals(components, ["zone_id"], "fid", **totals).select(
        "fid", "zone_id", *totals
    )


def road_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highways that share nodes into connected components (islands).

    Small islands without a main road are likely mapping errors.
    """
    ways = read_current(spark, data_dir, "osm_ways").selectExpr(
        "id AS way_id",
        "tags['highway'] AS highway",
        "array_distinct(array_compact(refs)) AS refs",
    )
    ways = materialize(ways.filter("highway IS NOT NULL AND array_size(refs) > 0"))
    links = link_by_shared_columns(
        ways.selectExpr("way_id", "explode(refs) AS ref"), "way_id", "ref"
    )
    components = materialize(
        with_component(ways.drop("refs"), "way_id", links, "island_id")
    )
    totals = {
        "island_ways": (F.sum, lit(1)),
        "has_main_road": (F.max, tags.is_main_road()),
    }
    return with_group_totals(components, ["island_id"], "way_id", **totals).select(
        "way_id", "island_id", *totals
    )


def network_zone_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relevant road segments within 150 m network distance of a triggered segment."""
    analysis = Analysis(Layers.read(spark, data_dir))
    max_distance = g.double(analysis.rules.extension_m)
    edges = network_edges(analysis.roads.select("fid", "stored", "path"))
    triggered = materialize(
        premerge_intervals(analysis.triggered, ["fid", "m1", "m2"]).join(
            edges, ["fid", "m1", "m2"]
        )
    )
    seeds = triggered.selectExpr(
        "stack(2, x1, y1, from_m - m1, x2, y2, m2 - to_m) AS (x, y, distance)"
    )
    distances = materialize(network_distances(edges, seeds, analysis.rules.extension_m))

    # Coverage of each edge extends outward from its triggered intervals and from both endpoints.
    endpoints = edges.selectExpr(
        "fid", "m1", "m2", "stack(2, x1, y1, m1, x2, y2, m2) AS (x, y, at_m)"
    )
    sources = triggered.selectExpr(
        "fid", "m1", "m2", "from_m", "to_m", f"{max_distance} AS left_m"
    ).union(
        endpoints.join(distances, ["x", "y"]).selectExpr(
            "fid", "m1", "m2", "at_m", "at_m", f"{max_distance} - distance"
        )
    )
    covered = sources.selectExpr(
        "fid",
        "greatest(from_m - left_m, m1) AS from_m",
        "least(to_m + left_m, m2) AS to_m",
    )
    intervals = number_intervals(union_intervals(covered, ["fid"]), ["fid"])
    return intervals.selectExpr("fid AS road_fid", "piece_no", "from_m", "to_m")


def _as_zero_length_edges(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "* EXCEPT (x, y)", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )


def distance_to_zebra_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest walking distance from each facility to a zebra crossing.

    Each route runs up to 100 m in a straight line to a vertex, then follows the walkable network.
    """
    layers = Layers.read(spark, data_dir)
    walkable = layers.lines.filter(~col("highway").isin(*NOT_WALKABLE))
    ways, facilities = materialize_all(
        as_lines(walkable.select("geom")),
        as_anchors(select_facilities(layers.features()).select("fid", "geom")),
    )
    crossings = select_zebra_crossings(layers.features()).selectExpr(
        "inline(geom.rings[0])", "0D AS distance"
    )
    distances = network_distances(network_edges(ways), crossings)
    zipped_coords = ways.selectExpr("inline(arrays_zip(stored, path))")
    all_vertices = zipped_coords.selectExpr(
        "stored.*", "path.x AS east", "path.y AS north"
    )
    vertices = (
        stacked(all_vertices, distances)
        .groupBy("x", "y")
        .min("east", "north", "distance")
    )
    vertices = materialize(vertices.drop("x", "y").toDF("x", "y", "distance"))

    access_buffers = buffer_zones(
        _as_zero_length_edges(facilities.select("x", "y").distinct()), ACCESS_M
    )
    access_distance = g.norm("x1 - u1", "y1 - v1")
    walking_distances = (
        edge_join(_as_zero_length_edges(vertices), materialize(access_buffers), CELL_M)
        .filter(f"{access_distance} <= radius")
        .groupBy(col("u1").alias("x"), col("v1").alias("y"))
        .agg(expr(f"min({access_distance} + distance) AS walk_m"))
        .selectExpr("*", "IF(walk_m IS NULL, 'unreachable', 'ok') AS status")
    )
    return facilities.join(walking_distances, ["x", "y"], "left").selectExpr(
        "fid AS facility_fid", "coalesce(status, 'no_access') AS status", "walk_m"
    )

"""Reports by district. Districts may overlap; anything in an overlap counts in full towards each district."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lit, row_number, when

from roadzones.functions import geometry as g
from roadzones.functions import tags, utm
from roadzones.operators.containment import clip_to_polygons, points_in_polygons
from roadzones.operators.proximity import find_proximity_matches
from roadzones.operators.selection import (
    select_dwellings,
    select_roads,
    deduplicate_features,
)
from roadzones.operators.shapes import (
    as_lines,
    as_shapes,
    buffer_zones,
    line_edges,
    stacked,
)
from roadzones.plans.analysis import Analysis
from roadzones.plans.inputs import (
    distinct_road_shapes,
    read_lines,
    read_places,
    read_relevant_roads,
)
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import concurrently, materialize, materialize_all
from roadzones.sources.tables import Layers, read_table

DISTRICT_CELL_M = 512.0
TOP_STREETS = 5


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the districts as shapes, with ``district_fid`` and ``district_name``."""
    districts = read_table(spark, data_dir, "map_polygons").filter(tags.is_district())
    return as_shapes(
        districts.selectExpr("fid AS district_fid", "name AS district_name", "geom")
    )


def _clip_to_districts(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Clip lines to each district, returning the length of each piece as ``inside_m``."""
    pieces = clip_to_polygons(
        line_edges(lines), districts.select("district_fid", "rings"), DISTRICT_CELL_M
    )
    return pieces.selectExpr(
        "district_fid", *lines.drop("path").columns, "to_m - from_m AS inside_m"
    )


def _sum_length_where(where: Column, name: str) -> Column:
    return F.sum(when(where, col("inside_m")).otherwise(0.0)).alias(name)


def eligible_length_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length in metres of relevant, residential and eligible main roads per district."""
    analysis, districts = concurrently(
        spark,
        lambda: Analysis(Layers.read(spark, data_dir)),
        lambda: materialize(read_districts(spark, data_dir)),
    )
    roads = analysis.roads.select(
        when(tags.is_residential(), "residential").otherwise("main").alias("part"),
        "path",
    )
    eligible_lines = (
        analysis.result()
        .filter(tags.is_main_road())
        .selectExpr("explode(geom) AS line")
    )
    lines = materialize(
        roads.union(eligible_lines.select(lit("eligible"), utm.metric_path("line")))
    )
    pieces = stacked(
        _clip_to_districts(lines, districts),
        districts.select("district_fid", "district_name"),
    )
    return pieces.groupBy("district_fid").agg(
        F.max("district_name").alias("district_name"),
        _sum_length_where(col("part") != "eligible", "relevant_m"),
        _sum_length_where(col("part") == "residential", "residential_m"),
        _sum_length_where(col("part") == "eligible", "eligible_main_m"),
    )


def speed_tag_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum slow, untagged and other road length in metres by district and road class, with an 'all' classes rollup."""
    speed = (
        when(isnull("maxspeed"), "untagged")
        .when(tags.is_slow(col("maxspeed")), "slow")
        .otherwise("other")
    )
    roads = select_roads(read_lines(spark, data_dir)).select(
        "fid", "highway", speed.alias("speed"), "geom"
    )
    roads, districts = materialize_all(
        as_lines(roads).drop("stored", "length_m"), read_districts(spark, data_dir)
    )
    by_road = _clip_to_districts(roads, districts).groupBy(
        "district_fid", "fid", "highway", "speed"
    )
    road_lengths = (
        by_road.agg(F.sum("inside_m").alias("inside_m"))
        .filter(col("inside_m") > g.EPSILON)
        .withColumn("highway", expr("explode(array(highway, 'all'))"))
        .unionByName(
            districts.selectExpr("district_fid", "'all' AS highway"),
            allowMissingColumns=True,
        )
    )
    length_aggs = (
        _sum_length_where(col("speed") == kind, f"{kind}_m")
        for kind in ("slow", "untagged", "other")
    )
    return road_lengths.groupBy("district_fid", "highway").agg(
        count("fid").alias("n_roads"), *length_aggs
    )


def noisiest_streets_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five main streets per district, ranked by dwellings within 15 m of their relevant roads."""
    streets = read_relevant_roads(spark, data_dir).filter(
        tags.is_main_road() & (col("name") != "")
    )
    dwellings, streets, districts = materialize_all(
        as_shapes(
            deduplicate_features(
                select_dwellings(read_places(spark, data_dir)).select("fid", "geom"),
                "fid",
            )
        ),
        buffer_zones(
            distinct_road_shapes(streets, "name").select("name", "rings"),
            DEFAULT_RULES.noise_radius_m,
        ),
        read_districts(spark, data_dir).select("district_fid", "rings"),
    )
    exposed = (
        find_proximity_matches(dwellings.drop("copies"), streets)
        .select("fid", "name")
        .distinct()
        .join(dwellings, "fid")
    )
    exposed = materialize(
        exposed.selectExpr(
            "name AS street_name", "copies", "inline(slice(rings[0], 1, 1))"
        )
    )
    by_street = points_in_polygons(exposed, districts, DISTRICT_CELL_M).groupBy(
        "district_fid", "street_name"
    )
    rank_window = Window.partitionBy("district_fid").orderBy(
        desc("n_dwellings"), "street_name"
    )
    return (
        by_street.agg(F.sum("copies").alias("n_dwellings"))
        .select(
            "district_fid",
            row_number().over(rank_window).alias("place"),
            "street_name",
            "n_dwellings",
        )
        .filter(col("place") <= TOP_STREETS)
    )

"""Jobs that prepare layers for publishing: reprojection, extent calculation and key validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, min_by, when

from roadzones.functions import crs, tags
from roadzones.functions import geometry as g
from roadzones.operators.keys import require_unique_key
from roadzones.operators.ordering import assign_ids
from roadzones.operators.shapes import (
    with_derived_columns,
    layer_extent,
    reproject,
    stacked,
)
from roadzones.sources.tables import LAYER_TABLES, Layers, read_table


def reproject_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every feature to EPSG:4326 and EPSG:25832, with its bounding box in metres."""
    features = Layers.read(spark, data_dir).features()
    in_degrees = with_derived_columns(
        features,
        rings_4326=f"transform(geom.rings, ring -> {crs.ring_to_degrees('ring')})",
    )
    in_metres = reproject(in_degrees, crs.WEB_MERCATOR, crs.UTM_32N)
    return in_metres.selectExpr(
        "fid", "geom.kind", "rings_4326", "geom.rings AS rings_25832", "bbox.*"
    )


def layer_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and bounding box of each layer, the context roads and the whole map."""
    is_context = (col("layer") == "line") & tags.is_context_road()
    layer_names = array("layer", lit("all"), when(is_context, "roads"))
    features = (
        Layers.read(spark, data_dir)
        .features()
        .select(explode(layer_names).alias("layer"), "geom")
    )
    all_layers = spark.range(1).select(
        explode(lit([*LAYER_TABLES, "roads", "all"])).alias("layer")
    )
    return layer_extent(
        stacked(features.filter("layer IS NOT NULL"), all_layers), ["layer"]
    )


def check_layer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate OSM IDs per layer as 'copy', 'split' or 'mixed'. Raise if ``fid`` is not a unique key."""
    features = Layers.read(spark, data_dir).features()
    require_unique_key(features, "fid", within=["layer"])
    shapes = features.groupBy("layer", "osm_id", expr(g.fingerprint("geom.rings"))).agg(
        count("*").alias("copies"), F.min("fid").alias("fid")
    )
    id_stats = shapes.groupBy("layer", "osm_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_shapes"),
        F.min("fid").alias("first_fid"),
    )
    verdict = (
        "CASE n_shapes WHEN 1 THEN 'copy' WHEN n_rows THEN 'split' ELSE 'mixed' END"
    )
    return with_derived_columns(id_stats.filter("n_rows > 1"), verdict=verdict)


def number_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic sequential IDs 1..N within each layer, ordered by ``osm_id`` and then ``fid``."""
    features = Layers.read(spark, data_dir).features().select("fid", "layer", "osm_id")
    return assign_ids(features, ["osm_id", "fid"], within=["layer"])


def gather_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate geometries, then aggregate them into one MultiLineString or MultiPolygon per source element."""
    features = read_table(spark, data_dir, "map_lines").union(
        read_table(spark, data_dir, "map_polygons")
    )
    grouped = features.groupBy(
        expr("concat('Multi', geom.kind) AS kind"),
        "osm_id",
        expr("geom.rings AS rings"),
    )
    distinct_shapes = grouped.agg(
        F.min("fid").alias("fid"), min_by("name", "fid").alias("name")
    )
    return distinct_shapes.groupBy("kind", "osm_id").agg(
        F.min("fid").alias("first_fid"),
        min_by("name", "fid").alias("name"),
        expr("int(count(*)) AS n_shapes"),
        expr("sort_array(collect_list(struct(fid, rings))).rings AS shapes"),
    )

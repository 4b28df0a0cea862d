"""Shared job inputs: roads and triggers in metric coordinates."""

from pyspark.sql import DataFrame, SparkSession

from roadzones.functions import tags
from roadzones.operators.selection import (
    select_relevant_roads,
    trigger_zones,
    deduplicate_features,
)
from roadzones.operators.shapes import as_shapes
from roadzones.sources.tables import Layers, read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the line layer and extract the ``maxspeed`` tag into a column."""
    return read_table(spark, data_dir, "map_lines").withColumn(
        "maxspeed", tags.tag("maxspeed")
    )


def read_relevant_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_relevant_roads(read_lines(spark, data_dir))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers.read(spark, data_dir).features()


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points and polygons, which are the features that can represent a facility or a residence."""
    return read_table(spark, data_dir, "map_points").union(
        read_table(spark, data_dir, "map_polygons")
    )


def road_shapes(roads: DataFrame, *attributes: str) -> DataFrame:
    """Convert roads to shapes keyed by ``road_fid``."""
    return as_shapes(roads.selectExpr("fid AS road_fid", *attributes, "geom")).drop(
        "filled"
    )


def distinct_road_shapes(roads: DataFrame, *attributes: str) -> DataFrame:
    """Return ``road_shapes`` deduplicated by geometry and attributes, with each group's row count in ``copies``."""
    return road_shapes(
        deduplicate_features(roads.select("fid", *attributes, "geom"), "fid"),
        *attributes,
        "copies"
    )


def trigger_shapes(features: DataFrame, *attributes: str) -> DataFrame:
    """Convert all triggers, including duplicates, to shapes with ``trigger_fid, trigger_type, radius``."""
    zones = trigger_zones(features)
    return as_shapes(
        zones.selectExpr(
            "fid AS trigger_fid", "trigger_type", "radius", *attributes, "geom"
        )
    )

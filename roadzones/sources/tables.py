"""Input tables and their schemas. Each table is stored in a data folder as ``<name>.parquet``."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadzones.functions.geometry import RINGS_TYPE
from roadzones.sources import folders

TAGS = "tags map<string,string>"
MEMBERS = "members array<struct<type:string,ref:bigint,role:string>>"

_EDIT_METADATA_FIELDS = "version int, changed_at timestamp, user_id bigint"
_FEATURE_FIELDS = (
    "osm_id bigint, name string, highway string, amenity string, leisure string, building string, "
    f"{TAGS}, geom struct<kind:string,srid:int,rings:{RINGS_TYPE}>"
)

LAYER_SCHEMA = f"fid bigint, {_FEATURE_FIELDS}"
LAYER_TABLES = {"point": "map_points", "line": "map_lines", "polygon": "map_polygons"}
LAYER_KINDS = {"point": "Point", "line": "LineString", "polygon": "Polygon"}

SCHEMAS = {
    "extract_files": "file_name string, received_at timestamp, file_bytes binary",
    "osm_nodes": f"id bigint, lon double, lat double, {TAGS}, {_EDIT_METADATA_FIELDS}",
    "osm_ways": f"id bigint, refs array<bigint>, {TAGS}, {_EDIT_METADATA_FIELDS}",
    "osm_relations": f"id bigint, {MEMBERS}, {TAGS}, {_EDIT_METADATA_FIELDS}",
    "osm_changes": (
        "change_id bigint, element_type string, id bigint, op string, lon double, lat double, "
        f"refs array<bigint>, {TAGS}, {_EDIT_METADATA_FIELDS}, received_at timestamp"
    ),
    **dict.fromkeys(LAYER_TABLES.values(), LAYER_SCHEMA),
    "avenue_lines": LAYER_SCHEMA,
    "feature_edits": (
        f"edit_id bigint, fid bigint, op string, edited_at timestamp, received_at timestamp, user_id bigint, {_FEATURE_FIELDS}"
    ),
    "analysis_areas": (
        "area_id bigint, area_name string, min_lon double, min_lat double, max_lon double, max_lat double"
    ),
    "scenario_rules": "rule_id bigint, scenario string, tag_key string, tag_value string, radius_m double",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise FileNotFoundError(
            f"The table {name} is missing: there is nothing at {path}"
        )
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


class Layers(NamedTuple):
    """The three layers of a map, in EPSG:3857."""

    points: DataFrame
    lines: DataFrame
    polygons: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Layers":
        return cls(
            *(read_table(spark, data_dir, name) for name in LAYER_TABLES.values())
        )

    @classmethod
    def split(cls, features: DataFrame) -> "Layers":
        """Split features into layers by geometry type."""
        return cls(
            *(
                features.filter(col("geom.kind") == kind)
                for kind in LAYER_KINDS.values()
            )
        )

    def features(self) -> DataFrame:
        """Union all layers into one DataFrame, adding a ``layer`` name column."""
        labeled_dfs = (
            layer.withColumn("layer", lit(name))
            for name, layer in zip(LAYER_TABLES, self)
        )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs
        )


ELEMENT_TABLES = {"node": "osm_nodes", "way": "osm_ways", "relation": "osm_relations"}


class Elements(NamedTuple):
    """The raw OSM elements of a map. Each element type has its own ID space."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Elements":
        return cls(
            *(read_table(spark, data_dir, name) for name in ELEMENT_TABLES.values())
        )

    @classmethod
    def split(cls, elements: DataFrame) -> "Elements":
        """Split rows by ``element_type`` and drop the columns that do not apply to each type."""
        nodes, ways, relations = (
            elements.filter(col("element_type") == kind).drop("element_type")
            for kind in ELEMENT_TABLES
        )
        return cls(
            nodes.drop("refs", "members"),
            ways.drop("lon", "lat", "members"),
            relations.drop("lon", "lat", "refs"),
        )

    def stacked(self) -> DataFrame:
        """Union all elements into one DataFrame, adding an ``element_type`` column."""
        labeled_dfs = (
            df.withColumn("element_type", lit(kind))
            for kind, df in zip(ELEMENT_TABLES, self)
        )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs
        )

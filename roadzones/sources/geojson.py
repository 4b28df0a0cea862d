"""GeoJSON (RFC 7946) I/O for line layers. Layers are split into FeatureCollections small enough for a browser."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    lag,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadzones.functions import crs
from roadzones.sources.folders import require_replaceable
from roadzones.sources.text_files import write_text_files

VERTICES_PER_COLLECTION = 50_000
KEEP_NULLS = {"ignoreNullFields": "false"}

_DECIMALS = 9
_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"
_COORDINATE_TYPES = {
    "LineString": "array<array<double>>",
    "MultiLineString": "array<array<array<double>>>",
}


def feature(lines: str, geometry_type: str, properties: Sequence[str]) -> Column:
    """Build a WGS 84 Feature struct from an array of EPSG:3857 lines. A LineString uses only the first line."""
    position = f"array(round({crs.longitude('v.x')}, {_DECIMALS}), round({crs.latitude('v.y')}, {_DECIMALS}))"
    coordinates = f"transform({lines}, line -> transform(line, v -> {position}))"
    if geometry_type == "LineString":
        coordinates += "[0]"
    geometry = f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates})"
    members = f"'type', 'Feature', 'geometry', {geometry}, 'properties', struct({', '.join(properties)})"
    return expr(f"named_struct({members})")


def write_geojson(
    df: DataFrame, path: str, lines: str, geometry_type: str, properties: Sequence[str]
) -> None:
    """Overwrite ``path`` with one FeatureCollection per file. An empty layer produces an empty collection."""
    require_replaceable(df.sparkSession, path)
    num_vertices = df.agg(expr(f"sum(size(flatten({lines})))")).first()[0]
    features = df.select(
        "fid", feature(lines, geometry_type, properties).alias("feature")
    )
    if num_vertices:
        buckets = features.groupBy(
            pmod(
                xxhash64("fid"), lit(math.ceil(num_vertices / VERTICES_PER_COLLECTION))
            )
        )
    else:
        buckets = features.groupBy()
    feature_lists = buckets.agg(collect_list("feature").alias("features"))
    collections = feature_lists.selectExpr("'FeatureCollection' AS type", "features")
    collections.write.mode("overwrite").options(maxRecordsPerFile=1, **KEEP_NULLS).json(
        path
    )


def read_geojson(
    spark: SparkSession, path: str, geometry_type: str, properties: Mapping[str, str]
) -> DataFrame:
    """Read one row per Feature: the typed ``properties``, ``geometry_type, coordinates`` and raw JSON ``feature``."""
    geometry_schema = (
        f"struct<type string, coordinates {_COORDINATE_TYPES[geometry_type]}>"
    )
    collections = spark.read.schema("type string, features array<string>").json(
        path, mode="FAILFAST"
    )
    features = collections.select(explode("features").alias("feature"))
    fields = ", ".join(f"{name} {data_type}" for name, data_type in properties.items())
    parsed = features.withColumn(
        "parsed",
        from_json(
            "feature", f"geometry {geometry_schema}, properties struct<{fields}>"
        ),
    )
    return parsed.selectExpr(
        "parsed.properties.*",
        "parsed.geometry.type AS geometry_type",
        "parsed.geometry.coordinates",
        "feature",
    )


def write_collections(features: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite ``path``, partitioned by ``keys``, with one FeatureCollection file per partition directory.

    ``features`` must have a ``fid`` and a JSON string ``feature``. Features are sorted and written one per line,
    so a task can stream a collection of any size.
    """
    file_window = Window.partitionBy(*keys).orderBy("fid")
    prefix = when(lag("fid").over(file_window).isNull(), f"{_OPENING}\n").otherwise(",")
    suffix = when(lead("fid").over(file_window).isNull(), f"\n{_CLOSING}").otherwise("")
    lines = features.withColumn(
        "line", concat(prefix, "feature", suffix)
    ).sortWithinPartitions(*keys, "fid")
    write_text_files(lines, path, keys)


def read_collections(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``file_path`` and the ``feature`` JSON from files or directories written by ``write_collections``."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True).filter(
        ~col("value").isin(_OPENING, _CLOSING)
    )
    return lines.selectExpr(
        "_metadata.file_path", "trim(LEADING ',' FROM value) AS feature"
    )

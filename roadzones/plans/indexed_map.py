"""Jobs that publish stored results as named map layers, partitioned by tile, with a spatial index for clients."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, format_string, lit, to_json

from roadzones.functions import crs, tiles
from roadzones.operators.selection import major_roads
from roadzones.operators.shapes import with_derived_columns
from roadzones.plans.eligibility import run_analysis
from roadzones.plans.publishing import ELIGIBLE_PROPERTIES, ROAD_PROPERTIES
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources import folders, geojson
from roadzones.sources.layers import Area, read_layer, write_layer
from roadzones.sources.tables import read_table

ZOOM = 12
LAYERS = ("eligible", "roads")

_FILE_PARTITION_COLUMNS = ["layer", "tile_x", "tile_y"]
_BOUNDS_COLUMNS = ["min_lon", "min_lat", "max_lon", "max_lat"]
_INDEX_SCHEMA = (
    "layer string, tile_x int, tile_y int, file_name string, n_features bigint, "
    "min_lon double, min_lat double, max_lon double, max_lat double"
)
_FILE_NAME_EXPR = "substring_index(file_path, '/', -5)"


def _to_tiled_features(
    df: DataFrame,
    layer: str,
    lines_column: str,
    geometry_type: str,
    properties: list[str],
) -> DataFrame:
    """Return each feature's GeoJSON, the bounding box of its output coordinates, and the tile at the box's centre."""
    feature = geojson.feature(lines_column, geometry_type, properties)
    features = df.select(lit(layer).alias("layer"), "fid", feature.alias("f"))
    positions = (
        "f.geometry.coordinates"
        if geometry_type == "LineString"
        else "flatten(f.geometry.coordinates)"
    )
    bounds = {
        name: f"array_{name[:3]}(transform({positions}, p -> p[{i % 2}]))"
        for i, name in enumerate(_BOUNDS_COLUMNS)
    }
    return with_derived_columns(
        features.withColumn("feature", to_json("f", geojson.KEEP_NULLS)),
        **bounds,
        tile_x=tiles.tile_x_of_longitude("(min_lon + max_lon) / 2", ZOOM),
        tile_y=tiles.tile_y(crs.mercator_y("(min_lat + max_lat) / 2"), ZOOM),
    ).drop("f")


@dataclass(frozen=True)
class IndexedMap:
    """A map published in ``folder``: one FeatureCollection per layer and zoom-12 tile, plus an ``index``.

    Each feature is assigned, unclipped, to the tile containing its centre, so a file's bounding box may extend
    beyond its tile. The index is JSON Lines, with one record per file and paths relative to ``folder``.
    """

    spark: SparkSession
    folder: str

    def _stored(self, path: str, table_name: str) -> DataFrame:
        if not folders.exists(self.spark, path):
            raise FileNotFoundError(
                f"The {table_name} table is missing: there is nothing at {path}"
            )
        return read_layer(self.spark, path)

    def publish(self, result_path: str, roads_path: str) -> None:
        """Overwrite the published map from the stored result and roads tables. No analysis is run."""
        result = self._stored(result_path, "result")
        roads = self._stored(roads_path, "roads")
        if "category" not in result.columns:
            raise ValueError(
                f"The result at {result_path} was stored without categories"
            )
        files_path = f"{self.folder}/files"
        index_path = f"{self.folder}/index"
        folders.require_replaceable(self.spark, index_path)

        eligible = _to_tiled_features(
            result,
            "eligible",
            "geom",
            "MultiLineString",
            [*ELIGIBLE_PROPERTIES, "category"],
        )
        context = _to_tiled_features(
            major_roads(roads),
            "roads",
            "geom.rings",
            "LineString",
            list(ROAD_PROPERTIES),
        )
        features = materialize(eligible.union(context))
        geojson.write_collections(features, files_path, _FILE_PARTITION_COLUMNS)

        files = self.spark.read.load(
            files_path, "binaryFile", recursiveFileLookup=True
        ).selectExpr("path AS file_path")
        file_names = files.selectExpr(
            f"{_FILE_NAME_EXPR} AS file_name",
            "substring_index(file_name, '/', 4) AS place",
        )
        bounds = (expr(f"{name[:3]}({name}) AS {name}") for name in _BOUNDS_COLUMNS)
        entries = features.groupBy(*_FILE_PARTITION_COLUMNS).agg(
            count("*").alias("n_features"), *bounds
        )
        entries = entries.withColumn(
            "place",
            format_string(
                "files/layer=%s/tile_x=%d/tile_y=%d", *_FILE_PARTITION_COLUMNS
            ),
        )
        entries.join(file_names, "place").drop("place").write.mode("overwrite").json(
            index_path
        )

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).json(
            f"{self.folder}/index", mode="FAILFAST"
        )

    def fetch(self, layer: str, area: Area | None = None) -> DataFrame:
        """Return the features of a layer, each joined to its file's index entry.

        If ``area`` is given, only files whose bounding box intersects it are read, and all their features are returned.
        """
        if layer not in LAYERS:
            raise ValueError(
                f"There is no layer {layer!r}, only {' and '.join(LAYERS)}"
            )
        entries = self.index().filter(col("layer") == layer)
        if area is None:
            paths = [] if entries.isEmpty() else [f"files/layer={layer}"]
        else:
            west, south, east, north = astuple(area)
            intersects = (entries.min_lon <= east) & (entries.max_lon >= west)
            intersects &= (entries.min_lat <= north) & (entries.max_lat >= south)
            paths = [
                row.file_name
                for row in entries.filter(intersects).select("file_name").collect()
            ]
        if paths:
            features = geojson.read_collections(
                self.spark, [f"{self.folder}/{path}" for path in paths]
            )
        else:
            features = self.spark.createDataFrame(
                [], "file_path string, feature string"
            )
        properties_expr = "from_json(feature, 'properties struct<fid bigint, category string>').properties"
        return (
            features.selectExpr(
                f"{_FILE_NAME_EXPR} AS file_name",
                f"{properties_expr} AS properties",
                "feature",
            )
            .join(entries, "file_name")
            .select("layer", "properties.*", "feature", *entries.columns[1:])
        )


def publish_indexed_map(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the analysis result and context roads, publish both with an index, and return the published features."""
    folder = folder or new_folder(spark, "indexed-map")
    result_path = f"{folder}/result"
    roads_path = f"{folder}/roads"
    concurrently(
        spark,
        lambda: run_analysis(spark, data_dir, result_path, with_category=True),
        lambda: write_layer(
            major_roads(read_table(spark, data_dir, "map_lines")), roads_path
        ),
    )
    indexed_map = IndexedMap(spark, f"{folder}/map")
    indexed_map.publish(result_path, roads_path)
    return indexed_map.fetch("eligible").union(indexed_map.fetch("roads"))

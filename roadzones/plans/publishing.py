"""Publish the web map's two GeoJSON layers and compute their display attributes and extents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, expr, lit, xxhash64

from roadzones.functions import crs, utm
from roadzones.functions import geometry as g
from roadzones.operators.selection import major_roads
from roadzones.operators.shapes import layer_extent, stacked
from roadzones.plans.analysis import Analysis, lookup
from roadzones.plans.eligibility import run_analysis
from roadzones.plans.importing import ROADS_TABLE, import_folder
from roadzones.rules import DEFAULT_RULES, Rules
from roadzones.runtime import concurrently, new_folder
from roadzones.sources import folders
from roadzones.sources.extracts import download_folder, list_extracts
from roadzones.sources.geojson import read_geojson, write_geojson
from roadzones.sources.layers import read_layer
from roadzones.sources.tables import Layers, read_table

# Display colour and label for each category.
COLOURS = {
    "residential": "#1f78b4",
    "social": "#33a02c",
    "noise": "#ff7f00",
    "gapfill": "#6a3d9a",
}
OTHER_COLOUR = "#ef4444"
LABELS = {
    "residential": "Residential (automatic candidate)",
    "social": "Social facilities (school / kindergarten / hospital / playground / crossing)",
    "noise": "Noise protection (residential buildings)",
    "gapfill": "Gap filling (distance < 500 m)",
}

ROAD_PROPERTIES = {
    "fid": "bigint",
    "osm_id": "bigint",
    "name": "string",
    "highway": "string",
}
ELIGIBLE_PROPERTIES = {"id": "bigint", **ROAD_PROPERTIES, "justification": "string"}


def publish_eligible(result_df: DataFrame, path: str) -> None:
    write_geojson(result_df, path, "geom", "MultiLineString", list(ELIGIBLE_PROPERTIES))


def publish_roads(lines: DataFrame, path: str) -> None:
    write_geojson(
        major_roads(lines), path, "geom.rings", "LineString", list(ROAD_PROPERTIES)
    )


def read_published_eligible(spark: SparkSession, path: str) -> DataFrame:
    return read_geojson(spark, path, "MultiLineString", ELIGIBLE_PROPERTIES)


def read_published_roads(spark: SparkSession, path: str) -> DataFrame:
    return read_geojson(spark, path, "LineString", ROAD_PROPERTIES)


def export_eligible_geojson(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the stored result table as GeoJSON, and read the features back from the files."""
    folder = folder or new_folder(spark, "published")
    publish_eligible(
        run_analysis(spark, data_dir, f"{folder}/result"), f"{folder}/eligible"
    )
    features = read_published_eligible(spark, f"{folder}/eligible")
    return features.select(
        "fid", "osm_id", "name", "highway", "justification", "geometry_type", "feature"
    )


def export_context_roads_geojson(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the major roads as GeoJSON, and read the features back from the files."""
    path = folder or new_folder(spark, "published-roads")
    publish_roads(read_table(spark, data_dir, "map_lines"), path)
    return read_published_roads(spark, path).selectExpr(
        *ROAD_PROPERTIES,
        "size(coordinates) AS n_vertices",
        "coordinates[0][0] AS first_lon",
        "coordinates[0][1] AS first_lat",
        "feature",
    )


def display_attributes(roads: DataFrame) -> DataFrame:
    """Add the popup's ``title, label, colour`` from ``name, category``, and fill in missing ``category, reason``."""
    category = expr("coalesce(nullif(category, ''), 'unknown')")
    return roads.withColumns(
        {
            "title": expr("coalesce(nullif(name, ''), 'Unnamed road')"),
            "category": category,
            "label": coalesce(lookup(LABELS, category), category),
            "colour": coalesce(lookup(COLOURS, category), lit(OTHER_COLOUR)),
            "reason": expr("coalesce(reason, '')"),
        }
    )


def map_popup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popup attributes of each eligible road."""
    roads = display_attributes(
        Analysis(Layers.read(spark, data_dir)).eligible(categorized=True)
    )
    return roads.select("fid", "title", "category", "label", "colour", "reason")


def eligible_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of the eligible segments in degrees, per road class and overall ('all')."""
    result_df = Analysis(Layers.read(spark, data_dir)).result()
    scoped_roads = result_df.select("highway", "geom").selectExpr(
        "explode(array(highway, 'all')) AS scope", "geom"
    )
    extents = layer_extent(
        stacked(scoped_roads, spark.range(1).selectExpr("'all' AS scope")),
        ["scope"],
        "geom",
    )
    return extents.selectExpr(
        "scope", "n_features AS n_roads", "min_lon", "min_lat", "max_lon", "max_lat"
    )


class StageFailed(RuntimeError):
    """Raised when a stage of ``build_map`` fails. Downstream stages are not run."""


def build_map(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run the import, analyse and publish stages, writing ``layers``, ``result`` and ``map`` to ``output_folder``.

    The ``progress`` file records the completed stages and their input fingerprints. An interrupted run resumes
    at the first stage that is incomplete or stale, meaning that the extracts (compared by file name and size)
    or the rules have changed. After a complete run, the next call reruns every stage.
    """
    layers_dir, result_dir, map_dir = (
        f"{output_folder}/{name}" for name in ("layers", "result", "map")
    )
    stages = {
        "import": lambda: import_folder(spark, input_folder, layers_dir),
        "analyse": lambda: run_analysis(spark, layers_dir, result_dir, rules),
        "publish": lambda: concurrently(
            spark,
            lambda: publish_eligible(
                read_layer(spark, result_dir), f"{map_dir}/eligible"
            ),
            lambda: publish_roads(
                read_layer(spark, f"{layers_dir}/{ROADS_TABLE}.parquet"),
                f"{map_dir}/roads",
            ),
        ),
    }
    extracts_hash = (
        list_extracts(spark, input_folder)
        .agg(bit_xor(xxhash64("file_name", "n_bytes")))
        .first()[0]
    )
    markers = [f"import {extracts_hash}\n", f"analyse {rules.digest}\n", "publish\n"]
    progress_path = f"{output_folder}/progress"
    progress = folders.read_text(spark, progress_path)
    for stage_index, (stage_name, run_stage) in enumerate(stages.items()):
        if progress.startswith(
            "".join(markers[: stage_index + 1])
        ) and not progress.endswith(markers[-1]):
            continue
        folders.write_text(
            spark, progress_path, progress := "".join(markers[:stage_index])
        )
        try:
            run_stage()
        except Exception as error:
            raise StageFailed(f"The stage '{stage_name}' failed: {error}") from error
    folders.write_text(spark, progress_path, "".join(markers))


def _with_published_length(features: DataFrame) -> DataFrame:
    vertex_sql = g.point(crs.mercator_x("c[0]"), crs.mercator_y("c[1]"))
    metric_rings = utm.rings_to_metres(
        expr(f"transform(coordinates, line -> transform(line, c -> {vertex_sql}))")
    )
    length_sql = (
        f"aggregate(metric, 0D, (metres, line) -> metres + {g.ring_length('line')})"
    )
    return features.withColumn("metric", metric_rings).selectExpr(
        "* EXCEPT (coordinates, metric)", f"{length_sql} AS length_m"
    )


def extracts_to_published_map(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline on the downloaded extracts and return the features of both published layers."""
    folder = folder or new_folder(spark, "map")
    build_map(spark, download_folder(spark, data_dir), folder)
    eligible_roads = read_published_eligible(
        spark, f"{folder}/map/eligible"
    ).selectExpr(
        "'eligible' AS layer",
        "osm_id",
        "name",
        "highway",
        "justification",
        "coordinates",
    )
    context_roads = read_published_roads(spark, f"{folder}/map/roads").selectExpr(
        "'roads'", "osm_id", "name", "highway", "NULL", "array(coordinates)"
    )
    return _with_published_length(eligible_roads.union(context_roads))

"""Jobs that ingest a folder of OSM PBF extracts into element tables and map layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from roadzones.functions import tags
from roadzones.operators import assembly
from roadzones.operators.ordering import assign_ids
from roadzones.operators.relations import assemble_relations, ring_polygons
from roadzones.operators.selection import major_roads
from roadzones.operators.shapes import with_bbox
from roadzones.runtime import (
    concurrently,
    materialize,
    materialize_all,
    new_folder,
    stage,
    store,
)
from roadzones.sources.extracts import (
    decode_extracts,
    download_folder,
    list_files,
    read_osm_pbf,
)
from roadzones.sources.layers import write_layer
from roadzones.sources.quarantine import filter_valid_rows, quarantine
from roadzones.sources.tables import ELEMENT_TABLES, LAYER_TABLES, Elements, Layers

ROADS_TABLE = "map_roads"


def store_elements(elements: Elements, folder: str) -> Elements:
    """Overwrite the three element tables in ``folder``, which can then be used as a ``data_dir``."""
    paths = (f"{folder}/{name}.parquet" for name in ELEMENT_TABLES.values())
    writes = (
        lambda table=table, path=path: store(table, path)
        for table, path in zip(elements, paths)
    )
    return Elements(*concurrently(elements.nodes.sparkSession, *writes))


def decode_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Elements:
    """Write the elements of all valid extracts, once per ``file_name``, and quarantine corrupt extracts.

    If the input folder is missing or contains no extracts, nothing is written.
    """
    extracts = read_osm_pbf(spark, input_folder)
    quarantine(extracts.damaged(), output_folder)
    return store_elements(Elements.split(extracts.elements), output_folder)


def decode_extract_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Decode all valid extracts and return each node, way and relation once per source file."""
    tables = decode_folder(
        spark, download_folder(spark, data_dir), folder or new_folder(spark, "decoded")
    )
    return tables.stacked().select(
        "file_name",
        "element_type",
        "id",
        "version",
        "changed_at",
        "lon",
        "lat",
        "refs",
        "members",
        "tags",
    )


def audit_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its validation status and, for valid files, element counts and extent."""
    files = list_files(spark, folder)
    extracts = decode_extracts(files, folder)
    nodes, ways, _ = Elements.split(extracts.elements)
    counts = {
        f"n_{kind}s": count_if(col("element_type") == kind) for kind in ELEMENT_TABLES
    }
    extent = {
        "min_lon": F.min("lon"),
        "min_lat": F.min("lat"),
        "max_lon": F.max("lon"),
        "max_lat": F.max("lat"),
        "newest_change": F.max("changed_at"),
    }
    stats = extracts.elements.groupBy("file_name").agg(
        *(expr.alias(name) for name, expr in (counts | extent).items())
    )
    incomplete = (
        ways.selectExpr("file_name", "id", "explode(refs) AS ref")
        .join(
            nodes.selectExpr("file_name", "id AS ref"),
            ["file_name", "ref"],
            "left_anti",
        )
        .groupBy("file_name")
        .agg(count_distinct("id").alias("n_incomplete_ways"))
    )
    status = (
        when(isnull("n_blocks"), "ignored")
        .when(isnull("reason"), "ok")
        .otherwise("damaged")
    )
    count_columns = ("n_blocks", *counts, "n_incomplete_ways")
    audited = reduce(
        lambda acc, df: acc.join(df, "file_name", "left"),
        (extracts.files, stats, incomplete),
        files,
    )
    return audited.select(
        "file_name",
        status.alias("status"),
        "n_bytes",
        *(
            when(status == "ok", coalesce(name, lit(0))).alias(name)
            for name in count_columns
        ),
        *extent,
    )


def audit_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file in the download folder before an import, reporting 'ok', 'damaged' or 'ignored'."""
    return audit_folder(spark, download_folder(spark, data_dir))


def _relation_layer(
    relations: DataFrame, ways: DataFrame, positions: DataFrame
) -> DataFrame:
    assembled = assemble_relations(relations, ways, positions)
    polygons = materialize(
        ring_polygons(assembled.rings).join(assembled.relations, "id")
    )
    numbered = assign_ids(polygons, ["id", "outer_no"], name="serial").withColumn(
        "osm_id", -col("id")
    )
    return assembly.to_layer(
        assembly.promote_tags(numbered), "relation", "Polygon", "rings", number="serial"
    )


def _way_layers(ways: DataFrame, positions: DataFrame) -> list[DataFrame]:
    ways_with_nodes = materialize(
        assembly.with_nodes(ways.filter(tags.tag_count() > 0), positions)
    )
    lines = assembly.line_layer(
        filter_valid_rows(assembly.build_lines(ways_with_nodes))
    )
    # Keep degenerate rings: a zero-area polygon still marks the location of a feature such as a school.
    areas = assembly.build_polygons(ways_with_nodes).filter(
        isnull("reason") | (col("reason") == assembly.DEGENERATE_RING_REASON)
    )
    return materialize_all(with_bbox(lines), with_bbox(assembly.polygon_layer(areas)))


def build_layers(elements: Elements) -> Layers:
    """Build the point, line and polygon layers, with bounding boxes, from the latest version of each element."""
    spark = elements.nodes.sparkSession
    nodes, ways, relations = map(assembly.current, elements)
    nodes, ways = concurrently(
        spark,
        lambda: stage(nodes.select("id", "lon", "lat", "tags")),
        lambda: materialize(ways.select("id", "refs", "tags")),
    )
    positions = assembly.select_valid_nodes(nodes)
    (lines, areas), multipolygons = concurrently(
        spark,
        lambda: _way_layers(ways, positions),
        lambda: _relation_layer(relations, ways, positions),
    )
    points = assembly.point_layer(filter_valid_rows(assembly.build_points(nodes)))
    return Layers(with_bbox(points), lines, areas.union(with_bbox(multipolygons)))


def import_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Import the extracts in ``input_folder``, overwriting the layers in ``output_folder``.

    Corrupt extracts are listed in ``output_folder/quarantine``. Returns a DataFrame for each stored layer.
    """
    extracts = read_osm_pbf(spark, input_folder)
    layers, _ = concurrently(
        spark,
        lambda: build_layers(Elements.split(extracts.elements.drop("file_name"))),
        lambda: quarantine(extracts.damaged(), output_folder),
    )

    def write_tables(name: str, layer: DataFrame) -> dict[str, DataFrame]:
        stored = {
            name: write_layer(layer, f"{output_folder}/{LAYER_TABLES[name]}.parquet")
        }
        if name == "line":
            # The roads are filtered from the stored lines, so they are already sorted by location.
            stored["roads"] = store(
                major_roads(stored[name]), f"{output_folder}/{ROADS_TABLE}.parquet"
            )
        return stored

    return reduce(
        dict.__or__,
        concurrently(
            spark, *(partial(write_tables, *args) for args in zip(LAYER_TABLES, layers))
        ),
    )


def import_extract_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Import the download folder and return the features of the four stored layers with their bounding boxes."""
    layers = import_folder(
        spark, download_folder(spark, data_dir), folder or new_folder(spark, "layers")
    )
    feature_summaries = (
        layer.selectExpr(
            f"'{name}' AS layer",
            "osm_id",
            *tags.TAG_COLUMNS,
            "size(geom.rings) AS n_rings",
            "bbox.*",
        )
        for name, layer in layers.items()
    )
    return reduce(DataFrame.union, feature_summaries)

"""Standalone jobs for each import step, run on decoded element tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit

from roadzones.functions import crs, tags, tiles
from roadzones.operators import assembly
from roadzones.operators.ordering import get_latest_records
from roadzones.operators.relations import assemble_relations, ring_polygons
from roadzones.operators.shapes import with_derived_columns, stacked
from roadzones.plans.importing import store_elements
from roadzones.runtime import (
    concurrently,
    materialize,
    materialize_all,
    new_folder,
    store,
)
from roadzones.sources.layers import write_layer
from roadzones.sources.quarantine import filter_valid_rows, stage_by_reason, quarantine
from roadzones.sources.tables import Elements, read_table

EXTRACT_ZOOM = 13

_ATTRIBUTES = ["osm_id", *tags.TAG_COLUMNS, "tags"]
_TILE_COLUMNS = ["tile_x", "tile_y"]


def read_current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return assembly.current(read_table(spark, data_dir, table))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.checkpoint_node_positions(
        read_current(spark, data_dir, "osm_nodes")
    )


def _deduplicate_elements(elements: DataFrame) -> DataFrame:
    versions = get_latest_records(
        elements, ["id", "version"], lit(0), count("*").alias("copies")
    )
    aggregations = F.sum("copies").alias("n_rows"), count("*").alias("n_versions")
    return get_latest_records(versions, ["id"], "version", *aggregations).drop("copies")


def merge_overlapping_extracts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the latest version of each element and report its input row and version counts."""
    deduplicated = Elements(*map(_deduplicate_elements, Elements.read(spark, data_dir)))
    stored = store_elements(
        deduplicated, folder or new_folder(spark, "current-elements")
    )
    return stored.stacked().select(
        "element_type",
        "id",
        "version",
        "changed_at",
        "user_id",
        tags.tag_count().alias("n_tags"),
        expr("coalesce(array_size(refs), array_size(members), 0) AS n_children"),
        "n_rows",
        "n_versions",
    )


def _store_layer(
    df: DataFrame, to_layer: Callable[[DataFrame], DataFrame], folder: str, name: str
) -> DataFrame:
    """Quarantine invalid rows and write valid rows to the layer ``folder/name``.

    The input is staged once and reused for the quarantine, spatial range partitioning and the layer write.
    """
    df = stage_by_reason(df)
    stored, _ = concurrently(
        df.sparkSession,
        lambda: write_layer(to_layer(filter_valid_rows(df)), f"{folder}/{name}"),
        lambda: quarantine(df, folder),
    )
    return stored


def build_point_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write tagged nodes to the ``points`` layer, with common tags as columns. Quarantine invalid positions."""
    points = assembly.build_points(read_current(spark, data_dir, "osm_nodes"))
    stored = _store_layer(
        points,
        assembly.point_layer,
        folder or new_folder(spark, "point-layer"),
        "points",
    )
    return stored.selectExpr(
        *_ATTRIBUTES, "geom.rings[0][0].x AS x", "geom.rings[0][0].y AS y"
    )


def build_line_layer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write tagged ways to the ``lines`` layer, skipping nodes with no valid position. Quarantine zero-length ways."""
    ways = read_current(spark, data_dir, "osm_ways").filter(assembly.is_line_way())
    lines = assembly.build_lines(
        assembly.with_nodes(ways, read_positions(spark, data_dir))
    )
    folder = folder or new_folder(spark, "line-layer")
    stored = _store_layer(
        lines,
        lambda valid_rows: assembly.line_layer(valid_rows, "n_skipped"),
        folder,
        "lines",
    )
    return stored.selectExpr(*_ATTRIBUTES, "n_skipped", "geom.rings[0] AS vertices")


def build_way_polygons(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write closed area ways to the ``polygons`` layer. Quarantine incomplete and degenerate rings."""
    ways = read_current(spark, data_dir, "osm_ways").filter(tags.is_area_way())
    polygons = assembly.build_polygons(
        assembly.with_nodes(ways, read_positions(spark, data_dir))
    )
    stored = _store_layer(
        polygons,
        assembly.polygon_layer,
        folder or new_folder(spark, "way-polygons"),
        "polygons",
    )
    return stored.selectExpr(*_ATTRIBUTES, "geom.rings[0] AS ring")


def assemble_relation_polygons(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the polygons of area relations and report each relation as 'ok', 'open' or 'incomplete'."""
    nodes, ways, relations = map(assembly.current, Elements.read(spark, data_dir))
    relations, rings = materialize_all(
        *assemble_relations(relations, ways, assembly.checkpoint_node_positions(nodes))
    )
    polygons = assembly.promote_tags(ring_polygons(rings).join(relations, "id"))
    store(
        polygons.selectExpr(
            "-id AS osm_id", *tags.TAG_COLUMNS, "tags", "area_m2", "rings"
        ),
        folder or new_folder(spark, "relation-polygons"),
    )
    ring_stats = rings.groupBy("id").agg(
        expr("int(count_if(NOT is_hole)) AS n_outer"),
        expr("int(count_if(is_hole)) AS n_holes"),
        expr("sum(IF(is_hole, -area_m2, area_m2)) AS area_m2"),
    )
    return relations.join(ring_stats, "id", "left").selectExpr(
        "-id AS osm_id",
        "tags['name'] AS name",
        "status",
        "n_outer",
        "n_holes",
        "area_m2",
    )


def _store_by_tile(df: DataFrame, path: str) -> DataFrame:
    """Write partitioned by ``tile_x`` and sorted by ``tile_y``, for cheap tile reads with few partitions."""
    sort_keys = [*_TILE_COLUMNS, "id"]
    return store(
        materialize(df).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        path,
        ("tile_x",),
    )


def write_tile_extracts(
    nodes: DataFrame, ways: DataFrame, folder: str, zoom: int = EXTRACT_ZOOM
) -> list[DataFrame]:
    """Write each tile's nodes, the ways that reference them, and those ways' out-of-tile nodes (``borrowed``)."""
    tiled_nodes = with_derived_columns(
        nodes.filter(assembly.is_placed()),
        tile_x=tiles.tile_x_of_longitude("lon", zoom),
        tile_y=tiles.tile_y(crs.mercator_y("lat"), zoom),
    )
    tiled_nodes, ways = materialize_all(tiled_nodes, ways)
    node_tiles = tiled_nodes.selectExpr("id AS ref", "struct(tile_x, tile_y) AS home")
    tiles_by_way = materialize(
        ways.selectExpr("id", "explode(array_distinct(refs)) AS ref")
        .join(node_tiles, "ref")
        .groupBy("id")
        .agg(
            collect_set("home").alias("tiles"),
            expr("collect_list(struct(ref, home)) AS named"),
        )
    )
    way_tiles = tiles_by_way.selectExpr(
        "id", "size(tiles) > 1 AS shared", "inline(tiles)"
    )
    cross_tile_refs = (
        tiles_by_way.filter("size(tiles) > 1")
        .selectExpr("tiles", "inline(named)")
        .selectExpr("ref AS id", "inline(array_remove(tiles, home))")
        .distinct()
    )
    replicas = cross_tile_refs.join(tiled_nodes.drop(*_TILE_COLUMNS), "id").withColumn(
        "borrowed", lit(True)
    )
    return concurrently(
        nodes.sparkSession,
        lambda: _store_by_tile(
            tiled_nodes.withColumn("borrowed", lit(False)).unionByName(replicas),
            f"{folder}/nodes",
        ),
        lambda: _store_by_tile(ways.join(way_tiles, "id"), f"{folder}/ways"),
    )


def split_elements_by_tile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the map into one extract per tile, keeping ways complete, and return element counts per tile."""
    nodes, ways = write_tile_extracts(
        read_current(spark, data_dir, "osm_nodes"),
        read_current(spark, data_dir, "osm_ways"),
        folder or new_folder(spark, "tile-extracts"),
    )
    tile_elements = stacked(
        nodes.select(*_TILE_COLUMNS, "borrowed"), ways.select(*_TILE_COLUMNS, "shared")
    )
    return tile_elements.groupBy(*_TILE_COLUMNS).agg(
        expr("count_if(NOT borrowed) AS n_own_nodes"),
        expr("count(shared) AS n_ways"),
        expr("count_if(borrowed) AS n_borrowed_nodes"),
        expr("count_if(shared) AS n_shared_ways"),
    )

"""Data quality checks for errors in raw OSM elements that would corrupt the layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    map_contains_key,
    size,
    when,
)

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators import assembly
from roadzones.operators.containment import polygon_bands
from roadzones.operators.shapes import EDGE_COLUMNS
from roadzones.plans.elements import read_current, read_positions
from roadzones.runtime import concurrently, materialize, new_folder, store
from roadzones.sources.tables import Elements


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refs and members whose target is missing ('absent') or is a node with no valid position ('unplaced')."""
    elements = Elements(*map(assembly.current, Elements.read(spark, data_dir)))
    is_valid_target = (col("element_type") != "node") | assembly.is_placed()
    targets = elements.stacked().select(
        col("element_type").alias("type"),
        col("id").alias("ref"),
        is_valid_target.alias("ok"),
    )

    refs = elements.ways.selectExpr(
        "'way' AS parent", "id", "'node' AS type", "posexplode(refs) AS (place, ref)"
    )
    members = elements.relations.selectExpr(
        "id", "posexplode(members) AS (place, member)"
    ).selectExpr("'relation' AS parent", "id", "member.type", "place", "member.ref")
    joined_refs = refs.unionByName(members).join(
        materialize(targets), ["ref", "type"], "left"
    )
    return joined_refs.filter("ok IS NOT TRUE").selectExpr(
        "parent AS parent_type",
        "id AS parent_id",
        "place + 1 AS entry_no",
        "type AS target_type",
        "ref AS target_id",
        "IF(ok IS NULL, 'absent', 'unplaced') AS problem",
    )


def self_crossing(rings: DataFrame) -> DataFrame:
    """Return the ``id`` of each self-intersecting ring. Only edges in the same band are compared."""
    edges_cross = g.edges_cross(
        *(tuple(f"{edge}.{name}" for name in EDGE_COLUMNS) for edge in "ab")
    )
    has_crossing = f"exists(transform(edges, (a, i) -> exists(slice(edges, i + 2, size(edges)), b -> {edges_cross})), c -> c)"
    return polygon_bands(rings).filter(has_crossing).select("id").distinct()


def _node_ref_checks() -> dict[str, Column]:
    num_distinct_refs = expr(
        "coalesce(array_size(array_distinct(array_compact(refs))), 0)"
    )
    is_closed = expr("get(refs, 0) = try_element_at(refs, -1)")
    return {
        "too_short": num_distinct_refs < 2,
        "repeated_node": expr(
            "array_contains(transform(refs, (ref, i) -> ref = get(refs, i + 1)), true)"
        ),
        "open_building": map_contains_key("tags", "building")
        & (num_distinct_refs >= 2)
        & ~is_closed,
        "flat_ring": is_closed & (num_distinct_refs == 2),
    }


def validate_way_shapes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one row per way and failed geometry check, and write the invalid ways to a quarantine table."""
    ways = read_current(spark, data_dir, "osm_ways").select(
        "id", "version", "refs", "tags"
    )
    ways, positions = concurrently(
        spark, lambda: materialize(ways), lambda: read_positions(spark, data_dir)
    )
    failed_checks = array(
        *(when(condition, name) for name, condition in _node_ref_checks().items())
    )
    ref_errors = ways.withColumn("problem", explode(failed_checks)).filter(
        "problem IS NOT NULL"
    )

    # Skip triangles, which cannot self-intersect.
    areas = assembly.with_nodes(
        ways.filter(tags.is_area_way() & (size("refs") > 4)).select("id", "refs"),
        positions,
    )
    self_intersecting_ids = self_crossing(
        areas.filter("n_skipped = 0").selectExpr("id", "array(nodes) AS rings")
    )
    geometry_errors = ways.join(self_intersecting_ids, "id").withColumn(
        "problem", lit("self_crossing")
    )

    invalid_ways = store(
        ref_errors.unionByName(geometry_errors),
        f"{folder or new_folder(spark, 'way-shapes')}/quarantine",
    )
    return invalid_ways.selectExpr(
        "id AS way_id", "problem", "coalesce(array_size(refs), 0) AS n_refs"
    )

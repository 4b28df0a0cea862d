"""Assemble area relations into polygons with holes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, bool_and, count, expr

from roadzones.functions import crs, tags, utm
from roadzones.functions import geometry as g
from roadzones.operators.assembly import with_nodes
from roadzones.operators.containment import points_in_polygons
from roadzones.operators.shapes import with_derived_columns
from roadzones.operators.stitching import stitch_ways
from roadzones.runtime import materialize

AREA_TYPES = ("multipolygon", "boundary")

_RING_CELL_M = 4096.0
_STITCH_RESULT_SCHEMA = "struct<closed boolean, steps array<struct<way bigint, ring_no bigint, seq_no bigint, reversed boolean>>>"


class AssembledRelations(NamedTuple):
    """``relations`` has ``id, tags, status``. ``rings`` is the ``nest_rings`` output for those with status 'ok'."""

    relations: DataFrame
    rings: DataFrame


def is_area_relation() -> Column:
    return tags.tag("type").isin(*AREA_TYPES)


def member_ways(
    relations: DataFrame, ways: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return ``id, way, nodes, whole`` for each distinct member way of each relation."""
    way_refs = relations.selectExpr(
        "id", "explode(array_distinct(filter(members, m -> m.type = 'way').ref)) AS way"
    )
    referenced_ways = ways.select("id", "refs").join(
        way_refs.selectExpr("way AS id").distinct(), "id", "left_semi"
    )
    resolved_ways = with_nodes(
        materialize(referenced_ways), positions
    ).withColumnRenamed("id", "way")
    is_complete = "coalesce(size(nodes) >= 2 AND n_skipped = 0, false) AS whole"
    return way_refs.join(materialize(resolved_ways), "way", "left").selectExpr(
        "id", "way", "nodes", is_complete
    )


def stitch_members(members: DataFrame, bridge_gaps: bool = False) -> DataFrame:
    """Stitch member ways, returning the ``whole`` and ``closed`` flags and traversal ``steps`` per relation ``id``.

    With ``bridge_gaps``, unmatched endpoints are paired by proximity. Only the two endpoints of each
    member are collected, so the aggregated row is about the size of the original relation row.
    """
    way_struct = "struct(way, size(nodes) = 2 AS is_segment, array(nodes[0], element_at(nodes, -1)) AS ends)"
    ways = expr(
        f"sort_array(collect_list(IF(size(nodes) >= 2, {way_struct}, NULL))) AS ways"
    )
    stitch_udf = arrow_udf(
        lambda batch: stitch_ways(batch, bridge_gaps), _STITCH_RESULT_SCHEMA
    )
    grouped = members.groupBy("id").agg(bool_and("whole").alias("whole"), ways)
    return grouped.withColumn("walk", stitch_udf("ways")).select(
        "id", "whole", "walk.*"
    )


def collect_ring_nodes(stitched: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``id, ring_no, nodes`` for each stitched ring. The node where two ways join appears twice."""
    steps = stitched.selectExpr("id", "inline(steps)").join(members, ["id", "way"])
    ordered_ways = "sort_array(collect_list(struct(seq_no, IF(reversed, reverse(nodes), nodes) AS nodes)))"
    return steps.groupBy("id", "ring_no").agg(
        expr(f"flatten({ordered_ways}.nodes) AS nodes")
    )


def nest_rings(rings: DataFrame) -> DataFrame:
    """Classify rings as holes or outer rings, given ``id, ring_no, ring, probe`` with coordinates in degrees.

    A ring is a hole if its ``probe`` lies in an odd number of other rings with the same ``id``. Returns
    ``id, ring_no, ring, area_m2, is_hole, outer_no``, with the ring in EPSG:3857. ``outer_no`` identifies
    the ring itself for an outer ring, or the innermost enclosing outer ring for a hole.
    """
    projected = rings.selectExpr(
        "id",
        "ring_no",
        "probe",
        f"{crs.ring_to_mercator(g.remove_repeated_points('ring'))} AS ring",
    )
    metric_probe = utm.ring_to_metres(expr(crs.ring_to_mercator("array(probe)")))[0]
    projected = projected.withColumns(
        {"metric": utm.ring_to_metres("ring"), "spot": metric_probe}
    )
    rings = materialize(
        with_derived_columns(projected, area_m2=f"abs({g.signed_area('metric')})")
    )
    polygons = rings.selectExpr("id", "ring_no AS around", "array(metric) AS rings")
    containment = points_in_polygons(
        rings.select("id", "ring_no", "spot.*"), polygons, _RING_CELL_M, ["id"]
    )
    # Pair each ring with itself so that every ring has a row and outer rings have an odd depth.
    self_pairs = rings.selectExpr("id", "ring_no", "ring_no AS around")
    containment = (
        containment.filter("around != ring_no")
        .select(*self_pairs.columns)
        .union(self_pairs)
    )
    containment = materialize(
        containment.withColumn(
            "depth", count("*").over(Window.partitionBy("id", "ring_no"))
        )
    )

    outer_rings = containment.filter("around = ring_no AND depth % 2 = 1").selectExpr(
        "id", "around", "depth AS outer_depth"
    )
    hierarchy = (
        containment.join(outer_rings, ["id", "around"], "left")
        .groupBy("id", "ring_no", expr("depth % 2 = 0 AS is_hole"))
        .agg(
            expr(
                "max(IF(outer_depth > 0, struct(around = ring_no, outer_depth, around), NULL)).around AS outer_no"
            )
        )
    )
    return rings.select("id", "ring_no", "ring", "area_m2").join(
        hierarchy, ["id", "ring_no"]
    )


def ring_polygons(rings: DataFrame) -> DataFrame:
    """Group each outer ring with its direct holes, returning ``id, outer_no, rings, area_m2``."""
    return (
        rings.filter("outer_no IS NOT NULL")
        .groupBy("id", "outer_no")
        .agg(
            expr(
                "sort_array(collect_list(struct(is_hole, ring_no, ring))).ring AS rings"
            ),
            expr("sum(IF(is_hole, -area_m2, area_m2)) AS area_m2"),
        )
    )


def relation_status(relations: DataFrame, stitched: DataFrame) -> DataFrame:
    status = "CASE WHEN NOT coalesce(whole, false) THEN 'incomplete' WHEN closed THEN 'ok' ELSE 'open' END"
    return relations.join(stitched, "id", "left").selectExpr(
        "id", "tags", f"{status} AS status"
    )


def assemble_relations(
    relations: DataFrame, ways: DataFrame, positions: DataFrame
) -> AssembledRelations:
    """Assemble the current area relations into rings, ignoring member roles, order and direction."""
    relations = materialize(
        relations.filter(is_area_relation()).select("id", "tags", "members")
    )
    members = materialize(member_ways(relations, ways, positions))
    stitched = materialize(stitch_members(members))
    min_ref_node = (
        "array_min(transform(nodes, v -> struct(v.ref AS ref, v.x AS x, v.y AS y)))"
    )
    ring_nodes = collect_ring_nodes(stitched.filter("whole AND closed"), members)
    rings = nest_rings(
        ring_nodes.selectExpr(
            "id", "ring_no", "nodes AS ring", f"{min_ref_node} AS probe"
        )
    )
    return AssembledRelations(relation_status(relations, stitched), rings)

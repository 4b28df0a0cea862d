"""Repair invalid polygons so that the schools and dwellings they represent still act as triggers.

Missing nodes and members are skipped, each dangling endpoint is connected to the nearest other one, and
rings are split into simple loops wherever they cross or touch themselves. Loops are then nested by the
even-odd rule, like the rings of a valid relation.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
)

from roadzones.functions import crs, tags
from roadzones.functions import geometry as g
from roadzones.operators import assembly, relations
from roadzones.operators.containment import polygon_bands
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    with_derived_columns,
    prevent_inlining,
    stacked,
)
from roadzones.operators.stitching import split_loops
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources.quarantine import store_valid_rows
from roadzones.sources.tables import Elements

# Smaller loops are digitising errors rather than parts of a building, and are quarantined.
MIN_AREA_M2 = 1.0

_METRES_PER_DEGREE = 111_320
_CLOSED_RING = (
    f"transform(concat(nodes, slice(nodes, 1, 1)), v -> {g.point('v.x', 'v.y')})"
)


def _way_outlines(
    ways: DataFrame, node_positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each way's defect flags and ring. Skip open ways that may be lines, such as coasts or running tracks."""
    is_closed_sql = "refs[0] <=> element_at(refs, -1)"
    is_area = expr(
        "coalesce(tags['building'], tags['amenity'], tags['landuse']) IS NOT NULL"
    )
    is_area = (
        is_area | (tags.tag("leisure") == "playground") | (tags.tag("area") == "yes")
    )
    areas = ways.filter("array_size(refs) > 0").filter(
        tags.has_area_tags() & (expr(is_closed_sql) | is_area)
    )
    resolved_ways = materialize(assembly.with_nodes(areas, node_positions))
    id_sql = "struct('way' AS element_type, id AS osm_id) AS id"
    return (
        resolved_ways.selectExpr(
            id_sql,
            "tags",
            "n_skipped > 0 AS was_incomplete",
            f"NOT {is_closed_sql} AS was_open",
        ),
        resolved_ways.filter("size(nodes) > 2").selectExpr(
            id_sql, "0L AS part", f"{_CLOSED_RING} AS ring"
        ),
    )


def _relation_outlines(
    areas: DataFrame, ways: DataFrame, node_positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the defect flags (one row per relation) and the rings (one row per ring)."""
    members = materialize(relations.member_ways(areas, ways, node_positions))
    stitched = materialize(relations.stitch_members(members, bridge_gaps=True))
    id_sql = "struct('relation' AS element_type, -id AS osm_id)"
    return (
        relations.relation_status(areas, stitched).selectExpr(
            id_sql, "tags", "status = 'incomplete'", "status = 'open'"
        ),
        materialize(
            relations.collect_ring_nodes(stitched, members).selectExpr(
                id_sql, "ring_no", _CLOSED_RING
            )
        ),
    )


def _crossings(rings: DataFrame) -> DataFrame:
    """Return each ring's self-intersections as ``spots`` per ``edge``. Both edges get identical coordinates."""
    edge_a, edge_b = (
        tuple(f"{edge}.{column}" for column in EDGE_COLUMNS) for edge in "ab"
    )
    fraction_sql = f"({g.turn(*edge_b, *edge_a[:2])} / ({g.turn(*edge_b, *edge_a[:2])} - {g.turn(*edge_b, *edge_a[2:])}))"
    intersection_sql = g.point(
        g.interpolate("a.x1", "a.x2", fraction_sql),
        g.interpolate("a.y1", "a.y2", fraction_sql),
    )
    crossing_edges_sql = (
        f"filter(edges, b -> a < b AND {g.edges_cross(edge_a, edge_b)})"
    )
    edge_pairs_sql = f"flatten(transform(edges, a -> transform({crossing_edges_sql}, b -> struct(a, b))))"
    return (
        polygon_bands(
            rings.filter("size(ring) > 4").selectExpr(
                "id", "part", "array(ring) AS rings"
            )
        )
        .selectExpr("id", "part", f"inline({edge_pairs_sql})")
        .selectExpr(
            "id", "part", "explode(array(a, b)) AS edge", f"{intersection_sql} AS spot"
        )
        .groupBy("id", "part", "edge")
        .agg(expr("sort_array(collect_set(spot)) AS spots"))
    )


def _split_into_simple_rings(rings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Insert the intersection points as vertices, then split each ring into loops at repeated vertices."""
    start = g.point("edge.x1", "edge.y1")
    end = g.point("edge.x2", "edge.y2")
    vertices_sql = f"concat(array({start}), coalesce(IF({start} > {end}, reverse(spots), spots), array()))"
    noded_rings = (
        rings.selectExpr(
            "id",
            "part",
            f"posexplode({g.edge_array('array(ring)')}) AS (edge_no, edge)",
        )
        .join(intersections, ["id", "part", "edge"], "left")
        .groupBy("id", "part")
        .agg(
            expr(
                f"flatten(sort_array(collect_list(struct(edge_no, {vertices_sql} AS stops))).stops) AS nodes"
            )
        )
    )
    loops = arrow_udf(split_loops, g.RINGS_TYPE)("ring")
    closed_rings = prevent_inlining(
        noded_rings.selectExpr("id", "part", f"{_CLOSED_RING} AS ring"), "ring"
    )
    return closed_rings.select("id", "part", posexplode(loops).alias("loop_no", "ring"))


def repair_areas(elements: Elements) -> DataFrame:
    """Repair invalid ways and relations. Return one row per polygon, plus rows with a ``reason`` for rejects.

    ``was_incomplete``, ``was_open`` and ``was_crossing`` flag the defects, and ``is_trigger`` marks polygons the
    analysis needs. The output includes the layer columns, so it can be appended directly to the polygon layer.
    """
    spark = elements.nodes.sparkSession
    nodes, ways, areas = map(assembly.current, elements)
    node_positions, ways, areas = concurrently(
        spark,
        lambda: assembly.checkpoint_node_positions(nodes),
        lambda: materialize(ways.select("id", "refs", "tags")),
        lambda: materialize(areas.filter(relations.is_area_relation())),
    )
    outlines = concurrently(
        spark,
        lambda: _way_outlines(ways, node_positions),
        lambda: _relation_outlines(areas, ways, node_positions),
    )
    defects, rings = (
        way_df.union(relation_df) for way_df, relation_df in zip(*outlines)
    )
    rings = rings.withColumn("ring", expr(g.remove_repeated_points("ring")))
    intersections = materialize(_crossings(rings))
    flagged_areas = defects.join(
        intersections.selectExpr("id", "true AS was_crossing").distinct(), "id", "left"
    )
    invalid_areas = materialize(
        flagged_areas.fillna(False, ["was_crossing"]).filter(
            "was_incomplete OR was_open OR was_crossing"
        )
    )

    area_sql = f"abs({g.signed_area('ring')}) * cos(radians(ring[0].y)) * {g.double(_METRES_PER_DEGREE**2)}"
    loops = materialize(
        with_derived_columns(
            _split_into_simple_rings(
                rings.join(invalid_areas, "id", "left_semi"), intersections
            ),
            size_m2=area_sql,
        )
    )
    # Loops can share vertices, so use an edge midpoint for the point-in-polygon test.
    midpoint_sql = g.point("(ring[0].x + ring[1].x) / 2", "(ring[0].y + ring[1].y) / 2")
    valid_loops = loops.filter(f"size_m2 >= {MIN_AREA_M2}")
    valid_loops = valid_loops.selectExpr(
        "id", "struct(part, loop_no) AS ring_no", "ring", f"{midpoint_sql} AS probe"
    )
    part_no = (
        row_number().over(Window.partitionBy("id").orderBy("outer_no")).alias("part_no")
    )
    slivers = loops.filter(f"size_m2 < {MIN_AREA_M2}").selectExpr(
        "id",
        "size_m2 AS area_m2",
        f"array({crs.ring_to_mercator('ring')}) AS rings",
        "'a loop is too small' AS reason",
    )
    valid_polygons = relations.ring_polygons(relations.nest_rings(valid_loops)).select(
        "id", part_no, "area_m2", "rings"
    )
    geom_sql = (
        f"named_struct('kind', 'Polygon', 'srid', {crs.WEB_MERCATOR}, 'rings', rings)"
    )
    polygons = with_derived_columns(stacked(valid_polygons, slivers), geom=geom_sql)
    return assembly.promote_tags(invalid_areas.join(polygons, "id", "left")).select(
        "id.*",
        "part_no",
        "was_incomplete",
        "was_open",
        "was_crossing",
        coalesce(tags.is_trigger(), lit(False)).alias("is_trigger"),
        "area_m2",
        *tags.TAG_COLUMNS,
        "tags",
        "geom",
        when(isnull("geom"), "too little is left to enclose an area")
        .otherwise(col("reason"))
        .alias("reason"),
    )


def repair_broken_areas(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the polygons repaired from open, self-intersecting and incomplete outlines; quarantine the rest."""
    return store_valid_rows(
        repair_areas(Elements.read(spark, data_dir)),
        folder or new_folder(spark, "repaired"),
        "polygons",
    )

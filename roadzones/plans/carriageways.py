"""Merge the two carriageways of a divided street into one centre line.

Roads are split into short segments called *steps*. A step is paired if a road of the same name and class
runs parallel to it with opposing traffic, and that road has no closer match. Both sides of a pair are moved
to their midpoint, and the step of the one-way road with the higher ``fid`` is dropped (*absorbed*). A step
is therefore only dropped where its partner is retained, and unpaired steps are kept. Moves are keyed by
coordinates, so side roads that end on a moved vertex stay connected.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, when

from roadzones.functions import geometry as g
from roadzones.functions import tags, utm
from roadzones.operators.grid import edge_join
from roadzones.operators.intervals import find_interval_gaps
from roadzones.operators.pieces import collect_pieces
from roadzones.operators.proximity import CELL_M
from roadzones.operators.selection import select_roads
from roadzones.operators.shapes import (
    as_lines,
    buffer_zones,
    with_derived_columns,
    line_edges,
)
from roadzones.runtime import materialize, new_folder, store
from roadzones.sources.tables import read_table

MIN_SEPARATION_M = 2
MAX_SEPARATION_M = 70
MAX_ANGLE_DEGREES = 25
STEP_M = 20

# Two steps are a mutual match if their offsets cancel out within this tolerance or half their distance, if larger.
_SLACK_M = 5


def _sample_points(roads: DataFrame, fraction: float) -> DataFrame:
    """Sample a point at ``fraction`` along each ``step``, as a zero-length edge with its ``m`` and direction."""
    first_step = f"ceil(m1 / step_m - {g.double(fraction)})"
    last_step = f"ceil(m2 / step_m - {g.double(fraction)}) - 1"
    edge_steps = (
        f"IF({first_step} <= {last_step}, sequence({first_step}, {last_step}), NULL)"
    )
    steps = line_edges(roads).selectExpr("*", f"explode({edge_steps}) AS step")
    x, y = (
        g.interpolate(f"{axis}1", f"{axis}2", "((m - m1) / (m2 - m1))") for axis in "xy"
    )
    return with_derived_columns(
        steps, m=f"(step + {g.double(fraction)}) * step_m"
    ).selectExpr(
        *roads.drop("path").columns,
        "step",
        "m",
        "least(m - m1, m2 - m) AS to_vertex",
        "(x2 - x1) / (m2 - m1) AS east",
        "(y2 - y1) / (m2 - m1) AS north",
        *(
            f"{value} AS {axis}{end}"
            for end in (1, 2)
            for axis, value in (("x", x), ("y", y))
        ),
    )


def _join_partner_edges(points: DataFrame, partners: DataFrame, on: str) -> DataFrame:
    """Join each point to nearby edges of ``partners``, adding the offset ``dx, dy`` and its length ``gap``."""
    edges = buffer_zones(
        line_edges(with_derived_columns(partners, end_m="element_at(path, -1).m")),
        MAX_SEPARATION_M,
    )
    return with_derived_columns(
        edge_join(points, edges, CELL_M, [on]),
        along="((x1 - u1) * (u2 - u1) + (y1 - v1) * (v2 - v1)) / (m2 - m1)",
        share=g.clamp("along / (m2 - m1)"),
        dx="u1 + share * (u2 - u1) - x1",
        dy="v1 + share * (v2 - v1) - y1",
        gap=g.norm("dx", "dy"),
        past_end="(m1 = 0 AND along < -1) OR (m2 = end_m AND m1 + along > end_m + 1)",
    ).filter(f"gap <= {MAX_SEPARATION_M}")


def _paired_steps(roads: DataFrame) -> DataFrame:
    """Return ``fid, from_m, to_m, partner, gap, absorbed`` for each step that has a partner."""
    source_roads = roads.select("fid", "street", "flow", "step_m", "path")
    candidates = source_roads.toDF(
        "partner", "street", "other_flow", "other_step_m", "path"
    )
    min_cosine = g.double(math.cos(math.radians(MAX_ANGLE_DEGREES)))
    alignment = "(east * (u2 - u1) + north * (v2 - v1)) / (m2 - m1)"
    is_opposite = f"IF(flow * other_flow = 0, abs({alignment}), -{alignment} * flow * other_flow) >= {min_cosine}"
    is_alongside = f"gap >= {MIN_SEPARATION_M} AND abs(east * dy - north * dx) >= gap * {min_cosine} AND NOT past_end"
    partner_step = "least(floor((m1 + share * (m2 - m1)) / other_step_m), round(end_m / other_step_m) - 1)"
    is_absorbed = "flow != 0 AND (other_flow = 0 OR partner < fid)"
    nearest = materialize(
        _join_partner_edges(_sample_points(source_roads, 0.5), candidates, "street")
        .filter(
            f"fid != partner AND (flow != 0 OR other_flow != 0) AND {is_opposite} AND {is_alongside}"
        )
        .groupBy("fid", "step", "step_m")
        .agg(
            expr(
                f"min(struct(gap, partner, bigint({partner_step}) AS facing, dx, dy, {is_absorbed} AS absorbed)) AS best"
            )
        )
        .select("fid", "step", "step_m", "best.*")
    )
    reverse_matches = nearest.selectExpr(
        "fid AS partner", "step AS facing", "dx AS back_x", "dy AS back_y"
    )
    pairs = nearest.join(reverse_matches, ["partner", "facing"])
    return pairs.filter(
        f"{g.norm('dx + back_x', 'dy + back_y')} <= greatest({_SLACK_M}, gap / 2)"
    ).selectExpr(
        "fid",
        "step * step_m AS from_m",
        "(step + 1) * step_m AS to_m",
        "partner",
        "gap",
        "absorbed",
    )


def _centre_line_targets(roads: DataFrame, steps: DataFrame) -> DataFrame:
    """Map the vertices and step boundaries of paired roads to the centre line, as ``fid, m, x, y, target``."""
    paired = roads.join(steps, "fid", "left_semi").select("fid", "step_m", "path")
    boundaries = (
        _sample_points(paired, 0)
        .filter("to_vertex > 1")
        .selectExpr("fid", "step_m", "x1 AS x", "y1 AS y", "m")
    )
    adjacent_steps = "explode(array_distinct(array(floor((m - 1) / step_m), floor((m + 1) / step_m)))) AS step"
    points = (
        paired.selectExpr("fid", "step_m", "inline(path)")
        .unionByName(boundaries)
        .selectExpr("*", adjacent_steps)
    )
    points = with_derived_columns(points, from_m="step * step_m").join(
        steps, ["fid", "from_m"]
    )
    points = materialize(
        points.selectExpr(
            "fid", "m", "partner", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
        )
    )

    midpoint = g.point("x1 + dx / 2", "y1 + dy / 2")
    # Points beyond the end of the partner have no opposite carriageway, so they are not moved.
    nearest = _join_partner_edges(
        points, paired.selectExpr("fid AS partner", "path"), "partner"
    ).groupBy("fid", "m", "x1", "y1")
    nearest = nearest.agg(
        expr(f"min(struct(gap, past_end, {midpoint} AS target)) AS best")
    )
    return nearest.filter(f"best.gap > {g.EPSILON} AND NOT best.past_end").selectExpr(
        "fid", "m", "x1 AS x", "y1 AS y", "best.target"
    )


def _unabsorbed_pieces(roads: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the ``pieces`` of each paired road that are not absorbed."""
    endpoints = roads.join(steps, "fid", "left_semi").selectExpr(
        "fid", "explode(array(0D, length_m)) AS from_m"
    )
    absorbed = (
        steps.filter("absorbed")
        .select("fid", "from_m", "to_m")
        .union(endpoints.selectExpr("*", "from_m"))
    )
    return find_interval_gaps(absorbed, ["fid"]).groupBy("fid").agg(collect_pieces())


def merge_carriageways(lines: DataFrame) -> DataFrame:
    """Return each road with its ``role``, lowest ``partner_fid``, old and new length, and ``lines`` after merging.

    The role is 'single', 'centre_line', 'partly_absorbed' or 'absorbed'. Unnamed roads are never
    paired. Duplicate roads are processed once and get the same result.
    """
    flow = (
        when(tags.tag("oneway").isin("yes", "true", "1"), 1)
        .when(tags.tag("oneway") == "-1", -1)
        .otherwise(0)
    )
    roads = as_lines(
        select_roads(lines).select(
            "fid", "osm_id", "name", "highway", flow.alias("flow"), "geom"
        )
    )
    dedup_key = f"struct(name, highway, flow, {g.fingerprint('array(stored)')})"
    roads = materialize(
        with_derived_columns(
            roads,
            shape=dedup_key,
            step_m=f"length_m / greatest(ceil(length_m / {STEP_M} - 1e-6), 1)",
        )
    )
    canonical_ids = materialize(
        roads.groupBy("shape").agg(F.min("fid").alias("original"))
    )
    named_roads = with_derived_columns(
        roads.filter("name != ''"), street="struct(name, highway)"
    )
    named_roads = named_roads.join(canonical_ids.selectExpr("original AS fid"), "fid")
    candidates = materialize(
        named_roads.join(
            named_roads.filter("flow != 0").select("street").distinct(),
            "street",
            "left_semi",
        )
    )
    steps = materialize(_paired_steps(candidates))
    moves = materialize(_centre_line_targets(candidates, steps))

    targets = moves.groupBy("x", "y").agg(F.min("target").alias("metric"))
    target_lookup = materialize(
        targets.withColumn(
            "stored", utm.rings_to_mercator(expr("array(array(metric))"))[0][0]
        )
    )
    vertices = roads.selectExpr("fid", "inline(path)").unionByName(moves.drop("target"))
    moved_vertices = (
        vertices.join(target_lookup, ["x", "y"])
        .groupBy("fid")
        .agg(expr("collect_set(struct(m, metric, stored)) AS moved"))
    )
    pair_stats = steps.groupBy("fid").agg(
        F.min("partner").alias("partner_fid"),
        avg("gap").alias("separation_m"),
        expr("sum(IF(absorbed, to_m - from_m, 0D)) AS absorbed_m"),
    )
    updates = pair_stats.join(
        _unabsorbed_pieces(candidates, steps), "fid", "left"
    ).join(moved_vertices, "fid", "full")

    def cut_retained_pieces(coord_field: str) -> str:
        path = f"transform(redrawn, v -> struct(v.{coord_field}.x, v.{coord_field}.y, v.m))"
        return f"transform(array({path}), line -> transform(kept, s -> {g.cut('line', 's.from_m', 's.to_m')}))[0]"

    old_vertices = f"zip_with(path, stored, (v, s) -> struct(v.m AS m, {g.point('v.x', 'v.y')} AS metric, s AS stored))"
    merged = with_derived_columns(
        roads.join(canonical_ids, "shape").join(
            updates.withColumnRenamed("fid", "original"), "original", "left"
        ),
        role="""CASE WHEN partner_fid IS NULL THEN 'single' WHEN pieces IS NULL THEN 'absorbed'
                     WHEN absorbed_m > 0 THEN 'partly_absorbed' ELSE 'centre_line' END""",
        untouched="role = 'single' AND moved IS NULL",
        kept="IF(role = 'single', array(struct(0D AS from_m, length_m AS to_m)), coalesce(pieces, array()))",
        drawn=old_vertices,
        redrawn="sort_array(coalesce(concat(moved, filter(drawn, v -> NOT array_contains(moved.m, v.m))), drawn))",
    )
    length = f"aggregate({cut_retained_pieces('metric')}, 0D, (metres, ring) -> metres + {g.ring_length('ring')})"
    return merged.selectExpr(
        "fid",
        "osm_id",
        "name",
        "highway",
        "role",
        "partner_fid",
        "separation_m",
        "length_m AS old_length_m",
        "coalesce(absorbed_m, 0D) AS absorbed_m",
        f"IF(untouched, length_m, {length}) AS length_m",
        f"IF(untouched, array(stored), {cut_retained_pieces('stored')}) AS lines",
    )


def merge_dual_carriageways(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the roads with each divided street merged into one centre line, to avoid double-counting its length."""
    merged = merge_carriageways(read_table(spark, data_dir, "map_lines"))
    return store(merged, folder or new_folder(spark, "centre-lines"))


def merge_avenue_carriageways(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the divided streets from the ``avenue_lines`` table into centre lines and write the result."""
    merged = merge_carriageways(read_table(spark, data_dir, "avenue_lines"))
    return store(merged, folder or new_folder(spark, "avenue-centre-lines"))

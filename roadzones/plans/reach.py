"""Spatial joins between roads and triggers, and the road segments that each trigger covers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lead, size, when

from roadzones.functions import crs, tags
from roadzones.functions import geometry as g
from roadzones.operators.dissolve import clip_to_union
from roadzones.operators.grid import bbox_join
from roadzones.operators.intervals import (
    explode_sections,
    merge_intervals,
    number_intervals,
    union_intervals,
)
from roadzones.operators.overlay import clip_to_zones, hatch_polygons
from roadzones.operators.pieces import (
    piece_rings_expr,
    collect_pieces,
    pieces_length,
    with_multiline_geom,
)
from roadzones.operators.proximity import distance_join
from roadzones.operators.selection import (
    select_roads,
    match_trigger_rules,
    deduplicate_features,
)
from roadzones.operators.shapes import (
    MEASURED_EDGE_COLUMNS,
    as_lines,
    as_shapes,
    with_derived_columns,
    prevent_inlining,
    stacked,
)
from roadzones.plans.analysis import Analysis
from roadzones.plans.inputs import (
    read_features,
    read_lines,
    read_relevant_roads,
    road_shapes,
    trigger_shapes,
)
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import materialize, materialize_all, new_folder, store
from roadzones.sources.tables import Layers

_PAIR_COLUMNS = ["road_fid", "trigger_fid", "trigger_type"]
_BOX_CELL_M = 256.0
_SECTION_M = 1024.0


def road_trigger_box_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join relevant roads to triggers on bounding box overlap, padding each trigger's box by its radius."""
    roads = road_shapes(read_relevant_roads(spark, data_dir)).selectExpr(
        "road_fid", f"{g.bbox('rings')} AS bbox"
    )
    triggers = trigger_shapes(read_features(spark, data_dir)).selectExpr(
        "trigger_fid",
        "trigger_type",
        f"{g.bbox('rings')} AS own",
        f"{g.pad_box('own', 'radius')} AS bbox",
    )
    overlap_dims = (
        f"(least(bbox.{axis}max, other_bbox.{axis}max) - greatest(bbox.{axis}min, other_bbox.{axis}min))"
        for axis in "xy"
    )
    pairs = bbox_join(*materialize_all(roads, triggers.drop("own")), _BOX_CELL_M)
    return pairs.selectExpr(*_PAIR_COLUMNS, f"{' * '.join(overlap_dims)} AS overlap_m2")


def road_trigger_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum distance between each relevant road and each trigger within range of it."""
    roads, triggers = materialize_all(
        road_shapes(read_relevant_roads(spark, data_dir)),
        trigger_shapes(read_features(spark, data_dir), "layer AS trigger_layer"),
    )
    return distance_join(roads, triggers).select(
        *_PAIR_COLUMNS, "trigger_layer", "distance_m"
    )


def road_trigger_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clip the relevant roads to each trigger's buffer and write one row per road-trigger pair."""
    roads, triggers = materialize_all(
        as_lines(
            read_relevant_roads(spark, data_dir).selectExpr(
                "fid AS road_fid", "name AS road_name", "geom"
            )
        ),
        hatch_polygons(trigger_shapes(read_features(spark, data_dir))),
    )
    intervals = clip_to_zones(roads.select("road_fid", "path"), triggers).select(
        *_PAIR_COLUMNS, "from_m", "to_m"
    )
    pieces = (
        merge_intervals(intervals, _PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            collect_pieces(),
            F.min("from_m").alias("first_m"),
            F.max("to_m").alias("last_m"),
        )
        .withColumn(
            "pieces", expr(f"filter(pieces, s -> s.to_m - s.from_m > {g.EPSILON})")
        )
        .join(roads, "road_fid")
    )
    segments = with_multiline_geom(
        prevent_inlining(
            with_derived_columns(pieces, rings=piece_rings_expr()), "rings"
        ),
        crs.UTM_32N,
    ).select(
        *_PAIR_COLUMNS,
        "road_name",
        size("pieces").alias("n_pieces"),
        pieces_length().alias("length_m"),
        "first_m",
        "last_m",
        "geom",
    )
    return store(segments, folder or new_folder(spark, "segments")).drop("geom")


def merged_trigger_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the covered intervals per relevant road and trigger type, and count the triggers in each."""
    group_keys = ["fid", "trigger_type"]
    analysis = Analysis(Layers.read(spark, data_dir))
    merged_intervals = number_intervals(
        union_intervals(analysis.reached, group_keys), group_keys
    )
    interval_starts = analysis.reached.selectExpr(
        *group_keys,
        "trigger_fid",
        "from_m AS at_m",
        f"floor(from_m / {_SECTION_M}) AS section",
    )
    return (
        explode_sections(merged_intervals, _SECTION_M)
        .join(interval_starts, [*group_keys, "section"])
        .filter("at_m BETWEEN from_m AND to_m")
        .select(*merged_intervals.columns, "trigger_fid")
        .distinct()
        .join(
            analysis.triggers.select("trigger_fid", "trigger_type", "copies"),
            ["trigger_fid", "trigger_type"],
        )
        .groupBy(
            col("fid").alias("road_fid"), "trigger_type", "piece_no", "from_m", "to_m"
        )
        .agg(F.sum("copies").alias("n_triggers"))
    )


def road_trigger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per road, with flags for a facility, a zebra crossing and a dwelling within range."""
    matches = match_trigger_rules(read_features(spark, data_dir)).select(
        "fid", "rule", "radius", "geom"
    )
    roads, triggers = materialize_all(
        as_lines(select_roads(read_lines(spark, data_dir))).select(
            "fid", "highway", "path"
        ),
        hatch_polygons(as_shapes(deduplicate_features(matches, "fid"))),
    )
    # Union in every road with a null rule to avoid joining the flags back to the roads.
    road_matches = stacked(clip_to_union(roads, triggers, ["rule"]), roads)
    flags = (
        expr(f"bool_or(rule <=> '{rule}') AS near_{rule}")
        for rule in ("facility", "zebra", "dwelling")
    )
    return road_matches.groupBy("fid", "highway").agg(*flags)


def _single_trigger_coverage(intervals: DataFrame) -> DataFrame:
    """Return ``trigger_fid, sole_m`` for each road interval covered by exactly one feature.

    Sweeps along each road. When only one feature is active, the running XOR of the start and end event IDs is its ID.
    """
    start_event = (
        f"struct(greatest(from_m, section * {_SECTION_M}) AS at_m, copies AS step)"
    )
    end_event = (
        f"struct(least(to_m, (section + 1) * {_SECTION_M}) AS at_m, -copies AS step)"
    )
    sections = explode_sections(intervals, _SECTION_M)
    events = sections.selectExpr(
        "fid", "section", "trigger_fid", f"inline(array({start_event}, {end_event}))"
    )
    sweep_window = Window.partitionBy("fid", "section").orderBy("at_m")
    coverage = events.select(
        bit_xor("trigger_fid").over(sweep_window).alias("trigger_fid"),
        F.sum("step").over(sweep_window).alias("in_reach"),
        (lead("at_m").over(sweep_window) - col("at_m")).alias("sole_m"),
    )
    return coverage.filter("in_reach = 1 AND sole_m > 0").drop("in_reach")


def sole_reason_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that are the only trigger for part of a main road, with total and exclusive covered length."""
    rules = DEFAULT_RULES
    radius = when(
        tags.is_facility() | tags.is_zebra(), rules.social_radius_m
    ).otherwise(rules.noise_radius_m)
    features = (
        read_features(spark, data_dir)
        .filter(tags.is_trigger())
        .withColumn("radius", radius.cast("double"))
    )
    zones = deduplicate_features(
        features.selectExpr("fid AS trigger_fid", "radius", "geom"), "trigger_fid"
    )
    roads, triggers = materialize_all(
        as_lines(
            read_relevant_roads(spark, data_dir).filter(tags.is_main_road())
        ).select("fid", "path"),
        hatch_polygons(as_shapes(zones)),
    )
    intervals = materialize(
        merge_intervals(
            clip_to_zones(roads, triggers).drop(*MEASURED_EDGE_COLUMNS),
            ["fid", "trigger_fid"],
        )
    )
    return (
        stacked(
            intervals.selectExpr("trigger_fid", "to_m - from_m AS reach_m"),
            _single_trigger_coverage(intervals),
        )
        .groupBy("trigger_fid")
        .agg(F.sum("reach_m").alias("reach_m"), F.sum("sole_m").alias("sole_m"))
        .filter("sole_m > 0.01")
        .join(triggers, "trigger_fid")
        .selectExpr(
            "trigger_fid",
            "int(radius) AS radius_m",
            "reach_m",
            "least(sole_m, reach_m) AS sole_m",
        )
    )

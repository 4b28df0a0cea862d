"""Reports on each analysis stage that show planners why a road was included or excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from roadzones.functions import tags
from roadzones.operators.dissolve import dissolve_zones
from roadzones.operators.intervals import number_intervals, union_intervals
from roadzones.operators.morphology import area_by_cell, mask_outline
from roadzones.operators.overlay import clip_to_capsules
from roadzones.operators.pieces import pieces_length
from roadzones.operators.selection import select_roads
from roadzones.operators.shapes import line_edges
from roadzones.plans.analysis import Analysis
from roadzones.plans.inputs import read_lines
from roadzones.rules import DEFAULT_RULES, DOCUMENTED_RULES, Rules
from roadzones.runtime import concurrently, new_folder
from roadzones.sources.tables import Layers

SQUARE_M = 1000.0

_ZONE_CELL_M = 256.0
_ZONE_TILE_M = 3000.0


def zone_covered_intervals(analysis: Analysis) -> DataFrame:
    """Return main road intervals (``fid, from_m, to_m``) covered by the extended zones, before gap closing."""
    edges = line_edges(analysis.main_roads.select("fid", "path"))
    return union_intervals(
        clip_to_capsules(edges, analysis.extended_zones, _ZONE_CELL_M), ["fid"]
    )


def _listed(analysis: Analysis, intervals: DataFrame) -> DataFrame:
    """Number the main road intervals and union them with a full-length interval for each residential road."""
    main = number_intervals(intervals, ["fid"]).join(analysis.main_roads, "fid")
    residential = analysis.residential_roads.selectExpr(
        "fid AS road_fid",
        "1 AS piece_no",
        "highway",
        "0D AS from_m",
        "length_m AS to_m",
    )
    return residential.union(
        main.select("fid", "piece_no", "highway", "from_m", "to_m")
    )


def extended_zone_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relevant road segments that are residential or within 150 m (Euclidean) of a triggered segment."""
    analysis = Analysis(Layers.read(spark, data_dir))
    return _listed(analysis, zone_covered_intervals(analysis))


def mask_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relevant road segments inside the gap-closing mask, before unrelated roads are removed."""
    analysis = Analysis(Layers.read(spark, data_dir))
    return _listed(analysis, analysis.masked)


def gap_fill_mask_area(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the mask and report the zone area per 1 km grid cell, before and after morphological closing."""
    analysis = Analysis(Layers.read(spark, data_dir))
    zones = analysis.extended_zones
    zone_outline, mask = concurrently(
        spark,
        lambda: dissolve_zones(zones, _ZONE_TILE_M).outline,
        lambda: analysis.mask,
    )
    closed_outline, _ = concurrently(
        spark,
        lambda: mask_outline(mask),
        lambda: mask.write(folder or new_folder(spark, "mask")),
    )
    outlines = zone_outline.selectExpr("false AS closed", "vertices").union(
        closed_outline.selectExpr("true", "vertices")
    )
    return (
        area_by_cell(outlines, SQUARE_M, by=["closed"]).groupBy(
            expr("int(cell_x) AS cell_x"), expr("int(cell_y) AS cell_y")
        )
        # Morphological closing never removes area, so the larger of the two areas is the mask's.
        .agg(
            expr("max(IF(closed, 0D, area_m2)) AS zone_m2"),
            F.max("area_m2").alias("mask_m2"),
        )
    )


def dropped_parallel_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roads in the mask rejected as unrelated, flagging those near a triggered road with the same name."""
    analysis = Analysis(Layers.read(spark, data_dir))
    dropped = analysis.dropped
    name_matches = analysis.with_namesake(dropped, DOCUMENTED_RULES.same_name_m)
    flagged = dropped.join(
        name_matches.selectExpr("fid", "true AS nearby").distinct(), "fid", "left"
    )
    return flagged.select(
        "fid",
        "name",
        "highway",
        pieces_length().alias("length_m"),
        expr("nearby IS TRUE AS same_name_nearby"),
    )


def categorize_eligible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each eligible road as 'residential', 'social', 'noise' or 'gapfill'."""
    roads = Analysis(Layers.read(spark, data_dir)).eligible(categorized=True)
    return roads.select("fid", "highway", "category", "reason")


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roads eligible under the default or documented rules, with both lengths and the cause of any mismatch."""
    layers = Layers.read(spark, data_dir)

    def get_eligible_lengths(rules: Rules, alias: str) -> DataFrame:
        return (
            Analysis(layers, rules)
            .eligible(categorized=False)
            .selectExpr("fid", f"length_m AS {alias}")
        )

    default, documented = concurrently(
        spark,
        lambda: get_eligible_lengths(DEFAULT_RULES, "default_m"),
        lambda: get_eligible_lengths(DOCUMENTED_RULES, "documented_m"),
    )
    roads = default.join(documented, "fid", "full").join(
        select_roads(read_lines(spark, data_dir)), "fid"
    )
    verdict = when(isnull("default_m"), "documented_only").when(
        isnull("documented_m"), "default_only"
    )
    cause = when(isnull("maxspeed"), "no_maxspeed").when(
        tags.is_slow(col("maxspeed")), "already_slow"
    )
    return roads.select(
        "fid",
        "highway",
        "maxspeed",
        verdict.otherwise("both").alias("verdict"),
        when(verdict.isNotNull(), cause.otherwise("spatial_rules")).alias("cause"),
        expr("coalesce(default_m, 0D) AS default_m"),
        expr("coalesce(documented_m, 0D) AS documented_m"),
    )

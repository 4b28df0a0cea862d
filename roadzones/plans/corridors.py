"""Protected corridors, measured along the street rather than by straight-line distance.

A corridor is a contiguous section of one main street within 150 m of a triggered main road segment.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadzones.operators.intervals import number_intervals
from roadzones.operators.streets import Streets
from roadzones.plans.analysis import Analysis
from roadzones.plans.explaining import zone_covered_intervals
from roadzones.rules import DEFAULT_RULES, DOCUMENTED_RULES
from roadzones.runtime import concurrently, materialize
from roadzones.sources.tables import Layers

# The specified minimum corridor length is 300 m. Allow 1 cm of tolerance for floating-point error.
SHORT_BELOW_M = 299.99


def _load_corridor_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Streets, DataFrame]:
    analysis = Analysis(
        Layers.read(spark, data_dir), replace(DEFAULT_RULES, residential_classes=())
    )
    streets, covered_intervals = concurrently(
        spark,
        lambda: Streets(analysis.roads),
        lambda: materialize(zone_covered_intervals(analysis)),
    )
    return analysis.roads, streets, covered_intervals


def corridor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road segments between corridors that are less than 500 m apart along the same street."""
    _, streets, covered_intervals = _load_corridor_inputs(spark, data_dir)
    gaps = number_intervals(
        streets.short_gaps(covered_intervals, DOCUMENTED_RULES.street_gap_m), ["fid"]
    )
    return gaps.selectExpr(
        "fid AS road_fid", "piece_no", "from_m", "to_m", "run_m AS gap_m"
    )


def short_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of corridors that are shorter than 300 m along their street."""
    roads, streets, covered_intervals = _load_corridor_inputs(spark, data_dir)
    segments = number_intervals(
        streets.short_runs(covered_intervals, SHORT_BELOW_M), ["fid"]
    ).join(roads, "fid")
    return segments.selectExpr(
        "fid AS road_fid",
        "piece_no",
        "name",
        "from_m",
        "to_m",
        "run_m AS corridor_m",
        "whole_street",
    )

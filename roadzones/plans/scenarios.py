"""Evaluate what-if scenarios with planner-defined trigger tags and radii."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    lit,
    map_concat,
    map_filter,
)

from roadzones.functions import tags
from roadzones.operators.dissolve import clip_to_union
from roadzones.operators.intervals import has_length, union_intervals
from roadzones.operators.overlay import hatch_polygons
from roadzones.operators.selection import select_relevant_roads, deduplicate_features
from roadzones.operators.shapes import as_lines, as_shapes
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import materialize_all
from roadzones.sources.tables import Layers, read_table

MAX_RADIUS_M = 1000

# Maximum number of distinct tags to inline in the query plan as a scan-time filter.
_MAX_INLINED_TAGS = 1000


def _select_candidate_tags(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``geom, tag_key, tag_value`` for a superset of the feature tags that match a rule."""
    rule_tags = (
        rules.select("tag_key", "tag_value").distinct().take(_MAX_INLINED_TAGS + 1)
    )
    if len(rule_tags) <= _MAX_INLINED_TAGS:
        values_by_key = {
            key: [value for tag_key, value in rule_tags if tag_key == key]
            for key, _ in sorted(rule_tags)
        }
        predicates = (
            (col(key) if key in tags.TAG_COLUMNS else tags.tag(key)).isin(
                values_by_key[key]
            )
            for key in values_by_key
        )
        features = features.filter(reduce(or_, predicates, lit(False)))
    promoted_tags = create_map(
        *(column for key in tags.TAG_COLUMNS for column in (lit(key), col(key)))
    )
    other_tags = map_filter(
        tags.tags_or_empty(), lambda key, _: ~key.isin(*tags.TAG_COLUMNS)
    )
    return features.select(
        "geom",
        explode(map_concat(promoted_tags, other_tags)).alias("tag_key", "tag_value"),
    )


def _scenario_zones(features: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per scenario and matching geometry, with the largest radius among the matching rules."""
    rules = rules.filter(f"radius_m > 0 AND radius_m <= {MAX_RADIUS_M}")
    matches = _select_candidate_tags(features, rules).join(
        rules, ["tag_key", "tag_value"]
    )
    return as_shapes(
        matches.groupBy("scenario", "geom").agg(F.max("radius_m").alias("radius"))
    )


def compare_scenarios(layers: Layers, rules: DataFrame) -> DataFrame:
    """Return the affected count, covered length and total length of relevant roads per scenario and road class."""
    roads, zones = materialize_all(
        as_lines(
            deduplicate_features(
                select_relevant_roads(layers.lines).select("fid", "highway", "geom"),
                "fid",
            )
        ),
        hatch_polygons(_scenario_zones(layers.features(), rules)),
    )
    intervals = clip_to_union(roads.select("fid", "path"), zones, ["scenario"])
    intervals_by_road = (
        union_intervals(intervals, ["scenario", "fid"])
        .filter(has_length())
        .groupBy("scenario", "fid")
    )
    coverage = (
        intervals_by_road.agg(expr("sum(to_m - from_m) AS covered_m"))
        .join(roads, "fid")
        .groupBy("scenario", "highway")
        .agg(
            F.sum("copies").alias("n_roads"),
            expr("sum(copies * covered_m) AS covered_m"),
        )
    )
    totals = roads.groupBy("highway").agg(expr("sum(copies * length_m) AS total_m"))
    road_classes = explode(lit(list(DEFAULT_RULES.road_classes))).alias("highway")
    report = (
        rules.select("scenario")
        .distinct()
        .select("scenario", road_classes)
        .join(totals, "highway")
    )
    return report.join(coverage, ["scenario", "highway"], "left").selectExpr(
        "scenario",
        "highway",
        "coalesce(n_roads, 0) AS n_roads",
        "coalesce(covered_m, 0D) AS covered_m",
        "total_m",
    )


def scenario_triggered_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of relevant road covered by each scenario in the ``scenario_rules`` table."""
    return compare_scenarios(
        Layers.read(spark, data_dir), read_table(spark, data_dir, "scenario_rules")
    )

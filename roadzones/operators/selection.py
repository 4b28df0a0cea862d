"""Select roads and triggers from a layer. These filters are applied at scan time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, first, when

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.shapes import as_shapes, columns_except
from roadzones.rules import DEFAULT_RULES, NOISE, SOCIAL, Rules


def select_roads(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select residential and main roads, regardless of speed limit."""
    return lines.filter(tags.is_road(rules))


def filter_speed(roads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep roads that are not already limited to 30 km/h."""
    return roads.filter(tags.passes_speed_rule(tags.tag("maxspeed"), rules))


def select_relevant_roads(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return filter_speed(select_roads(lines, rules), rules)


def major_roads(lines: DataFrame) -> DataFrame:
    """Select the roads for the map's background layer."""
    return lines.filter(tags.is_context_road())


def select_facilities(layer: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return layer.filter(tags.is_facility(rules))


def select_zebra_crossings(layer: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return layer.filter(tags.is_zebra(rules))


def select_dwellings(layer: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return layer.filter(tags.is_dwelling(rules))


def _explode_rule_matches(
    features: DataFrame, name: str, rules: Rules, conditions: dict[str, Column]
) -> DataFrame:
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return (
        features.filter(tags.is_trigger(rules))
        .withColumn(name, explode(labels))
        .filter(col(name).isNotNull())
    )


def trigger_radius(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the radius in metres for each row's ``trigger_type``."""
    is_social = col("trigger_type") == SOCIAL
    return when(is_social, float(rules.social_radius_m)).otherwise(
        float(rules.noise_radius_m)
    )


def match_trigger_rules(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per feature and matching ``rule``, with its ``trigger_type`` and ``radius``."""
    return (
        _explode_rule_matches(features, "rule", rules, tags.trigger_conditions(rules))
        .withColumn(
            "trigger_type", when(col("rule") == "dwelling", NOISE).otherwise(SOCIAL)
        )
        .withColumn("radius", trigger_radius(rules))
    )


def trigger_zones(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per feature and matching ``trigger_type``, with its ``radius``."""
    conditions = {
        SOCIAL: tags.is_facility(rules) | tags.is_zebra(rules),
        NOISE: tags.is_dwelling(rules),
    }
    return _explode_rule_matches(
        features, "trigger_type", rules, conditions
    ).withColumn("radius", trigger_radius(rules))


def deduplicate_features(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate features that differ only in ``key``, keeping the lowest key and the row count as ``copies``.

    Duplicates on both sides multiply the output of a spatial join, so deduplicate first where possible.
    """
    fingerprint_cols = (
        expr(f"{g.fingerprint('geom.rings')}.{field}") for field in ("high", "low")
    )
    grouped = df.groupBy(
        *fingerprint_cols, "geom.kind", *columns_except(df, key, "geom")
    )
    deduplicated = grouped.agg(
        F.min(key).alias(key), first("geom").alias("geom"), count("*").alias("copies")
    )
    return deduplicated.select(*df.columns, "copies")


def distinct_triggers(
    features: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated triggers as metric shapes with ``trigger_fid, trigger_type, radius, copies``."""
    zones = trigger_zones(features, rules).selectExpr(
        *by, "fid AS trigger_fid", "trigger_type", "radius", "geom"
    )
    return as_shapes(deduplicate_features(zones, "trigger_fid"), rules.metric_srid)

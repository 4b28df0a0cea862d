"""Data quality checks for non-standard tag values that the exact-match rules miss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    forall,
    get,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from roadzones.functions import tags
from roadzones.operators.selection import select_roads, match_trigger_rules
from roadzones.plans.inputs import read_features, read_lines
from roadzones.rules import DEFAULT_RULES

_KMH_PER_MPH = 1.609344
_SPEED_PATTERN = r"\A([0-9]+(?:[.][0-9]+)?)\s*(mph|km/h|kmh|kph)?\z"


def _parse_tag_values(raw_tag: Column) -> Column:
    """Split a tag on semicolons into trimmed, lowercase values, converting full-width digits to ASCII."""
    normalized = lower(translate(raw_tag, "０１２３４５６７８９", "0123456789"))
    return split(regexp_replace(normalized, r"(?U)\A\s+|\s+\z", ""), r"(?U)\s*;\s*")


def _parse_speed_kmh(value: Column) -> Column:
    speed = regexp_extract(value, _SPEED_PATTERN, 1).try_cast("double")
    is_slow_keyword = regexp_replace(value, "zone:?", "zone:").isin(
        *map(str.lower, DEFAULT_RULES.slow_words)
    )
    speed_kmh = when(value.endswith("mph"), speed * _KMH_PER_MPH).otherwise(speed)
    return when(is_slow_keyword, float(DEFAULT_RULES.slow_up_to)).otherwise(speed_kmh)


def misread_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow roads that both rule sets misclassify as fast because of how ``maxspeed`` is formatted."""
    roads = select_roads(read_lines(spark, data_dir)).filter(
        ~tags.is_slow(col("maxspeed"))
    )
    all_slow = forall(
        _parse_tag_values(col("maxspeed")),
        lambda value: _parse_speed_kmh(value) <= DEFAULT_RULES.slow_up_to,
    )
    return roads.filter(all_slow).select("fid", "osm_id", "name", "highway", "maxspeed")


def _match_canonical_value(raw_tag: Column, *canonical_values: str) -> Column:
    """Return the first of ``canonical_values`` found in the normalized tag, or null if none match."""
    return get(
        array_intersect(lit(list(canonical_values)), _parse_tag_values(raw_tag)), 0
    )


def near_miss_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that miss a trigger rule only because of case (e.g. 'School'), whitespace or multiple values."""
    rules = DEFAULT_RULES
    exact_matches = array(
        *(
            when(condition, rule)
            for rule, condition in tags.trigger_conditions().items()
        )
    )
    values_by_key = {
        "social_facility:for": rules.cared_for_groups,
        "crossing": rules.crossing_kinds,
        "crossing_ref": rules.crossing_kinds,
    }
    entries = (
        struct(lit(key), _match_canonical_value(tags.tag(key), *values))
        for key, values in values_by_key.items()
    )
    normalized_features = read_features(spark, data_dir).withColumns(
        {
            "matched": array_compact(exact_matches),
            "written": struct("highway", "amenity", "leisure", "building"),
            "highway": _match_canonical_value(col("highway"), "crossing"),
            "amenity": _match_canonical_value(
                col("amenity"), *rules.facility_amenities, "social_facility"
            ),
            "leisure": _match_canonical_value(col("leisure"), *rules.facility_leisure),
            "building": _match_canonical_value(
                col("building"), *rules.dwelling_buildings
            ),
            "tags": map_from_entries(array(*entries)),
        }
    )
    near_misses = match_trigger_rules(normalized_features).filter(
        "NOT array_contains(matched, rule)"
    )
    return near_misses.select("fid", "rule", "layer", "osm_id", "written.*")

"""Column predicates that classify layer features by their OSM tags. All string comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    expr,
    lit,
    map_keys,
    when,
)

from roadzones.rules import DEFAULT_RULES, Rules

# Tags stored as dedicated columns in the layers.
TAG_COLUMNS = ("name", "highway", "amenity", "leisure", "building")

# Tag keys that mark a closed way as an area.
AREA_KEYS = ("building", "amenity", "leisure", "landuse", "natural")

# Road classes in the map's background layer. Their link roads are also included.
CONTEXT_CLASSES = ("motorway", "trunk", "primary", "secondary")


def tag(key: str) -> Column:
    """Look up ``key`` in the ``tags`` map, returning NULL if absent."""
    return col("tags")[key]


def tags_or_empty() -> Column:
    return expr("coalesce(tags, cast(map() AS map<string,string>))")


def tag_count() -> Column:
    return expr("coalesce(array_size(map_keys(tags)), 0)")


def is_road(rules: Rules = DEFAULT_RULES) -> Column:
    return col("highway").isin(*rules.road_classes)


def is_main_road(rules: Rules = DEFAULT_RULES) -> Column:
    return col("highway").isin(*rules.main_classes)


def is_residential(rules: Rules = DEFAULT_RULES) -> Column:
    return col("highway").isin(*rules.residential_classes)


def is_context_road() -> Column:
    return col("highway").isin(
        *CONTEXT_CLASSES, *(f"{name}_link" for name in CONTEXT_CLASSES)
    )


def is_slow(maxspeed: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Test whether a speed limit is all digits and at most ``slow_up_to``, or is in ``slow_words``. Never NULL."""
    numeric_limit = when(maxspeed.rlike(r"\A[0-9]+\z"), maxspeed.try_cast("double"))
    return coalesce(
        (numeric_limit <= rules.slow_up_to) | maxspeed.isin(*rules.slow_words),
        lit(False),
    )


def passes_speed_rule(maxspeed: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Test whether a road with this speed limit is a candidate for a 30 km/h zone. Never NULL."""
    if rules.untagged_roads_count:
        return ~is_slow(maxspeed, rules)
    return maxspeed.isNotNull() & ~maxspeed.isin(*rules.signed_limits)


def _has_geometry_kind(*kinds: str) -> Column:
    return col("geom.kind").isin(*kinds)


def is_facility(rules: Rules = DEFAULT_RULES) -> Column:
    """Test whether a feature is a school, care facility or playground."""
    is_care_home = (col("amenity") == "social_facility") & tag(
        "social_facility:for"
    ).isin(*rules.cared_for_groups)
    has_facility_tag = col("amenity").isin(*rules.facility_amenities) | col(
        "leisure"
    ).isin(*rules.facility_leisure)
    return _has_geometry_kind("Point", "Polygon") & (has_facility_tag | is_care_home)


def is_zebra(rules: Rules = DEFAULT_RULES) -> Column:
    is_marked = tag("crossing").isin(*rules.crossing_kinds) | tag("crossing_ref").isin(
        *rules.crossing_kinds
    )
    return (
        _has_geometry_kind("Point", "LineString")
        & (col("highway") == "crossing")
        & is_marked
    )


def is_dwelling(rules: Rules = DEFAULT_RULES) -> Column:
    return _has_geometry_kind("Point", "Polygon") & col("building").isin(
        *rules.dwelling_buildings
    )


def trigger_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the three trigger predicates, keyed by name."""
    return {
        "facility": is_facility(rules),
        "zebra": is_zebra(rules),
        "dwelling": is_dwelling(rules),
    }


def is_trigger(rules: Rules = DEFAULT_RULES) -> Column:
    return is_facility(rules) | is_zebra(rules) | is_dwelling(rules)


def is_district() -> Column:
    return (tag("boundary") == "administrative") & (tag("admin_level") == "8")


def has_area_tags() -> Column:
    """Test whether a way's tags describe an area. Never NULL."""
    has_area_key = arrays_overlap(map_keys(tags_or_empty()), lit(list(AREA_KEYS)))
    return ~tag("area").eqNullSafe("no") & (
        tag("area").eqNullSafe("yes") | has_area_key
    )


def is_area_way() -> Column:
    """Test whether a way is closed, has at least four node refs and is tagged as an area. Never NULL."""
    is_closed = expr(
        "coalesce(array_size(refs) >= 4 AND get(refs, 0) = try_element_at(refs, -1), false)"
    )
    return is_closed & has_area_tags()

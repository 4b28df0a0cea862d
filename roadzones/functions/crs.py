"""Spark SQL expressions that convert between WGS84 degrees and Web Mercator. For metric coordinates, see ``utm``."""

from roadzones.functions.geometry import double, point

WGS84 = 4326
WEB_MERCATOR = 3857
UTM_32N = 25832

EARTH_RADIUS = 6378137.0

_EARTH_RADIUS_SQL = double(EARTH_RADIUS)


def mercator_x(lon: str) -> str:
    return f"radians({lon}) * {_EARTH_RADIUS_SQL}"


def mercator_y(lat: str) -> str:
    return f"atanh(sin(radians({lat}))) * {_EARTH_RADIUS_SQL}"


def longitude(x: str) -> str:
    return f"degrees({x} / {_EARTH_RADIUS_SQL})"


def latitude(y: str) -> str:
    return f"degrees(atan(sinh({y} / {_EARTH_RADIUS_SQL})))"


def ring_to_mercator(ring: str) -> str:
    return f"transform({ring}, p -> {point(mercator_x('p.x'), mercator_y('p.y'))})"


def ring_to_degrees(ring: str) -> str:
    return f"transform({ring}, p -> {point(longitude('p.x'), latitude('p.y'))})"

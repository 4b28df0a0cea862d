"""Spark SQL expressions for web map tile indices and Z-ordering over EPSG:3857 coordinates."""

import math

from roadzones.functions.crs import EARTH_RADIUS
from roadzones.functions.geometry import double

HALF_WORLD = math.pi * EARTH_RADIUS

_Z_ORDER_ZOOM = 20


def tile_size(zoom: int) -> float:
    return 2 * HALF_WORLD / 2**zoom


def _tile_index(offset: str, zoom: int) -> str:
    return f"int(least(greatest(floor(({offset}) / {double(tile_size(zoom))}), 0), {2**zoom - 1}))"


def tile_x(x: str, zoom: int) -> str:
    """Return the tile column. A tile includes its west edge."""
    return _tile_index(f"{x} + {double(HALF_WORLD)}", zoom)


def tile_x_of_longitude(lon: str, zoom: int) -> str:
    """Compute ``tile_x`` directly from degrees, so rounding cannot shift a point on a tile edge one tile west."""
    return f"int(least(floor(({lon} + 180) * {2**zoom} / 360), {2**zoom - 1}))"


def tile_y(y: str, zoom: int) -> str:
    """Return the tile row, counted from the north. A tile includes its north edge."""
    return _tile_index(f"{double(HALF_WORLD)} - ({y})", zoom)


def z_order(x: str, y: str) -> str:
    """Return a Morton code, a sort key that preserves spatial locality.

    Parsing a binary string as base 4 moves its bits to every other position, ready for interleaving.
    """
    x_bits, y_bits = (
        f"bigint(conv(bin({n}), 4, 10))"
        for n in (tile_x(x, _Z_ORDER_ZOOM), tile_y(y, _Z_ORDER_ZOOM))
    )
    return f"({x_bits} + 2 * {y_bits})"

"""Conversions between Web Mercator and UTM coordinates in metres, without a datum shift.

They use the Krüger series to fourth order (Karney, "Transverse Mercator with an accuracy of a few
nanometers", 2011), which is accurate to a micrometre even far outside a zone. These are Arrow UDFs
because Spark interprets lambdas over arrays: the same series in ``transform`` is ten times slower.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from roadzones.functions import batches
from roadzones.functions.crs import EARTH_RADIUS, UTM_32N

_GRS80_FLATTENING = 1 / 298.257222101
_WGS84_FLATTENING = 1 / 298.257223563
_SCALE_FACTOR = 0.9996
_FALSE_EASTING = 500_000
_SOUTHERN_FALSE_NORTHING = 10_000_000

# Series coefficients: row j multiplies sin(2jx), and its entries multiply n, n², n³ and n⁴.
_FORWARD_COEFFICIENTS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_INVERSE_COEFFICIENTS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_LATITUDE_COEFFICIENTS = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)

_RING, _PATH = (
    ArrayType(StructType([StructField(name, DoubleType()) for name in names]))
    for names in ("xy", "xym")
)


class UtmZone:
    """Projection for a single UTM zone. Positions are represented as complex numbers, x + yj."""

    def __init__(self, srid: int) -> None:
        srid_prefix, zone = divmod(srid, 100)
        if not (
            (srid_prefix == 258 and 28 <= zone <= 38)
            or (srid_prefix in (326, 327) and 1 <= zone <= 60)
        ):
            raise ValueError(f"EPSG:{srid} is not a UTM zone")
        flattening = _GRS80_FLATTENING if srid_prefix == 258 else _WGS84_FLATTENING
        self.n = flattening / (2 - flattening)
        self.eccentricity = np.sqrt(flattening * (2 - flattening))
        self.meridian = np.radians(6 * zone - 183)
        self.origin = complex(
            _FALSE_EASTING, _SOUTHERN_FALSE_NORTHING if srid_prefix == 327 else 0
        )
        self.metres_per_radian = (
            _SCALE_FACTOR
            * EARTH_RADIUS
            / (1 + self.n)
            * (1 + self.n**2 / 4 + self.n**4 / 64)
        )

    def _series(
        self, coefficients: tuple[tuple[float, ...], ...], angle: np.ndarray
    ) -> np.ndarray:
        """Evaluate the series with Clenshaw's recurrence, which needs only one sine and one cosine for all terms."""
        twice_cosine = 2 * np.cos(2 * angle)
        total = 0
        previous = 0
        for row in reversed(coefficients):
            weight = sum(
                coefficient * self.n**power for power, coefficient in enumerate(row, 1)
            )
            total, previous = weight + twice_cosine * total - previous, total
        return total * np.sin(2 * angle)

    def from_mercator(self, position: np.ndarray) -> np.ndarray:
        dlon = position.real / EARTH_RADIUS - self.meridian
        isometric_lat = position.imag / EARTH_RADIUS
        isometric_lat = isometric_lat - self.eccentricity * np.arctanh(
            self.eccentricity * np.tanh(isometric_lat)
        )
        spherical = np.arctan2(np.sinh(isometric_lat), np.cos(dlon)) + 1j * np.arctanh(
            np.sin(dlon) / np.cosh(isometric_lat)
        )
        return self.origin + 1j * self.metres_per_radian * np.conj(
            spherical + self._series(_FORWARD_COEFFICIENTS, spherical)
        )

    def to_mercator(self, position: np.ndarray) -> np.ndarray:
        normalised = 1j * np.conj(position - self.origin) / self.metres_per_radian
        spherical = normalised - self._series(_INVERSE_COEFFICIENTS, normalised)
        lon = self.meridian + np.arctan2(
            np.sinh(spherical.imag), np.cos(spherical.real)
        )
        conformal_lat = np.arcsin(np.sin(spherical.real) / np.cosh(spherical.imag))
        return EARTH_RADIUS * (
            lon
            + 1j
            * np.arctanh(
                np.sin(
                    conformal_lat + self._series(_LATITUDE_COEFFICIENTS, conformal_lat)
                )
            )
        )


def ring_to_metres(ring: Column | str, srid: int = UTM_32N) -> Column:
    reproject = UtmZone(srid).from_mercator
    return arrow_udf(lambda batch: batches.map_vertices(batch, reproject), _RING)(ring)


def rings_to_metres(rings: Column | str, srid: int = UTM_32N) -> Column:
    reproject = UtmZone(srid).from_mercator
    return arrow_udf(
        lambda batch: batches.map_vertices(batch, reproject), ArrayType(_RING)
    )(rings)


def rings_to_mercator(rings: Column | str, srid: int = UTM_32N) -> Column:
    reproject = UtmZone(srid).to_mercator
    return arrow_udf(
        lambda batch: batches.map_vertices(batch, reproject), ArrayType(_RING)
    )(rings)


def metric_path(ring: Column | str, srid: int = UTM_32N) -> Column:
    """Reproject a Web Mercator ring to a UTM path with measures in metres."""
    reproject = UtmZone(srid).from_mercator
    return arrow_udf(
        lambda batch: batches.add_measures(batches.map_vertices(batch, reproject)),
        _PATH,
    )(ring)

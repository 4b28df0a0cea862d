"""Map projections for coordinates represented as complex numbers.

UTM is computed by numerically integrating the meridian arc to a complex latitude, so it is independent of the
library's series expansions.
"""

import numpy as np

EARTH_RADIUS_M = 6378137.0
_E2 = (2 - 1 / 298.257222101) / 298.257222101
_E = np.sqrt(_E2)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def to_mercator(degrees):
    return EARTH_RADIUS_M * (
        np.radians(np.real(degrees))
        + 1j * np.arcsinh(np.tan(np.radians(np.imag(degrees))))
    )


def to_degrees(mercator):
    return np.degrees(np.real(mercator) / EARTH_RADIUS_M) + 1j * np.degrees(
        np.arctan(np.sinh(np.imag(mercator) / EARTH_RADIUS_M))
    )


def to_metres(mercator):
    unit_mercator = np.asarray(mercator) / EARTH_RADIUS_M
    isometric = (
        unit_mercator.imag
        - _E * np.arctanh(_E * np.tanh(unit_mercator.imag))
        + 1j * (unit_mercator.real - np.radians(9))
    )
    latitude = 0 * isometric
    for _ in range(10):
        latitude = np.arctan(
            np.sinh(isometric + _E * np.arctanh(_E * np.sin(latitude)))
        )
    curvature = (1 - _E2 * np.sin(latitude[..., None] * (_NODES + 1) / 2) ** 2) ** -1.5
    arc = (
        0.9996
        * EARTH_RADIUS_M
        * (1 - _E2)
        * latitude
        * (curvature * _WEIGHTS).sum(axis=-1)
        / 2
    )
    return 500_000 + arc.imag + 1j * arc.real


def from_metres(utm):
    estimate = np.full(np.shape(utm), to_mercator(9 + 53j))
    for _ in range(8):
        estimate = estimate + (utm - to_metres(estimate)) / (
            to_metres(estimate + 1) - to_metres(estimate)
        )
    return estimate

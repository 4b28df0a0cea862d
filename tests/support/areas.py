"""Approximate areas by scanline integration, summing a region's width over evenly spaced horizontal lines."""

from collections import defaultdict

import numpy as np

from tests.support import plane


def compute_scanline_intervals(start, end, radius, step):
    """Return the x intervals covered by the buffered segments on each scanline y = (row + 0.5) * step."""
    scanlines = defaultdict(list)
    for a, b, r in zip(start, end, np.broadcast_to(radius, start.shape)):
        row_indices = np.arange(
            (min(a.imag, b.imag) - r) // step, (max(a.imag, b.imag) + r) // step + 1
        ).astype(int)
        y, normal_offset = (row_indices + 0.5) * step, 1j * r * np.exp(
            1j * np.angle(b - a)
        )
        with np.errstate(all="ignore"):
            crossings = [
                c.real + sign * np.sqrt(r * r - (y - c.imag) ** 2)
                for c in (a, b)
                for sign in (-1, 1)
            ]
            for corner in (a + normal_offset, a - normal_offset):
                t = (y - corner.imag) / (b - a).imag
                crossings.append(
                    np.where(
                        (t >= 0) & (t <= 1), corner.real + t * (b - a).real, np.nan
                    )
                )
        x_min, x_max = np.fmin.reduce(crossings), np.fmax.reduce(crossings)
        for row, *interval in zip(
            *(values[x_min < x_max].tolist() for values in (row_indices, x_min, x_max))
        ):
            scanlines[row].append(tuple(interval))
            if len(scanlines[row]) > 400:
                scanlines[row] = plane.merged(scanlines[row])
    return defaultdict(
        list, {row: plane.merged(intervals) for row, intervals in scanlines.items()}
    )


def zone_area(zones, step=0.5):
    """Return the area of the union of ``(feature, radius)`` zones."""
    scanlines = defaultdict(list)
    for feature, radius in zones:
        start, end = plane.get_edges(feature.rings)
        for row, intervals in compute_scanline_intervals(
            start, end, radius, step
        ).items():
            y = (row + 0.5) * step
            a, b = (
                v[((start.imag > y) != (end.imag > y)) & feature.filled]
                for v in (start, end)
            )
            crossings = np.sort(a.real + (y - a.imag) / (b - a).imag * (b - a).real)
            scanlines[row] += [*intervals, *zip(crossings[::2], crossings[1::2])]
    return step * sum(
        plane.total(plane.merged(intervals)) for intervals in scanlines.values()
    )


def area_by_grid_cell(scanlines, step):
    """Return the area covered by the scanline intervals in each 1 km grid cell."""
    areas = defaultdict(float)
    for row, intervals in scanlines.items():
        for x_min, x_max in intervals:
            for cell_x in range(int(x_min // 1000), int(x_max // 1000) + 1):
                width = min(x_max, 1000 * cell_x + 1000) - max(x_min, 1000 * cell_x)
                areas[cell_x, int((row + 0.5) * step // 1000)] += width * step
    return areas

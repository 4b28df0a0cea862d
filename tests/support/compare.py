"""Assertions on result rows."""

from datetime import UTC, datetime

import numpy as np

from tests.support import plane
from tests.support.projection import to_metres


def collect_rows(df):
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def _flatten(value):
    if isinstance(value, dict):
        value = sorted(value.items())
    if isinstance(value, list | tuple):
        return [len(value), *(part for item in value for part in _flatten(item))]
    if isinstance(value, datetime):
        return [value.astimezone(UTC).isoformat()]
    return [value.item() if isinstance(value, np.generic) else value]


def _split(row):
    """Split a row into a string key for exact comparison and its floats for approximate comparison."""
    values = _flatten(list(row.values()) if isinstance(row, dict) else row)
    return repr([float if isinstance(v, float) else v for v in values]), [
        v for v in values if isinstance(v, float)
    ]


def assert_rows_equal(actual, expected, tolerance=1e-3):
    """Assert that rows match by column position, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = sorted(map(_split, actual)), sorted(map(_split, expected))
    assert expected, "the comparison is empty"
    actual_keys, expected_keys = (
        {key for key, _ in rows} for rows in (actual, expected)
    )
    assert (
        actual_keys == expected_keys
    ), f"unexpected: {sorted(actual_keys - expected_keys)[:3]}, missing: {sorted(expected_keys - actual_keys)[:3]}"
    assert [key for key, _ in actual] == [
        key for key, _ in expected
    ], "some rows repeat too often or too rarely"
    for (key, actual_floats), (_, expected_floats) in zip(actual, expected):
        assert all(
            abs(a - b) <= tolerance for a, b in zip(actual_floats, expected_floats)
        ), f"{key}: {actual_floats} != {expected_floats}"


def enumerate_intervals(intervals):
    return [
        (n, low, high)
        for n, (low, high) in enumerate(plane.merge_and_filter_intervals(intervals), 1)
    ]


def assert_intervals_within_bounds(lower_bound, actual, upper_bound):
    """Assert that ``actual`` covers ``lower_bound`` and lies within ``upper_bound``. Each maps roads to intervals."""
    for inner, outer in ((lower_bound, actual), (actual, upper_bound)):
        for road, inner_intervals in inner.items():
            outer_intervals = outer.get(road, [])
            uncovered_length = plane.total(
                plane.merged(inner_intervals + outer_intervals)
            ) - plane.total(outer_intervals)
            assert (
                outer_intervals and uncovered_length < 1e-3
            ), f"road {road.fid}: {inner_intervals} is not within {outer_intervals}"


def _locate_along_road(road, geom):
    """Return the interval along the road covered by each line in ``geom``, in order."""
    measures = plane.cumulative_lengths(road.line)
    intervals = []
    for line in (to_metres(plane.as_complex(line)) for line in geom):
        edge_indices = np.flatnonzero(
            plane.gap(line[0], road.line[:-1], road.line[1:]) < 1e-4
        )
        candidate_starts = measures[edge_indices] + np.abs(
            line[0] - road.line[edge_indices]
        )
        matching_starts = (
            s
            for s in candidate_starts
            if np.abs(
                plane.along(road.line, s + plane.cumulative_lengths(line)) - line
            ).max()
            < 1e-3
        )
        start = next(
            s for s in matching_starts if not intervals or s > intervals[-1][1]
        )
        intervals.append((start, start + plane.polyline_length(line)))
    return intervals


def assert_result_within_bounds(rows, reference, bounds):
    """Assert that result rows lie on their roads, between the lower- and upper-bound reference analyses."""
    assert sorted(row["id"] for row in rows) == list(
        range(1, len(rows) + 1)
    ), "ids are not 1..N"
    intervals_by_road = {}
    for row in rows:
        road = reference.by_fid[row["fid"]]
        assert road not in intervals_by_road and all(
            row[name] == road.row[name] for name in ("osm_id", "name", "highway")
        ), row
        intervals_by_road[road] = _locate_along_road(road, row["geom"])
        assert abs(plane.total(intervals_by_road[road]) - row["length_m"]) < 1e-3, row
    assert_intervals_within_bounds(bounds[0].kept, intervals_by_road, bounds[1].kept)

"""Brute-force planar geometry, using pairwise edge checks and bisection instead of closed-form solutions."""

import numpy as np


def dot(a, b):
    return a.real * b.real + a.imag * b.imag


def cross(a, b):
    return a.real * b.imag - a.imag * b.real


def as_complex(ring):
    return np.array([complex(v["x"], v["y"]) for v in ring])


def get_edges(rings):
    pairs = [(ring[:-1], ring[1:]) if len(ring) > 1 else (ring, ring) for ring in rings]
    return tuple(
        np.concatenate([np.empty(0, complex), *(pair[end] for pair in pairs)])
        for end in (0, 1)
    )


def polyline_length(ring):
    return float(np.abs(np.diff(ring)).sum())


def area_of(ring):
    return float(cross(ring[:-1] - ring[0], ring[1:] - ring[0]).sum() / 2)


def bounding_box(rings):
    vertices = np.concatenate(rings)
    return np.array(
        [
            vertices.real.min(),
            vertices.imag.min(),
            vertices.real.max(),
            vertices.imag.max(),
        ]
    )


def boxes_intersect(a, b, padding=0.0):
    """Check whether box ``a``, expanded by ``padding``, intersects ``b``, which may hold one box per row."""
    b = b.T
    return (
        (a[0] - padding <= b[2])
        & (b[0] <= a[2] + padding)
        & (a[1] - padding <= b[3])
        & (b[1] <= a[3] + padding)
    )


def edge_boxes(start, end):
    return np.stack(
        [
            np.minimum(start.real, end.real),
            np.minimum(start.imag, end.imag),
            np.maximum(start.real, end.real),
            np.maximum(start.imag, end.imag),
        ],
        axis=1,
    )


def gap(point, start, end):
    direction = end - start
    return np.abs(
        point
        - start
        - np.clip(
            dot(point - start, direction)
            / np.maximum(dot(direction, direction), 1e-30),
            0,
            1,
        )
        * direction
    )


def contains_points(rings, points):
    start, end = get_edges(rings)
    points = np.asarray(points)[..., None]
    straddles = (start.imag > points.imag) != (end.imag > points.imag)
    with np.errstate(all="ignore"):
        intersection_x = (
            start.real + (points - start).imag / (end - start).imag * (end - start).real
        )
    return (straddles & (intersection_x < points.real)).sum(axis=-1) % 2 == 1


def distances_to_geometry(rings, points, filled=False):
    min_distances = gap(np.asarray(points)[..., None], *get_edges(rings)).min(axis=-1)
    return (
        np.where(contains_points(rings, points), 0.0, min_distances)
        if filled
        else min_distances
    )


def crossings(first, second):
    """Return a boolean matrix of the edge pairs that cross at a point interior to both edges."""
    (a, b), (c, d) = (v[:, None] for v in get_edges(first)), get_edges(second)
    return (cross(b - a, c - a) * cross(b - a, d - a) < 0) & (
        cross(d - c, a - c) * cross(d - c, b - c) < 0
    )


def distance(first, second, first_filled=False, second_filled=False):
    if crossings(first, second).any():
        return 0.0
    distances_to_second = distances_to_geometry(
        second, np.concatenate(first), second_filled
    )
    return float(
        min(
            distances_to_second.min(),
            distances_to_geometry(first, np.concatenate(second), first_filled).min(),
        )
    )


def cumulative_lengths(line):
    return np.concatenate([[0], np.cumsum(np.abs(np.diff(line)))])


def along(line, measure):
    return np.interp(measure, cumulative_lengths(line), line)


def cut(line, low, high):
    interior_vertices = line[
        (cumulative_lengths(line) > low) & (cumulative_lengths(line) < high)
    ]
    return np.concatenate([[along(line, low)], interior_vertices, [along(line, high)]])


def merged(intervals):
    merged_intervals = []
    for low, high in sorted(intervals):
        if merged_intervals and low <= merged_intervals[-1][1] + 1e-6:
            merged_intervals[-1] = (
                merged_intervals[-1][0],
                max(merged_intervals[-1][1], float(high)),
            )
        else:
            merged_intervals.append((float(low), float(high)))
    return merged_intervals


def merge_and_filter_intervals(intervals):
    return [(low, high) for low, high in merged(intervals) if high - low > 1e-6]


def total(intervals):
    return float(sum(high - low for low, high in intervals))


def intervals_near_edges(line, start, end, radius):
    """Return the intervals of a line within ``radius`` of any of the edges."""
    boxes = edge_boxes(start, end)
    measures = cumulative_lengths(line)
    line_idx, edge_idx = np.nonzero(
        [boxes_intersect(box, boxes, radius) for box in edge_boxes(line[:-1], line[1:])]
    )
    if not len(line_idx):
        return []

    def distance_at(fraction):
        return gap(
            line[line_idx] + fraction * (line[line_idx + 1] - line[line_idx]),
            start[edge_idx],
            end[edge_idx],
        )

    low = np.zeros(len(line_idx))
    high = np.ones(len(line_idx))
    for _ in range(36):
        left = 0.6 * low + 0.4 * high
        right = 0.4 * low + 0.6 * high
        low, high = np.where(
            distance_at(left) < distance_at(right), (low, right), (left, high)
        )
    inside = np.stack([low, low])
    outside = np.stack([np.zeros(len(line_idx)), np.ones(len(line_idx))])
    inside = np.where(distance_at(outside) <= radius, outside, inside)
    for _ in range(40):
        midpoint = (inside + outside) / 2
        inside, outside = np.where(
            distance_at(midpoint) <= radius, (midpoint, outside), (inside, midpoint)
        )
    endpoints = measures[line_idx] * (1 - inside) + measures[line_idx + 1] * inside
    return merged(zip(*endpoints[:, distance_at(low) <= radius]))


def intervals_in_polygon(line, rings):
    """Return the intervals of a line inside a polygon or on its boundary."""
    (a, b), (c, d), measures = (
        (v[:, None] for v in get_edges([line])),
        get_edges(rings),
        cumulative_lengths(line),
    )
    with np.errstate(all="ignore"):
        line_fraction = cross(c - a, d - c) / cross(b - a, d - c)
        ring_fraction = cross(c - a, b - a) / cross(b - a, d - c)
        splits = (measures[:-1, None] + line_fraction * np.diff(measures)[:, None])[
            (line_fraction > 0)
            & (line_fraction < 1)
            & (np.abs(ring_fraction - 0.5) < 0.501)
        ]
    splits = np.unique(np.concatenate([measures, splits]))
    inside = (
        distances_to_geometry(
            rings, along(line, (splits[:-1] + splits[1:]) / 2), filled=True
        )
        < 1e-7
    )
    return merge_and_filter_intervals(zip(splits[:-1][inside], splits[1:][inside]))


def points_in_capsules(points, start, end, radius):
    """Return a boolean mask of the points strictly inside any capsule (buffered segment)."""
    inside = np.zeros(len(points), bool)
    if len(points):
        candidates = np.flatnonzero(
            boxes_intersect(bounding_box([points]), edge_boxes(start, end), radius)
        )
        for i in candidates[
            np.argsort(
                gap(points.mean(), start[candidates], end[candidates])
                - radius[candidates]
            )
        ]:
            inside[~inside] = gap(points[~inside], start[i], end[i]) < radius[i] - 1e-7
            if inside.all():
                break
    return inside


def rim(start, end, radius, spacing=2.0):
    """Sample the boundary of a union of capsules by densely sampling each one and dropping interior points."""
    boundary_points = [np.empty(0, complex)]
    for a, b, r in zip(start, end, radius):
        normal = -1j * r * np.exp(1j * np.angle(b - a))
        arc = normal * np.exp(1j * np.linspace(0, np.pi, int(np.pi * r / spacing)))
        centreline = np.linspace(a, b, int(abs(b - a) / spacing) + 2)
        points = np.concatenate(
            [centreline + normal, b + arc, centreline - normal, a - arc]
        )
        boundary_points.append(points[~points_in_capsules(points, start, end, radius)])
    return np.concatenate(boundary_points)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}

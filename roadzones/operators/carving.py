"""Per-task step of ``dissolve``: compute the boundary of a union of capsules.

A capsule's boundary is two straight sides and two semicircles, oriented anticlockwise. Parts inside
another capsule are clipped away. The first pass clips with one capsule per grid cell, and each
later pass with four times as many. In dense areas the early passes remove most pieces, so the cost is
about O(n log n) rather than quadratic (Clarkson and Shor, 1989). Positions are complex numbers.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from roadzones.functions.batches import (
    distance_to_edges,
    repeat_indices,
    label_components,
)

# Maximum jitter added to each radius, so that no two boundaries coincide.
JITTER_M = 1e-6
STEPS_PER_HALF_CIRCLE = 32

_SNAP_TOLERANCE_M = 1e-4
_MAX_RADII_PER_CAPSULE = 6


class Boxes(NamedTuple):
    group: np.ndarray
    xmin: np.ndarray
    ymin: np.ndarray
    xmax: np.ndarray
    ymax: np.ndarray


class Pieces(NamedTuple):
    """Curve intervals from parameter ``start`` to ``end`` in 0..1. Capsule i owns curves 4i to 4i + 3."""

    curve: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, index: np.ndarray) -> "Pieces":
        return Pieces(self.curve[index], self.start[index], self.end[index])


def _boxes(
    group: np.ndarray, corners: list[np.ndarray], pad: np.ndarray | float = 0.0
) -> Boxes:
    x, y = np.real(corners), np.imag(corners)
    return Boxes(
        group,
        x.min(axis=0) - pad,
        y.min(axis=0) - pad,
        x.max(axis=0) + pad,
        y.max(axis=0) + pad,
    )


def _find_intersecting_boxes(
    a: Boxes, b: Boxes, cell_size: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of intersecting boxes within the same group."""

    def build_grid_index(boxes: Boxes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        west, south, east, north = (
            np.floor(bound / cell_size).astype(np.int64) for bound in boxes[1:]
        )
        index, offset = repeat_indices((east - west + 1) * (north - south + 1))
        dx, dy = np.divmod(offset, (north - south + 1)[index])
        key = (
            (boxes.group[index] << 46) + ((west[index] + dx) << 23) + south[index] + dy
        )
        order = np.argsort(key)
        return (
            index[order],
            key[order],
            ((dx > 0) + 2 * (dy > 0)).astype(np.int8)[order],
        )

    (index_a, key_a, flags_a), (index_b, key_b, flags_b) = build_grid_index(
        a
    ), build_grid_index(b)
    first_match = np.searchsorted(key_b, key_a)
    entry_a, offset = repeat_indices(
        np.searchsorted(key_b, key_a, side="right") - first_match
    )
    entry_b = first_match[entry_a] + offset
    is_first_shared_cell = (flags_a[entry_a] & flags_b[entry_b]) == 0
    i = index_a[entry_a[is_first_shared_cell]]
    j = index_b[entry_b[is_first_shared_cell]]
    intersects = (
        (a.xmin[i] <= b.xmax[j])
        & (b.xmin[j] <= a.xmax[i])
        & (a.ymin[i] <= b.ymax[j])
        & (b.ymin[j] <= a.ymax[i])
    )
    return i[intersects], j[intersects]


def _subtract_intervals(
    pieces: Pieces, index: np.ndarray, start: np.ndarray, end: np.ndarray
) -> Pieces:
    all_indices = np.arange(len(pieces.curve))
    piece = np.concatenate([all_indices, all_indices, index, index])
    position = np.concatenate([pieces.start, pieces.end, start, end])
    delta = np.repeat(
        [1, -1, -1, 1], [len(all_indices), len(all_indices), len(index), len(index)]
    )
    order = np.argsort(piece + position / 2)
    piece, position = piece[order], position[order]
    uncovered = np.flatnonzero(
        (np.cumsum(delta[order])[:-1] == 1) & (position[1:] > position[:-1])
    )
    return Pieces(
        pieces.curve[piece[uncovered]], position[uncovered], position[uncovered + 1]
    )


class CapsuleUnion:
    """The boundary of the union of each group of capsules.

    With ``tile_size``, the result is clipped to the square from 0 to that size. ``seed`` lies in 0..1 and
    must be the same for a capsule in every tile. ``overlaps`` lists enough overlapping pairs of input
    rows to preserve connectivity, and ``needed`` is a subset of rows that covers the same area.
    """

    def __init__(
        self,
        group: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        radius: np.ndarray,
        seed: np.ndarray,
        tile_size: float | None = None,
    ) -> None:
        part_counts = np.maximum(
            np.ceil(np.abs(end - start) / (_MAX_RADII_PER_CAPSULE * radius)), 1
        ).astype(np.int64)
        self.row, part = repeat_indices(part_counts)
        axis = ((end - start) / part_counts)[self.row]
        self.group = group[self.row]
        self.start = start[self.row] + part * axis
        self.end = self.start + axis
        self.radius = radius[self.row] + JITTER_M * (
            1 - (seed[self.row] + part * np.sqrt(2)) % 1
        )
        self.outward = -1j * np.exp(1j * np.angle(axis))

        offset = self.radius * self.outward
        self.origin = np.stack(
            [self.start + offset, self.end, self.end - offset, self.start], axis=1
        ).ravel()
        self.vector = np.stack([axis, offset, -axis, -offset], axis=1).ravel()
        curve = np.flatnonzero(np.abs(self.vector) > JITTER_M)
        self.pieces = Pieces(curve, np.zeros(len(curve)), np.ones(len(curve)))

        covering_capsules = (
            self._confine(tile_size) if tile_size else np.empty(0, np.int64)
        )
        spacing = float(np.median(self.radius))
        clipped, clipper = np.concatenate(
            [self._carve(batch, 2 * spacing) for batch in self._passes(spacing)], axis=1
        )
        self.overlaps = self.row[clipped], self.row[clipper]
        self.needed = np.unique(
            self.row[
                np.concatenate([clipper, self.pieces.curve // 4, covering_capsules])
            ]
        )

    def _at(
        self, curve: np.ndarray, fraction: np.ndarray, scale: np.ndarray | float = 1.0
    ) -> np.ndarray:
        factor = fraction.astype(complex)
        is_arc = curve % 2 == 1
        factor[is_arc] = np.exp(1j * np.pi * fraction[is_arc])
        return self.origin[curve] + self.vector[curve] * factor * scale

    def _crossings(
        self, curve: np.ndarray, circles: list[tuple], lines: list[tuple]
    ) -> np.ndarray:
        """Return curve parameters at intersections with circles (centre, radius) and lines (point, normal), or NaN."""
        origin = self.origin[curve]
        inverse = 1 / self.vector[curve]
        is_arc = curve % 2 == 1
        scale = np.abs(inverse)
        solutions = []
        with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
            for centre, radius in circles:
                p, r = (centre - origin) * inverse, radius * scale
                distance = np.abs(p)
                arc_spread = (
                    np.arccos((1 - r * r + distance * distance) / (2 * distance))
                    / np.pi
                )
                solutions.append(
                    (
                        p,
                        p.real,
                        np.where(is_arc, arc_spread, np.sqrt(r * r - p.imag**2)),
                    )
                )
            for point, normal in lines:
                n = normal * inverse / scale
                offset = ((point - origin) * np.conj(normal)).real * scale
                solutions.append(
                    (n, offset / n.real, np.where(is_arc, np.arccos(offset) / np.pi, 0))
                )
            midpoints = [
                (np.where(is_arc, np.angle(direction) / np.pi, t), spread)
                for direction, t, spread in solutions
            ]
            fractions = np.stack(
                [mid + sign * spread for mid, spread in midpoints for sign in (-1, 1)],
                axis=1,
            )
        return np.where(is_arc[:, None] & (fractions < -0.5), fractions + 2, fractions)

    def _parts_where(
        self, pieces: Pieces, cuts: np.ndarray, predicate: Callable
    ) -> tuple[np.ndarray, Pieces]:
        """Split pieces at ``cuts`` and keep the parts whose midpoint satisfies ``predicate(index, position)``."""
        low = pieces.start[:, None]
        high = pieces.end[:, None]
        cuts = np.sort(
            np.hstack([low, np.fmin(np.fmax(cuts, low), high), high]), axis=1
        )
        index, k = np.nonzero(cuts[:, 1:] > cuts[:, :-1])
        parts = Pieces(pieces.curve[index], cuts[index, k], cuts[index, k + 1])
        mask = predicate(index, self._at(parts.curve, (parts.start + parts.end) / 2))
        return index[mask], parts.take(mask)

    def _clearance(
        self, point: np.ndarray | complex, capsule: np.ndarray
    ) -> np.ndarray:
        return (
            distance_to_edges(point, self.start[capsule], self.end[capsule])
            - self.radius[capsule]
        )

    def _confine(self, size: float) -> np.ndarray:
        """Clip pieces to the tile. Return one capsule per group that covers the whole tile, if any."""

        def inset_distance(point: np.ndarray) -> np.ndarray:
            return size / 2 - np.maximum(
                np.abs(point.real - size / 2), np.abs(point.imag - size / 2)
            )

        corner = size + 1j * size
        inset = inset_distance(self.origin[self.pieces.curve])
        extent = np.abs(self.vector[self.pieces.curve])
        border_pieces = self.pieces.take(np.abs(inset) <= extent)
        cuts = self._crossings(
            border_pieces.curve, [], [(0, 1), (0, 1j), (corner, 1), (corner, 1j)]
        )
        _, clipped = self._parts_where(
            border_pieces, cuts, lambda _, point: inset_distance(point) > 0
        )
        self.pieces = Pieces(
            *map(np.concatenate, zip(self.pieces.take(inset > extent), clipped))
        )
        large = np.flatnonzero(2 * self.radius >= size)
        covering = large[
            np.all(
                [
                    self._clearance(point, large) < 0
                    for point in (0, size, 1j * size, corner)
                ],
                axis=0,
            )
        ]
        return covering[np.unique(self.group[covering], return_index=True)[1]]

    def _passes(self, spacing: float) -> Iterator[np.ndarray]:
        midpoint = (self.start + self.end) / (2 * spacing)
        cell_key = (
            (self.group << 46)
            + (midpoint.real.astype(np.int64) << 23)
            + midpoint.imag.astype(np.int64)
        )
        order = np.lexsort((-self.radius, cell_key))
        rank = np.arange(len(order)) - np.searchsorted(cell_key[order], cell_key[order])
        pass_ids = np.ceil(np.log2(rank + 1) / 2)
        return (order[pass_ids == pass_id] for pass_id in np.unique(pass_ids))

    def _carve(self, batch: np.ndarray, cell_size: float) -> np.ndarray:
        """Remove boundary parts covered by the capsules in ``batch``. Return the (clipped, clipper) pairs."""
        pieces = self.pieces
        owner = pieces.curve // 4
        head = self._at(pieces.curve, pieces.start)
        tail = self._at(pieces.curve, pieces.end)
        centre = (head + tail) / 2
        extent = np.abs(tail - head) / 2
        sagitta = self._at(pieces.curve, (pieces.start + pieces.end) / 2) - centre
        piece, capsule = _find_intersecting_boxes(
            _boxes(self.group[owner], [head, tail, head + sagitta, tail + sagitta]),
            _boxes(
                self.group[batch],
                [self.start[batch], self.end[batch]],
                self.radius[batch],
            ),
            cell_size,
        )
        is_other_capsule = owner[piece] != batch[capsule]
        piece, capsule = piece[is_other_capsule], batch[capsule[is_other_capsule]]

        clearance = self._clearance(centre[piece], capsule)
        covered_by = np.full(len(owner), -1)
        fully_covered = clearance < -extent[piece]
        covered_by[piece[fully_covered]] = capsule[fully_covered]
        active = covered_by < 0
        may_intersect = active[piece] & (clearance < extent[piece])
        piece, capsule = piece[may_intersect], capsule[may_intersect]

        start, end, radius, outward = (
            v[capsule] for v in (self.start, self.end, self.radius, self.outward)
        )
        sides = [
            (start + radius * outward, outward),
            (start - radius * outward, outward),
        ]
        cuts = self._crossings(
            pieces.curve[piece], [(start, radius), (end, radius)], sides
        )
        pair, covered = self._parts_where(
            pieces.take(piece),
            cuts,
            lambda i, point: self._clearance(point, capsule[i]) < 0,
        )
        self.pieces = _subtract_intervals(
            pieces.take(active),
            (np.cumsum(active) - 1)[piece[pair]],
            covered.start,
            covered.end,
        )
        return np.concatenate(
            [
                [owner[~active], covered_by[~active]],
                [owner[piece[pair]], capsule[pair]],
            ],
            axis=1,
        )

    def _walks(self) -> tuple[Pieces, np.ndarray, np.ndarray]:
        """Return the pieces in traversal order, the start index of each path, and whether each path is closed."""
        count = len(self.pieces.curve)
        curve = np.tile(self.pieces.curve, 2)
        endpoints = self._at(
            curve, np.concatenate([self.pieces.start, self.pieces.end])
        )
        snap_boxes = _boxes(self.group[curve // 4], [endpoints], _SNAP_TOLERANCE_M / 2)
        head, tail = label_components(
            2 * count, *_find_intersecting_boxes(snap_boxes, snap_boxes, 1.0)
        ).reshape(2, count)
        non_degenerate = np.flatnonzero(head != tail)
        outgoing: dict[int, list[int]] = {}
        for piece, node in zip(non_degenerate.tolist(), head[non_degenerate].tolist()):
            outgoing.setdefault(node, []).append(piece)

        order = []
        path_starts = []
        closed = []
        end_nodes = tail.tolist()
        for start_node in [
            *np.setdiff1d(head[non_degenerate], tail[non_degenerate]).tolist(),
            *outgoing,
        ]:
            while outgoing[start_node]:
                path_starts.append(len(order))
                node = start_node
                while outgoing.get(node) and (
                    node != start_node or len(order) == path_starts[-1]
                ):
                    order.append(outgoing[node].pop())
                    node = end_nodes[order[-1]]
                closed.append(node == start_node)
        return (
            self.pieces.take(np.array(order, int)),
            np.array(path_starts, int),
            np.array(closed, bool),
        )

    def paths(self, outside: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input row, vertex count and vertices of each boundary polyline, with the union on its left.

        Arcs are approximated by chords, which never cross each other, or by tangents if ``outside``.
        """
        (curve, start, end), path_starts, closed = self._walks()
        steps = STEPS_PER_HALF_CIRCLE
        start_step = np.floor(start * steps + 0.01)
        counts = np.where(
            curve % 2, np.maximum(np.ceil(end * steps - 0.01) - start_step, 1), 1
        ).astype(int)
        piece, n = repeat_indices(counts + outside * (curve % 2))

        def get_step_fraction(k: np.ndarray) -> np.ndarray:
            return np.select(
                [k <= 0, k >= counts[piece]],
                [start[piece], end[piece]],
                (start_step[piece] + k) / steps,
            )

        prev_t = get_step_fraction(n - outside)
        t = get_step_fraction(n)
        vertices = self._at(
            curve[piece], (prev_t + t) / 2, 1 / np.cos(np.pi * (t - prev_t) / 2)
        )
        path_ends = np.append(path_starts, len(curve))[1:] - 1
        offsets = np.searchsorted(piece, np.append(path_starts, len(curve)))
        end_vertices = np.where(
            closed, vertices[offsets[:-1]], self._at(curve[path_ends], end[path_ends])
        )
        return (
            self.row[curve[path_starts] // 4],
            np.diff(offsets) + 1,
            np.insert(vertices, offsets[1:], end_vertices),
        )

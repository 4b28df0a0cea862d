"""In-memory map dataset and brute-force reference implementation of the eligibility analysis."""

import re
from collections import defaultdict
from functools import cached_property

import numpy as np

from tests.support import plane
from tests.support.builders import LAYERS, TAG_COLUMNS, read_rows
from tests.support.projection import to_mercator, to_metres

SOCIAL = "social_facilities"
NOISE = "noise_protection"
RADII = {SOCIAL: 50, NOISE: 15}
MAIN_ROAD_CLASSES = ("primary", "secondary", "tertiary")


class Feature:
    def __init__(self, row):
        self.row = row
        self.fid = row["fid"]
        self.name = row["name"]
        self.highway = row["highway"]
        self.tags = {**(row["tags"] or {}), **{key: row[key] for key in TAG_COLUMNS}}
        self.layer = {"Point": "point", "LineString": "line", "Polygon": "polygon"}[
            row["geom"]["kind"]
        ]
        self.filled = self.layer == "polygon"
        self.stored = [plane.as_complex(ring) for ring in row["geom"]["rings"]]
        self.rings = [to_metres(ring) for ring in self.stored]
        self.line, self.box, self.stored_box = (
            self.rings[0],
            plane.bounding_box(self.rings),
            plane.bounding_box(self.stored),
        )
        self.length = float(plane.cumulative_lengths(self.line)[-1])

        tag = self.tags.get
        self.maxspeed = tag("maxspeed")
        self.is_main = self.layer == "line" and self.highway in MAIN_ROAD_CLASSES
        self.is_road = self.is_main or (
            self.layer == "line" and self.highway == "residential"
        )
        self.is_context = self.layer == "line" and bool(
            re.fullmatch(
                "(motorway|trunk|primary|secondary)(_link)?", self.highway or ""
            )
        )
        self.is_relevant = self.is_road and self.maxspeed not in (
            None,
            "30",
            "DE:zone:30",
        )
        self.is_slow = self.maxspeed in (
            "DE:zone:30",
            "DE:zone:20",
            "walk",
            "DE:living_street",
        ) or bool(
            re.fullmatch("[0-9]+", self.maxspeed or "") and int(self.maxspeed) <= 30
        )
        self.is_facility = self.layer != "line" and (
            tag("amenity")
            in ("school", "kindergarten", "childcare", "nursing_home", "hospital")
            or (tag("amenity"), tag("social_facility:for"))
            == ("social_facility", "senior")
            or tag("leisure") == "playground"
        )
        self.is_zebra = (
            not self.filled
            and self.highway == "crossing"
            and "zebra" in (tag("crossing"), tag("crossing_ref"))
        )
        self.is_dwelling = self.layer != "line" and tag("building") in (
            "residential",
            "apartments",
            "house",
            "terrace",
        )
        self.types = [SOCIAL] * (self.is_facility or self.is_zebra) + [
            NOISE
        ] * self.is_dwelling
        self._reached = {}

    def distance(self, other):
        return plane.distance(self.rings, other.rings, self.filled, other.filled)

    def holds(self, point):
        return plane.distances_to_geometry(self.rings, point, filled=True) < 1e-7

    def reached_by(self, other, radius):
        """Return the intervals of this line within ``radius`` of another feature."""
        if (other, radius) not in self._reached:
            inside = (
                plane.intervals_in_polygon(self.line, other.rings)
                if other.filled
                else []
            )
            near = plane.intervals_near_edges(
                self.line, *plane.get_edges(other.rings), radius
            )
            self._reached[other, radius] = plane.merged(inside + near)
        return self._reached[other, radius]


def find_pairs_within_distance(left, right, radius):
    """Return ``(a, b, distance)`` for every pair of features at most ``radius`` apart."""
    boxes = np.array([b.box for b in right]).reshape(-1, 4)
    candidate_pairs = (
        (a, right[i])
        for a in left
        for i in np.flatnonzero(plane.boxes_intersect(a.box, boxes, radius))
    )
    return [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := a.distance(b)) <= radius
    ]


def is_valid(area):
    bounds = [area[name] for name in ("min_lon", "max_lon", "min_lat", "max_lat")]
    return (
        None not in bounds
        and -180 <= bounds[0] <= bounds[1] <= 180
        and -85 <= bounds[2] <= bounds[3] <= 85
    )


def streets(roads):
    """Chain roads into streets, each as ``(is_ring, [(road, reversed), ...])`` in traversal order."""
    ends_by_node = defaultdict(list)
    for road in roads:
        for end in (0, -1) if road.name is not None else ():
            ends_by_node[road.name, road.stored[0][end]].append((road, end))
    links = {
        a: b
        for pair in ends_by_node.values()
        if len(pair) == 2
        for a, b in (pair, pair[::-1])
    }
    endpoints = [
        (road, end)
        for road in sorted(roads, key=lambda road: road.fid)
        for end in (0, -1)
    ]
    visited, chains = set(), []
    for endpoint in sorted(endpoints, key=lambda endpoint: endpoint in links):
        is_ring, chain = endpoint in links, []
        while endpoint and endpoint[0] not in visited:
            visited.add(endpoint[0])
            chain.append((endpoint[0], endpoint[1] == -1))
            endpoint = links.get((endpoint[0], -1 - endpoint[1]))
        if chain:
            chains.append((is_ring, chain))
    return chains


def split_streets_into_runs(roads, covered_intervals):
    """Split streets into covered and uncovered runs.

    Yields ``(is_covered, is_enclosed, is_whole, [(road, low, high), ...])`` for each run.
    """
    for is_ring, chain in streets(roads):
        runs = []
        for road, is_reversed in chain:
            breakpoints = [
                0.0,
                *(m for interval in covered_intervals.get(road, []) for m in interval),
                road.length,
            ]
            parts = [
                (n % 2 == 1, (road, low, high))
                for n, (low, high) in enumerate(zip(breakpoints, breakpoints[1:]))
                if high - low > 1e-6
            ]
            for is_covered, part in parts[::-1] if is_reversed else parts:
                if not runs or runs[-1][0] != is_covered:
                    runs.append((is_covered, []))
                runs[-1][1].append(part)
        if is_ring and len(runs) > 1 and runs[0][0] == runs[-1][0]:
            runs[0][1].extend(runs.pop()[1])
        for n, (is_covered, parts) in enumerate(runs):
            yield is_covered, len(runs) > 1 and (is_ring or 0 < n < len(runs) - 1), len(
                runs
            ) == 1, parts


class ReferenceDataset:
    def __init__(self, features):
        self.features = features
        self.by_fid = {feature.fid: feature for feature in features}
        self.roads, self.relevant, self.facilities, self.dwellings = (
            [feature for feature in features if getattr(feature, f"is_{kind}")]
            for kind in ("road", "relevant", "facility", "dwelling")
        )
        district_tags = ("administrative", "8")
        self.districts = [
            f
            for f in features
            if f.filled
            and (f.tags.get("boundary"), f.tags.get("admin_level")) == district_tags
        ]

    @classmethod
    def read(cls, folder):
        return cls(
            [
                Feature(row)
                for name in LAYERS.values()
                for row in read_rows(folder, name)
            ]
        )

    def selected_by(self, area):
        corners = to_mercator(
            np.array(
                [
                    complex(area[f"{bound}_lon"], area[f"{bound}_lat"])
                    for bound in ("min", "max")
                ]
            )
        )
        boxes = np.array([feature.stored_box for feature in self.features])
        return ReferenceDataset(
            [
                self.features[i]
                for i in np.flatnonzero(
                    plane.boxes_intersect(plane.bounding_box([corners]), boxes)
                )
            ]
        )

    def in_reach(self, roads, scale=1.0):
        """Return ``(road, trigger, type, distance)`` for every road within a trigger's scaled radius."""
        return [
            (road, trigger, kind, distance)
            for kind, radius in RADII.items()
            for road, trigger, distance in find_pairs_within_distance(
                roads, [f for f in self.features if kind in f.types], radius * scale
            )
        ]

    @cached_property
    def exact(self):
        return ReferenceAnalysis(self, 1.0)

    @cached_property
    def bounds(self):
        """Lower- and upper-bound analyses, with every distance threshold tightened and relaxed by 0.5%."""
        return ReferenceAnalysis(self, 0.995), ReferenceAnalysis(self, 1.005)

    @cached_property
    def documented_bounds(self):
        return ReferenceAnalysis(self, 0.995, documented=True), ReferenceAnalysis(
            self, 1.005, documented=True
        )


class ReferenceAnalysis:
    """Reference implementation of the analysis stages, with distance thresholds scaled by ``scale``."""

    def __init__(self, dataset, scale, documented=False):
        self.scale, self.documented = scale, documented
        self.roads = (
            [road for road in dataset.roads if not road.is_slow]
            if documented
            else dataset.relevant
        )
        pairs = dataset.in_reach(
            [road for road in self.roads if road.is_main or not documented], scale
        )
        self.segments = [
            (road, trigger, kind, road.reached_by(trigger, RADII[kind] * scale))
            for road, trigger, kind, _ in pairs
        ]
        self._shapes = [
            [plane.cut(road.line, *interval) for interval in intervals]
            for road, _, _, intervals in self.segments
        ]
        self._boxes = np.array(
            [plane.bounding_box(geometry) for geometry in self._shapes]
        ).reshape(-1, 4)
        self.triggered = defaultdict(list)
        for road, _, _, intervals in self.segments:
            self.triggered[road] = plane.merged(self.triggered[road] + intervals)

    def triggered_edges(self, roads):
        return plane.get_edges(
            [
                plane.cut(road.line, *interval)
                for road in roads
                for interval in self.triggered.get(road, [])
            ]
        )

    @cached_property
    def grown(self):
        triggered = self.triggered_edges(self.roads)
        residential = plane.get_edges(
            [road.line for road in self.roads if not road.is_main]
        )
        buffer_radii = (
            np.repeat([400.0, 250.0], [len(triggered[0]), len(residential[0])])
            * self.scale
        )
        return *map(np.concatenate, zip(triggered, residential)), buffer_radii

    @cached_property
    def rim(self):
        return plane.rim(*self.grown)

    def _in_mask(self, road):
        erosion_radius = 250 * (2 - self.scale)
        measures = plane.cumulative_lengths(road.line)
        boundary_points = self.rim[
            plane.boxes_intersect(
                road.box, plane.edge_boxes(self.rim, self.rim), erosion_radius
            )
        ]
        excluded = [(0, 0), (road.length, road.length)]
        for k in np.flatnonzero(np.diff(measures)):
            local = (
                (boundary_points - road.line[k])
                / (road.line[k + 1] - road.line[k])
                * (measures[k + 1] - measures[k])
            )
            local = local[np.abs(local.imag) < erosion_radius]
            low, high = (
                np.clip(
                    measures[k]
                    + local.real
                    + sign * np.sqrt(erosion_radius**2 - local.imag**2),
                    measures[k],
                    measures[k + 1],
                )
                for sign in (-1, 1)
            )
            excluded += zip(low[high > low], high[high > low])
        excluded = plane.merged(excluded)
        remaining = [
            (before[1], after[0]) for before, after in zip(excluded, excluded[1:])
        ]
        return [
            interval
            for interval in remaining
            if plane.points_in_capsules(
                plane.along(road.line, [np.mean(interval)]), *self.grown
            )[0]
        ]

    @cached_property
    def candidates(self):
        intervals_by_road = {
            road: self._in_mask(road) if road.is_main else [(0.0, road.length)]
            for road in self.roads
        }
        if self.documented:
            for is_covered, is_enclosed, _, parts in list(
                split_streets_into_runs(self.roads, intervals_by_road)
            ):
                if (
                    is_enclosed
                    and not is_covered
                    and sum(high - low for _, low, high in parts) < 500 * self.scale
                ):
                    for road, *gap in parts:
                        intervals_by_road[road] = plane.merged(
                            [*intervals_by_road[road], tuple(gap)]
                        )
        return {
            road: intervals
            for road, intervals in intervals_by_road.items()
            if intervals
        }

    def segments_near(self, road, radius, require_box_overlap):
        """Yield ``(road, type)`` for each segment within ``radius`` of a candidate road."""
        geometry, radius = [
            plane.cut(road.line, *interval) for interval in self.candidates[road]
        ], radius * self.scale
        nearby_indices = np.flatnonzero(
            plane.boxes_intersect(
                plane.bounding_box(geometry),
                self._boxes,
                1e-7 if require_box_overlap else radius,
            )
        )
        return (
            self.segments[i][::2]
            for i in nearby_indices
            if plane.distance(geometry, self._shapes[i]) <= radius
        )

    def has_namesake(self, road, radius, require_box_overlap):
        nearby_segments = self.segments_near(road, radius, require_box_overlap)
        return road.name is not None and any(
            other.name == road.name for other, _ in nearby_segments
        )

    @cached_property
    def kept(self):
        require_box_overlap = not self.documented
        return {
            road: intervals
            for road, intervals in self.candidates.items()
            if not road.is_main
            or any(self.segments_near(road, 1, require_box_overlap))
            or self.has_namesake(
                road, np.inf if require_box_overlap else 650, require_box_overlap
            )
        }

    def category(self, road):
        if not road.is_main:
            return "residential"
        for category, kind in (
            (("social", SOCIAL), ("noise", NOISE)) if road in self.candidates else ()
        ):
            if any(
                segment_kind == kind
                for _, segment_kind in self.segments_near(
                    road, RADII[kind], not self.documented
                )
            ):
                return category
        return "gapfill"

"""Build lines and polygons from in-memory OSM elements."""

from collections import Counter

import numpy as np

from tests.support import plane
from tests.support.builders import TAG_COLUMNS
from tests.support.projection import to_mercator, to_metres


def get_latest_versions(rows):
    return {
        row["id"]: {**row, "tags": row["tags"] or {}}
        for row in sorted(rows, key=lambda row: row["version"])
    }


def is_area(way):
    refs, tags = way["refs"] or [], way["tags"]
    has_area_tag = tags.get("area") == "yes" or bool(
        {"building", "amenity", "leisure", "landuse", "natural"} & set(tags)
    )
    return (
        len(refs) >= 4
        and refs[0] == refs[-1]
        and tags.get("area") != "no"
        and has_area_tag
    )


class Extract:
    def __init__(self, nodes, ways, relations=()):
        self.nodes = get_latest_versions(nodes)
        self.ways = get_latest_versions(ways)
        self.relations = get_latest_versions(relations)
        self.placed = {
            node_id: complex(to_mercator(complex(node["lon"], node["lat"])))
            for node_id, node in self.nodes.items()
            if None not in (node["lon"], node["lat"])
            and abs(node["lon"]) <= 180
            and abs(node["lat"]) <= 85
        }

    @classmethod
    def of(cls, elements):
        return cls(
            *(
                [e for e in elements if e["element_type"] == element_type]
                for element_type in ("node", "way", "relation")
            )
        )

    def draw(self, refs):
        vertices = [self.placed[ref] for ref in refs or [] if ref in self.placed]
        return np.array(
            [
                vertex
                for vertex, previous in zip(vertices, [None, *vertices])
                if vertex != previous
            ]
        )

    def is_whole(self, way):
        return (
            way is not None
            and len(way["refs"] or []) >= 2
            and all(ref in self.placed for ref in way["refs"])
        )

    def lines(self):
        way_lines = (
            (way, self.draw(way["refs"]))
            for way in self.ways.values()
            if way["tags"] and not is_area(way)
        )
        return {
            way["id"]: (way["tags"], line) for way, line in way_lines if len(line) > 1
        }

    def area_relations(self):
        return [
            r
            for r in self.relations.values()
            if r["tags"].get("type") in ("multipolygon", "boundary")
        ]

    def assemble(self, relation):
        """Return a relation's assembly status and its polygons as lists of rings (None if assembly fails)."""
        way_ids = {
            member["ref"]
            for member in relation["members"] or []
            if member and member["type"] == "way"
        }
        if not way_ids or not all(self.is_whole(self.ways.get(ref)) for ref in way_ids):
            return "incomplete", None
        parts = [self.ways[ref]["refs"] for ref in way_ids]
        if set(Counter(part[end] for part in parts for end in (0, -1)).values()) != {2}:
            return "open", None
        rings = []
        while parts:
            ring = parts.pop()
            while ring[0] != ring[-1]:
                next_part = next(
                    part for part in parts if ring[-1] in (part[0], part[-1])
                )
                parts.remove(next_part)
                ring = ring + (
                    next_part if next_part[0] == ring[-1] else next_part[::-1]
                )
            rings.append(ring)
        ring_coords = [self.draw(ring) for ring in rings]
        ring_indices = range(len(rings))
        test_points = [to_metres(self.placed[min(ring)]) for ring in rings]
        enclosing_rings = [
            {
                j
                for j in ring_indices
                if j != i
                and plane.contains_points([to_metres(ring_coords[j])], test_points[i])
            }
            for i in ring_indices
        ]
        outer_indices = [i for i in ring_indices if len(enclosing_rings[i]) % 2 == 0]
        return "ok", [
            [
                ring_coords[i],
                *(
                    ring_coords[j]
                    for j in ring_indices
                    if enclosing_rings[j] == enclosing_rings[i] | {i}
                ),
            ]
            for i in outer_indices
        ]

    def layer_rows(self):
        """Yield the imported features as layer table rows."""
        features = [
            (i, n["tags"], "Point", [[self.placed[i]]])
            for i, n in self.nodes.items()
            if n["tags"] and i in self.placed
        ]
        features += [
            (i, tags, "LineString", [line]) for i, (tags, line) in self.lines().items()
        ]
        area_ways = (
            way for way in self.ways.values() if is_area(way) and self.is_whole(way)
        )
        features += [
            (way["id"], way["tags"], "Polygon", [self.draw(way["refs"])])
            for way in area_ways
        ]
        features += [
            (-r["id"], r["tags"], "Polygon", rings)
            for r in self.area_relations()
            for rings in self.assemble(r)[1] or []
        ]
        for fid, (osm_id, tags, kind, rings) in enumerate(features):
            geom = {
                "kind": kind,
                "rings": [[{"x": v.real, "y": v.imag} for v in ring] for ring in rings],
            }
            yield {
                "fid": fid,
                "osm_id": osm_id,
                **{key: tags.get(key) for key in TAG_COLUMNS},
                "tags": tags,
                "geom": geom,
            }

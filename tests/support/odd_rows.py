"""Edge-case rows appended to the sample tables. All data, including the corrupt files, is synthetic."""

import numpy as np

from tests.support import pbf
from tests.support.builders import (
    START,
    area,
    change,
    edit,
    node,
    point,
    polygon,
    rectangle,
    relation,
    road,
    way,
    zebra,
)

SPECIAL_CHARS_NAME = 'Am "Ufer"\\\t\n  Żółć 🚸'


def _circle(centre, radius, num_vertices, amplitude=0.0):
    turns = np.arange(num_vertices) / num_vertices
    return list(
        centre
        + radius
        * (1 + amplitude * np.sin(14 * np.pi * turns))
        * np.exp(2j * np.pi * turns)
    )


def _build_features():
    ring = _circle(6000 + 3000j, 130, 6)
    tiny_ring = _circle(8000 + 3000j, 30, 4)
    return [
        # A street of three roads (one reversed, one with a duplicate vertex), plus nearby roads.
        road(1, 0, 400 + 3j, 400 + 3j, 900 + 11j, name=SPECIAL_CHARS_NAME),
        road(2, 1300 + 7j, 900 + 11j, name=SPECIAL_CHARS_NAME),
        road(3, 1300 + 7j, 2600 - 20j, name=SPECIAL_CHARS_NAME, maxspeed=" 30"),
        road(4, 101j, 2000 + 108j, name="", highway="secondary", maxspeed="030"),
        road(
            5, 101j, 2000 + 108j, name="", highway="secondary", maxspeed="030", osm_id=4
        ),
        road(
            6,
            900 + 11j,
            905 - 500j,
            1210 - 520j,
            highway="residential",
            maxspeed="30\n",
            osm_id=4,
        ),
        road(7, 400 + 3j, 390 + 700j, highway="tertiary", maxspeed=None),
        zebra(8, 400 + 3j),
        zebra(9, 1215 + 9j),
        zebra(10, 1215 + 9j),
        polygon(
            11,
            rectangle(2200 - 1j, 2220 + 14j),
            building="house",
            amenity="kindergarten",
        ),
        polygon(12, rectangle(2220 - 1j, 2240 + 14j), building="terrace"),
        point(13, 2210 + 5j, amenity="kindergarten", name="Spatzennest"),
        # A school polygon with a road and a house far inside its boundary, and another of each in its hole.
        polygon(
            20,
            _circle(3000j, 900, 300, 0.1),
            _circle(3000j + 300, 200, 9)[::-1],
            amenity="school",
        ),
        road(21, -500 + 2900j, -300 + 3050j, name="Campus"),
        road(22, 250 + 2980j, 350 + 3020j, name="Hof", maxspeed="３０"),
        road(23, -1500 + 3090j, 1500 + 3110j, highway="tertiary", maxspeed="9" * 20),
        point(24, -400 + 2700j, building="house"),
        point(25, 310 + 2930j, building="house"),
        point(26, -450 + 3300j, amenity="school"),
        # Street topologies: a loop of two roads, a fully covered closed road, and a three-way junction.
        road(30, *ring[:4], name="Ring"),
        road(31, ring[0], *ring[:2:-1], name="Ring"),
        zebra(32, ring[1]),
        road(33, *tiny_ring, tiny_ring[0], name="Kreisel"),
        zebra(34, tiny_ring[2]),
        *(
            road(
                35 + n,
                6000 + 6000j,
                6000 + 6000j + 400 * 1j ** (n * 1.3 + 0.1),
                name="Gabel",
            )
            for n in range(3)
        ),
        road(
            38,
            6030 + 5990j,
            6031 + 6015j,
            highway="crossing",
            maxspeed=None,
            crossing_ref="zebra",
        ),
        # A U-shaped building whose buffer zone encloses a hole, and a cluster of playgrounds.
        polygon(
            40,
            [
                9000 + v
                for v in (
                    0,
                    90,
                    90 + 90j,
                    55 + 90j,
                    55 + 80j,
                    80 + 80j,
                    80 + 10j,
                    10 + 10j,
                    10 + 80j,
                    35 + 80j,
                    35 + 90j,
                    90j,
                )
            ],
            building="apartments",
        ),
        *(
            point(41 + n, 9000 + 6000j + 61 * n + 9j * n * n, leisure="playground")
            for n in range(7)
        ),
        # A very long road and an isolated school.
        road(
            50,
            -20_000 - 3000j,
            -140_000 - 95_000j,
            highway="secondary",
            name="Fernstraße",
        ),
        point(51, -80_000 - 49_020j, amenity="hospital"),
        point(52, 60_000 - 300_000j, amenity="school"),
        point(53, 5j, amenity="School"),
        # Districts that share a border along a road, one with a hole, and one without roads.
        polygon(
            60,
            [900 + 11j, 1300 + 7j, 1400 + 4000j, -700 + 4000j],
            rectangle(200 + 2900j, 300 + 3200j),
            boundary="administrative",
            admin_level="8",
            name="Nord",
        ),
        polygon(
            61,
            [1300 + 7j, 900 + 11j, 800 - 300j, 2500 - 400j, 2500 + 60j],
            boundary="administrative",
            admin_level="8",
        ),
        polygon(
            62,
            rectangle(20_000j, 500 + 20_500j),
            boundary="administrative",
            admin_level="8",
            osm_id=-62,
        ),
    ]


def _build_elements():
    corners = [
        *rectangle(0j, 100 + 100j),
        *rectangle(20 + 20j, 80 + 80j),
        *rectangle(40 + 40j, 60 + 60j),
        *rectangle(45 + 45j, 55 + 55j),
    ]
    nodes = [node(n, corner) for n, corner in enumerate(corners, 1)] + [
        node(17, 0j),
        node(18, 9000 + 9000j, amenity="school", name=""),
        node(
            19, 30 - 20j, highway="crossing", crossing="zebra", note=SPECIAL_CHARS_NAME
        ),
        {**node(20, 0j, amenity="cafe"), "lon": 0.0, "lat": 0.0},
        *({**node(30 + n, 0j), "lon": n * 0.3515625} for n in range(10, 40)),
        node(21, 5j, amenity="cafe"),
        {**node(21, 5j, version=2, amenity="cafe"), "lat": 86.0},
    ]
    ways = [
        way(1, [1, 2, 3], highway="primary", maxspeed="50", name=SPECIAL_CHARS_NAME),
        way(2, [1, 4, 3]),
        way(3, [5, 6, 7, 8, 5]),
        way(4, [9, 12, 11, 10, 9], building="house", area="no"),
        way(5, [13, 14, 15, 16, 13], area="yes"),
        way(6, [1, 2, 4, 3, 1], building="house"),
        way(7, [5, 6, 7], building=""),
        way(8, [1, 2, 2, 1], amenity="school"),
        way(9, [1, 17, 17, 999, 21], highway="residential"),
        way(10, [1, 2, 999, 3, 4, 1], leisure="playground"),
        way(11, [3, 18, 3], highway="motorway_link"),
        way(12, [], highway="service"),
        way(13, [999], highway="track"),
    ]
    relations = [
        relation(1, [5, 2, 4, 1, 3, 1], amenity="school", name="Nested"),
        relation(2, [1], type="boundary"),
        relation(3, [1, 2, 999]),
        relation(4, []),
        relation(5, [1, 2, 6]),
        {
            **relation(6, []),
            "members": [
                {"type": member_type, "ref": 6, "role": "outer"}
                for member_type in ("node", "relation")
            ],
        },
    ]
    return nodes, ways, relations


def _build_files(nodes, ways, relations):
    latest_nodes = [n for n in nodes if (n["id"], n["version"]) != (21, 1)]
    valid_pbf = pbf.encode(latest_nodes, ways, relations, per_block=5)
    files = {
        "odd name [1] 100%.osm.pbf": valid_pbf,
        "_plain.osm.pbf": pbf.encode(
            nodes[:-1],
            ways[:3],
            dense=False,
            deflate=False,
            granularity=50,
            offset=-300,
        ),
        "header-only.osm.pbf": pbf.encode(),
        "empty.osm.pbf": b"",
        "cut.osm.pbf": pbf.encode([node(900, 0j, amenity="school")], ways)[:-3],
        "bad-checksum.osm.pbf": valid_pbf[:-1] + bytes([valid_pbf[-1] ^ 255]),
        "bad-block.osm.pbf": valid_pbf
        + pbf.encode_file_block(b"OSMData", b"\x0a\x7fno block"),
        "page.osm.pbf": b"<html>404</html>",
        "upper.OSM.PBF": valid_pbf,
    }
    return [
        {"file_name": name, "received_at": START, "file_bytes": content}
        for name, content in files.items()
    ]


def _changes():
    return [
        change(1, 0, node(1, 2j, version=1)),
        change(3, 30, node(2, 103 + 0j, version=2)),
        change(2, 60.01, node(2, 102 + 0j, version=2)),
        change(4, 61, {"id": 18, "version": 3, "user_id": 7}, "delete"),
        change(5, 100_000, node(18, 9j, version=2)),
        change(
            6, 62, way(4, [9, 12, 11, 10, 9], version=2, area="no", building="house")
        ),
        change(7, 63, way(7, [5, 6, 7], version=2, building="", maxspeed="")),
        change(7, 63, way(7, [5, 6, 7], version=2, building="", maxspeed="")),
        change(8, 64, node(999, 50 - 9j), "create", user_id=None),
        change(9, 65, node(3, 0j, version=9), "touch"),
        change(10, 66, node(3, 0j, version=9), element_type="relation"),
    ]


def _build_edits():
    def road_with_maxspeed(maxspeed):
        return road(21, -500 + 2900j, -300 + 3050j, name="Campus", maxspeed=maxspeed)

    return [
        edit(1, 0, road_with_maxspeed("30")),
        edit(3, 10, road_with_maxspeed(None)),
        edit(2, 10, road_with_maxspeed("50"), arrives=100_000),
        edit(2, 10, road_with_maxspeed("50"), arrives=100_000),
        edit(4, 20, {"fid": 21}, "delete"),
        edit(5, 30, road_with_maxspeed("50")),
        edit(6, 40, {"fid": 32}, "delete"),
        edit(7, 35, zebra(32, 6000 + 3100j), arrives=100_000),
        edit(8, 50, {"fid": 404}, "delete"),
        edit(
            9,
            50,
            point(
                22, 2500 - 12j, highway="primary", amenity="school", building="house"
            ),
        ),
        edit(10, 60, {"fid": 1}),
        edit(11, 60, road_with_maxspeed("70"), "UPSERT"),
    ]


def build_edge_case_rows():
    nodes, ways, relations = _build_elements()
    invalid_members = [
        {"type": "area", "ref": 1, "role": None},
        {"type": "way", "ref": None, "role": ""},
        None,
    ]
    rules = [
        ("name", "Spatzennest", 1000.0),
        ("amenity", "hospital", 1000.5),
        ("amenity", "school", 0.0),
    ]
    return {
        "features": _build_features(),
        "osm_nodes": [
            *nodes,
            nodes[0],
            {"id": 22, "version": 1, "tags": {"amenity": "bench"}},
        ],
        "osm_ways": [
            *ways,
            ways[0],
            way(14, None, highway="primary"),
            way(15, [None, 1, None, 2], highway="path"),
        ],
        "osm_relations": [
            *relations,
            {**relation(7, []), "members": invalid_members},
            {**relation(8, []), "members": None},
        ],
        "osm_changes": _changes(),
        "feature_edits": _build_edits(),
        "extract_files": _build_files(nodes, ways, relations),
        "analysis_areas": [
            area(1, -100 - 100j, 1000 + 50j),
            area(2, -100 - 100j, 1000 + 50j),
            area(3, 2400 + 0j, 2400 + 0j),
            area(4, 1000 + 50j, -100 - 100j),
            {
                "area_id": 5,
                "min_lon": -180.0,
                "min_lat": -85.0,
                "max_lon": 180.0,
                "max_lat": 85.0,
            },
            {
                "area_id": 6,
                "min_lon": 8.0,
                "min_lat": 50.0,
                "max_lon": float("nan"),
                "max_lat": 60.0,
            },
            {"area_id": 7},
        ],
        "scenario_rules": [
            {
                "rule_id": -n,
                "scenario": f"odd {n}",
                "tag_key": key,
                "tag_value": value,
                "radius_m": radius,
            }
            for n, (key, value, radius) in enumerate(rules)
        ],
    }

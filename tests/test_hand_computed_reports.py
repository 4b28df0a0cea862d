"""Test reports on a small map against hand-computed results."""

import os
from datetime import UTC, datetime

import pytest

from roadzones.plans import (
    areas,
    element_checks,
    element_profiles,
    elements,
    history,
    layer_upkeep,
    triggers,
)
from roadzones.plans.analysis import Analysis
from roadzones.plans.bus_routes import bus_route_delays
from roadzones.plans.importing import decode_folder
from roadzones.plans.roads import relevant_roads
from roadzones.sources.layers import Area, read_layer
from roadzones.sources.tables import Layers
from roadzones.streaming.alerts import stream_trigger_alerts
from tests.support import pbf
from tests.support.builders import (
    area,
    edit,
    minutes,
    node,
    point,
    polygon,
    rectangle,
    relation,
    road,
    way,
    write_tables,
    zebra,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.projection import to_mercator

# A 10 m square, a school far to the east of it, and a node with a null longitude. Node 1 has two versions.
NODES = [
    *(
        node(n, corner, version=n)
        for n, corner in enumerate(rectangle(0j, 10 + 10j), 1)
    ),
    {**node(5, 20_000 + 0j, amenity="school"), "user_id": 8},
    {**node(6, 0j), "lon": None, "user_id": None, "changed_at": None},
    node(1, 5000j, version=0, name="old"),
    node(2, 10 + 0j, version=2),
]
WAYS = [
    way(1, [1, 2, 2, 6, 99, 5], highway="primary", maxspeed="50"),
    way(2, [1, 2, 3, 4, 1], building="yes", levels="2"),
    way(3, [1, 3, 2, 4, 1], landuse="grass"),
    way(4, [1, 2, 3], building="yes"),
    way(5, [1, 2, 1]),
    way(6, None),
]
FEATURES = [
    point(1, 500 + 30j, osm_id=7, amenity="school", building="house"),
    point(2, 500 + 30j, osm_id=7, amenity="School"),
    {**zebra(3, 9000 + 0j), "osm_id": -4},
    road(11, 0, 1000, osm_id=7, name="A"),
    road(12, 1000, 1500, 2000, osm_id=7, name="B", maxspeed=None),
    *(
        polygon(fid, rectangle(corner, corner + 10 + 10j), osm_id=8)
        for fid, corner in ((21, 5000j), (22, 6000j), (23, 5000j))
    ),
]
EDITS = [
    edit(1, 10, road(11, 0, 1000, maxspeed="30")),
    edit(2, 20, road(11, 0, 1000, maxspeed="30")),
    edit(4, 30, {"fid": 11}, "delete"),
    edit(3, 30, road(11, 0, 1000, maxspeed="70"), arrives=99),
    edit(5, 40, road(11, 0, 1000, maxspeed="30")),
    *[edit(6, 50, point(31, 200 + 12j, amenity="hospital", building="house"))] * 2,
    edit(7, 50, point(32, 200 + 16j, building="house")),
]


def at(*node_ids):
    positions = (
        complex(to_mercator(complex(NODES[n - 1]["lon"], NODES[n - 1]["lat"])))
        for n in node_ids
    )
    return [{"x": position.real, "y": position.imag} for position in positions]


def rings(*fids):
    return [row["geom"]["rings"] for row in FEATURES if row["fid"] in fids]


EXPECTED = {
    elements.merge_overlapping_extracts: [
        ("node", 1, 1, minutes(1), 7, 0, 0, 2, 2),
        ("node", 2, 2, minutes(2), 7, 0, 0, 2, 1),
        *(("node", n, n, minutes(n), 7, 0, 0, 1, 1) for n in (3, 4)),
        ("node", 5, 1, minutes(1), 8, 1, 0, 1, 1),
        ("node", 6, 1, None, None, 0, 0, 1, 1),
        *(
            ("way", n, 1, minutes(1), 7, n_tags, n_refs, 1, 1)
            for n, (n_tags, n_refs) in enumerate(
                [(2, 6), (2, 5), (1, 5), (1, 3), (0, 3), (0, 0)], 1
            )
        ),
        ("relation", 1, 1, minutes(1), 7, 1, 2, 1, 1),
    ],
    elements.build_line_layer: [
        (1, None, "primary", None, None, None, {"maxspeed": "50"}, 2, at(1, 2, 5)),
        (4, None, None, None, None, "yes", {}, 0, at(1, 2, 3)),
    ],
    elements.build_way_polygons: [
        (2, None, None, None, None, "yes", {"levels": "2"}, at(1, 2, 3, 4, 1)),
        (3, None, None, None, None, None, {"landuse": "grass"}, at(1, 3, 2, 4, 1)),
    ],
    element_checks.dangling_references: [
        ("way", 1, 4, "node", 6, "unplaced"),
        ("way", 1, 5, "node", 99, "absent"),
        ("relation", 1, 2, "way", 77, "absent"),
    ],
    element_checks.validate_way_shapes: [
        (1, "repeated_node", 6),
        (3, "self_crossing", 5),
        (4, "open_building", 3),
        (5, "flat_ring", 3),
        (6, "too_short", 0),
    ],
    elements.split_elements_by_tile: [
        (4283, 2679, 4, 5, 1, 1),
        (4290, 2679, 1, 1, 2, 1),
    ],
    element_profiles.mapper_contributions: [
        (7, 4, 0, 1, minutes(1), minutes(2), minutes(4)),
        (8, 1, 1, 1, *[minutes(1)] * 3),
        (None, 1, 0, 1, None, None, None),
    ],
    triggers.trigger_objects: [
        (1, "facility", "point", 7, "social_facilities", 50),
        (1, "dwelling", "point", 7, "noise_protection", 15),
        (3, "zebra", "point", -4, "social_facilities", 50),
    ],
    areas.clustered_layer_area_reads: [
        (1, 1, "point", 7, 1),
        (1, 2, "point", 7, 1),
        (1, 11, "line", 7, 2),
        (2, 21, "polygon", 8, 5),
        (2, 23, "polygon", 8, 5),
    ],
    layer_upkeep.check_layer_keys: [
        ("point", 7, 2, 1, 1, "copy"),
        ("line", 7, 2, 2, 11, "split"),
        ("polygon", 8, 3, 2, 21, "mixed"),
    ],
    layer_upkeep.number_features: [
        (3, "point", -4, 1),
        (1, "point", 7, 2),
        (2, "point", 7, 3),
        (11, "line", 7, 1),
        (12, "line", 7, 2),
        (21, "polygon", 8, 1),
        (22, "polygon", 8, 2),
        (23, "polygon", 8, 3),
    ],
    layer_upkeep.gather_split_features: [
        ("MultiLineString", 7, 11, "A", 2, rings(11, 12)),
        ("MultiPolygon", 8, 21, None, 2, rings(21, 22)),
    ],
    history.speed_limit_history: [
        (11, 1, "50", None, minutes(10)),
        (11, 2, "30", minutes(10), minutes(30)),
        (11, 3, "30", minutes(40), None),
        (12, 1, None, None, None),
    ],
    stream_trigger_alerts: [
        (6, trigger_type, 11, 31, minutes(50), "A", 12.0)
        for trigger_type in ("social_facilities", "noise_protection")
    ],
}


@pytest.fixture(scope="module")
def tiny_map(tmp_path_factory):
    boxes = [
        area(1, 400 - 50j, 600 + 50j),
        area(2, -50 + 5005j, 5 + 5100j),
        area(3, 600 + 50j, 400 - 50j),
    ]
    tables = {
        "osm_nodes": NODES,
        "osm_ways": WAYS,
        "osm_relations": [relation(1, [2, 77])],
    }
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        FEATURES,
        **tables,
        feature_edits=EDITS,
        analysis_areas=boxes,
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(run, tiny_map, query):
    assert_rows_equal(run(query, tiny_map), EXPECTED[query])


def test_dissolved_zones(run, tiny_map):
    assert_rows_equal(
        run(triggers.dissolved_zones, tiny_map),
        [(1, 1, 1, 7854.0), (3, 1, 0, 7854.0)],
        tolerance=20,
    )


def test_built_layers_can_be_read_by_area_and_analysed(spark, tiny_map, tmp_path):
    school_area = Area(*list(area(0, 19_000 - 500j, 21_000 + 500j).values())[1:])
    builders = {
        "points": elements.build_point_layer,
        "lines": elements.build_line_layer,
        "polygons": elements.build_way_polygons,
    }
    for name, build in builders.items():
        build(spark, tiny_map, f"{tmp_path}/{name}")
    layers = Layers(
        *(
            read_layer(spark, f"{tmp_path}/{name}/{name}", school_area)
            for name in builders
        )
    )
    assert [layer.count() for layer in layers] == [1, 1, 0]
    assert_rows_equal(
        collect_rows(Analysis(layers).result().select("osm_id", "length_m")),
        [(1, 200.0)],
    )

    relevant_roads(spark, tiny_map, f"{tmp_path}/roads")
    boxes = school_area, Area(8, 52, 9, 53)
    assert [read_layer(spark, f"{tmp_path}/roads", box).count() for box in boxes] == [
        0,
        1,
    ]


def test_bus_route_delays(run, tmp_path):
    """Each street is 1,000 m long. The first has a crossing at its midpoint, and the others are residential."""
    speed_limits = ["50", "060", "20", "signals", "1000", "30"]
    nodes = [
        node(2 * n + end, 1000 * end + 5000j * n) for n in range(6) for end in (0, 1)
    ]
    nodes.append(node(50, 500 + 0j, highway="crossing", crossing="zebra"))
    road_classes = ["primary", *["residential"] * 5]
    ways = [
        way(n, [2 * n, 2 * n + 1], highway=road_classes[n], maxspeed=speed_limits[n])
        for n in range(6)
    ]
    routes = [
        relation(
            1, [0, 0, 1, 2, 3, 4, 5, 6, 77, None], type="route", route="bus", ref="N 1"
        ),
        relation(2, [0], 2, type="route", route="bus"),
        relation(2, [1], 1, type="route", route="bus"),
        relation(3, [], type="route", route="bus"),
        relation(4, [0], type="route", route="tram"),
    ]
    data_dir = write_tables(
        tmp_path,
        osm_nodes=nodes,
        osm_ways=[*ways, way(6, [0, 1])] * 2,
        osm_relations=routes,
    )
    expected = [
        (1, "N 1", 2, 6000.0, 4400.0, 79.2, 2000.0),
        (2, None, 0, 1000.0, 400.0, 19.2, 0.0),
        (3, None, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(run(bus_route_delays, data_dir), expected, tolerance=0.05)


@pytest.mark.parametrize("dense", [True, False])
def test_decoding_preserves_epoch_zero_timestamp(spark, tmp_path, dense):
    epoch = {"changed_at": datetime(1970, 1, 1, tzinfo=UTC)}
    (tmp_path / "old.osm.pbf").write_bytes(
        pbf.encode([node(1, 0j) | epoch], [way(1, [1]) | epoch], dense=dense)
    )
    decoded = decode_folder(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_rows(decoded.stacked().select("changed_at")) == [epoch, epoch]


def test_empty_or_missing_input_dir_fails_before_writing_output(spark, tmp_path):
    for input_dir in (tmp_path, tmp_path / "mistyped"):
        with pytest.raises(FileNotFoundError, match=str(input_dir)):
            decode_folder(spark, str(input_dir), f"{tmp_path}/out")
    assert not os.path.exists(tmp_path / "out")

"""Test small scenarios against hand-computed results. Scenarios are placed 10 km apart and analysed together."""

import pytest

from roadzones.plans.analysis import Analysis
from roadzones.plans.publishing import display_attributes
from roadzones.plans.signs import speed_sign_sites
from roadzones.rules import RULE_SETS
from roadzones.sources.tables import Layers
from tests.support import plane
from tests.support.builders import (
    ORIGIN,
    point,
    polygon,
    rectangle,
    road,
    write_tables,
    zebra,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.projection import to_mercator, to_metres


def street(offset):
    return road(1, offset, offset + 2000, name="A")


def school(offset):
    return point(9, offset + 1000 + 30j, amenity="school")


EXPECTED_NEAR_SCHOOL = {1: ("social", [(810, 1190)])}

# Each scenario holds a feature builder, the expected category and x ranges of each eligible road under the
# default rules, and the expected results under the documented rules if they differ.
SCENARIOS = {
    "school beside the road": (
        lambda offset: [street(offset), school(offset)],
        EXPECTED_NEAR_SCHOOL,
    ),
    "house beside the road": (
        lambda offset: [
            street(offset),
            polygon(
                9, rectangle(offset + 500 + 9j, offset + 520 + 19j), building="house"
            ),
        ],
        {1: ("noise", [(338, 682)])},
    ),
    "gap of 300 m": (
        lambda offset: [
            street(offset),
            zebra(8, offset + 500),
            zebra(9, offset + 1200),
        ],
        {1: ("social", [(300, 1400)])},
    ),
    "gap of 400 m": (
        lambda offset: [
            street(offset),
            zebra(8, offset + 500),
            zebra(9, offset + 1300),
        ],
        {1: ("social", [(300, 741.886), (1058.114, 1500)])},
        {1: ("social", [(300, 1500)])},
    ),
    "gap of 600 m": (
        lambda offset: [
            street(offset),
            zebra(8, offset + 500),
            zebra(9, offset + 1500),
        ],
        {1: ("social", [(300, 700), (1300, 1700)])},
    ),
    "parallel road": (
        lambda offset: [
            street(offset),
            school(offset),
            road(2, offset + 100j, offset + 2000 + 100j, name="B"),
        ],
        EXPECTED_NEAR_SCHOOL,
    ),
    "street split in two": (
        lambda offset: [
            road(1, offset, offset + 1100, name="A"),
            road(2, offset + 1100, offset + 2000, name="A"),
            zebra(9, offset + 990),
        ],
        {1: ("social", [(790, 1100)])},
        {1: ("social", [(790, 1100)]), 2: ("gapfill", [(1100, 1190)])},
    ),
    "lone residential road": (
        lambda offset: [road(1, offset, offset + 2000, highway="residential")],
        {1: ("residential", [(0, 2000)])},
    ),
    "road inside school grounds": (
        lambda offset: [
            street(offset),
            polygon(
                9,
                rectangle(offset - 100 - 100j, offset + 2100 + 100j),
                amenity="school",
            ),
        ],
        {1: ("social", [(0, 2000)])},
    ),
    "road inside a hole": (
        lambda offset: [
            street(offset),
            polygon(
                9,
                *(
                    rectangle(offset - pad - pad * 1j, offset + 2000 + pad + pad * 1j)
                    for pad in (300, 100)
                ),
                amenity="school",
            ),
        ],
        {},
    ),
    "crossing at the road's end": (
        lambda offset: [street(offset), zebra(9, offset)],
        {1: ("social", [(0, 200)])},
    ),
    "triggered side street": (
        lambda offset: [
            street(offset),
            road(2, offset + 1000, offset + 1000 + 500j, highway="residential"),
            point(9, offset + 1030 + 60j, amenity="school"),
        ],
        {2: ("residential", [(1000, 1000)])},
    ),
    "no triggers": (lambda offset: [street(offset)], {}),
    "no speed tag": (
        lambda offset: [road(1, offset, offset + 2000, maxspeed=None), school(offset)],
        {},
        EXPECTED_NEAR_SCHOOL,
    ),
    "walking pace": (
        lambda offset: [
            road(1, offset, offset + 2000, maxspeed="walk"),
            school(offset),
        ],
        EXPECTED_NEAR_SCHOOL,
        {},
    ),
    "already a zone": (
        lambda offset: [
            road(1, offset, offset + 2000, maxspeed="DE:zone:30"),
            school(offset),
        ],
        {},
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    scenario_rows = (
        (index, row)
        for index, (build_features, *_) in enumerate(SCENARIOS.values())
        for row in build_features(10_000j * index)
    )
    features = [{**row, "fid": 10 * index + row["fid"]} for index, row in scenario_rows]
    layers = Layers.read(
        spark, write_tables(tmp_path_factory.mktemp("scenes"), features)
    )
    return {
        name: collect_rows(Analysis(layers, rules).eligible(categorized=True))
        for name, rules in RULE_SETS.items()
    }


@pytest.mark.parametrize("rule_set", RULE_SETS)
@pytest.mark.parametrize("scene", SCENARIOS)
def test_scenario_matches_expected_segments(results, scene, rule_set):
    expected = SCENARIOS[scene][1 if rule_set == "default" else -1]
    eligible = {
        row["fid"] % 10: row
        for row in results[rule_set]
        if row["fid"] // 10 == list(SCENARIOS).index(scene)
    }
    assert eligible.keys() == expected.keys()
    for fid, (category, ranges) in expected.items():
        endpoints = [
            x
            for line in eligible[fid]["geom"]
            for x in (to_metres(plane.as_complex(line)) - ORIGIN).real[[0, -1]]
        ]
        assert eligible[fid]["category"] == category
        assert endpoints == pytest.approx(
            [x for pair in ranges for x in pair], abs=0.001
        )


def test_popup_defaults(spark):
    rows = [
        (None, None, None),
        ("", "", ""),
        (" ", "scenic", "View"),
        ("Weg", "noise", "Noise protection"),
    ]
    rows += [("Weg", category, "") for category in ("residential", "social", "gapfill")]
    actual = display_attributes(
        spark.createDataFrame(rows, "name string, category string, reason string")
    )
    social_label = (
        "Social facilities (school / kindergarten / hospital / playground / crossing)"
    )
    expected = [
        *[("Unnamed road", "unknown", "unknown", "#ef4444", "")] * 2,
        (" ", "scenic", "scenic", "#ef4444", "View"),
        (
            "Weg",
            "noise",
            "Noise protection (residential buildings)",
            "#ff7f00",
            "Noise protection",
        ),
        ("Weg", "residential", "Residential (automatic candidate)", "#1f78b4", ""),
        ("Weg", "social", social_label, "#33a02c", ""),
        ("Weg", "gapfill", "Gap filling (distance < 500 m)", "#6a3d9a", ""),
    ]
    assert_rows_equal(
        collect_rows(actual.select("title", "category", "label", "colour", "reason")),
        expected,
    )


def test_signs_are_placed_at_speed_limit_changes(run, tmp_path):
    features = [
        road(1, 0, 900, 1100, 1900, 2000, name="A"),
        road(2, 900, 900 - 700j, maxspeed=None),
        road(3, 1100, 1100 - 700j, maxspeed="30"),
        road(4, 1900, 1900 + 700j, highway="residential"),
        school(0),
    ]
    rows = run(speed_sign_sites, write_tables(tmp_path, features))
    positions = (
        to_metres(to_mercator([complex(row["lon"], row["lat"]) for row in rows]))
        - ORIGIN
    )
    expected = [
        ("mid_road", 1, 810.0),
        ("junction", 1, 900.0),
        ("mid_road", 1, 1190.0),
        ("junction", 4, 1900.0),
    ]
    assert_rows_equal(
        [
            (row["site"], row["road_fid"], position.real)
            for row, position in zip(rows, positions)
        ],
        expected,
    )

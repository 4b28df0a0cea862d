from collections import Counter

import pytest

from roadzones.plans import districts
from tests.support import plane
from tests.support.compare import assert_rows_equal
from tests.support.world import find_pairs_within_distance


@pytest.fixture(scope="module")
def inside(world):
    """Return the road intervals inside each district as ``{district: {road: intervals}}``."""
    return {
        district: {
            road: intervals
            for road in world.roads
            if plane.boxes_intersect(road.box, district.box)
            and (intervals := plane.intervals_in_polygon(road.line, district.rings))
        }
        for district in world.districts
    }


def test_speed_tag_coverage_by_district(run, inside):
    expected = []
    for district, intervals_by_road in inside.items():
        for highway in {"all", *(road.highway for road in intervals_by_road)}:
            lengths = {
                road: plane.total(intervals)
                for road, intervals in intervals_by_road.items()
                if highway in ("all", road.highway)
            }
            slow_m = sum(
                (length for road, length in lengths.items() if road.is_slow), 0.0
            )
            untagged_m = sum(
                (length for road, length in lengths.items() if road.maxspeed is None),
                0.0,
            )
            expected.append(
                (
                    district.fid,
                    highway,
                    len(lengths),
                    slow_m,
                    untagged_m,
                    sum(lengths.values()) - slow_m - untagged_m,
                )
            )
    assert_rows_equal(run(districts.speed_tag_coverage_by_district), expected)


def test_eligible_length_by_district(run, world, inside):
    rows = {
        row["district_fid"]: row for row in run(districts.eligible_length_by_district)
    }
    assert set(rows) == {district.fid for district in inside}
    for district, intervals_by_road in inside.items():
        row, lengths = rows[district.fid], {
            road: plane.total(intervals)
            for road, intervals in intervals_by_road.items()
            if road.is_relevant
        }
        assert row["district_name"] == district.name
        assert row["relevant_m"] == pytest.approx(sum(lengths.values()), abs=1e-3)
        assert row["residential_m"] == pytest.approx(
            sum(length for road, length in lengths.items() if not road.is_main),
            abs=1e-3,
        )
        low, high = (
            sum(
                max(min(b, d) - max(a, c), 0)
                for r in lengths
                if r.is_main
                for a, b in intervals_by_road[r]
                for c, d in analysis.kept.get(r, [])
            )
            for analysis in world.bounds
        )
        assert low - 1e-3 <= row["eligible_main_m"] <= high + 1e-3


def test_noisiest_streets_per_district(run, world):
    streets = [road for road in world.relevant if road.is_main and road.name]
    exposed = {
        (road.name, dwelling)
        for road, dwelling, _ in find_pairs_within_distance(
            streets, world.dwellings, 15
        )
    }
    expected = []
    for district in world.districts:
        counts = Counter(
            name
            for name, dwelling in exposed
            if plane.boxes_intersect(dwelling.box, district.box)
            and district.holds(dwelling.line[0])
        )
        ranking = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        expected += [
            (district.fid, rank, *entry) for rank, entry in enumerate(ranking[:5], 1)
        ]
    assert_rows_equal(run(districts.noisiest_streets_per_district), expected)

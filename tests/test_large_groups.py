"""Test skewed groups that span many tasks. Thresholds are lowered so small inputs exercise the large-input code paths."""

import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from roadzones.functions import geometry as g
from roadzones.operators import dissolve, grid, skew
from roadzones.operators.chains import order_chains, pair_endpoints
from roadzones.operators.components import connected_components
from roadzones.operators.grid import bbox_join, filter_nearby_rows, with_partner
from roadzones.operators.ordering import (
    assign_ids,
    sort_into_slices,
    lower_median,
    with_adjacent_value,
    with_row_number,
)
from roadzones.operators.paths import network_distances
from roadzones.operators.shapes import EDGE_COLUMNS
from roadzones.plans.analysis import Analysis
from roadzones.plans.facilities import nearest_main_road_per_facility
from roadzones.rules import RULE_SETS
from roadzones.sources.tables import Layers
from tests.support import plane
from tests.support.builders import point, road, write_tables
from tests.support.compare import (
    assert_result_within_bounds,
    assert_rows_equal,
    collect_rows,
)
from tests.support.world import ReferenceDataset


@pytest.fixture
def lopsided(spark, many_partitions):
    """Return a skewed DataFrame in which two thirds of the rows share one key."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 40, -1) AS key", "xxhash64(id) AS value"
    )


def test_row_number_lag_and_lead_match_window_functions_across_slices(lopsided):
    window = Window.partitionBy("key").orderBy("value")
    value = struct("value")
    expected = lopsided.withColumns(
        {
            "n": row_number().over(window),
            "before": lag(value).over(window),
            "after": lead(value).over(window),
        }
    )
    df = sort_into_slices(lopsided, ["key"], ["value"])
    assert df.filter("key = -1").select("slice").distinct().count() > 1
    df = with_adjacent_value(
        with_adjacent_value(df, ["key"], value, "before"),
        ["key"],
        value,
        "after",
        ahead=True,
    )
    columns = "key", "value", "n", "before.value AS before", "after.value AS after"
    assert_rows_equal(
        *(
            collect_rows(result.selectExpr(*columns))
            for result in (with_row_number(df, ["key"], "n"), expected)
        )
    )
    assert_rows_equal(
        collect_rows(assign_ids(lopsided, ["value"], ["key"])),
        collect_rows(expected.drop("before", "after")),
    )
    assert [
        row.id for row in assign_ids(lopsided, ["value"]).orderBy("value").collect()
    ] == list(range(1, 3001))


def test_group_totals_and_medians_on_skewed_data(lopsided):
    groups = {
        row[0]: row[1]
        for row in lopsided.groupBy("key").agg(collect_list("value")).collect()
    }
    totals = skew.with_group_totals(
        lopsided, ["key"], "value", n=(F.sum, lit(1)), top=(F.max, "value")
    )
    assert_rows_equal(
        collect_rows(totals),
        [
            (key, v, len(values), max(values))
            for key, values in groups.items()
            for v in values
        ],
    )
    medians = lower_median(
        lopsided.selectExpr("key", "shiftright(value, 21) AS value", "1L AS weight"),
        "key",
    )
    assert_rows_equal(
        collect_rows(medians),
        [(key, statistics.median_low(values) >> 21) for key, values in groups.items()],
    )


def count_partitions_per_key(df, *keys):
    return [
        row[-1]
        for row in df.select(*keys, spark_partition_id())
        .distinct()
        .groupBy(*keys)
        .count()
        .collect()
    ]


def test_salted_join_splits_hot_key_and_preserves_all_pairs(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 200)
    right = (
        lopsided.select("key")
        .distinct()
        .selectExpr("key", "explode(sequence(1, IF(key = 3, 2000, 2))) AS n")
    )
    hot_keys = skew.find_hot_keys(["key"], skew.sampled(lopsided), skew.sampled(right))
    assert sorted(
        (row["_parts0"] > 2, row["_parts1"] > 2) for row in hot_keys.collect()
    ) == [(False, True), (True, False)]
    joined = skew.salted_join(lopsided, right, ["key"], hot_keys)
    assert_rows_equal(collect_rows(joined), collect_rows(lopsided.join(right, "key")))
    assert (
        count_partitions_per_key(
            joined.select("key", spark_partition_id().alias("task")).filter("key = -1")
        )[0]
        > 1
    )


def test_salted_join_splits_hundreds_of_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    left = spark.range(900_000).selectExpr("id % 300 AS key", "id")
    right = spark.range(300).toDF("key")
    hot_keys = skew.find_hot_keys(["key"], skew.sampled(left), skew.sampled(right))
    joined = skew.salted_join(left, right, ["key"], hot_keys)
    partition_counts = count_partitions_per_key(joined, "key")
    assert (
        len(partition_counts) == 300
        and min(partition_counts) > 1
        and joined.count() == 900_000
    )


def create_boxes_df(spark, name, count, min_corner, size):
    max_corner = f"{min_corner} + {size}"
    return spark.range(count).selectExpr(
        f"id AS {name}",
        f"{g.box(min_corner, min_corner, max_corner, max_corner)} AS bbox",
    )


def test_bbox_joins_within_one_cell_span_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    left = create_boxes_df(spark, "a", 1000, "id / 100D", 20)
    right = create_boxes_df(spark, "b", 1000, "id / 100D", 20)
    pairs = bbox_join(left, right, 512)
    matched = with_partner(left, right, "a = 2 * other.b", 512)
    assert count_partitions_per_key(pairs) == count_partitions_per_key(matched) == [4]
    assert pairs.count() == 1000**2 and matched.select("a").distinct().count() == 500


def test_large_bbox_finds_matches_without_row_explosion(spark):
    large = create_boxes_df(spark, "a", 1, "0D", 100_000)
    small = create_boxes_df(spark, "b", 30, "id * 9000D", 10)
    assert all(
        side.count() < 200 for side in grid._MultiLevelGrid(large, small, 512).cells()
    )
    assert {row.b for row in with_partner(small, large, "true", 512).collect()} == set(
        range(12)
    )
    assert {
        row.b for row in filter_nearby_rows(small, "b", large, 50, 512).collect()
    } == set(range(12))
    assert filter_nearby_rows(large, "a", small, 50, 512).count() == 1


def test_dense_tile_is_subdivided_when_no_capsules_can_be_pruned(spark, monkeypatch):
    centres = [(9.0 + 18 * (n % 25), 9.0 + 18 * (n // 25)) for n in range(625)]
    discs = spark.createDataFrame(
        [(n, *centre, *centre, 10.0) for n, centre in enumerate(centres)],
        ["owner", *EDGE_COLUMNS, "radius"],
    )
    tile_sizes = []
    original_subdivide = dissolve._quartered
    monkeypatch.setattr(
        dissolve,
        "_quartered",
        lambda tiled, size: tile_sizes.append(size) or original_subdivide(tiled, size),
    )
    unsplit, split = (
        dissolve.dissolve_zones(discs, 500, max_per_tile=limit) for limit in (1000, 300)
    )
    assert (
        tile_sizes == [500]
        and connected_components(split.links).filter("component = 0").count() == 625
    )
    areas = [
        result.outline.agg(F.sum("area_m2")).first()[0] for result in (unsplit, split)
    ]
    assert areas[1] == pytest.approx(areas[0], rel=1e-4)


def test_connected_components_of_long_path_star_and_isolated_pairs(
    spark, many_partitions
):
    ids = np.random.default_rng(5).permutation(np.arange(-2000, 2000)).tolist()
    edges = [
        *zip(ids[:1500], ids[1:1500]),
        *((ids[1500], leaf) for leaf in ids[1501:3000]),
        *zip(ids[3000::2], ids[3001::2]),
    ]
    labels = connected_components(
        spark.createDataFrame(edges + edges[:9]), chunk_size=200
    )
    assert_rows_equal(collect_rows(labels), plane.components(ids, edges).items())


def test_orders_chains_and_rings_of_varying_lengths(spark):
    rng = np.random.default_rng(6)
    ids = iter(rng.permutation(1000).tolist())
    endpoints = []
    expected = []
    for size, is_ring in (
        (size, is_ring)
        for size in (1, 2, 3, 4, 5, 8, 9, 70)
        for is_ring in (False, True)
    ):
        chain = [(next(ids), bool(rng.integers(2))) for _ in range(size)]
        for n, (segment_id, is_reversed) in enumerate(chain):
            node_ids = n, (n + 1) % size if is_ring else n + 1
            endpoints += [
                (segment_id, at_tail != is_reversed, f"{size} {is_ring} {node_id}")
                for at_tail, node_id in zip((False, True), node_ids)
            ]
        if min(chain)[1] if is_ring or size == 1 else chain[-1] < chain[0]:
            chain = [
                (segment_id, not is_reversed)
                for segment_id, is_reversed in reversed(chain)
            ]
        start_index = chain.index(min(chain)) if is_ring else 0
        for n, (segment_id, is_reversed) in enumerate(
            chain[start_index:] + chain[:start_index]
        ):
            expected.append(
                (
                    segment_id,
                    2.0,
                    min(chain)[0],
                    is_ring,
                    n + 1,
                    is_reversed,
                    2.0 * n,
                    2.0 * size,
                )
            )
    endpoints = spark.createDataFrame(endpoints, ["piece", "at_tail", "joint"])
    assert_rows_equal(
        collect_rows(
            order_chains(
                endpoints.selectExpr("piece", "2D AS length").distinct(),
                pair_endpoints(endpoints, "joint"),
            )
        ),
        expected,
    )


def test_network_distances_propagate_across_blocks(spark):
    cells = [(float(x), float(y)) for x in range(12) for y in range(12)]
    edges = [
        (100 * x, 100 * y, 100 * (x + dx), 100 * (y + 1 - dx), 1.0)
        for x, y in cells
        for dx in (0, 1)
    ]
    seeds = [(0.0, 0.0, 0.0), (1100.0, 1100.0, 4.5), (55.0, 55.0, 0.0)]
    distances = network_distances(
        spark.createDataFrame(edges, ["x1", "y1", "x2", "y2", "length"]),
        spark.createDataFrame(seeds, ["x", "y", "distance"]),
        limit=12,
        block_size=80,
    )
    expected = [(100 * x, 100 * y, min(x + y, 26.5 - x - y)) for x, y in cells]
    assert_rows_equal(
        collect_rows(distances.filter("x < 1200 AND y < 1200")),
        [row for row in expected if row[2] <= 12],
    )


@pytest.mark.parametrize("rule_set", RULE_SETS)
def test_dense_and_sparse_areas_match_brute_force(
    spark, tmp_path, monkeypatch, rule_set
):
    positions = np.random.default_rng(7).uniform(0, 40, (1800, 2)) @ [1, 1j] + 1000
    houses = [
        point(100 + n, position, building="house")
        for n, position in enumerate([*positions.tolist(), 1020 + 9020j])
    ]
    roads = [
        row
        for first_fid, offset in ((1, 0j), (11, 9000j))
        for row in (
            road(first_fid, offset, offset + 2000 + 30j, name="A"),
            road(
                first_fid + 1,
                offset + 900 + 100j,
                offset + 1100 + 100j,
                offset + 1100 - 60j,
                name="A",
            ),
            road(
                first_fid + 2,
                offset + 900 + 110j,
                offset + 1110 + 110j,
                offset + 1110 - 60j,
                name="B",
            ),
        )
    ]
    data_dir = write_tables(tmp_path, houses + roads)
    layers = Layers.read(spark, data_dir)
    rules = RULE_SETS[rule_set]
    baseline = Analysis(layers, rules)
    expected = collect_rows(baseline.eligible(categorized=True))
    assert {row["fid"] for row in expected} == {1, 2, 11, 12}

    monkeypatch.setattr(dissolve, "CROWD_VERTICES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    pruned = Analysis(layers, rules)
    reference = ReferenceDataset.read(data_dir)
    rows = collect_rows(pruned.eligible(categorized=True))
    assert_rows_equal(rows, expected)
    bounds = reference.bounds if rule_set == "default" else reference.documented_bounds
    assert_result_within_bounds(
        [{**row, "id": n} for n, row in enumerate(rows, 1)], reference, bounds
    )
    assert pruned.triggered.count() < baseline.triggered.count() / 10
    assert dissolve.split_zones_by_density(pruned.triggers)[0].count() == 1


def test_nearest_road_per_facility_in_dense_area(run, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    roads = [road(n + 1, 0.25j * n, 90 + 0.25j * n) for n in range(200)] + [
        road(900, -0.0005j, 90 - 0.0005j)
    ]
    schools = [
        point(1000 + n, 40 + 0.25j * n - 0.1j, amenity="school") for n in range(200)
    ]
    rows = run(nearest_main_road_per_facility, write_tables(tmp_path, roads + schools))
    assert_rows_equal(
        rows,
        [(1000 + n, n + 1, "primary", "50", 0.1 if n else 0.0995) for n in range(200)],
        tolerance=1e-6,
    )

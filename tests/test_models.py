import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from roadzones.models import buildings, district_profiles, speed_limits
from roadzones.sources.tables import read_table
from tests.support import plane
from tests.support.compare import assert_rows_equal, collect_rows


def subset(feature, label):
    return (
        "unlabelled"
        if label is None
        else "train" if feature.row["osm_id"] % 5 else "test"
    )


def area_under_curve(rows):
    _, _, labels, scores = zip(
        *(row.values() for row in rows if row["subset"] == "test")
    )
    n_pos = sum(labels)
    n_neg = len(labels) - sum(labels)
    return (pd.Series(scores).rank()[list(labels)].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture
def large_dir(tables_root):
    return f"{tables_root}/sf0.1"


def test_every_road_gets_a_probability(run, world):
    rows = [
        list(row.values()) for row in run(speed_limits.predict_missing_speed_limits)
    ]
    labels = {
        road: None if road.maxspeed is None else road.is_slow for road in world.roads
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(road.fid, subset(road, label), label) for road, label in labels.items()],
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_every_building_gets_a_probability(run, world):
    rows = [list(row.values()) for row in run(buildings.classify_untyped_buildings)]
    building_features = (
        f for f in world.features if f.filled and f.row["building"] is not None
    )
    labels = {
        f: None if f.row["building"] == "yes" else f.is_dwelling
        for f in building_features
    }
    assert_rows_equal(
        [row[:3] for row in rows],
        [(f.fid, subset(f, label), label) for f, label in labels.items()],
    )
    assert all(0 <= row[3] <= 1 for row in rows)


@pytest.mark.parametrize(
    ("score", "table", "least_auc", "column", "relabelled"),
    [
        (
            speed_limits.score_roads,
            "map_lines",
            0.75,
            "tags",
            "transform_values(tags, (k, v) -> IF(k = 'maxspeed', '20', v))",
        ),
        (
            buildings.score_buildings,
            "map_polygons",
            0.85,
            "building",
            "IF(building != 'yes', 'shed', building)",
        ),
    ],
)
def test_holdout_auc_meets_threshold_without_label_leakage(
    spark, large_dir, tmp_path, score, table, least_auc, column, relabelled
):
    layer_df = read_table(spark, large_dir, table)
    rows = collect_rows(score(layer_df, f"{tmp_path}/first"))
    assert area_under_curve(rows) >= least_auc
    assert spark.read.parquet(f"{tmp_path}/first/quality").first().auc == pytest.approx(
        area_under_curve(rows), abs=0.005
    )

    relabelled_df = layer_df.withColumn(
        column, expr(f"IF(osm_id % 5 = 0, {relabelled}, {column})")
    )
    rescored_rows = collect_rows(score(relabelled_df, f"{tmp_path}/second"))
    assert_rows_equal(
        *(
            [list(row.values())[::3] for row in result]
            for result in (rescored_rows, rows)
        ),
        tolerance=0,
    )


def test_single_class_training_data_predicts_half_probability(
    spark, data_dir, tmp_path
):
    sheds_df = read_table(spark, data_dir, "map_polygons").where(
        "building IN ('shed', 'yes')"
    )
    assert {
        row["p_dwelling"]
        for row in collect_rows(buildings.score_buildings(sheds_df, str(tmp_path)))
    } == {0.5}


def assert_well_clustered(rows):
    shares = np.array(
        [[row[name] for name in district_profiles.SHARE_COLUMNS] for row in rows]
    )
    labels = np.array([row["cluster_no"] for row in rows])
    k = min(4, len(np.unique(shares, axis=0)))
    assert set(labels) == set(range(1, k + 1))
    distances = np.linalg.norm(
        shares[:, None] - [shares[labels == n].mean(axis=0) for n in range(1, k + 1)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert np.all(assigned_distances <= distances.min(axis=1) + 1e-9)
    assert (assigned_distances**2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum() + 1e-12


def test_district_profiles(run, world):
    expected = []
    for district in world.districts:
        roads = [
            road
            for road in world.roads
            if plane.boxes_intersect(road.box, district.box)
            and district.holds(road.line[0])
        ]
        if roads:
            expected.append(
                (
                    district.fid,
                    *np.mean(
                        [(r.is_main, r.is_slow, r.maxspeed is None) for r in roads],
                        axis=0,
                    ),
                )
            )
    rows = run(district_profiles.cluster_district_profiles)
    assert_rows_equal(
        [list(row.values())[:4] for row in rows], expected, tolerance=1e-12
    )
    assert_well_clustered(rows)


@pytest.mark.parametrize("distinct", [1, 3, 60])
def test_clustering_is_independent_of_partitioning(spark, distinct):
    shares = np.random.default_rng(0).random((distinct, 3)).tolist()
    profiles_df = spark.createDataFrame(
        [(n, *shares[n % distinct]) for n in range(90)],
        ["district_fid", *district_profiles.SHARE_COLUMNS],
    )
    rows = collect_rows(district_profiles.cluster_profiles(profiles_df))
    assert_well_clustered(rows)
    assert_rows_equal(
        collect_rows(district_profiles.cluster_profiles(profiles_df.repartition(3))),
        rows,
    )

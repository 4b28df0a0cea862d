"""Tests for publishing stored results, using datasets with hand-computed expected values."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from roadzones.cli import main
from roadzones.plans.indexed_map import IndexedMap, publish_indexed_map
from roadzones.plans.tiling import map_tile_pyramid
from roadzones.sources.layers import Area
from tests.support.builders import area, point, road, write_tables
from tests.support.compare import assert_rows_equal, collect_rows

SPECIAL_CHARS_NAME = ', "Weg"\\\t\n]} ü'


def positions(feature):
    coordinates = feature["geometry"]["coordinates"]
    return np.vstack(
        [coordinates] if feature["geometry"]["type"] == "LineString" else coordinates
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish a map of a town with a duplicate road, a road extending far beyond its tile, and a village."""
    base_dir = tmp_path_factory.mktemp("published")
    features = [
        *(road(fid, 0, 2000, name=SPECIAL_CHARS_NAME) for fid in (1, 2)),
        point(9, 1000 + 30j, amenity="school"),
        road(3, 1500j, 100 + 1500j, highway="residential"),
        road(4, -30_000 + 900j, 32_000 + 900j, highway="motorway"),
        road(5, 50_000j, 2000 + 50_000j, highway="tertiary"),
        point(10, 500 + 50_010j, building="house"),
    ]
    data_dir = write_tables(base_dir / "tables", features)
    return base_dir / "out", collect_rows(
        publish_indexed_map(spark, data_dir, f"{base_dir}/out")
    )


def test_features_are_categorized_and_tiled_by_bbox_centre(published):
    _, rows = published
    expected = [
        ("eligible", *pair)
        for pair in ((1, "social"), (2, "social"), (3, "residential"), (5, "noise"))
    ]
    expected += [("roads", fid, None) for fid in (1, 2, 4)]
    assert_rows_equal(
        [(row["layer"], row["fid"], row["category"]) for row in rows], expected
    )
    for row, feature in ((row, json.loads(row["feature"])) for row in rows):
        lon, lat = (positions(feature).min(axis=0) + positions(feature).max(axis=0)) / 2
        tile = (lon + 180) / 360 * 4096, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) * 2048
        assert (row["tile_x"], row["tile_y"]) == tuple(map(int, tile))
    properties = json.loads(
        min(rows, key=lambda row: (row["layer"], row["fid"]))["feature"]
    )["properties"]
    assert (properties["name"], properties["justification"]) == (
        SPECIAL_CHARS_NAME,
        "Gap filling / Zone expansion",
    )


def test_index_metadata_matches_file_contents(published):
    output_dir, rows = published
    tile_keys = {(row["layer"], row["tile_x"], row["tile_y"]) for row in rows}
    assert len({row["file_name"] for row in rows}) == len(tile_keys)
    for row in rows:
        collection = json.loads((output_dir / "map" / row["file_name"]).read_text())
        coordinates = np.vstack(
            [positions(feature) for feature in collection["features"]]
        )
        assert (collection["type"], len(collection["features"])) == (
            "FeatureCollection",
            row["n_features"],
        )
        bbox = [row[name] for name in ("min_lon", "min_lat", "max_lon", "max_lat")]
        assert [*coordinates.min(axis=0), *coordinates.max(axis=0)] == bbox


def test_bbox_query_reads_only_intersecting_files(spark, published):
    def fetch(layer, min_xy, max_xy):
        result_df = IndexedMap(spark, f"{published[0]}/map").fetch(
            layer, Area(*list(area(0, min_xy, max_xy).values())[1:])
        )
        return {row.fid for row in result_df.collect()}, sum(
            file.endswith(".txt") for file in result_df.inputFiles()
        )

    assert fetch("eligible", 49_000j, 3000 + 51_000j) == ({5}, 1)
    assert 4 in fetch("roads", 28_000, 29_000 + 2000j)[0]
    assert fetch("roads", 49_000j, 3000 + 51_000j) == (set(), 0)


def test_publish_requires_input_tables_and_removes_stale_files(
    spark, published, tmp_path, capsys
):
    result_path = f"{published[0]}/result"
    roads_path = f"{published[0]}/roads"
    output_dir = f"{tmp_path}/map"
    assert (
        main(["publish", result_path, output_dir, "--roads", f"{tmp_path}/none"]) == 1
    )
    assert (
        "roads table is missing" in capsys.readouterr().err
        and not Path(output_dir).exists()
    )

    spark.read.parquet(result_path).filter("fid = 5").write.parquet(f"{tmp_path}/less")
    spark.read.parquet(roads_path).limit(0).write.parquet(f"{tmp_path}/no-roads")
    assert main(["publish", result_path, output_dir, "--roads", roads_path]) == 0
    assert (
        main(
            [
                "publish",
                f"{tmp_path}/less",
                output_dir,
                "--roads",
                f"{tmp_path}/no-roads",
            ]
        )
        == 0
    )
    assert (
        len(list(Path(output_dir).rglob("*.txt")))
        == IndexedMap(spark, output_dir).index().count()
        == 1
    )
    assert IndexedMap(spark, output_dir).fetch("roads").isEmpty()


def test_tile_with_many_vertices_is_written_as_one_collection(spark, tmp_path):
    roads = [
        road(n + 1, *(0.01 * k + 1j * (k % 2) for k in range(2000))) for n in range(30)
    ]
    tiles = collect_rows(
        map_tile_pyramid(
            spark, write_tables(tmp_path / "tables", roads), f"{tmp_path}/tiles"
        )
    )
    expected = [("roads", zoom, 30) for zoom in range(10, 16)]
    assert_rows_equal(
        [(row["layer"], row["zoom"], row["n_features"]) for row in tiles], expected
    )
    collections = [
        json.loads(file.read_text()) for file in (tmp_path / "tiles").rglob("*.txt")
    ]
    assert [
        sum(len(positions(feature)) for feature in tile["features"])
        for tile in collections
    ] == [60_000] * 6

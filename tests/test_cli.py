import pytest

from roadzones.cli import main
from tests.support.builders import point, road, write_tables


def test_analyse_accepts_rule_overrides_and_bounding_box(spark, tmp_path, capsys):
    features = [
        road(1, 0, 2000),
        point(2, 1000, amenity="library"),
        road(3, 90_000j, 90_100j, highway="residential"),
    ]
    rule_args = [
        "--set",
        "facility_amenities=library,school",
        "--set",
        "social_radius_m=80",
        "--set",
        "extension_m=20",
    ]
    assert (
        main(
            [
                "analyse",
                write_tables(tmp_path, features),
                f"{tmp_path}/result",
                *rule_args,
                "--box",
                "8",
                "52",
                "9",
                "53",
            ]
        )
        == 0
    )
    assert "1 roads qualify" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").first().length_m == pytest.approx(
        200, abs=0.001
    )


def test_analyse_reports_missing_table(spark, tmp_path, capsys):
    assert main(["analyse", str(tmp_path), f"{tmp_path}/result"]) == 1
    assert "The table map_points is missing" in capsys.readouterr().err


def test_lists_and_runs_queries(spark, data_dir, capsys):
    assert main(["list"]) == main(["query", "layer_extents", data_dir]) == 0
    stdout = capsys.readouterr().out
    assert "eligible_segments: All road stretches" in stdout and "n_vertices" in stdout


def test_query_writes_tables_to_specified_folder(spark, data_dir, tmp_path):
    assert (
        main(["query", "build_point_layer", data_dir, "--folder", str(tmp_path)]) == 0
    )
    reasons = {
        row.osm_id: row.reason
        for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    }
    assert (reasons[21], reasons[22]) == ("position out of range", "no position")
    assert (
        spark.read.parquet(f"{tmp_path}/points")
        .filter("osm_id = 20")
        .first()
        .geom.rings[0][0]
        .x
        == 0
    )


def test_query_does_not_overwrite_folder_with_unrelated_files(
    spark, data_dir, tmp_path, capsys
):
    (tmp_path / "thesis.txt").write_text("the only copy")
    assert main(["query", "layer_extents", data_dir, str(tmp_path)]) == 1
    assert (
        "thesis.txt" in capsys.readouterr().err and (tmp_path / "thesis.txt").exists()
    )

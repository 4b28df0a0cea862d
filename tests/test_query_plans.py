"""Scalability checks based on Spark query plans."""

import re
from contextlib import redirect_stdout
from io import StringIO
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.util import PythonEvalType

from roadzones.operators.keys import KeyViolation, require_unique_key
from roadzones.operators.selection import select_relevant_roads
from roadzones.plans import scenarios
from roadzones.plans.analysis import Analysis
from roadzones.plans.carriageways import merge_dual_carriageways
from roadzones.plans.eligibility import STUDY_AREA
from roadzones.plans.importing import import_extract_files
from roadzones.plans.repair import repair_broken_areas
from roadzones.runtime import shared_folder
from roadzones.sources import folders
from roadzones.sources.layers import filter_bbox, read_layer, write_layer
from roadzones.sources.quarantine import filter_valid_rows, stage_by_reason, rejected
from roadzones.sources.tables import Layers, read_table


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def categorized_analysis(spark, data_dir):
    return Analysis(Layers.read(spark, data_dir)).eligible(categorized=True)


@pytest.mark.parametrize(
    "query",
    [
        categorized_analysis,
        import_extract_files,
        repair_broken_areas,
        merge_dual_carriageways,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(
    query, spark, data_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(1))
    checkpoint = df_class.checkpoint
    write = df_class.write
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or write.fget(df)),
    )
    plans.append(get_query_plan(query(spark, data_dir)))
    assert len(plans) > 5
    forbidden_pattern = (
        "CartesianProduct|NestedLoopJoin|Arguments: SinglePartition|BatchEvalPython"
    )
    assert not re.findall(f".*(?:{forbidden_pattern}).*", "".join(plans))
    eval_types = re.findall(
        r"\) ArrowEvalPython\nInput.*\nArguments: .*, (\d+)\n", "".join(plans)
    )
    assert set(map(int, eval_types)) == {PythonEvalType.SQL_SCALAR_ARROW_UDF}


def test_scenario_tag_filter_is_pushed_down(spark, data_dir):
    rules_df = spark.sql(
        "SELECT 'amenity' AS tag_key, explode(array('school', 'cafe')) AS tag_value"
    )
    plan = get_query_plan(
        scenarios._select_candidate_tags(
            read_table(spark, data_dir, "map_points"), rules_df
        )
    )
    assert re.search(r"PushedFilters: .*In\(amenity", plan)


def test_road_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(
        select_relevant_roads(read_table(spark, data_dir, "map_lines")).select("fid")
    )
    assert re.search(r"PushedFilters: .*In\(highway", plan)
    assert not re.search("ReadSchema: .*geom", plan)


def test_read_layer_skips_files_outside_bbox(spark, tmp_path, many_partitions):
    position_expr = "named_struct('x', 970000D + 500 * (id % 100), 'y', 6990000D + 500 * (id DIV 100))"
    layer_df = spark.range(10_000).selectExpr(
        "id AS fid", f"struct(array(array({position_expr})) AS rings) AS geom"
    )
    write_layer(layer_df, f"{tmp_path}/layer")
    filtered_df = read_layer(spark, f"{tmp_path}/layer", STUDY_AREA)
    assert (
        len(
            re.findall(
                r"Than\w*\(bbox\.",
                re.search("PushedFilters: .*", get_query_plan(filtered_df))[0],
            )
        )
        == 4
    )
    assert filtered_df.count() == filter_bbox(layer_df, STUDY_AREA).count() == 18

    def covers_study_area(file):
        bboxes = pq.read_table(file, columns=["bbox"]).flatten().to_pandas()
        return all(
            bboxes[column].min() <= centre <= bboxes[column].max()
            for column, centre in (("bbox.xmin", 980_000), ("bbox.ymin", 6_996_500))
        )

    files = list((tmp_path / "layer").glob("*.parquet"))
    assert sum(map(covers_study_area, files)) <= len(files) / 2


def test_reading_rejected_rows_uses_partition_pruning(spark):
    staged_df = stage_by_reason(
        spark.range(100).selectExpr(
            "IF(id < 3, 'too short, or 50% flat', NULL) AS reason", "id"
        )
    )
    assert re.search(
        r"PartitionFilters: \[isnotnull\(reason", get_query_plan(rejected(staged_df))
    )
    assert sorted(rejected(staged_df).collect()) == [
        ("too short, or 50% flat", n) for n in range(3)
    ]
    assert filter_valid_rows(staged_df).count() == 97
    assert stage_by_reason(staged_df.limit(0)).isEmpty()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_path_without_scheme_resolves_against_default_fs(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./user", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert folders.qualify_path(spark, "/user/x") == "viewfs://cluster/user/x"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
    with pytest.raises(ValueError, match="no file system"):
        folders.resolve_arrow_path("/user/x")


@pytest.mark.parametrize("ids", [[1, None], [1, 2, 2]])
def test_null_or_duplicate_keys_are_rejected(spark, ids):
    with pytest.raises(KeyViolation):
        require_unique_key(
            spark.createDataFrame([(value,) for value in ids], "id bigint"), "id"
        )

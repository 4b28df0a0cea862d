"""Tests for writing one file per partition with high-cardinality partition keys."""

import json
import uuid

import pyarrow as pa
import pytest

from roadzones.sources.geojson import write_collections
from roadzones.sources.text_files import _write_files, write_text_files


def create_features_df(spark, n_features, n_tiles):
    return spark.range(n_features, numPartitions=3).selectExpr(
        "'roads' AS layer",
        f"int(id % {n_tiles}) AS tile",
        "id AS fid",
        "to_json(struct(id, 'ü' AS name)) AS feature",
    )


def read_text_files(folder):
    return sorted(
        (str(file.parent.relative_to(folder)), file.read_bytes())
        for file in folder.rglob("*.txt")
    )


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only Hadoop can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    hadoop_conf.unset(link_key)


def test_writes_exactly_one_file_per_tile(
    spark, small_batches, many_partitions, tmp_path
):
    write_collections(
        create_features_df(spark, 3000, 300), str(tmp_path), ["layer", "tile"]
    )
    ids_by_tile = {
        tile: [feature["id"] for feature in json.loads(text)["features"]]
        for tile, text in read_text_files(tmp_path)
    }
    assert ids_by_tile == {
        f"layer=roads/tile={n}": list(range(n, 3000, 300)) for n in range(300)
    }
    assert (
        sum(entry.is_file() for entry in (tmp_path / "layer=roads").rglob("*")) == 300
    )
    assert (tmp_path / "_SUCCESS").exists() and not (tmp_path / "_temporary").exists()


def test_output_is_identical_across_file_systems(spark, remote, tmp_path):
    keys = ["plain", "../a/b", "100% x=y:z", "ü ß+", None]
    rows = [(key, line) for key in keys for line in ("größer", "", None)]
    lines_df = spark.createDataFrame(rows, "key string, line string").repartition("key")
    for path in (f"{tmp_path}/a b%20", f"{remote}/remote"):
        write_text_files(lines_df.sortWithinPartitions("key", "line"), path, ["key"])
    assert read_text_files(tmp_path / "a b%20") == read_text_files(tmp_path / "remote")
    assert {row.key for row in spark.read.text(f"{tmp_path}/a b%20").collect()} == set(
        keys
    )


def test_overwrites_only_previous_output(spark, tmp_path):
    for n_features in (5, 2, 0):
        write_collections(
            create_features_df(spark, n_features, 5), f"{tmp_path}/tiles", ["tile"]
        )
        assert [tile for tile, _ in read_text_files(tmp_path / "tiles")] == [
            f"tile={n}" for n in range(n_features)
        ]
    with pytest.raises(FileExistsError):
        write_collections(create_features_df(spark, 5, 5), str(tmp_path), ["tile"])


def test_failed_task_leaves_no_partial_file_and_can_be_retried(tmp_path):
    batches = [
        pa.record_batch({"key": ["a", "b"], "line": ["1", "2"]}),
        pa.record_batch({"key": ["b"], "line": ["3"]}),
    ]

    def fail_after_first_batch():
        yield batches[0]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(_write_files(fail_after_first_batch(), str(tmp_path), ["key"], "part.txt"))
    assert read_text_files(tmp_path) == [("key=a", b"1\n")]
    list(_write_files(iter(batches), str(tmp_path), ["key"], "part.txt"))
    assert read_text_files(tmp_path) == [("key=a", b"1\n"), ("key=b", b"2\n3\n")]

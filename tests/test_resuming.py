"""Tests for restarting jobs after a failure partway through a batch or stage."""

import os
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from roadzones.plans import publishing
from roadzones.plans.analysis import Analysis
from roadzones.plans.areas import AreaResults
from roadzones.plans.element_updates import (
    VersionedElementTable,
    get_or_create_line_table,
    update_lines,
)
from roadzones.plans.refreshing import IncrementalResultStore
from roadzones.rules import DEFAULT_RULES
from roadzones.sources import upserts
from roadzones.sources.tables import Elements, Layers, read_table
from roadzones.sources.upserts import AppendTable, UpsertTable, split_by_arrival_time
from roadzones.streaming.alerts import TriggerAlerts
from roadzones.streaming.arrivals import ExtractArrivals
from roadzones.streaming.feeds import read_feed
from roadzones.streaming.layers import LayerUpserts
from roadzones.streaming.sessions import EditSessions
from roadzones.streaming.speed_changes import SpeedLimitChanges
from roadzones.streaming.stale_tiles import StaleTiles
from tests.support import pbf
from tests.support.builders import (
    area,
    to_arrow_table,
    edit,
    node,
    read_rows,
    road,
    way,
    write_tables,
    zebra,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.sql import run_sql_query
from tests.support.world import RADII, Feature, find_pairs_within_distance


class Stopped(Exception):
    """Simulated cluster failure."""


def inject_failure_after(monkeypatch, target, name, fail_on_call):
    """Patch a function to raise ``Stopped`` once, after call number ``fail_on_call`` completes."""
    original = getattr(target, name)
    counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == fail_on_call:
            raise Stopped
        return result

    monkeypatch.setattr(target, name, wrapper)


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, monkeypatch):
    """Stream a table in two overlapping batches, newest first; fail before the second is acknowledged, then restart."""

    def run_with_restart(job_class, table, *inputs):
        feed = sorted(
            read_rows(data_dir, table), key=lambda row: row["received_at"], reverse=True
        )
        os.makedirs(tmp_path / f"{table}.parquet")
        for batch_id, batch in enumerate([feed[::2], feed[1::2] + feed[::6]]):
            pq.write_table(
                to_arrow_table(table, batch),
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet",
            )

        def run_stream():
            job = job_class(spark, f"{tmp_path}/job", *inputs)
            job.start(
                read_feed(spark, str(tmp_path), table, max_files=1)
            ).awaitTermination()
            return collect_rows(job.read())

        inject_failure_after(monkeypatch, job_class, "handle", 2)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
        return run_stream()

    return run_with_restart


def test_layer_upserts(interrupted, spark, data_dir):
    rows = interrupted(LayerUpserts, "feature_edits", Layers.read(spark, data_dir))
    assert_rows_equal(rows, run_sql_query("stream_layer_upserts", data_dir))


def test_stale_tiles(interrupted, spark, data_dir):
    rows = interrupted(StaleTiles, "feature_edits", Layers.read(spark, data_dir))
    assert_rows_equal(rows, run_sql_query("stream_stale_tiles", data_dir))


def test_speed_limit_changes(interrupted, spark, data_dir):
    rows = interrupted(
        SpeedLimitChanges, "feature_edits", read_table(spark, data_dir, "map_lines")
    )
    assert_rows_equal(rows, run_sql_query("stream_speed_limit_changes", data_dir))


def test_edit_sessions(interrupted, data_dir):
    assert_rows_equal(
        interrupted(EditSessions, "osm_changes"),
        run_sql_query("stream_edit_sessions", data_dir),
    )


def test_trigger_alerts(interrupted, spark, data_dir, world):
    edits = {
        row["edit_id"]: row
        for row in read_rows(data_dir, "feature_edits")
        if row["op"] == "upsert"
    }
    features = [
        Feature(row)
        for row in edits.values()
        if None not in (row["fid"], row["edited_at"], row["geom"])
    ]
    expected = [
        (
            trigger.row["edit_id"],
            kind,
            nearby_road.fid,
            trigger.fid,
            trigger.row["edited_at"],
            nearby_road.name,
            distance,
        )
        for kind, radius in RADII.items()
        for trigger, nearby_road, distance in find_pairs_within_distance(
            [f for f in features if kind in f.types], world.relevant, radius
        )
    ]
    assert_rows_equal(
        interrupted(
            TriggerAlerts, "feature_edits", read_table(spark, data_dir, "map_lines")
        ),
        expected,
    )


def test_extracts_are_counted_exactly_once(spark, tmp_path, monkeypatch):
    def run_stream():
        job = ExtractArrivals(spark, f"{tmp_path}/job", f"{tmp_path}/downloads")
        job.start().awaitTermination()
        return job

    os.makedirs(tmp_path / "downloads")
    (tmp_path / "downloads/b.osm.pbf").write_bytes(
        pbf.encode([node(1, 0j, version=2), node(2, 0j)])
    )
    run_stream()
    (tmp_path / "downloads/a.osm.pbf").write_bytes(
        pbf.encode([node(1, 9j), node(2, 0j)])
    )
    # Synthetic corrupt file, truncated for this test.
    (tmp_path / "downloads/c.osm.pbf").write_bytes(
        pbf.encode([node(1, 0j, version=9)])[:-2]
    )
    inject_failure_after(monkeypatch, UpsertTable, "commit", 1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    job = run_stream()
    latest_df = job.read().select("id", "version", "file_name", "n_files")
    assert_rows_equal(
        collect_rows(latest_df), [(1, 2, "b.osm.pbf", 2), (2, 1, "a.osm.pbf", 2)]
    )
    assert_rows_equal(
        collect_rows(job.quarantine.read()),
        [("c.osm.pbf", "the file ends inside a block")],
    )


def test_partial_download_is_imported_once_complete(spark, tmp_path):
    os.makedirs(tmp_path / "downloads")
    payload = pbf.encode([node(1, 0j)])
    for size, imported, quarantined in (
        (0, [], 1),
        (-2, [], 1),
        (None, [1], 0),
        (None, [1], 0),
    ):
        (tmp_path / "downloads/slow.osm.pbf").write_bytes(payload[:size])
        job = ExtractArrivals(spark, f"{tmp_path}/job", f"{tmp_path}/downloads")
        job.start().awaitTermination()
        assert (
            [row.n_files for row in job.read().collect()],
            job.quarantine.read().count(),
        ) == (imported, quarantined)


def test_uncommitted_batches_are_ignored_and_compaction_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    table.load(spark.range(6).selectExpr("id", "0 AS batch"))
    for batch in (1, 2, 3):
        table.commit(
            batch,
            spark.range(batch, 4).selectExpr("id", f"{batch} AS batch"),
            spark.range(3 + batch, 6),
        )
    assert (tmp_path / "snapshot-2/_SUCCESS").exists()
    assert_rows_equal(collect_rows(table.read()), [(0, 0), (1, 1), (2, 2), (3, 3)])
    assert_rows_equal(
        collect_rows(table.read(before=2)), [(0, 0), (1, 1), (2, 1), (3, 1)]
    )

    spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/batch-4")
    assert (
        table.last_batch() == 3
        and AppendTable(spark, str(tmp_path), "id bigint").next_batch() == 4
    )
    table.compact()
    assert_rows_equal(collect_rows(table.read()), [(0, 0), (1, 1), (2, 2), (3, 3)])
    assert not any("batch-" in file for file in table.read().inputFiles())


def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, many_partitions
):
    table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.load(spark.range(4000).selectExpr("id * id AS id", "id AS n"))
    files_before = set(table.read().inputFiles())
    updates_df = spark.sql("SELECT 2500L * 2500 AS id, -1L AS n")
    affected_files = set(table.matching(1, updates_df).inputFiles())
    assert (
        len(files_before) == 4
        and len(affected_files) == 1
        and collect_rows(table.matching(1, updates_df)) == [{"id": 2500**2, "n": 2500}]
    )

    table.merge(1, updates_df, -col("n"))
    table.compact()
    files_after = set(table.read().inputFiles())
    assert files_before - files_after == affected_files and all(
        "snapshot=1" in file for file in files_after - files_before
    )
    assert_rows_equal(
        collect_rows(table.read()),
        [(n * n, -1 if n == 2500 else n) for n in range(4000)],
    )


def test_skewed_key_spans_partitions_and_is_fully_replaced(
    spark, tmp_path, many_partitions
):
    table = UpsertTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    table.load(
        spark.range(3000).selectExpr("IF(id % 3 = 0, id, 1500) AS id", "id AS n")
    )
    updates_df = spark.sql("SELECT explode(array(-7L, 1500L, 9999L)) AS id, 0L AS n")
    assert (
        len(table.matching(1, updates_df.filter("id = 1500")).inputFiles()) > 2
        and table.matching(1, updates_df).count() == 2001
    )
    table.commit(1, updates_df)
    table.compact()
    assert_rows_equal(
        collect_rows(table.read()),
        [(-7, 0), (9999, 0), *((n, n * (n != 1500)) for n in range(0, 3000, 3))],
    )


def test_incremental_line_updates_match_full_rebuild(
    spark, data_dir, tmp_path, monkeypatch
):
    nodes_df, ways_df, changes_df = (
        read_table(spark, data_dir, name)
        for name in ("osm_nodes", "osm_ways", "osm_changes")
    )
    element_table = VersionedElementTable(spark, f"{tmp_path}/elements")
    element_table.load(nodes_df, ways_df)
    batches = [*reversed(split_by_arrival_time(changes_df, 2)), changes_df]
    inject_failure_after(monkeypatch, UpsertTable, "commit", 1)
    with pytest.raises(Stopped):
        element_table.apply(batches[0], 1)
    for batch_df in batches:
        element_table.apply(batch_df, 1)
    assert_rows_equal(
        collect_rows(element_table.read()),
        run_sql_query("apply_element_changes", data_dir),
    )

    merged_table = get_or_create_line_table(nodes_df, ways_df, f"{tmp_path}/merged")
    update_lines(merged_table, 1, element_table.read(), changes_df)
    rebuilt_table = get_or_create_line_table(
        *Elements.split(element_table.read())[:2], f"{tmp_path}/rebuilt"
    )
    assert_rows_equal(
        collect_rows(merged_table.read()),
        collect_rows(rebuilt_table.read()),
        tolerance=0,
    )


@pytest.fixture
def villages(tmp_path):
    """Write tables with three widely spaced roads, each with a crossing, and edits near two of them."""
    features = [
        row
        for n in range(3)
        for row in (
            road(n + 1, 9000j * n, 2000 + 9000j * n),
            zebra(n + 11, 500 + 9000j * n),
        )
    ]
    edits = [
        edit(1, 0, zebra(20, 1200)),
        edit(2, 90, {"fid": 12}, "delete"),
        edit(3, 95, {"fid": 3}),
        edit(4, -5, {"fid": 20}, "delete", 99),
    ]
    areas = [
        *(area(n, 9000j * n - 50j, 900 + 9000j * n + 50j) for n in range(3)),
        {"area_id": 9},
    ]
    return write_tables(
        tmp_path / "tables", features, feature_edits=edits, analysis_areas=areas
    )


def test_refresh_resumes_and_rewrites_only_changed_roads(
    spark, villages, tmp_path, monkeypatch
):
    def refresh():
        job = IncrementalResultStore(spark, f"{tmp_path}/job")
        job.load(Layers.read(spark, villages))
        job.apply(read_table(spark, villages, "feature_edits"))
        return job

    inject_failure_after(monkeypatch, UpsertTable, "merge", 2)
    with pytest.raises(Stopped):
        refresh()
    job = refresh()
    report_df = job.changes().select("fid", "change", "old_length_m", "new_length_m")
    assert_rows_equal(
        collect_rows(report_df),
        [
            (1, "stays", 400.0, 1100.0),
            (2, "removed", 400.0, None),
            (3, "stays", 400.0, 400.0),
        ],
    )
    assert_rows_equal(
        collect_rows(job.result.read()),
        collect_rows(Analysis(Layers.split(job.layers.features())).result()),
    )
    assert [
        [
            row.fid
            for row in spark.read.parquet(f"{tmp_path}/job/result/batch-{n}").collect()
        ]
        for n in (1, 2)
    ] == [[1], [2]]
    assert_rows_equal(
        collect_rows(job.quarantine.read().select("edit_id", "reason")),
        [(3, "upsert without geometry")],
    )


def test_resume_skips_completed_areas_and_rerun_replaces_only_selected_area(
    spark, villages, tmp_path, monkeypatch
):
    layers = Layers.read(spark, villages)
    areas_df = read_table(spark, villages, "analysis_areas")
    results = AreaResults(spark, f"{tmp_path}/job")
    inject_failure_after(monkeypatch, UpsertTable, "commit", 2)
    with pytest.raises(Stopped):
        results.resume(layers, areas_df, areas_per_wave=2)
    results.resume(layers, areas_df, areas_per_wave=2)
    assert sorted(row.area_id for row in results.finished.read().collect()) == [0, 1, 2]
    assert_rows_equal(
        collect_rows(results.read().select("area_id", "fid", "id")),
        [(0, 1, 1), (1, 2, 1), (2, 3, 1)],
    )
    assert_rows_equal(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/job/quarantine").select("area_id", "reason")
        ),
        [(9, "a corner is missing")],
    )

    results.rerun(
        layers._replace(points=layers.points.limit(0)), areas_df.filter("area_id = 1")
    )
    assert_rows_equal(
        collect_rows(results.read().select("area_id", "fid")), [(0, 1), (2, 3)]
    )


def test_area_results_update_when_areas_rules_or_layers_change(
    spark, villages, tmp_path
):
    layers = Layers.read(spark, villages)
    areas_df = read_table(spark, villages, "analysis_areas")

    def compute_lengths(layers, areas_df, **rule_overrides):
        results = AreaResults(
            spark, f"{tmp_path}/job", replace(DEFAULT_RULES, **rule_overrides)
        )
        results.resume(layers, areas_df)
        return collect_rows(results.read().select("area_id", "length_m"))

    assert_rows_equal(
        compute_lengths(layers, areas_df), [(0, 400.0), (1, 400.0), (2, 400.0)]
    )
    edited_areas_df = areas_df.filter("area_id != 1").withColumn(
        "max_lat", expr("IF(area_id = 2, NULL, max_lat)")
    )
    assert_rows_equal(compute_lengths(layers, edited_areas_df), [(0, 400.0)])
    assert_rows_equal(
        compute_lengths(layers, areas_df, social_radius_m=200),
        [(0, 700.0), (1, 700.0), (2, 700.0)],
    )
    edited_layers = layers._replace(points=layers.points.filter("fid != 11"))
    assert_rows_equal(
        compute_lengths(edited_layers, areas_df, social_radius_m=200),
        [(1, 700.0), (2, 700.0)],
    )


def test_build_map_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    nodes = [node(1, 0j), node(2, 2000 + 0j), node(3, 1000 + 0j, amenity="school")]
    (tmp_path / "town.osm.pbf").write_bytes(
        pbf.encode(nodes, [way(5, [1, 2], highway="tertiary", maxspeed="50")])
    )
    inject_failure_after(monkeypatch, publishing, "publish_roads", 1)
    with pytest.raises(publishing.StageFailed, match="publish"):
        publishing.build_map(spark, str(tmp_path), f"{tmp_path}/out")
    for completed_stage in ("import_folder", "run_analysis"):
        monkeypatch.setattr(
            publishing,
            completed_stage,
            lambda *_: pytest.fail("a finished stage ran again"),
        )
    publishing.build_map(spark, str(tmp_path), f"{tmp_path}/out")
    assert [
        row.osm_id
        for row in publishing.read_published_eligible(
            spark, f"{tmp_path}/out/map/eligible"
        ).collect()
    ] == [5]
    (roads_file,) = (tmp_path / "out/map/roads").glob("*.json")
    assert roads_file.read_text() == '{"type":"FeatureCollection","features":[]}\n'


def test_build_map_reruns_analysis_when_rules_change(spark, tmp_path, monkeypatch):
    nodes = [node(1, 0j), node(2, 2000 + 0j), node(3, 1000 + 0j, amenity="school")]
    (tmp_path / "town.osm.pbf").write_bytes(
        pbf.encode(nodes, [way(5, [1, 2], highway="tertiary", maxspeed="50")])
    )
    inject_failure_after(monkeypatch, publishing, "publish_roads", 1)
    with pytest.raises(publishing.StageFailed, match="publish"):
        publishing.build_map(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        publishing, "import_folder", lambda *_: pytest.fail("the import ran again")
    )
    publishing.build_map(
        spark,
        str(tmp_path),
        f"{tmp_path}/out",
        replace(DEFAULT_RULES, social_radius_m=200),
    )
    assert spark.read.parquet(
        f"{tmp_path}/out/result"
    ).first().length_m == pytest.approx(700, abs=0.1)

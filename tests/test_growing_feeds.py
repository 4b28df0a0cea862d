"""Test rerunning incremental jobs in the same output directory after new feed records arrive."""

import pytest

from roadzones.plans.element_updates import (
    VersionedElementTable,
    apply_element_changes,
    rebuild_changed_lines,
    get_or_create_line_table,
)
from roadzones.plans.refreshing import IncrementalResultStore, refresh_eligible_segments
from roadzones.sources.tables import Elements
from roadzones.sources.upserts import AppendTable
from tests.support.builders import change, edit, node, road, way, write_tables, zebra
from tests.support.compare import assert_rows_equal, collect_rows
from tests.test_resuming import Stopped, inject_failure_after

FEATURES = [
    road(1, 0, 2000),
    zebra(11, 500),
    road(2, 9000j, 2000 + 9000j),
    road(3, 20_000j, 2000 + 20_000j),
]
ELEMENTS = {
    "osm_nodes": [node(n, 100 * n + 0j) for n in range(1, 5)],
    "osm_ways": [way(n, [n, n + 1], highway="primary") for n in range(1, 4)],
}

# Each feed has three batches. Some rows in later batches have receive times before or between those of earlier rows.
EDITS = [
    [edit(1, 10, zebra(12, 500 + 9000j))],
    [edit(2, 0, {"fid": 11}, "delete"), edit(3, 90, zebra(13, 1200 + 9000j))],
    [edit(4, 40, zebra(14, 20_000j)), edit(1, 10, zebra(12, 500 + 9000j))],
]
CHANGES = [
    [
        change(1, 10, node(1, 50 + 0j, version=2)),
        change(2, 20, node(4, 450 + 0j, version=2)),
    ],
    [
        change(3, 0, way(2, None, version=2), "delete"),
        change(4, 90, node(5, 600 + 0j), "create"),
    ],
    [
        change(5, 15, way(4, [4, 5], highway="primary"), "create"),
        change(6, 99, node(1, 100 + 0j, version=3)),
    ],
]


@pytest.fixture
def grown_and_fresh(spark, tmp_path, monkeypatch):
    """Run a query over three batches, failing the second, and check that it matches a fresh run and is idempotent."""

    def run(query, feed_table, batches, *features, **tables):
        def run_batches(num_batches, output_dir):
            rows = [row for batch in batches[:num_batches] for row in batch]
            data_dir = write_tables(
                tmp_path / f"tables-{num_batches}",
                features,
                **tables,
                **{feed_table: rows},
            )
            return collect_rows(query(spark, data_dir, f"{tmp_path}/{output_dir}"))

        run_batches(1, "grown")
        inject_failure_after(monkeypatch, AppendTable, "append", 1)
        with pytest.raises(Stopped):
            run_batches(2, "grown")
        incremental_rows = run_batches(3, "grown")
        assert_rows_equal(incremental_rows, run_batches(3, "fresh"))
        assert_rows_equal(incremental_rows, run_batches(3, "grown"))
        return incremental_rows, [f"{tmp_path}/grown", f"{tmp_path}/fresh"]

    return run


def test_incremental_refresh_matches_fresh_run(spark, grown_and_fresh):
    rows, output_dirs = grown_and_fresh(
        refresh_eligible_segments, "feature_edits", EDITS, *FEATURES
    )
    expected = [(1, "removed", None), (2, "added", 1100.0), (3, "added", 200.0)]
    assert_rows_equal(
        [(row["fid"], row["change"], row["new_length_m"]) for row in rows], expected
    )
    stores = [IncrementalResultStore(spark, output_dir) for output_dir in output_dirs]
    assert_rows_equal(*(collect_rows(store.result.read()) for store in stores))
    assert_rows_equal(*(collect_rows(store.layers.features()) for store in stores))


def test_incremental_element_changes_match_fresh_run(spark, grown_and_fresh):
    rows, output_dirs = grown_and_fresh(
        apply_element_changes, "osm_changes", CHANGES, **ELEMENTS
    )
    node_change_ids = {1: 6, 2: None, 3: None, 4: 2, 5: 4}
    way_change_ids = {1: None, 3: None, 4: 5}
    expected = [
        (element_type, *entry)
        for element_type, change_ids in (
            ("node", node_change_ids),
            ("way", way_change_ids),
        )
        for entry in change_ids.items()
    ]
    assert_rows_equal(
        [(row["element_type"], row["id"], row["change_id"]) for row in rows], expected
    )
    assert_rows_equal(
        *(
            collect_rows(VersionedElementTable(spark, output_dir).table.read())
            for output_dir in output_dirs
        )
    )


def test_incremental_line_rebuild_matches_fresh_run(spark, grown_and_fresh, tmp_path):
    rows, output_dirs = grown_and_fresh(
        rebuild_changed_lines, "osm_changes", CHANGES, **ELEMENTS
    )
    expected = [(2, "removed", None), (3, "modified", 150.0), (4, "added", 150.0)]
    assert_rows_equal(
        [(row["osm_id"], row["change"], row["new_length_m"]) for row in rows],
        expected,
        tolerance=0.05,
    )
    nodes, ways, _ = Elements.read(spark, f"{tmp_path}/tables-3")
    assert_rows_equal(
        *(
            collect_rows(
                get_or_create_line_table(nodes, ways, f"{output_dir}/lines").read()
            )
            for output_dir in output_dirs
        )
    )

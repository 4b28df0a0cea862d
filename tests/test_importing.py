from collections import Counter, defaultdict

import pytest

from roadzones.plans import (
    element_profiles,
    element_updates,
    elements,
    importing,
    publishing,
)
from roadzones.streaming.arrivals import stream_extract_arrivals
from tests.support import pbf, plane
from tests.support.builders import TAG_COLUMNS, node, read_rows, way
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.elements import Extract, get_latest_versions
from tests.support.projection import to_metres
from tests.support.sql import run_sql_query
from tests.support.world import Feature, ReferenceDataset


@pytest.fixture(scope="module")
def files(data_dir):
    return {
        row["file_name"]: row["file_bytes"]
        for row in read_rows(data_dir, "extract_files")
    }


@pytest.fixture(scope="module")
def sound(files):
    decoded = {
        name: pbf.decode(content)
        for name, content in files.items()
        if name.endswith(".osm.pbf")
    }
    return {name: result for name, result in decoded.items() if result}


@pytest.fixture(scope="module")
def imported(sound):
    extract = Extract.of(
        [element for _, file_elements in sound.values() for element in file_elements]
    )
    return ReferenceDataset([Feature(row) for row in extract.layer_rows()])


def test_decoding_returns_all_elements_from_valid_files(run, sound):
    expected = [
        (name, *element.values())
        for name, (_, file_elements) in sound.items()
        for element in file_elements
    ]
    assert_rows_equal(run(importing.decode_extract_files), expected, tolerance=1e-12)


def test_audit_describes_every_file(run, files, sound):
    def describe(name):
        if name not in sound:
            return (
                "damaged" if name.endswith(".osm.pbf") else "ignored",
                len(files[name]),
                *[None] * 10,
            )
        n_blocks, file_elements = sound[name]
        extract = Extract.of(file_elements)
        n_incomplete_ways = sum(
            not set(way["refs"]) <= set(extract.nodes) for way in extract.ways.values()
        )
        extent = (
            agg_func((n[axis] for n in extract.nodes.values()), default=None)
            for agg_func in (min, max)
            for axis in ("lon", "lat")
        )
        counts = (
            n_blocks,
            len(extract.nodes),
            len(extract.ways),
            len(extract.relations),
            n_incomplete_ways,
        )
        return (
            "ok",
            len(files[name]),
            *counts,
            *extent,
            max((e["changed_at"] for e in file_elements), default=None),
        )

    assert_rows_equal(
        run(importing.audit_extract_files),
        [(name, *describe(name)) for name in files],
        tolerance=1e-12,
    )


def test_import_writes_all_four_layers(run, imported):
    expected = [
        (
            layer,
            f.row["osm_id"],
            *(f.row[key] for key in TAG_COLUMNS),
            len(f.rings),
            *f.stored_box,
        )
        for f in imported.features
        for layer in [f.layer] + ["roads"] * f.is_context
    ]
    assert_rows_equal(run(importing.import_extract_files), expected)


def test_published_map_matches_import_and_analysis(run, imported):
    rows = run(publishing.extracts_to_published_map)
    context_roads = [
        ("roads", f.row["osm_id"], f.name, f.highway, None, f.length)
        for f in imported.features
        if f.is_context
    ]
    assert_rows_equal(
        [row for row in rows if row["layer"] == "roads"], context_roads, tolerance=0.01
    )
    lengths = {
        row["osm_id"]: row["length_m"] for row in rows if row["layer"] == "eligible"
    }
    lower_bounds, upper_bounds = (
        {r.row["osm_id"]: plane.total(p) for r, p in bound.kept.items()}
        for bound in imported.bounds
    )
    assert set(lower_bounds) <= set(lengths) <= set(upper_bounds)
    assert all(
        lower_bounds.get(key, 0) - 0.01 <= length <= upper_bounds[key] + 0.01
        for key, length in lengths.items()
    )


def test_streaming_extracts_keeps_latest_versions(run, sound):
    versions_by_key = defaultdict(list)
    for name, (_, file_elements) in sound.items():
        for element in file_elements:
            versions_by_key[element["element_type"], element["id"]].append(
                (-element["version"], name, element)
            )
    latest = (
        (key, *min(versions)[1:], len(versions))
        for key, versions in versions_by_key.items()
    )
    expected = [
        (
            *key,
            e["version"],
            name,
            e["changed_at"],
            len(e["tags"]),
            e["lon"],
            e["lat"],
            n,
        )
        for key, name, e, n in latest
    ]
    assert_rows_equal(run(stream_extract_arrivals), expected, tolerance=1e-12)


def test_import_fails_without_extract_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no map here")
    with pytest.raises(FileNotFoundError, match="holds no extract"):
        importing.import_folder(spark, str(tmp_path), str(tmp_path / "out"))


def test_reimport_overwrites_layers_and_quarantines_corrupt_files(spark, tmp_path):
    extract = pbf.encode(
        [node(1, 0j, amenity="school"), node(2, 90j)], [way(1, [1, 2], highway="trunk")]
    )
    (tmp_path / "a.osm.pbf").write_bytes(extract)
    first = importing.import_folder(spark, str(tmp_path), f"{tmp_path}/out")
    assert {name: layer.count() for name, layer in first.items()} == {
        "point": 1,
        "line": 1,
        "polygon": 0,
        "roads": 1,
    }

    # Truncate the file to simulate an incomplete download.
    (tmp_path / "a.osm.pbf").write_bytes(extract[:-1])
    second = importing.import_folder(spark, str(tmp_path), f"{tmp_path}/out")
    assert all(layer.isEmpty() for layer in second.values())
    quarantined = collect_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"))
    assert quarantined == [
        {"file_name": "a.osm.pbf", "reason": "the file ends inside a block"}
    ]


def test_relations_are_assembled_into_polygons_with_nested_rings(run, data_dir):
    extract = Extract(
        *(
            read_rows(data_dir, f"osm_{element_type}")
            for element_type in ("nodes", "ways", "relations")
        )
    )
    expected = []
    for relation in extract.area_relations():
        status, polygons = extract.assemble(relation)
        areas = [
            [abs(plane.area_of(to_metres(ring))) for ring in rings]
            for rings in polygons or []
        ]
        totals = (
            len(areas),
            sum(len(a) - 1 for a in areas),
            sum(a[0] - sum(a[1:]) for a in areas),
        )
        expected.append(
            (
                -relation["id"],
                relation["tags"].get("name"),
                status,
                *(totals if polygons else [None] * 3),
            )
        )
    assert (-1, "Nested", "ok", 2, 2) in [row[:5] for row in expected]
    assert_rows_equal(
        run(elements.assemble_relation_polygons), expected, tolerance=0.01
    )


def test_approx_tag_profile_is_within_error_bounds(run, data_dir):
    tag_counts = defaultdict(Counter)
    for element_type in ("node", "way", "relation"):
        for element in get_latest_versions(
            read_rows(data_dir, f"osm_{element_type}s")
        ).values():
            for key, value in element["tags"].items():
                tag_counts[element_type, key][value] += 1
    rows = run(element_profiles.approx_tag_profile)
    assert_rows_equal(
        [list(row.values())[:3] for row in rows],
        [(*key, value_counts.total()) for key, value_counts in tag_counts.items()],
    )
    for row in rows:
        value_counts = tag_counts[row["element_type"], row["tag_key"]]
        assert abs(row["n_values"] - len(value_counts)) <= max(
            2, 0.05 * len(value_counts)
        )
        assert value_counts[row["top_value"]] >= max(
            1, max(value_counts.values()) - 0.01 * row["n_uses"]
        )
        assert (
            abs(row["top_uses"] - value_counts[row["top_value"]])
            <= 0.01 * row["n_uses"]
        )


def test_changed_lines_match_full_rebuild_diff(run, data_dir):
    before = Extract(
        read_rows(data_dir, "osm_nodes"), read_rows(data_dir, "osm_ways")
    ).lines()
    after = Extract.of(run_sql_query("apply_element_changes", data_dir)).lines()
    expected = []
    for osm_id in before.keys() | after.keys():
        old, new = before.get(osm_id), after.get(osm_id)
        lengths = [
            line and plane.polyline_length(to_metres(line[1])) for line in (old, new)
        ]
        if not (old and new):
            expected.append(
                (osm_id, "added" if new else "removed", None, None, *lengths)
            )
        elif any(change_flags := (list(old[1]) != list(new[1]), old[0] != new[0])):
            expected.append((osm_id, "modified", *change_flags, *lengths))
    assert_rows_equal(run(element_updates.rebuild_changed_lines), expected)

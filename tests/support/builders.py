"""Builders for test rows and tables. Positions are complex numbers (x + yj), in metres from ORIGIN."""

import os
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.projection import from_metres, to_degrees

ORIGIN = 450_000 + 5_840_000j
START = datetime(2025, 1, 10, tzinfo=UTC)
TAG_COLUMNS = ("name", "highway", "amenity", "leisure", "building")
LAYERS = {"Point": "map_points", "LineString": "map_lines", "Polygon": "map_polygons"}

_TEXT = pa.string()
_LONG = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TAG_FIELDS = {"tags": pa.map_(_TEXT, _TEXT)}
_VERSIONED_FIELDS = {
    **_TAG_FIELDS,
    "version": pa.int32(),
    "changed_at": _TIME,
    "user_id": _LONG,
}
_GEOM_TYPE = pa.struct(
    {
        "kind": _TEXT,
        "srid": pa.int32(),
        "rings": pa.list_(pa.list_(pa.struct({"x": _REAL, "y": _REAL}))),
    }
)
_FEATURE_FIELDS = {
    "fid": _LONG,
    "osm_id": _LONG,
    **dict.fromkeys(TAG_COLUMNS, _TEXT),
    **_TAG_FIELDS,
    "geom": _GEOM_TYPE,
}
_NODE_FIELDS = {"id": _LONG, "lon": _REAL, "lat": _REAL, **_VERSIONED_FIELDS}
_REF_FIELDS = {"refs": pa.list_(_LONG)}
_CDC_FIELDS = {"op": _TEXT, "received_at": _TIME}
SCHEMAS = {
    **dict.fromkeys([*LAYERS.values(), "avenue_lines"], _FEATURE_FIELDS),
    "osm_nodes": _NODE_FIELDS,
    "osm_ways": {"id": _LONG, **_REF_FIELDS, **_VERSIONED_FIELDS},
    "osm_relations": {
        "id": _LONG,
        "members": pa.list_(pa.struct({"type": _TEXT, "ref": _LONG, "role": _TEXT})),
        **_VERSIONED_FIELDS,
    },
    "osm_changes": {
        "change_id": _LONG,
        "element_type": _TEXT,
        **_NODE_FIELDS,
        **_REF_FIELDS,
        **_CDC_FIELDS,
    },
    "feature_edits": {
        "edit_id": _LONG,
        "edited_at": _TIME,
        "user_id": _LONG,
        **_CDC_FIELDS,
        **_FEATURE_FIELDS,
    },
    "analysis_areas": {
        "area_id": _LONG,
        "area_name": _TEXT,
        **dict.fromkeys(("min_lon", "min_lat", "max_lon", "max_lat"), _REAL),
    },
    "scenario_rules": {
        "rule_id": _LONG,
        "scenario": _TEXT,
        "tag_key": _TEXT,
        "tag_value": _TEXT,
        "radius_m": _REAL,
    },
    "extract_files": {
        "file_name": _TEXT,
        "received_at": _TIME,
        "file_bytes": pa.binary(),
    },
}


def to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist(maps_as_pydicts="strict")


def write_tables(folder, features=(), on_top_of=None, **tables):
    """Write all input tables as Parquet. Unspecified tables are empty, or copied from ``on_top_of`` if given."""
    os.makedirs(folder, exist_ok=True)
    tables |= {
        name: [row for row in features if row["geom"]["kind"] == kind]
        for kind, name in LAYERS.items()
    }
    for name in SCHEMAS:
        rows = [
            *(read_rows(on_top_of, name) if on_top_of else []),
            *tables.get(name, []),
        ]
        pq.write_table(to_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


@cache
def stored(position):
    return complex(from_metres(ORIGIN + position))


def feature(fid, kind, rings, osm_id=None, **tags):
    columns = {key: tags.pop(key, None) for key in TAG_COLUMNS}
    vertices = [
        [{"x": stored(v).real, "y": stored(v).imag} for v in ring] for ring in rings
    ]
    tags = {key: value for key, value in tags.items() if value is not None}
    geom = {"kind": kind, "srid": 3857, "rings": vertices}
    return {
        "fid": fid,
        "osm_id": osm_id or fid,
        **columns,
        "tags": tags or None,
        "geom": geom,
    }


def point(fid, position, **tags):
    return feature(fid, "Point", [[position]], **tags)


def zebra(fid, position):
    return point(fid, position, highway="crossing", crossing="zebra")


def road(fid, *vertices, highway="primary", maxspeed="50", **tags):
    return feature(
        fid, "LineString", [vertices], highway=highway, maxspeed=maxspeed, **tags
    )


def polygon(fid, *rings, **tags):
    return feature(fid, "Polygon", [[*ring, ring[0]] for ring in rings], **tags)


def rectangle(min_corner, max_corner):
    return [
        min_corner,
        complex(max_corner.real, min_corner.imag),
        max_corner,
        complex(min_corner.real, max_corner.imag),
    ]


def area(area_id, min_corner, max_corner):
    min_corner = to_degrees(stored(min_corner))
    max_corner = to_degrees(stored(max_corner))
    return {
        "area_id": area_id,
        "min_lon": min_corner.real,
        "min_lat": min_corner.imag,
        "max_lon": max_corner.real,
        "max_lat": max_corner.imag,
    }


def minutes(count):
    return START + timedelta(minutes=count)


def edit(edit_id, minute, feature_row, op="upsert", arrives=None):
    received_at = minutes(minute if arrives is None else arrives)
    return {
        **feature_row,
        "edit_id": edit_id,
        "op": op,
        "edited_at": minutes(minute),
        "received_at": received_at,
    }


def _build_element(element_id, version, tags):
    return {
        "id": element_id,
        "version": version,
        "changed_at": minutes(version),
        "user_id": 7,
        "tags": tags or None,
    }


def node(node_id, position, version=1, **tags):
    degrees = to_degrees(stored(position))
    return {
        **_build_element(node_id, version, tags),
        "lon": round(degrees.real, 7),
        "lat": round(degrees.imag, 7),
    }


def way(way_id, refs, version=1, **tags):
    return {**_build_element(way_id, version, tags), "refs": refs}


def relation(relation_id, way_ids, version=1, **tags):
    members = [{"type": "way", "ref": ref, "role": ""} for ref in way_ids]
    return {
        **_build_element(relation_id, version, {"type": "multipolygon", **tags}),
        "members": members,
    }


def change(change_id, minute, element, op="modify", **overrides):
    element_type = "way" if "refs" in element else "node"
    timestamps = {"changed_at": minutes(minute), "received_at": minutes(minute)}
    return {
        **element,
        "change_id": change_id,
        "element_type": element_type,
        "op": op,
        **timestamps,
        **overrides,
    }

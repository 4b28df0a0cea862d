"""Compute the outline of a union of buffers without collecting the union into a single task.

Capsules are shuffled to the tiles they intersect, and each tile traces its own part of the outline.
A dense tile is first salted across several tasks, each of which prunes the capsules that are
redundant within its bucket, until the tile is small enough. If most capsules contribute to the
outline, the tile is split into quadrants instead.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, pmod, xxhash64

from roadzones.functions import batches
from roadzones.functions import geometry as g
from roadzones.operators.carving import CapsuleUnion
from roadzones.operators.grid import point_cell_key, explode_edge_cells
from roadzones.operators.overlay import clip_to_zones, hatch_polygons
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    with_derived_columns,
    columns_except,
    prevent_inlining,
    shape_edges,
)
from roadzones.runtime import materialize, stage

MAX_CAPSULES_PER_TILE = 20_000

# A cell is dense if the shapes starting in it exceed this vertex count, far more than adjacent buildings could have.
CROWD_VERTICES = 4_000
_DENSITY_CELL_M = 128.0

_CHUNK_ROWS = 2_500
_ROWS_PER_PARTITION = 1_000_000
_SHAPES_PER_CHUNK = 500
_THINNING_TILE_M = 512.0
_CAPSULES_AFTER_THINNING = 1_500
_SAMPLES_PER_FULL_TILE = 400
_SMALLEST_TILE_M = 1.0


class DissolveResult(NamedTuple):
    """The outline of a dissolved union and the overlap links between its owners.

    ``outline`` holds paths (``vertices``) with the union on their left, each with an adjacent ``owner``.
    A path is a closed ring, or ends at a tile border where another begins. Summing ``area_m2`` over
    a region's paths gives its area. ``links`` holds a subset of the overlapping ``owner, partner``
    pairs that is sufficient to preserve connectivity.
    """

    outline: DataFrame
    links: DataFrame


def _carve(
    table: pa.Table, keys: Sequence[str], tile_size: float
) -> tuple[CapsuleUnion, np.ndarray]:
    tile_origin = batches.positions(table, "cell_x", "cell_y") * tile_size
    capsule_union = CapsuleUnion(
        batches.assign_group_ids(table, keys),
        batches.positions(table, "x1", "y1") - tile_origin,
        batches.positions(table, "x2", "y2") - tile_origin,
        batches.column(table, "radius"),
        batches.column(table, "seed"),
        tile_size,
    )
    return capsule_union, tile_origin


def _signed_path_areas(vertices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    path, n = batches.repeat_indices(sizes)
    prev_vertices = np.roll(vertices, 1)
    return np.bincount(
        path,
        (n > 0) * (vertices + prev_vertices).real * (vertices - prev_vertices).imag / 2,
    )


def _append_link_rows(
    rows: pa.Table, capsules: pa.Table, capsule_union: CapsuleUnion
) -> list[pa.RecordBatch]:
    owners = batches.column(capsules, "owner")
    owner, root = batches.find_component_roots(
        *(owners[side] for side in capsule_union.overlaps)
    )
    links = pa.table({"owner": owner, "partner": root}).filter(owner != root)
    return pa.concat_tables([rows, links], promote_options="default").to_batches()


def _prune_tile_capsules(
    rows: Iterator[pa.RecordBatch], keys: list[str], tile_size: float
) -> Iterator[pa.RecordBatch]:
    for table in batches.rechunk_batches(rows, _CHUNK_ROWS, keys):
        capsule_union, _ = _carve(table, keys, tile_size)
        yield from _append_link_rows(
            table.take(capsule_union.needed), table, capsule_union
        )


def _trace_tile_outlines(
    rows: Iterator[pa.RecordBatch], keys: list[str], tile_size: float, outside: bool
) -> Iterator[pa.RecordBatch]:
    for table in batches.rechunk_batches(rows, _CHUNK_ROWS, keys):
        capsule_union, tile_origin = _carve(table, keys, tile_size)
        row, sizes, vertices = capsule_union.paths(outside)
        vertices = vertices + np.repeat(tile_origin[row], sizes)
        paths = (
            table.select([*keys, "owner"])
            .take(row)
            .append_column("vertices", batches.to_rings(vertices, sizes))
        )
        paths = paths.append_column(
            "area_m2", pa.array(_signed_path_areas(vertices, sizes), pa.float64())
        )
        yield from _append_link_rows(paths, table, capsule_union)


def _repartition_by_keys(tiled: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition and sort by ``keys``. The compute cost per byte is high, so partitions are sized by row count."""
    parallelism = tiled.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(parallelism, rows), rows // _ROWS_PER_PARTITION, 1)
    return tiled.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _build_output_schema(df: DataFrame, *extra_fields: str) -> str:
    return ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in df.dtypes),
            *extra_fields,
            "partner bigint",
        ]
    )


def _assign_tiles(
    capsules: DataFrame, tile_size: float, by: Sequence[str]
) -> DataFrame:
    owner = "owner" if "owner" in capsules.columns else "0L"
    seed = f"pmod(xxhash64({owner}, x1, y1, x2, y2), {2**52}) / {2**52}"
    seeded = capsules.selectExpr(
        *by, f"{owner} AS owner", *EDGE_COLUMNS, "radius", f"{seed} AS seed"
    )
    return explode_edge_cells(seeded, tile_size, "radius")


class _PrunedTiles(NamedTuple):
    """Capsules in tiles within the size limit (``fit``) or above it (``overfull``), and the ``passes`` with links."""

    fit: DataFrame
    overfull: DataFrame | None
    rows_before: int
    passes: list[DataFrame]


def _prune_dense_tiles(
    tiled: DataFrame,
    tile_counts: DataFrame,
    tile_keys: list[str],
    tile_size: float,
    max_per_tile: float,
) -> _PrunedTiles:
    """Prune tiles whose ``count`` in ``tile_counts`` exceeds ``max_per_tile``. The counts may be estimates."""
    within_limit = []
    passes = []
    total_rows = 0
    prev_max_count = math.inf
    while True:
        row_count, max_count = (
            int(value or 0)
            for value in tile_counts.agg(F.sum("count"), F.max("count")).first()
        )
        total_rows = max(total_rows, row_count)
        if max_count <= max_per_tile:
            return _PrunedTiles(
                reduce(DataFrame.unionByName, within_limit, tiled),
                None,
                total_rows,
                passes,
            )
        dense_tiles = stage(tile_counts.filter(col("count") > max_per_tile))
        within_limit.append(tiled.join(dense_tiles, tile_keys, "left_anti"))
        # Pruning is no longer worthwhile once nearly every remaining capsule contributes to the outline.
        if max_count > 0.75 * prev_max_count:
            overfull = tiled.join(dense_tiles, tile_keys, "left_semi")
            return _PrunedTiles(
                reduce(DataFrame.unionByName, within_limit),
                overfull,
                total_rows,
                passes,
            )
        salt = pmod(xxhash64("seed"), ceil(col("count") / max_per_tile))
        salted = (
            tiled.join(dense_tiles, tile_keys)
            .withColumn("share", salt)
            .drop("count")
            .distinct()
        )
        prune = partial(
            _prune_tile_capsules, keys=[*tile_keys, "share"], tile_size=tile_size
        )
        passes.append(
            materialize(
                _repartition_by_keys(
                    salted, [*tile_keys, "share"], row_count
                ).mapInArrow(prune, _build_output_schema(salted))
            )
        )
        tiled = passes[-1].filter("partner IS NULL").drop("share", "partner")
        prev_max_count = max_count
        tile_counts = tiled.groupBy(*tile_keys).count()


def _quartered(tiled: DataFrame, tile_size: float) -> DataFrame:
    """Split each tile into quadrants and assign its capsules to the quadrants they intersect."""
    quadrants = explode_edge_cells(
        tiled.withColumnsRenamed({"cell_x": "_x", "cell_y": "_y"}),
        tile_size / 2,
        "radius",
    )
    return stage(
        quadrants.filter(
            "shiftright(cell_x, 1) = _x AND shiftright(cell_y, 1) = _y"
        ).select(*tiled.columns)
    )


def dissolve_zones(
    capsules: DataFrame,
    tile_size: float,
    by: Sequence[str] = (),
    outside: bool = False,
    max_per_tile: int = MAX_CAPSULES_PER_TILE,
) -> DissolveResult:
    """Compute the union of capsules for each ``by`` group. The bigint ``owner`` column is optional.

    Outline corners are exact. Arcs between them are approximated by chords, or tangents if ``outside``,
    with an error of at most 0.12% of the radius. ``capsules`` is read twice, once for sampling.
    """
    tile_keys = [*by, "cell_x", "cell_y"]
    sample_fraction = min(1.0, _SAMPLES_PER_FULL_TILE / max_per_tile)
    tiled, passes, traces = _assign_tiles(capsules, tile_size, by), [], []
    sample = _assign_tiles(capsules.sample(sample_fraction, seed=0), tile_size, by)
    tile_counts = sample.groupBy(*tile_keys).agg(
        (count("*") / sample_fraction).alias("count")
    )
    while True:
        # Tiles at the minimum size are traced regardless of their capsule count.
        limit = max_per_tile if tile_size > _SMALLEST_TILE_M else math.inf
        pruned = _prune_dense_tiles(tiled, tile_counts, tile_keys, tile_size, limit)
        trace = partial(
            _trace_tile_outlines, keys=tile_keys, tile_size=tile_size, outside=outside
        )
        schema = _build_output_schema(
            tiled.select(*tile_keys, "owner"),
            f"vertices {g.RING_TYPE}",
            "area_m2 double",
        )
        deduplicated = (
            _repartition_by_keys(pruned.fit, tile_keys, pruned.rows_before)
            .distinct()
            .sortWithinPartitions(*tile_keys)
        )
        traces.append(materialize(deduplicated.mapInArrow(trace, schema)))
        passes += pruned.passes
        if pruned.overfull is None:
            break
        tiled = _quartered(pruned.overfull, tile_size)
        tile_size = tile_size / 2
        tile_counts = tiled.groupBy(*tile_keys).count()

    links = (
        df.filter("partner IS NOT NULL").select("owner", "partner")
        for df in [*passes, *traces]
    )
    outline = (
        reduce(DataFrame.union, traces)
        .filter("partner IS NULL")
        .select(*by, "owner", "vertices", "area_m2")
    )
    return DissolveResult(outline, reduce(DataFrame.union, links))


def split_zones_by_density(
    zones: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Return the zones in sparse cells and those in dense cells. The latter is None if no cell is dense."""
    cell_keys = ["_home", *by]
    with_cell = with_derived_columns(
        zones,
        _home=point_cell_key(
            "rings[0][0].x", "rings[0][0].y", g.double(_DENSITY_CELL_M)
        ),
    )
    vertex_counts = with_cell.groupBy(*cell_keys).agg(
        expr("sum(size(flatten(rings))) AS vertices")
    )
    dense_cells = vertex_counts.filter(col("vertices") > CROWD_VERTICES).select(
        *cell_keys
    )
    if dense_cells.isEmpty():
        return zones, None
    dense_cells = stage(dense_cells)
    sparse, dense = (
        with_cell.join(dense_cells, cell_keys, how).select(*zones.columns)
        for how in ("left_anti", "left_semi")
    )
    return sparse, materialize(dense)


def prune_redundant_zones(zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a reduced set of zones covering the same area per ``by`` group. Other attributes are dropped.

    When only the union matters, this avoids joining every road to every zone in a dense area.
    """
    zones = zones.select(*by, "radius", "rings", "filled")
    tile_keys = [*by, "cell_x", "cell_y"]
    tiled = _assign_tiles(shape_edges(zones), _THINNING_TILE_M, by)
    tile_counts = tiled.groupBy(*tile_keys).count()
    within_limit, overfull, *_ = _prune_dense_tiles(
        tiled, tile_counts, tile_keys, _THINNING_TILE_M, _CAPSULES_AFTER_THINNING
    )
    remaining = within_limit if overfull is None else within_limit.unionByName(overfull)
    rings = f"array(array({g.point('x1', 'y1')}, {g.point('x2', 'y2')}))"
    edges = (
        remaining.select(*by, "radius", *EDGE_COLUMNS)
        .distinct()
        .selectExpr(*by, "radius", rings, "false")
    )
    return materialize(zones.filter("filled").union(edges))


def clip_to_union(lines: DataFrame, zones: DataFrame, by: Sequence[str]) -> DataFrame:
    """Clip lines like ``clip_to_zones``, for when only the union of each ``by`` group's zones matters."""
    sparse, dense = split_zones_by_density(
        zones.select(*by, "radius", "rings", "filled"), by
    )
    return clip_to_zones(
        lines,
        sparse if dense is None else sparse.union(prune_redundant_zones(dense, by)),
    )


def _buffer_shapes(shapes: pa.ListArray, radii: np.ndarray) -> pa.StructArray:
    vertices, sizes = batches.from_rings(shapes.flatten())
    shape_of_ring, ring_no = batches.repeat_indices(shapes.value_lengths().to_numpy())
    ring_offsets = np.cumsum(sizes) - sizes
    origin = vertices[ring_offsets[ring_no == 0]]
    ring, n = batches.repeat_indices(np.maximum(sizes - 1, 1))
    shape = shape_of_ring[ring]
    start = vertices[ring_offsets[ring] + n] - origin[shape]
    end = (
        vertices[ring_offsets[ring] + np.minimum(n + 1, sizes[ring] - 1)]
        - origin[shape]
    )
    row, counts, outline = CapsuleUnion(
        shape, start, end, radii[shape], (n * np.pi + ring_no[ring] * np.e) % 1
    ).paths()
    rings = batches.to_rings(outline + np.repeat(origin[shape[row]], counts), counts)
    areas = _signed_path_areas(outline, counts)
    sorted_rings = batches.to_list_array(
        rings.take(np.lexsort((-areas, shape[row]))), np.bincount(shape[row])
    )
    return pa.StructArray.from_arrays(
        [np.bincount(shape[row], areas), sorted_rings], ["area_m2", "rings"]
    )


def _buffer_shapes_in_chunks(shapes: pa.Array, radii: pa.Array) -> pa.Array:
    chunks = (
        slice(start, start + _SHAPES_PER_CHUNK)
        for start in range(0, len(shapes), _SHAPES_PER_CHUNK)
    )
    return pa.concat_arrays(
        [_buffer_shapes(shapes[chunk], radii[chunk].to_numpy()) for chunk in chunks]
    )


def buffer_polygons(zones: DataFrame) -> DataFrame:
    """Replace each shape's ``rings`` with those of its buffer, outer ring first, and add ``area_m2``."""
    buffer_udf = arrow_udf(
        _buffer_shapes_in_chunks, f"area_m2 double, rings {g.RINGS_TYPE}"
    )
    buffered = prevent_inlining(hatch_polygons(zones, math.inf), "rings").withColumn(
        "_traced", buffer_udf("rings", "radius")
    )
    return buffered.select(
        *columns_except(zones, "rings", "filled", "radius"), "_traced.*"
    )

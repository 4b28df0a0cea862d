"""Morphological closing of the gaps between zones: dilate them, union them, then erode the union.

A point remains after erosion if it lies in the dilated union and is at least the closing distance
from its boundary (Serra, "Image Analysis and Mathematical Morphology", 1982). Both tests are local,
so the mask is stored as two ordinary tables rather than one very large polygon.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead, lit

from roadzones.functions import geometry as g
from roadzones.operators.dissolve import dissolve_zones
from roadzones.operators.grid import (
    cell_key,
    point_cell_key,
    split_edges_by_cell,
    explode_edge_cells,
)
from roadzones.operators.intervals import find_interval_gaps
from roadzones.operators.overlay import clip_to_capsules
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    buffer_zones,
    line_edges,
    columns_except,
    shape_edges,
    trim_edges,
)
from roadzones.runtime import concurrently, materialize, store

# Eroding slightly more than dilating removes an isolated line instead of leaving a sliver.
_OVERSHOOT_M = 1e-5
# Sizes as multiples of the closing distance. An interior cell's half diagonal must stay below 1.
_INTERIOR_CELL_FACTOR = 1.35
_TILE_SIZE_FACTOR = 12


@dataclass(frozen=True)
class Mask:
    """A morphologically closed region for each value of ``by``.

    ``rim`` holds the boundary edges of the dilated zones, and ``inland`` the grid cells whose centre
    those zones cover. A point far from the boundary is on the same side of it as the centre of its cell.
    """

    rim: DataFrame
    inland: DataFrame
    closing_m: float
    by: tuple[str, ...] = ()

    def margin(self) -> DataFrame:
        """Return the capsules removed by erosion."""
        return buffer_zones(self.rim, self.closing_m + _OVERSHOOT_M)

    def keep_inland(self, df: DataFrame, x: str, y: str) -> DataFrame:
        """Keep the rows whose point is inside the mask. All points must lie outside the margin."""
        with_cell = df.withColumn(
            "cell",
            expr(
                point_cell_key(x, y, g.double(_INTERIOR_CELL_FACTOR * self.closing_m))
            ),
        )
        return with_cell.join(self.inland, ["cell", *self.by], "left_semi").drop("cell")

    def write(self, folder: str) -> None:
        spark = self.rim.sparkSession
        settings = spark.range(1, numPartitions=1).select(
            lit(float(self.closing_m)).alias("closing_m")
        )
        concurrently(
            spark,
            lambda: store(self.rim, f"{folder}/rim"),
            lambda: store(self.inland, f"{folder}/inland"),
            lambda: store(settings, f"{folder}/settings"),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Mask":
        boundary, interior_cells, settings = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("rim", "inland", "settings")
        )
        return cls(
            boundary,
            interior_cells,
            settings.first().closing_m,
            tuple(columns_except(interior_cells, "cell")),
        )


def outline_edges(outline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return shape_edges(outline.selectExpr(*by, "array(vertices) AS rings"))


def close_gaps(zones: DataFrame, closing_m: float, by: Sequence[str] = ()) -> Mask:
    """Compute the morphological closing of a union of capsules. The input is read repeatedly."""
    dilated = buffer_zones(zones, closing_m)
    size = _INTERIOR_CELL_FACTOR * closing_m
    centre = (f"((cell_{axis} + 0.5D) * {g.double(size)})" for axis in "xy")
    covered = explode_edge_cells(
        dilated, size, f"(radius - {g.double(size / 2)})"
    ).filter(f"{g.distance_to_edge(*centre, *EDGE_COLUMNS)} <= radius")
    cells = covered.selectExpr(
        *by, f"{cell_key('cell_x', 'cell_y')} AS cell"
    ).distinct()
    outline, interior_cells = concurrently(
        zones.sparkSession,
        lambda: dissolve_zones(
            dilated, _TILE_SIZE_FACTOR * closing_m, by, outside=True
        ).outline,
        lambda: materialize(cells),
    )
    return Mask(outline_edges(outline, by), interior_cells, closing_m, tuple(by))


def clip_to_mask(lines: DataFrame, mask: Mask) -> DataFrame:
    """Return the line intervals inside the mask. The lines' attributes must form a unique key."""
    keys = columns_except(lines, "path")
    near_boundary = clip_to_capsules(
        line_edges(lines), mask.margin(), 2 * mask.closing_m, mask.by
    )
    endpoint_template = (
        "named_struct('from_m', {0}.m, 'to_m', {0}.m, 'x1', {0}.x, 'y1', {0}.y)"
    )
    endpoints = lines.selectExpr(
        *keys,
        f"inline(array({endpoint_template.format('path[0]')}, {endpoint_template.format('element_at(path, -1)')}))",
    )
    # Each gap between the intervals near the boundary is entirely inside or entirely outside the mask.
    gaps = find_interval_gaps(
        trim_edges(near_boundary).select(*endpoints.columns).union(endpoints), keys
    )
    return mask.keep_inland(gaps, "x1", "y1").select(*keys, "from_m", "to_m")


def mask_outline(mask: Mask) -> DataFrame:
    """Return the mask's outline as ``vertices`` paths, oriented with the mask on their left."""
    margin_outline = dissolve_zones(
        mask.margin(), _TILE_SIZE_FACTOR * mask.closing_m, mask.by
    ).outline
    inner_outline = mask.keep_inland(margin_outline, "vertices[0].x", "vertices[0].y")
    return inner_outline.selectExpr(*mask.by, "reverse(vertices) AS vertices")


def area_by_cell(
    outline: DataFrame, cell_size: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a region's ``area_m2`` per ``cell_x, cell_y`` using only its outline.

    By Green's theorem, an edge contributes the strip between itself and the bottom of its cell, and its
    signed width to all cells below. A grid column has few cells, so a window function can sum the widths.
    """
    size = g.double(cell_size)
    boundary_cells = (
        split_edges_by_cell(outline_edges(outline, by), cell_size)
        .groupBy(*by, "cell_x", "cell_y")
        .agg(
            expr("sum(x1 - x2) AS width"),
            expr(f"sum((x1 - x2) * ((y1 + y2) / 2 - cell_y * {size})) AS strips"),
        )
    )
    top_down_window = Window.partitionBy(*by, "cell_x").orderBy(desc("cell_y"))
    boundary_cells = boundary_cells.withColumns(
        {
            "bottom": F.sum("width").over(top_down_window),
            "next": lead("cell_y").over(top_down_window),
        }
    )
    # The cells down to the next boundary cell are either all fully covered or all empty.
    grid_rows = (
        f"sequence(cell_y, IF(bottom > {size} / 2, coalesce(next + 1, cell_y), cell_y))"
    )
    area = f"IF(row = cell_y, least(strips + (bottom - width) * {size}, {size} * {size}), {size} * {size})"
    cells = boundary_cells.selectExpr("*", f"explode({grid_rows}) AS row")
    return cells.selectExpr(
        *by, "cell_x", "row AS cell_y", f"{area} AS area_m2"
    ).filter("area_m2 > 1e-4")

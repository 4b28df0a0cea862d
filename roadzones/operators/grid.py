"""Spatial joins implemented as equi-joins on grid cells.

Based on Patel and DeWitt, "Partition based spatial-merge join" (1996). A pair that shares several
cells is emitted by only one of them (Dittrich and Seeger, 2000), so no ``distinct`` is needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadzones.functions import geometry as g
from roadzones.operators.shapes import (
    EDGE_COLUMNS,
    MEASURED_EDGE_COLUMNS,
    with_derived_columns,
    filter_without_pushdown,
    columns_except,
    stacked,
)
from roadzones.operators.skew import (
    find_hot_keys,
    salt_join_inputs,
    salted_join,
    sampled,
)

OTHER_EDGE_COLUMNS = ("u1", "v1", "u2", "v2")

# A bounding box more than _MAX_SPAN cells wide moves to a grid level whose cells are _LEVEL_STEP times as wide.
_MAX_SPAN = 32
_LEVEL_STEP = 16


def cell_index(coordinate: str, size: str) -> str:
    return f"floor(({coordinate}) / {size})"


def cell_key(column: str, row: str) -> str:
    """Pack a cell's two indices into a single key, which is faster to sort and hash."""
    return f"(shiftleft({column}, 32) + {row})"


def point_cell_key(x: str, y: str, size: str) -> str:
    return cell_key(cell_index(x, size), cell_index(y, size))


def _explode_cell_range(low: str, high: str, size: str) -> str:
    return f"explode(sequence({cell_index(low, size)}, {cell_index(high, size)}))"


def explode_bbox_cells(df: DataFrame, size: str, bbox_col: str = "bbox") -> DataFrame:
    """Return one row per ``cell`` that a bounding box intersects."""
    return (
        df.selectExpr(
            "*",
            f"{_explode_cell_range(f'{bbox_col}.xmin', f'{bbox_col}.xmax', size)} AS cell_x",
        )
        .selectExpr(
            "*",
            f"{_explode_cell_range(f'{bbox_col}.ymin', f'{bbox_col}.ymax', size)} AS cell_y",
        )
        .selectExpr(*df.columns, f"{cell_key('cell_x', 'cell_y')} AS cell")
    )


def explode_edge_cells(
    edges: DataFrame, cell_size: float, padding: str = "0"
) -> DataFrame:
    """Return one row per ``cell_x, cell_y`` within ``padding`` of an edge.

    The edge is traversed one grid column at a time, so the cost of a long diagonal scales with its
    length rather than the area of its bounding box.
    """
    size = g.double(cell_size)
    padding = f"({padding} + {10 * g.EPSILON})"
    entry_fraction = g.clamp(f"try_divide(cell_x * {size} - {padding} - x1, x2 - x1)")
    exit_fraction = g.clamp(
        f"coalesce(try_divide((cell_x + 1) * {size} + {padding} - x1, x2 - x1), 1D)"
    )
    grid_columns = _explode_cell_range(
        f"least(x1, x2) - {padding}", f"greatest(x1, x2) + {padding}", size
    )
    grid_rows = _explode_cell_range(
        f"least(_ya, _yb) - {padding}", f"greatest(_ya, _yb) + {padding}", size
    )
    return (
        edges.selectExpr("*", f"{grid_columns} AS cell_x")
        .selectExpr(
            "*",
            f"y1 + {entry_fraction} * (y2 - y1) AS _ya",
            f"y1 + {exit_fraction} * (y2 - y1) AS _yb",
        )
        .selectExpr(*edges.columns, "cell_x", f"{grid_rows} AS cell_y")
    )


def explode_edge_cell_keys(
    edges: DataFrame, cell_size: float, padding: str = "0"
) -> DataFrame:
    """Like ``explode_edge_cells``, but with a single ``cell`` key."""
    columns = (
        (
            f"{g.filled(name)} AS {name}"
            if name in (*MEASURED_EDGE_COLUMNS, "radius")
            else name
        )
        for name in edges.columns
    )
    return explode_edge_cells(edges, cell_size, padding).selectExpr(
        *columns, f"{cell_key('cell_x', 'cell_y')} AS cell"
    )


def split_edges_by_cell(edges: DataFrame, cell_size: float) -> DataFrame:
    """Split edges at the grid lines. A cell includes its lower bound on each axis.

    Adds ``cell_x, cell_y``, and ``enters, leaves``: the piece's position along its edge, from 0 to 1.
    """
    size = g.double(cell_size)
    crossings = {
        f"_{axis}{side}": f"try_divide((cell_{axis} + {side}) * {size} - {axis}1, {axis}2 - {axis}1)"
        for axis in "xy"
        for side in (0, 1)
    }
    pieces = with_derived_columns(
        explode_edge_cells(edges.filter("x1 != x2 OR y1 != y2"), cell_size),
        **crossings,
        _enters="greatest(0D, least(_x0, _x1), least(_y0, _y1))",
        _leaves="least(1D, greatest(_x0, _x1), greatest(_y0, _y1))",
    )
    belongs_to_cell = " AND ".join(
        f"({axis}1 != {axis}2 OR {cell_index(f'{axis}1', size)} = cell_{axis})"
        for axis in "xy"
    )
    endpoints = {
        f"{axis}{end}": g.interpolate(f"{axis}1", f"{axis}2", fraction)
        for end, fraction in ((1, "_enters"), (2, "_leaves"))
        for axis in "xy"
    }
    output_columns = [*columns_except(edges, *EDGE_COLUMNS), "cell_x", "cell_y"]
    return filter_without_pushdown(
        pieces,
        f"_enters < _leaves AND {belongs_to_cell}",
        output_columns,
        **endpoints,
        enters="_enters",
        leaves="_leaves",
    )


def as_other_edges(edges: DataFrame) -> DataFrame:
    """Rename the edge columns for the other side of a join."""
    return edges.withColumnsRenamed(dict(zip(EDGE_COLUMNS, OTHER_EDGE_COLUMNS)))


def edge_boxes_within(radius: str) -> str:
    """Build a cheap prefilter that checks whether two edges' bounding boxes are at most ``radius`` apart."""
    return " AND ".join(
        f"least({a}1, {a}2) - greatest({b}1, {b}2) <= {radius}"
        for a, b in ("xu", "ux", "yv", "vy")
    )


def _assign_join_cells(
    edges: DataFrame, capsules: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    return as_other_edges(
        explode_edge_cell_keys(capsules, cell_size, "radius")
    ), explode_edge_cell_keys(edges, cell_size)


def edge_join(
    edges: DataFrame, capsules: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join edges to the capsules that may intersect them, with one row per shared ``cell``.

    The capsule's edge is returned as ``u1, v1, u2, v2``. ``on`` lists additional join keys.
    Skewed cells are salted across several tasks.
    """
    keys = ["cell", *on]
    hot_keys = find_hot_keys(
        keys, *_assign_join_cells(sampled(edges), sampled(capsules), cell_size)
    )
    return salted_join(
        *_assign_join_cells(edges, capsules, cell_size), keys, hot_keys
    ).filter(edge_boxes_within("radius"))


class _MultiLevelGrid:
    """Hierarchical grid for joining bounding boxes of any size. A pair is matched at its larger box's level.

    Both inputs are scanned up front to find the levels in use, so they should be cheap to read again.
    """

    # True if two rows with the same ``_level`` and ``cell`` are at the level where they should be matched.
    OWN_GRID = "_level = greatest(_left, _right)"

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        cell_size: float,
        on: Sequence[str] = (),
    ) -> None:
        extent = "greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin)"
        level = f"int(ceil(log({_LEVEL_STEP}, greatest({extent} / {g.double(cell_size * _MAX_SPAN)}, 1D))))"
        self._left = filter_without_pushdown(
            left, f"{extent} < double('inf')", left.columns, _left=level
        )
        self._right = filter_without_pushdown(
            right, f"{extent} < double('inf')", right.columns, _right=level
        )
        self._in_use = (
            stacked(self._left.select("_left"), self._right.select("_right"))
            .distinct()
            .collect()
        )
        self.size = f"({g.double(cell_size)} * pow({_LEVEL_STEP}, _level))"
        self.keys = ["cell", "_level", *on]

    def _entered(
        self, df: DataFrame, level_col: str, other_level_col: str
    ) -> DataFrame:
        """Assign each box to cells at its own level and at every coarser level that the other side uses."""
        other_levels = sorted(
            {row[other_level_col] for row in self._in_use} - {None}
        ) or [0]
        levels = ", ".join(f"greatest({level_col}, {level})" for level in other_levels)
        return explode_bbox_cells(
            df.selectExpr("*", f"explode(array_distinct(array({levels}))) AS _level"),
            self.size,
        )

    def cells(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> tuple[DataFrame, DataFrame]:
        left = transform(self._left)
        right = transform(self._right)
        return self._entered(left, "_left", "_right"), self._entered(
            right, "_right", "_left"
        )

    def hot_cells(self) -> DataFrame | None:
        return find_hot_keys(self.keys, *self.cells(sampled))


def bbox_join(
    left: DataFrame, right: DataFrame, cell_size: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose ``bbox`` overlap or touch, exactly once per pair. The right box becomes ``other_bbox``.

    Boxes may be of any size, and skewed cells are salted across several tasks. Both inputs are read repeatedly.
    """
    grid = _MultiLevelGrid(left, right, cell_size, on)
    left, right = grid.cells()
    reference_cell = point_cell_key(
        "greatest(bbox.xmin, other_bbox.xmin)",
        "greatest(bbox.ymin, other_bbox.ymin)",
        grid.size,
    )
    return (
        salted_join(
            left,
            right.withColumnRenamed("bbox", "other_bbox"),
            grid.keys,
            grid.hot_cells(),
        )
        .filter(
            f"{g.boxes_intersect('bbox', 'other_bbox')} AND {grid.OWN_GRID} AND cell = {reference_cell}"
        )
        .drop("cell", "_level", "_left", "_right")
    )


def with_partner(
    left: DataFrame,
    right: DataFrame,
    where: str,
    cell_size: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the left rows whose ``bbox`` intersects that of any right row satisfying ``where``.

    ``where`` can reference the right row as the struct ``other``. This semi join stops at the first match,
    so dense cells cause no fan-out. However, a row is returned once for each cell, or salt bucket of a
    skewed cell, in which it has a match. Boxes may be of any size. Both inputs are read repeatedly.
    """
    grid = _MultiLevelGrid(left, right, cell_size, on)
    left_cells, right_cells, keys = salt_join_inputs(
        *grid.cells(), grid.keys, grid.hot_cells()
    )
    other_struct = f"struct({', '.join(right.columns)}) AS other"
    right_cells = right_cells.selectExpr(
        *(f"{key} AS _other_{key}" for key in keys), "_right", other_struct
    )
    conditions = [f"{key} = _other_{key}" for key in keys]
    conditions += [grid.OWN_GRID, g.boxes_intersect("bbox", "other.bbox"), f"({where})"]
    return left_cells.join(
        right_cells.hint("merge"), expr(" AND ".join(conditions)), "left_semi"
    ).select(*left.columns)


def find_nearby_keys(
    df: DataFrame,
    keys: Sequence[str],
    targets: DataFrame,
    padding: float,
    cell_size: float,
) -> DataFrame:
    """Return the ``keys`` of all rows whose ``bbox`` is within ``padding`` of a target's, plus some false positives.

    Targets are reduced to the distinct cells they touch, so no pairs are formed. The result may contain duplicates.
    """
    padded_targets = targets.selectExpr(
        f"{g.pad_box('bbox', g.double(padding))} AS bbox"
    )
    grid = _MultiLevelGrid(df.select(*keys, "bbox"), padded_targets, cell_size)
    source_cells, target_cells = grid.cells()
    target_cells = target_cells.selectExpr(
        "cell AS _cell", "_level AS _place_level", "_right"
    ).distinct()
    matches = source_cells.join(
        target_cells,
        expr(f"cell = _cell AND _level = _place_level AND {grid.OWN_GRID}"),
        "left_semi",
    )
    return matches.select(*keys)


def filter_nearby_rows(
    df: DataFrame, key: str, targets: DataFrame, padding: float, cell_size: float
) -> DataFrame:
    """Keep the rows whose key is returned by ``find_nearby_keys``."""
    return df.join(
        find_nearby_keys(df, [key], targets, padding, cell_size), key, "left_semi"
    )

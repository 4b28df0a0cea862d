"""Nearest-neighbour join from shapes to lines, with no distance limit.

Most shapes are matched by a distance join with a small radius. The rest search a pyramid of the cells
that contain lines from the top down, pruning at each level the cells that cannot contain the nearest line.
A remote school is therefore compared only with the near side of a city, not with all its roads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from roadzones.functions import geometry as g
from roadzones.operators.grid import as_other_edges, explode_edge_cells
from roadzones.operators.proximity import find_proximity_matches, with_edge_distance
from roadzones.operators.shapes import buffer_zones, with_derived_columns, shape_edges
from roadzones.operators.skew import find_hot_keys, salted_join, sampled
from roadzones.runtime import materialize

_CELL_M = 256.0
_BITS_PER_LEVEL = 3


def _prune_candidate_cells(
    cells: DataFrame, key: str, size: float, tolerance_m: float
) -> DataFrame:
    """Drop cells whose minimum distance exceeds another cell's maximum distance, allowing for ties."""
    cell_bounds = {
        axis: (
            f"cell_{axis} * {g.double(size)}",
            f"(cell_{axis} + 1) * {g.double(size)}",
        )
        for axis in "xy"
    }
    min_offsets = (
        f"greatest({low} - bbox.{axis}max, bbox.{axis}min - {high}, 0D)"
        for axis, (low, high) in cell_bounds.items()
    )
    max_offsets = (
        f"greatest(anchor.{axis} - {low}, {high} - anchor.{axis})"
        for axis, (low, high) in cell_bounds.items()
    )
    with_upper_bound = cells.withColumn(
        "_bound", F.min(expr(g.norm(*max_offsets))).over(Window.partitionBy(key))
    )
    return with_upper_bound.filter(
        f"{g.norm(*min_offsets)} <= _bound + {g.double(tolerance_m + 1)}"
    ).drop("_bound")


def _find_distant_candidates(
    shapes: DataFrame, lines: DataFrame, key: str, line_key: str, tolerance_m: float
) -> DataFrame:
    edges = explode_edge_cells(shape_edges(lines), _CELL_M)
    occupied = materialize(edges.select("cell_x", "cell_y").distinct())
    min_x, max_x, min_y, max_y = occupied.agg(
        *(agg_fn(f"cell_{axis}") for axis in "xy" for agg_fn in (F.min, F.max))
    ).first()
    top_shift = (
        -(-max(max_x - min_x, max_y - min_y).bit_length() // _BITS_PER_LEVEL)
        * _BITS_PER_LEVEL
    )

    # At the top level of the pyramid, all lines fit in 2x2 cells.
    cells = (
        shapes.selectExpr(key, f"{g.bbox('rings')} AS bbox", "rings[0][0] AS anchor")
        .selectExpr(
            "*",
            f"explode(sequence({min_x >> top_shift}L, {max_x >> top_shift}L)) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({min_y >> top_shift}L, {max_y >> top_shift}L)) AS cell_y",
        )
    )
    for shift in range(top_shift - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        level_cells = occupied.select(
            *(shiftright(name, shift).alias(name) for name in occupied.columns)
        ).distinct()
        children = with_derived_columns(
            level_cells,
            **{
                f"parent_{axis}": f"shiftright(cell_{axis}, {_BITS_PER_LEVEL})"
                for axis in "xy"
            },
        )
        parents = cells.withColumnsRenamed({"cell_x": "parent_x", "cell_y": "parent_y"})
        cells = parents.join(children, ["parent_x", "parent_y"]).drop(
            "parent_x", "parent_y"
        )
        cells = _prune_candidate_cells(cells, key, _CELL_M * 2**shift, tolerance_m)

    join_keys = ["cell_x", "cell_y"]
    query_edges = materialize(
        shape_edges(shapes).join(cells.select(key, *join_keys), key)
    )
    pairs = salted_join(
        query_edges,
        as_other_edges(edges),
        join_keys,
        find_hot_keys(join_keys, sampled(query_edges), sampled(edges)),
    )
    return with_edge_distance(pairs).selectExpr(key, line_key, "gap AS distance_m")


def nearest_join(
    shapes: DataFrame,
    lines: DataFrame,
    key: str,
    line_key: str,
    tolerance_m: float = 0.001,
    initial_radius_m: float = 250.0,
) -> DataFrame:
    """Return each shape's nearest line and minimum distance as ``key, line_key, distance_m``.

    Ties within ``tolerance_m`` of the minimum are broken by the lowest ``line_key``. Both inputs are shapes
    with only their key as an attribute, and are read repeatedly. The result is empty if there are no lines.
    """

    def aggregate_min_distance(
        matches: DataFrame, output_col: str, *extra_keys: str
    ) -> DataFrame:
        return matches.groupBy(key, *extra_keys).agg(
            F.min("distance_m").alias(output_col)
        )

    # Compute each shape's search radius first. This step shuffles no pairs, even in dense areas.
    search_radii = aggregate_min_distance(
        find_proximity_matches(
            lines, buffer_zones(shapes, initial_radius_m + tolerance_m), _CELL_M
        ),
        "radius",
    )
    search_zones = materialize(
        buffer_zones(shapes.join(search_radii, key), tolerance_m)
    )
    pairs = materialize(
        aggregate_min_distance(
            find_proximity_matches(lines, search_zones, _CELL_M), "gap", line_key
        )
    )
    unmatched = materialize(
        shapes.join(pairs.filter(col("gap") <= initial_radius_m), key, "left_anti")
    )
    if not unmatched.isEmpty() and not lines.isEmpty():
        pairs = pairs.union(
            materialize(
                aggregate_min_distance(
                    _find_distant_candidates(
                        unmatched, lines, key, line_key, tolerance_m
                    ),
                    "gap",
                    line_key,
                )
            )
        )
    min_distances = pairs.groupBy(key).agg(F.min("gap").alias("distance_m"))
    tied_pairs = pairs.join(min_distances, key).filter(
        col("gap") <= col("distance_m") + tolerance_m
    )
    return tied_pairs.groupBy(key).agg(
        F.min(line_key).alias(line_key), F.min("distance_m").alias("distance_m")
    )

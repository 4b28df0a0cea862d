"""DBSCAN point clustering (Ester et al., 1996), using the grid approach of Gan and Tao (2015).

A cell's diagonal is shorter than the radius, so its core points always share a cluster. Cells entirely
within a point's radius are counted in aggregate, which avoids an all-pairs comparison in dense areas.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from roadzones.functions import geometry as g
from roadzones.operators.components import with_component
from roadzones.operators.grid import explode_bbox_cells, point_cell_key
from roadzones.operators.shapes import with_derived_columns
from roadzones.operators.skew import find_hot_keys, salted_join, sampled
from roadzones.runtime import materialize


def _find_cells_within_radius(
    query_points: DataFrame, sites: DataFrame, radius: float, cell_size: str
) -> DataFrame:
    """Return ``x, y, cell, weight``: the total weight of each cell's sites within ``radius`` of each query point."""
    radius_sql = g.double(radius)
    cells = sites.groupBy("cell").agg(
        F.sum("weight").alias("weight"),
        expr(f"{g.box('min(x)', 'min(y)', 'max(x)', 'max(y)')} AS held"),
    )
    search_boxes = with_derived_columns(
        query_points.select("x", "y"),
        bbox=g.box(*(f"{axis} {sign} {radius_sql}" for sign in "-+" for axis in "xy")),
    )
    min_distance = g.norm(
        *(
            f"greatest(held.{axis}min - {axis}, {axis} - held.{axis}max, 0D)"
            for axis in "xy"
        )
    )
    max_distance = g.norm(
        *(
            f"greatest({axis} - held.{axis}min, held.{axis}max - {axis})"
            for axis in "xy"
        )
    )
    matches = (
        explode_bbox_cells(search_boxes, cell_size)
        .join(materialize(cells), "cell")
        .filter(f"{min_distance} <= {radius_sql}")
    )
    matches = materialize(
        matches.selectExpr(
            "x", "y", "cell", "weight", f"{max_distance} <= {radius_sql} AS whole"
        )
    )

    members = sites.selectExpr("cell", "x AS other_x", "y AS other_y", "weight")
    partial_matches = matches.filter("NOT whole").select("x", "y", "cell")
    partial_weights = (
        salted_join(
            members,
            partial_matches,
            ["cell"],
            find_hot_keys(["cell"], sampled(members), sampled(partial_matches)),
        )
        .filter(f"{g.norm('x - other_x', 'y - other_y')} <= {radius_sql}")
        .groupBy("x", "y", "cell")
        .agg(F.sum("weight").alias("weight"))
    )
    return matches.filter("whole").drop("whole").unionByName(partial_weights)


def density_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``cluster_id, membership, n_neighbours`` to points ``fid, x, y``.

    A cluster's id is its lowest core ``fid``. A border point gets the lowest cluster id within ``radius``.
    """
    cell_size = g.double(0.999 * radius / math.sqrt(2))
    points = materialize(points)
    sites = points.groupBy("x", "y").agg(
        count("*").alias("weight"), F.min("fid").alias("fid")
    )
    sites = materialize(
        with_derived_columns(sites, cell=point_cell_key("x", "y", cell_size))
    )
    counts = (
        _find_cells_within_radius(sites, sites, radius, cell_size)
        .groupBy("x", "y")
        .agg(F.sum("weight").alias("n_neighbours"))
    )
    sites = materialize(
        with_derived_columns(
            sites.join(counts, ["x", "y"]), is_core=f"n_neighbours >= {min_points}"
        )
    )

    core_sites = sites.filter("is_core")
    cell_hubs = materialize(core_sites.groupBy("cell").agg(F.min("fid").alias("hub")))
    reachable_hubs = materialize(
        _find_cells_within_radius(sites, core_sites, radius, cell_size)
        .join(cell_hubs, "cell")
        .select("x", "y", "hub")
    )
    core_hubs = core_sites.join(cell_hubs, "cell").selectExpr(
        "x", "y", "hub AS own_hub"
    )
    links = (
        core_hubs.join(reachable_hubs, ["x", "y"]).select("own_hub", "hub").distinct()
    )
    clusters = with_component(reachable_hubs, "hub", links, "cluster_id").groupBy(
        "x", "y"
    )
    labelled = sites.join(
        clusters.agg(F.min("cluster_id").alias("cluster_id")), ["x", "y"], "left"
    ).selectExpr(
        "x",
        "y",
        "cluster_id",
        "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NULL THEN 'alone' ELSE 'border' END AS membership",
        "n_neighbours",
    )
    return points.join(materialize(labelled), ["x", "y"])

"""Block-centric shortest-path distances in a network.

Edges are partitioned into spatially compact blocks of a fixed size. Each block computes all its local
distances in one superstep, and blocks exchange distances only for shared vertices (Yan et al., "Blogel",
2014). The number of supersteps scales with the blocks that a path crosses, not with its edges.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, min_by

from roadzones.functions import batches, tiles
from roadzones.functions import geometry as g
from roadzones.operators.shapes import EDGE_COLUMNS, columns_except, stacked
from roadzones.runtime import materialize, materialize_all, materialize_step

EDGES_PER_BLOCK = 250_000


def _relax_block_distances(block: pa.Table, limit: float) -> pa.Table:
    """Relax one block's edges until distances converge. Seeds are zero-length edges with a ``distance``."""
    start = batches.positions(block, "x1", "y1")
    end = batches.positions(block, "x2", "y2")
    vertices, source = np.unique(np.concatenate([start, end]), return_inverse=True)
    source_order = np.argsort(source)
    target = np.roll(source, len(start))[source_order]
    length = np.tile(batches.column(block, "length"), 2)[source_order]
    degree = np.bincount(source)
    edge_offsets = np.cumsum(degree) - degree

    distance = np.full(len(vertices), np.inf)
    np.fmin.at(distance, source[: len(start)], batches.column(block, "distance"))
    frontier = np.flatnonzero(np.isfinite(distance))
    while len(frontier):
        frontier_idx, neighbour_idx = batches.repeat_indices(degree[frontier])
        edge_idx = edge_offsets[frontier[frontier_idx]] + neighbour_idx
        candidate_distance = distance[frontier[frontier_idx]] + length[edge_idx]
        improved = (candidate_distance < distance[target[edge_idx]]) & (
            candidate_distance <= limit
        )
        np.minimum.at(
            distance, target[edge_idx[improved]], candidate_distance[improved]
        )
        frontier = np.unique(target[edge_idx[improved]])

    reachable = np.isfinite(distance)
    output_columns = {
        "x": vertices.real[reachable],
        "y": vertices.imag[reachable],
        "distance": distance[reachable],
    }
    return pa.table(
        {
            "block": pa.repeat(block.column("block")[0], reachable.sum()),
            **output_columns,
        }
    )


def network_edges(lines: DataFrame) -> DataFrame:
    """Split lines into edges with metric measures. Edges use the stored vertices, which is where lines connect."""
    attribute_columns = columns_except(lines, "stored", "path")
    pairs = g.vertex_pairs("arrays_zip(stored.x, stored.y, path.m)")
    endpoints = (f"_{end}.{field} AS {field}{end}" for end in (1, 2) for field in "xym")
    return lines.selectExpr(
        *attribute_columns, f"inline({pairs}) AS (_1, _2)"
    ).selectExpr(*attribute_columns, *endpoints, "_2.m - _1.m AS length")


def _min_distance_per_vertex(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "x", "y").agg(F.min("distance").alias("distance"))


def network_distances(
    edges: DataFrame,
    seeds: DataFrame,
    limit: float = math.inf,
    block_size: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return ``x, y, distance`` for each vertex within ``limit`` of the ``seeds``, which have the same columns.

    Edges are undirected, weighted by ``length``, and connected where their endpoints are equal.
    """

    def relax_block(block: pa.Table) -> pa.Table:
        return _relax_block_distances(block, limit)

    sort_keys = [expr(tiles.z_order("x1", "y1")), *EDGE_COLUMNS]
    sorted_edges = (
        edges.select(*EDGE_COLUMNS, "length")
        .distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # The upper bits of this ID encode the partition, so no block spans two partitions.
    blocks, seeds = materialize_all(
        sorted_edges.selectExpr(
            f"monotonically_increasing_id() DIV {block_size} AS block", "*"
        ),
        _min_distance_per_vertex(seeds.filter(col("distance") <= limit)),
    )
    vertices = blocks.selectExpr(
        "block", "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    )
    vertex_blocks = materialize(
        vertices.groupBy("x", "y").agg(collect_set("block").alias("blocks"))
    )
    boundary_vertices = vertex_blocks.filter("size(blocks) > 1")

    messages = seeds.join(vertex_blocks, ["x", "y"]).selectExpr(
        "explode(blocks) AS block", "x", "y", "distance"
    )
    messages, boundary_vertices = materialize_all(messages, boundary_vertices)
    partial_results = [messages]
    boundary_distances = messages.limit(0).drop("block")
    for step in count():
        if messages.isEmpty():
            break
        active_edges = stacked(
            blocks.join(messages.select("block").distinct(), "block", "left_semi"),
            messages.selectExpr(
                "block",
                "x AS x1",
                "y AS y1",
                "x AS x2",
                "y AS y2",
                "0D AS length",
                "distance",
            ),
        )
        block_distances = materialize(
            active_edges.groupBy("block").applyInArrow(relax_block, messages.schema)
        )
        partial_results.append(block_distances)

        boundary_groups = block_distances.join(boundary_vertices, ["x", "y"]).groupBy(
            "x", "y", "blocks"
        )
        updates = boundary_groups.agg(
            F.min("distance").alias("distance"),
            min_by("block", "distance").alias("finder"),
        )
        updates = updates.join(
            boundary_distances.withColumnRenamed("distance", "before"),
            ["x", "y"],
            "left",
        )
        updates = materialize_step(
            updates.filter("before IS NULL OR distance < before"), step
        )
        messages = updates.selectExpr(
            "explode(array_remove(blocks, finder)) AS block", "x", "y", "distance"
        )
        boundary_distances = materialize_step(
            _min_distance_per_vertex(
                boundary_distances.unionByName(
                    updates.select(*boundary_distances.columns)
                )
            ),
            step,
        )
    return _min_distance_per_vertex(reduce(DataFrame.unionByName, partial_results))

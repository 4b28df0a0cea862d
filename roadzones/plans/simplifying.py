"""Simplify the context roads for low zoom levels while preserving junctions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, explode, expr, lit

from roadzones.functions import batches, utm
from roadzones.operators.selection import major_roads
from roadzones.operators.shapes import with_derived_columns
from roadzones.runtime import materialize, new_folder, store
from roadzones.sources.tables import read_table

MAX_ERRORS_M = (2, 10, 50)


def _vertex_importance(lines: pa.Array, junctions: pa.Array) -> pa.Array:
    """Return the minimum tolerance at which the Douglas-Peucker (1973) algorithm drops each vertex."""
    vertices, sizes = batches.from_rings(lines)
    offsets = np.cumsum(sizes) - sizes
    fixed_indices = (
        np.repeat(offsets, junctions.value_lengths().to_numpy())
        + junctions.flatten().to_numpy()
    )
    fixed_indices = np.unique(
        np.concatenate([offsets, offsets + sizes - 1, fixed_indices])
    )
    importance = np.zeros(len(vertices))
    importance[fixed_indices] = np.inf

    starts = fixed_indices[:-1]
    ends = fixed_indices[1:]
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        span_ids, local_indices = batches.repeat_indices(ends - starts - 1)
        interior_indices = starts[span_ids] + 1 + local_indices
        errors = batches.distance_to_edges(
            vertices[interior_indices],
            vertices[starts[span_ids]],
            vertices[ends[span_ids]],
        )
        farthest = np.lexsort((-errors, span_ids))[local_indices == 0]
        splits = interior_indices[farthest]
        has_error = errors[farthest] > 0
        importance[splits] = np.minimum(
            errors[farthest], np.minimum(importance[starts], importance[ends])
        )
        starts = np.concatenate([starts[has_error], splits[has_error]])
        ends = np.concatenate([splits[has_error], ends[has_error]])
    return batches.to_list_array(pa.array(importance), sizes)


def simplify_lines(
    layer: DataFrame, max_errors_m: Sequence[int] = MAX_ERRORS_M
) -> DataFrame:
    """Return one row per line and ``max_error_m``, with the retained ``vertices`` and 1-based indices (``kept``)."""
    lines = layer.selectExpr(
        "fid", "osm_id", "name", "highway", "geom.rings[0] AS stored"
    )
    vertices = lines.selectExpr("fid", "posexplode(stored) AS (place, v)").select(
        "fid", "place", "v.*"
    )
    shared_vertices = (
        vertices.groupBy("x", "y")
        .agg(expr("min(fid) != max(fid) AS shared"))
        .filter("shared")
    )
    junctions = (
        vertices.join(materialize(shared_vertices), ["x", "y"])
        .groupBy("fid")
        .agg(collect_list("place").alias("pins"))
    )
    importance_udf = arrow_udf(_vertex_importance, "array<double>")
    importance = importance_udf(
        utm.ring_to_metres("stored"), expr("coalesce(pins, array())")
    )
    scored_lines = lines.join(junctions, "fid", "left").withColumn(
        "importance", importance
    )
    return with_derived_columns(
        scored_lines.withColumn("max_error_m", explode(lit(list(max_errors_m)))),
        n_vertices="size(stored)",
        kept="filter(sequence(1, size(stored)), place -> importance[place - 1] > max_error_m)",
        vertices="transform(kept, place -> stored[place - 1])",
    ).drop("stored", "pins", "importance")


def simplify_context_roads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the context roads simplified at tolerances of 2, 10 and 50 m, and return the retained vertex indices."""
    simplified_roads = simplify_lines(
        major_roads(read_table(spark, data_dir, "map_lines"))
    )
    stored_roads = store(
        simplified_roads,
        folder or new_folder(spark, "thinned-roads"),
        partition_by=("max_error_m",),
    )
    return stored_roads.select("fid", "max_error_m", "n_vertices", "kept")

"""Row schemas used by the spatial operators, and conversions between them.

* A **layer** has ``geom struct<kind, srid, rings>``.
* **Shapes** have metric ``rings``, and ``filled`` if some of them may be polygons.
* **Lines** have a metric ``path`` whose vertices store their distance ``m`` from the start.
* **Edges** have ``x1, y1, x2, y2``. Line edges also have the measures ``m1, m2``.
* **Capsules** are edges buffered by a ``radius``: all points within that distance of the edge.
* **Intervals** have ``from_m, to_m`` along a line.

All other columns are attributes, which operators pass through.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, inline, lit, struct

from roadzones.functions import crs, utm
from roadzones.functions import geometry as g

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
MEASURED_EDGE_COLUMNS = (*EDGE_COLUMNS, "m1", "m2")


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def with_derived_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference the preceding ones."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))


def stacked(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, allowing missing columns. Aggregating the result can replace outer joins."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def filter_without_pushdown(
    df: DataFrame, condition: str, keep: Iterable[str], **exprs: str
) -> DataFrame:
    """Filter on ``condition`` without predicate pushdown, selecting the columns ``keep`` and ``exprs``.

    Catalyst would push a plain filter below its input projections, re-evaluating their expressions
    for every reference. A generator is not pushed down.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in exprs.items())
    return df.selectExpr(
        *keep, f"inline(IF({condition}, array(named_struct({fields})), NULL))"
    )


def prevent_inlining(df: DataFrame, name: str) -> DataFrame:
    """Force a column to be evaluated before the Python UDF that consumes it.

    Catalyst would inline its expression, and Spark fails on a UDF whose argument has deeply nested lambdas.
    """
    return df.selectExpr(*columns_except(df, name), f"explode(array({name})) AS {name}")


def with_bbox(df: DataFrame, rings: str = "geom.rings") -> DataFrame:
    return df.withColumn("bbox", F.expr(g.bbox(rings)))


def reproject(layer: DataFrame, from_srid: int, to_srid: int) -> DataFrame:
    """Reproject a layer between WGS84, Web Mercator and UTM zones, and recompute its ``bbox``."""
    if from_srid == crs.WGS84:
        rings = F.expr(f"transform(geom.rings, ring -> {crs.ring_to_mercator('ring')})")
    else:
        rings = (
            col("geom.rings")
            if from_srid == crs.WEB_MERCATOR
            else utm.rings_to_mercator("geom.rings", from_srid)
        )
    layer = layer.withColumn("_mercator", rings)
    if to_srid == crs.WGS84:
        rings = F.expr(f"transform(_mercator, ring -> {crs.ring_to_degrees('ring')})")
    else:
        rings = (
            col("_mercator")
            if to_srid == crs.WEB_MERCATOR
            else utm.rings_to_metres("_mercator", to_srid)
        )
    geom = struct("geom.kind", lit(to_srid).alias("srid"), rings.alias("rings"))
    return with_bbox(layer.withColumn("geom", geom).drop("_mercator"))


def as_shapes(layer: DataFrame, srid: int = crs.UTM_32N) -> DataFrame:
    """Replace the stored geometry with metric ``rings`` and ``filled``."""
    rings = utm.rings_to_metres("geom.rings", srid).alias("rings")
    return layer.select(
        *columns_except(layer, "geom"), rings, F.expr("geom.kind = 'Polygon' AS filled")
    )


def as_lines(layer: DataFrame, srid: int = crs.UTM_32N) -> DataFrame:
    """Replace the stored geometry with a metric ``path``, its ``length_m`` and the ``stored`` vertices."""
    vertices = F.expr("geom.rings[0]")
    lines = layer.select(
        *columns_except(layer, "geom"),
        vertices.alias("stored"),
        utm.metric_path(vertices, srid).alias("path"),
    )
    return with_derived_columns(lines, length_m="element_at(path, -1).m")


def metric_length(ring: str = "geom.rings[0]") -> Column:
    """Return the length in metres of a ring in EPSG:3857."""
    return element_at(utm.metric_path(F.expr(ring)), -1)["m"]


def as_anchors(layer: DataFrame, srid: int = crs.UTM_32N) -> DataFrame:
    """Replace the stored geometry with the metric ``x, y`` of its first vertex."""
    first_vertex = utm.ring_to_metres(F.expr("slice(geom.rings[0], 1, 1)"), srid)
    return layer.select(*columns_except(layer, "geom"), inline(first_vertex))


def shape_edges(shapes: DataFrame) -> DataFrame:
    """Explode shapes into one row per ring edge. A point produces a single zero-length edge."""
    attribute_cols = columns_except(shapes, "rings", "filled")
    return (
        shapes.selectExpr(*attribute_cols, "explode_outer(rings) AS _ring")
        .selectExpr(*attribute_cols, f"inline({g.vertex_pairs('_ring')}) AS (_a, _b)")
        .selectExpr(
            *attribute_cols, "_a.x AS x1", "_a.y AS y1", "_b.x AS x2", "_b.y AS y2"
        )
    )


def line_edges(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per edge of positive length, with its measures."""
    attribute_cols = columns_except(lines, "path")
    return (
        lines.selectExpr(
            *attribute_cols, f"inline({g.vertex_pairs('path')}) AS (_a, _b)"
        )
        .selectExpr(
            *attribute_cols,
            "_a.x AS x1",
            "_a.y AS y1",
            "_b.x AS x2",
            "_b.y AS y2",
            "_a.m AS m1",
            "_b.m AS m2",
        )
        .filter("m2 > m1")
    )


def trim_edges(intervals: DataFrame) -> DataFrame:
    """Clip measured edges to their interval, dropping the measures and keeping the interval columns."""
    endpoint_exprs = (
        f"{g.interpolate(f'{axis}1', f'{axis}2', f'(({measure} - m1) / (m2 - m1))')} AS {axis}{endpoint}"
        for endpoint, measure in ((1, "from_m"), (2, "to_m"))
        for axis in "xy"
    )
    return intervals.selectExpr(
        *columns_except(intervals, *MEASURED_EDGE_COLUMNS), *endpoint_exprs
    )


def buffer_zones(df: DataFrame, distance_m: float) -> DataFrame:
    """Buffer shapes or edges by ``distance_m``. Distances accumulate in ``radius``; no polygon is built."""
    radius = col("radius") if "radius" in df.columns else lit(0.0)
    return df.withColumn("radius", radius + float(distance_m))


def layer_extent(
    df: DataFrame, by: Iterable[str] = (), rings: str = "geom.rings"
) -> DataFrame:
    """Return ``n_features, n_vertices`` and the bounding box per group, in EPSG:3857 and in degrees.

    Rows without geometry are not counted, but their group still appears in the output.
    """
    extent = (
        with_derived_columns(
            df, _box=g.bbox(rings), _vertices=f"array_size(flatten({rings}))"
        )
        .groupBy(*by)
        .agg(
            F.expr("count(_vertices) AS n_features"),
            F.expr("coalesce(sum(_vertices), 0) AS n_vertices"),
            *(
                F.expr(f"{bound[1:]}(_box.{bound}) AS {bound}")
                for bound in ("xmin", "ymin", "xmax", "ymax")
            ),
        )
    )
    return with_derived_columns(
        extent,
        min_lon=crs.longitude("xmin"),
        min_lat=crs.latitude("ymin"),
        max_lon=crs.longitude("xmax"),
        max_lat=crs.latitude("ymax"),
    )

"""Estimate the bus delays caused by a 30 km/h limit on all eligible roads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from roadzones.functions import tags
from roadzones.operators import assembly
from roadzones.operators.shapes import metric_length
from roadzones.plans.analysis import Analysis
from roadzones.plans.importing import build_layers
from roadzones.runtime import materialize
from roadzones.sources.tables import Elements

NEW_LIMIT_KMH = 30

_SECONDS_PER_METRE_AT_1_KMH = 3.6


def route_delays(
    relations: DataFrame, lines: DataFrame, eligible_roads: DataFrame
) -> DataFrame:
    """Compute the total length, eligible length and delay for each bus route in the current relations.

    A way counts once for each route that references it. ``n_missing`` counts the ways with no matching line.
    Delay is only computed where the existing limit is a plain number above 30. Other eligible roads that
    are not already slow count towards ``unknown_m``.
    """
    way_ids = "array_distinct(array_compact(filter(members, m -> m.type = 'way').ref))"
    routes = relations.filter(
        (tags.tag("type") == "route") & (tags.tag("route") == "bus")
    )
    members = materialize(
        routes.selectExpr(
            "id AS route_id",
            "tags['ref'] AS route_ref",
            f"explode_outer({way_ids}) AS osm_id",
        )
    )

    maxspeed = tags.tag("maxspeed")
    eligible_m = col("length_m")
    speed = when(maxspeed.rlike(r"\A[0-9]{1,3}\z"), maxspeed.try_cast("int"))
    is_fast = coalesce(speed > NEW_LIMIT_KMH, lit(False))
    metrics = {
        "route_m": metric_length(),
        "eligible_m": eligible_m,
        "delay_s": when(
            is_fast,
            eligible_m * _SECONDS_PER_METRE_AT_1_KMH * (1 / NEW_LIMIT_KMH - 1 / speed),
        ),
        "unknown_m": when(~is_fast & ~tags.is_slow(maxspeed), eligible_m),
    }
    route_lines = lines.join(members.select("osm_id").distinct(), "osm_id", "left_semi")
    route_lines = route_lines.join(
        eligible_roads.select("fid", "length_m"), "fid", "left"
    )
    # Checkpoint so that Spark can split skewed join partitions when many routes share a way.
    route_lines = materialize(
        route_lines.select(
            "osm_id", *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return (
        members.join(route_lines, "osm_id", "left")
        .groupBy("route_id", "route_ref")
        .agg(
            expr("count_if(osm_id IS NOT NULL AND route_m IS NULL) AS n_missing"),
            *(expr(f"coalesce(sum({name}), 0D) AS {name}") for name in metrics),
        )
    )


def bus_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length eligible for 30 km/h (metres) and the added travel time (seconds) for each bus route."""
    elements = Elements.read(spark, data_dir)
    layers = build_layers(elements)
    return route_delays(
        assembly.current(elements.relations), layers.lines, Analysis(layers).result()
    )

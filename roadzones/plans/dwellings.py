"""Approximate statistics on the exposure of dwellings to road noise, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from roadzones.operators.proximity import find_proximity_matches
from roadzones.operators.selection import select_dwellings, select_roads
from roadzones.operators.shapes import as_shapes, buffer_zones
from roadzones.plans.element_profiles import HLL_BITS
from roadzones.plans.inputs import (
    distinct_road_shapes,
    read_lines,
    read_places,
    read_relevant_roads,
)
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import materialize_all, new_folder, store

MAX_SETBACK_M = 100
PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _find_dwellings_near_roads(
    spark: SparkSession, data_dir: str, roads: DataFrame, radius_m: float
) -> DataFrame:
    dwellings = as_shapes(
        select_dwellings(read_places(spark, data_dir)).select("fid", "geom")
    )
    # Buffer the roads, since there are far fewer roads than dwellings.
    return find_proximity_matches(
        *materialize_all(dwellings, buffer_zones(roads, radius_m))
    )


def approx_setback_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of dwelling-to-road distance per road class, for dwellings within 100 m."""
    roads = distinct_road_shapes(
        select_roads(read_lines(spark, data_dir)), "highway"
    ).select("highway", "rings")
    matches = _find_dwellings_near_roads(spark, data_dir, roads, MAX_SETBACK_M)
    setbacks = matches.groupBy("fid", "highway").agg(F.min("distance_m").alias("m"))
    summary = setbacks.groupBy("highway").agg(
        count("*").alias("n_dwellings"),
        percentile_approx(
            "m", [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
        ).alias("setbacks"),
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "setbacks")).alias(
        "pct", "setback_m"
    )
    return summary.select("*", by_percentile).select(
        "highway", "pct", "n_dwellings", "setback_m"
    )


def approx_exposed_dwellings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct dwellings within 15 m of relevant roads by road class, speed limit, both and overall.

    One HLL sketch is stored per class and limit; ``hll_union_agg`` over any subset counts each dwelling once.
    """
    roads = distinct_road_shapes(
        read_relevant_roads(spark, data_dir), "highway", "maxspeed"
    )
    pairs = (
        _find_dwellings_near_roads(spark, data_dir, roads, DEFAULT_RULES.noise_radius_m)
        .drop("distance_m")
        .distinct()
    )
    sketches = pairs.groupBy("highway", "maxspeed").agg(
        F.sum("copies").alias("n_pairs"),
        hll_sketch_agg("fid", HLL_BITS).alias("dwellings"),
    )
    stored_sketches = store(sketches, folder or new_folder(spark, "exposure-sketches"))
    level = get(
        lit(["highway_maxspeed", "highway", "maxspeed", "all"]),
        grouping_id().cast("int"),
    )
    estimates = stored_sketches.cube("highway", "maxspeed").agg(
        level.alias("level"),
        F.sum("n_pairs").alias("n_pairs"),
        hll_sketch_estimate(hll_union_agg("dwellings")).alias("n_dwellings"),
    )
    return estimates.select("level", "highway", "maxspeed", "n_pairs", "n_dwellings")

"""Select the roads relevant to the analysis and link roads into streets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roadzones.functions import tags, utm
from roadzones.operators.selection import select_roads
from roadzones.operators.shapes import as_lines, with_derived_columns, metric_length
from roadzones.operators.streets import link_streets
from roadzones.plans.inputs import read_lines, read_relevant_roads
from roadzones.rules import RULE_SETS
from roadzones.runtime import materialize, new_folder, store
from roadzones.sources.layers import cluster_layer


def relevant_roads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a layer of the roads tagged with a speed limit other than 30, with vertices in metres."""
    # Cluster by location first, so that sampling the partition ranges does not also reproject the roads.
    layer = cluster_layer(read_relevant_roads(spark, data_dir))
    layer = layer.withColumn("path", utm.metric_path(expr("geom.rings[0]")))
    layer = with_derived_columns(
        layer, length_m="element_at(path, -1).m", vertices="arrays_zip(path.x, path.y)"
    ).drop("path")
    stored_roads = store(layer, folder or new_folder(spark, "relevant-roads"))
    return stored_roads.select(
        "fid", "osm_id", "name", "highway", "maxspeed", "length_m", "vertices"
    )


def speed_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road count and length per road class and maxspeed, and whether each rule set's speed filter passes."""
    roads = select_roads(read_lines(spark, data_dir)).withColumn(
        "length_m", metric_length()
    )
    totals = roads.groupBy("highway", "maxspeed").agg(
        count("*").alias("n_roads"), F.sum("length_m").alias("length_m")
    )
    rule_flags = (
        tags.passes_speed_rule(col("maxspeed"), rules).alias(f"kept_by_{name}")
        for name, rules in RULE_SETS.items()
    )
    return totals.select("highway", "maxspeed", *rule_flags, "n_roads", "length_m")


def street_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's position and direction in its street, a chain of connected roads with the same name."""
    roads = materialize(
        as_lines(
            select_roads(read_lines(spark, data_dir)).select("fid", "name", "geom")
        ).drop("path")
    )
    return link_streets(roads).drop("length_m")

"""Profile OSM contributor activity and tag usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from roadzones.functions import tags
from roadzones.operators import assembly
from roadzones.operators.ordering import lower_median
from roadzones.plans.elements import read_current
from roadzones.rules import DEFAULT_RULES
from roadzones.runtime import materialize
from roadzones.sources.tables import Elements, read_table

# An HLL distinct count with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.2% of total occurrences.
_MAX_TRACKED_VALUES = 1500


def mapper_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the nodes each user last edited, the roads that reference them, and the edit timestamps."""
    raw_nodes = read_table(spark, data_dir, "osm_nodes").withColumn(
        "tagged", tags.tag_count() > 0
    )
    # Wrap user_id in a struct to make the join key null-safe for unknown users.
    nodes = materialize(
        assembly.current(raw_nodes).selectExpr(
            "id", "struct(user_id) AS user", "tagged", "changed_at"
        )
    )

    node_stats = nodes.groupBy("user").agg(
        count("*").alias("n_nodes"),
        count_if("tagged").alias("n_tagged"),
        F.min("changed_at").alias("oldest_change"),
        F.max("changed_at").alias("newest_change"),
    )
    ways = read_current(spark, data_dir, "osm_ways").filter(
        tags.tag("highway").isin(*DEFAULT_RULES.road_classes)
    )
    node_refs = ways.selectExpr("id AS way", "explode(array_distinct(refs)) AS id")
    road_counts = (
        node_refs.join(nodes, "id")
        .groupBy("user")
        .agg(count_distinct("way").alias("n_roads"))
    )
    edit_times = nodes.filter("changed_at IS NOT NULL").selectExpr(
        "user", "unix_micros(changed_at) AS value", "1L AS weight"
    )
    return (
        node_stats.join(road_counts, "user", "left")
        .join(lower_median(edit_times, "user"), "user", "left")
        .selectExpr(
            "user.user_id",
            "n_nodes",
            "n_tagged",
            "coalesce(n_roads, 0) AS n_roads",
            "oldest_change",
            "timestamp_micros(median) AS median_change",
            "newest_change",
        )
    )


def approx_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per element type and tag key, and estimate the cardinality and most frequent value.

    Only fixed-size sketches are shuffled, regardless of a key's cardinality.
    """
    elements = Elements(
        *map(assembly.current, Elements.read(spark, data_dir))
    ).stacked()
    tag_entries = elements.selectExpr(
        "element_type", "explode(tags) AS (tag_key, value)"
    )
    tag_stats = tag_entries.groupBy("element_type", "tag_key").agg(
        count("*").alias("n_uses"),
        # Hash the values first, because the HLL sketch ignores empty strings.
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(nvl2(value, xxhash64(value), NULL), {HLL_BITS})) AS n_values"
        ),
        expr(
            f"get(approx_top_k(value, 1, {_MAX_TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL), 0) AS top"
        ),
        F.min("value").alias("any_value"),
    )
    # If no frequency exceeds the sketch's error bound, any value is an acceptable fallback for the most frequent.
    return tag_stats.selectExpr(
        "element_type",
        "tag_key",
        "n_uses",
        "least(n_values, n_uses) AS n_values",
        "coalesce(top.item, any_value) AS top_value",
        "coalesce(top.count, 1) AS top_uses",
    )

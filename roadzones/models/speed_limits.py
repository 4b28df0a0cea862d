"""Predict which roads without a speed tag already have a low speed limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from roadzones.functions import tags
from roadzones.models.training import (
    tag_tokens,
    token,
    train_and_score,
    with_local_share,
    assign_train_test_split,
)
from roadzones.operators.selection import select_roads
from roadzones.operators.shapes import as_anchors, metric_length
from roadzones.runtime import new_folder
from roadzones.sources.tables import read_table

_NEIGHBOURHOOD_M = 400.0


def score_roads(lines: DataFrame, folder: str) -> DataFrame:
    """Predict each road's ``p_slow`` from its class, name, length, other tags and nearby speed limits."""
    maxspeed = tags.tag("maxspeed")
    roads = assign_train_test_split(
        select_roads(lines), when(maxspeed.isNotNull(), tags.is_slow(maxspeed))
    )
    roads = with_local_share(
        as_anchors(roads.withColumn("length_m", metric_length())),
        _NEIGHBOURHOOD_M,
        "highway",
    )
    feature_tokens = (
        token("class", "highway"),
        token("name ending", "right(lower(trim(name)), 3)"),
        token("length", "floor(log2(length_m + 1))"),
        token("slow nearby", "rint(local_share * 4)"),
    )
    tokens = f"concat(array({', '.join(feature_tokens)}), {tag_tokens('maxspeed')})"
    scored_df = train_and_score(
        roads.selectExpr("fid", "subset", "label", f"{tokens} AS tokens"), folder
    )
    return scored_df.toDF("fid", "subset", "is_slow", "p_slow")


def predict_missing_speed_limits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the probability that each road is slow, to cover the untagged roads the analysis would drop."""
    return score_roads(
        read_table(spark, data_dir, "map_lines"),
        folder or new_folder(spark, "speed-model"),
    )

"""Predict which buildings of unknown use are dwellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from roadzones.functions import geometry as g
from roadzones.functions import tags, utm
from roadzones.models.training import (
    tag_tokens,
    token,
    train_and_score,
    with_local_share,
    assign_train_test_split,
)
from roadzones.operators.shapes import with_derived_columns
from roadzones.runtime import new_folder
from roadzones.sources.tables import read_table

_NEIGHBOURHOOD_M = 150.0


def score_buildings(polygons: DataFrame, folder: str) -> DataFrame:
    """Predict each building's ``p_dwelling`` from its size, shape, other tags and neighbouring buildings."""
    label = when(col("building") != "yes", tags.is_dwelling())
    outline = utm.ring_to_metres(expr("geom.rings[0]"))
    buildings = with_derived_columns(
        assign_train_test_split(
            polygons.filter("building IS NOT NULL"), label
        ).withColumn("outline", outline),
        area_m2=f"abs({g.signed_area('outline')})",
        perimeter_m=g.ring_length("outline"),
    )
    feature_tokens = (
        token("area", "floor(3 * log2(area_m2 + 1))"),
        token("rough area", "floor(log2(area_m2 + 1))"),
        token(
            "compactness", "floor(try_divide(160 * area_m2, perimeter_m * perimeter_m))"
        ),
        token("corners", "least(size(outline), 12)"),
        token("courtyard", "size(geom.rings) > 1"),
        token("named", "name IS NOT NULL"),
        token("amenity", "amenity"),
        token("leisure", "leisure"),
    )
    features_df = buildings.selectExpr(
        "fid",
        "subset",
        "label",
        "outline[0].x AS x",
        "outline[0].y AS y",
        f"concat(array({', '.join(feature_tokens)}), {tag_tokens('building')}) AS tokens",
    )
    examples = with_local_share(features_df, _NEIGHBOURHOOD_M).selectExpr(
        "fid",
        "subset",
        "label",
        f"array_append(tokens, {token('homes nearby', 'rint(local_share * 4)')}) AS tokens",
    )
    return train_and_score(examples, folder).toDF(
        "fid", "subset", "is_dwelling", "p_dwelling"
    )


def classify_untyped_buildings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each building's dwelling probability, to cover the ``building=yes`` rows the noise rule would miss."""
    return score_buildings(
        read_table(spark, data_dir, "map_polygons"),
        folder or new_folder(spark, "building-model"),
    )

"""Jobs that run the eligibility analysis and write its result table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadzones.operators.keys import require_unique_key
from roadzones.operators.ordering import assign_ids
from roadzones.operators.shapes import columns_except, with_bbox
from roadzones.plans.analysis import Analysis
from roadzones.rules import DEFAULT_RULES, DOCUMENTED_RULES, Rules
from roadzones.runtime import new_folder, store
from roadzones.sources.layers import Area, read_layer, with_z_order
from roadzones.sources.tables import LAYER_TABLES, Layers, table_path

# Bounding box of the default study area, in degrees.
STUDY_AREA = Area(min_lon=8.7875, min_lat=53.0709, max_lon=8.8282, max_lat=53.0769)

RESULT_COLUMNS = (
    "fid",
    "id",
    "osm_id",
    "name",
    "highway",
    "justification",
    "length_m",
    "geom",
)


def assign_result_ids(result: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Assign sequential IDs to eligible roads in Z-order and validate that ``id`` is a unique key."""
    numbered = assign_ids(
        with_z_order(with_bbox(result, "geom")), ["location", "fid"], within
    )
    require_unique_key(numbered, "id", within)
    return numbered.select(
        *within,
        *RESULT_COLUMNS,
        *columns_except(result, *within, *RESULT_COLUMNS),
        "bbox"
    )


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    result_path: str,
    rules: Rules = DEFAULT_RULES,
    area: Area | None = None,
    with_category: bool = False,
) -> DataFrame:
    """Analyse the layers in ``data_dir``, overwrite the table at ``result_path``, and return it as a DataFrame.

    If ``area`` is given, input features are filtered to that area. The table is clustered by location, so
    ``read_layer(spark, result_path, area)`` skips most data outside the area. If ``with_category`` is set,
    the table also includes each road's ``category``.
    """
    if area is None:
        layers = Layers.read(spark, data_dir)
    else:
        paths = [table_path(spark, data_dir, name) for name in LAYER_TABLES.values()]
        layers = Layers(*(read_layer(spark, path, area) for path in paths))
    return store(
        assign_result_ids(Analysis(layers, rules).result(with_category)), result_path
    ).select(*RESULT_COLUMNS)


def eligible_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return all road segments eligible for a 30 km/h limit, one row per road."""
    return run_analysis(spark, data_dir, folder or new_folder(spark, "eligible"))


def eligible_segments_default_area(
    spark: SparkSession,
    data_dir: str,
    area: Area = STUDY_AREA,
    folder: str | None = None,
) -> DataFrame:
    """Return eligible segments for the features matching a bounding box filter. Geometries are not clipped to it."""
    return run_analysis(
        spark, data_dir, folder or new_folder(spark, "eligible"), area=area
    )


def eligible_segments_documented_rules(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return eligible segments with untagged roads included, street gaps filled and all reasons listed."""
    return run_analysis(
        spark, data_dir, folder or new_folder(spark, "eligible"), DOCUMENTED_RULES
    )

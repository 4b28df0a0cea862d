"""Spatially clustered layer storage.

Rows are sorted along a Z-order curve and stored with a ``bbox`` column. Parquet statistics then
let a spatial filter skip the files, row groups and pages outside the requested area.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadzones.functions import crs, tiles
from roadzones.functions import geometry as g
from roadzones.operators.shapes import with_bbox
from roadzones.runtime import store


@dataclass(frozen=True)
class Area:
    """A bounding box in degrees of longitude and latitude."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self) -> None:
        if not (
            -180 <= self.min_lon <= self.max_lon <= 180
            and -85 <= self.min_lat <= self.max_lat <= 85
        ):
            raise ValueError(
                f"{self} must lie within ±180 and ±85 degrees, with no minimum above its maximum"
            )


def mercator_box(min_lon: str, min_lat: str, max_lon: str, max_lat: str) -> str:
    return g.box(
        crs.mercator_x(min_lon),
        crs.mercator_y(min_lat),
        crs.mercator_x(max_lon),
        crs.mercator_y(max_lat),
    )


def ensure_bbox(layer: DataFrame) -> DataFrame:
    """Add a ``bbox`` column unless the layer already has one."""
    return layer if "bbox" in layer.columns else with_bbox(layer)


def filter_bbox(layer: DataFrame, area: Area) -> DataFrame:
    """Return the features whose EPSG:3857 bounding box overlaps or touches ``area``, without clipping them."""
    bounds = map(g.double, (area.min_lon, area.min_lat, area.max_lon, area.max_lat))
    return (
        ensure_bbox(layer)
        .filter(g.boxes_intersect("bbox", mercator_box(*bounds)))
        .select(*layer.columns)
    )


def with_z_order(layer: DataFrame) -> DataFrame:
    """Add ``location``, the Z-order index of each feature's bounding box centre."""
    centre = "(bbox.xmin + bbox.xmax) / 2", "(bbox.ymin + bbox.ymax) / 2"
    return ensure_bbox(layer).withColumn("location", expr(tiles.z_order(*centre)))


def cluster_layer(layer: DataFrame, leading_cols: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort a layer by Z-order. Ties are broken by ``fid`` to avoid skew from co-located features."""
    sort_cols = [*leading_cols, "location", "fid"]
    return (
        with_z_order(layer)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("location")
    )


def write_layer(
    layer: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the layer at ``path`` and return a DataFrame that reads it back."""
    return store(cluster_layer(layer, partition_by), path, partition_by)


def read_layer(spark: SparkSession, path: str, area: Area | None = None) -> DataFrame:
    """Read a stored layer, optionally filtered to features whose bounding box intersects ``area``."""
    layer = spark.read.parquet(path)
    return filter_bbox(layer, area) if area else layer

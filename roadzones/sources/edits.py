"""Validation, ordering and merging of edits to layer features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from roadzones.functions import crs, tags, utm
from roadzones.functions import geometry as g
from roadzones.operators.shapes import with_bbox
from roadzones.sources.tables import LAYER_KINDS, LAYER_SCHEMA, Layers
from roadzones.sources.upserts import UpsertTable

DELETED_PARTITION = "deleted"


def validate_edits(edits: DataFrame) -> DataFrame:
    """Add a ``reason`` column holding the validation error, or NULL for valid edits."""
    reason = """CASE
        WHEN fid IS NULL THEN 'no fid'
        WHEN edited_at IS NULL THEN 'no time'
        WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'unknown op'
        WHEN op = 'upsert' AND geom IS NULL THEN 'upsert without geometry' END"""
    return edits.withColumn("reason", expr(reason))


def describes_road() -> Column:
    """Return a predicate that is true if a valid edit upserts a road. Never NULL."""
    is_road_upsert = (
        (col("op") == "upsert") & (col("geom.kind") == "LineString") & tags.is_road()
    )
    return coalesce(is_road_upsert, lit(False))


def edit_order() -> Column:
    """Return a sort key that ranks later edits higher. Unedited rows, where both columns are NULL, rank lowest."""
    return struct("edited_at", "edit_id")


class EditedLayers:
    """A table of all three layers, partitioned by ``layer``, that accepts out-of-order edits.

    Deleted features remain as tombstones in the 'deleted' partition, so a late-arriving older edit cannot restore them.
    Each feature stores its ``bbox`` in ``box_srid``, so spatial filters do not need to read the geometry.
    """

    def __init__(
        self, spark: SparkSession, path: str, box_srid: int = crs.WEB_MERCATOR
    ) -> None:
        schema = f"{LAYER_SCHEMA}, bbox {g.BOX_TYPE}, edited_at timestamp, edit_id bigint, layer string"
        self.table = UpsertTable(spark, path, schema, ["fid"], partition_by=("layer",))
        self.box_srid = box_srid

    def _boxed(self, features: DataFrame) -> DataFrame:
        if self.box_srid == crs.WEB_MERCATOR:
            return with_bbox(features)
        return with_bbox(
            features.withColumn(
                "metric", utm.rings_to_metres("geom.rings", self.box_srid)
            ),
            "metric",
        )

    def load(self, layers: Layers) -> None:
        unedited = layers.features().selectExpr(
            "*", "timestamp(NULL) AS edited_at", "bigint(NULL) AS edit_id"
        )
        self.table.load(self._boxed(unedited))

    def apply(self, batch_id: int, edits: DataFrame) -> None:
        """Merge valid edits, keeping the latest per ``fid`` by ``edit_order`` regardless of arrival order."""
        layer = when(col("op") == "delete", DELETED_PARTITION)
        for name, geometry_type in LAYER_KINDS.items():
            layer = layer.when(col("geom.kind") == geometry_type, name)
        self.table.merge(
            batch_id, self._boxed(edits.withColumn("layer", layer)), edit_order()
        )

    def features(self, before: int | None = None) -> DataFrame:
        return self.table.read(before).filter(col("layer") != DELETED_PARTITION)

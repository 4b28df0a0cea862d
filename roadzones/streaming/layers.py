"""Incrementally update the three map layers from the stream of feature edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadzones.functions import tags
from roadzones.runtime import concurrently, new_folder
from roadzones.sources.edits import EditedLayers, validate_edits
from roadzones.sources.quarantine import filter_valid_rows, rejected
from roadzones.sources.tables import SCHEMAS, Layers
from roadzones.sources.upserts import AppendTable
from roadzones.streaming.feeds import read_feed, start_job


class LayerUpserts:
    """Merges valid edits into the layers stored in ``folder`` and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, layers: Layers) -> None:
        self.spark, self.folder = spark, folder
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['feature_edits']}, reason string"
        )
        self.layers = EditedLayers(spark, f"{folder}/layers")
        self.layers.load(layers)

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_job(
            validate_edits(edits), self.folder, self.handle, trigger_interval
        )

    def handle(self, batch_id: int, edits: DataFrame) -> None:
        concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_id, rejected(edits)),
            lambda: self.layers.apply(batch_id, filter_valid_rows(edits)),
        )

    def read(self) -> DataFrame:
        return self.layers.features().selectExpr(
            "fid",
            "layer",
            "osm_id",
            *tags.TAG_COLUMNS,
            "tags['maxspeed'] AS maxspeed",
            "geom.rings",
            "edit_id",
        )


def stream_layer_upserts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return every feature that remains after all edits, with the ID of its latest applied edit, if any."""
    job = LayerUpserts(
        spark,
        folder or new_folder(spark, "layer-upserts"),
        Layers.read(spark, data_dir),
    )
    job.start(read_feed(spark, data_dir, "feature_edits")).awaitTermination()
    return job.read()

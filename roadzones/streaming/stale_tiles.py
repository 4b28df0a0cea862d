"""Track the map tiles invalidated by each day's edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from roadzones.functions import geometry as g
from roadzones.functions import tiles
from roadzones.operators.shapes import with_derived_columns, with_bbox
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources.edits import validate_edits
from roadzones.sources.quarantine import filter_valid_rows
from roadzones.sources.tables import Layers
from roadzones.sources.upserts import UpsertTable
from roadzones.streaming.feeds import read_feed, start_job

ZOOM = 15

_KEY = ["edit_day", "tile_x", "tile_y"]
_KEY_SCHEMA = "edit_day date, tile_x int, tile_y int"
_DAY_TILE_POSITION_EXPR = f"shiftleft(shiftleft(bigint(unix_date(edit_day)), {ZOOM}) + tile_x, {ZOOM}) + tile_y"


def _with_tile_range(features: DataFrame) -> DataFrame:
    """Add ``tiles``, the range of tile coordinates that a feature's bounding box intersects."""
    tile_bounds = (
        tiles.tile_x("bbox.xmin", ZOOM),
        tiles.tile_y("bbox.ymax", ZOOM),
        tiles.tile_x("bbox.xmax", ZOOM),
        tiles.tile_y("bbox.ymin", ZOOM),
    )
    return with_derived_columns(with_bbox(features), tiles=g.box(*tile_bounds))


class StaleTiles:
    """Tracks stale tiles in ``folder``. An edit invalidates tiles in its own bounding box and the stored feature's."""

    def __init__(self, spark: SparkSession, folder: str, layers: Layers) -> None:
        self.spark, self.folder = spark, folder
        metric_fields = "n_edits bigint, n_features bigint, last_edited_at timestamp"
        self.tiles = UpsertTable(
            spark,
            f"{folder}/tiles",
            f"{_KEY_SCHEMA}, {metric_fields}",
            _KEY,
            position=_DAY_TILE_POSITION_EXPR,
        )
        self.counted = UpsertTable(
            spark,
            f"{folder}/counted",
            f"{_KEY_SCHEMA}, fid bigint",
            [*_KEY, "fid"],
            position=_DAY_TILE_POSITION_EXPR,
        )
        tile_ranges = _with_tile_range(layers.features()).selectExpr(
            "fid", "tiles AS stored"
        )
        self.stored = UpsertTable(
            spark, f"{folder}/stored", tile_ranges.schema, ["fid"]
        )
        self.stored.load(tile_ranges)

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        edits_with_tiles = _with_tile_range(
            filter_valid_rows(validate_edits(edits))
        ).selectExpr(
            "edit_id",
            "fid",
            "edited_at",
            "date_from_unix_date(int(floor(unix_seconds(edited_at) / 86400))) AS edit_day",
            "IF(op = 'upsert', tiles, NULL) AS own",
        )
        return start_job(
            edits_with_tiles.dropDuplicates(["edit_id"]),
            self.folder,
            self.handle,
            trigger_interval,
        )

    def _touches(self, edits: DataFrame) -> DataFrame:
        """Count edits per day, tile and ``fid``, pre-aggregating by tile range before exploding into tiles."""
        last_edited_at = F.max("edited_at").alias("edited_at")
        edit_counts = edits.groupBy("fid", "edit_day", "own").agg(
            count("*").alias("n_edits"), last_edited_at
        )
        in_edit_range = g.boxes_intersect(
            "own", g.box("tile_x", "tile_y", "tile_x", "tile_y")
        )
        return (
            edit_counts.join(self.stored.matching(None, edits), "fid", "left")
            .selectExpr("*", "posexplode(array(own, stored)) AS (second, box)")
            .selectExpr("*", "explode(sequence(box.xmin, box.xmax)) AS tile_x")
            .selectExpr("*", "explode(sequence(box.ymin, box.ymax)) AS tile_y")
            .filter(f"second = 0 OR own IS NULL OR NOT {in_edit_range}")
            .groupBy(*_KEY, "fid")
            .agg(F.sum("n_edits").alias("n_edits"), last_edited_at)
        )

    def handle(self, batch_id: int, edits: DataFrame) -> None:
        tile_edits = materialize(self._touches(edits))
        already_counted = self.counted.matching(batch_id, tile_edits).withColumn(
            "known", lit(True)
        )
        tile_edits = materialize(
            tile_edits.join(already_counted, [*_KEY, "fid"], "left")
        )
        increments = tile_edits.selectExpr(
            *_KEY,
            "n_edits",
            "IF(known, 0L, 1L) AS n_features",
            "edited_at AS last_edited_at",
        )
        totals = (
            self.tiles.matching(batch_id, tile_edits)
            .unionByName(increments)
            .groupBy(*_KEY)
            .agg(
                F.sum("n_edits").alias("n_edits"),
                F.sum("n_features").alias("n_features"),
                F.max("last_edited_at").alias("last_edited_at"),
            )
        )
        concurrently(
            self.spark,
            lambda: self.counted.commit(batch_id, tile_edits.filter("known IS NULL")),
            lambda: self.tiles.commit(batch_id, totals),
        )

    def read(self) -> DataFrame:
        return self.tiles.read()


def stream_stale_tiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the number of edits and features that invalidate each zoom-15 tile, per UTC day."""
    job = StaleTiles(
        spark, folder or new_folder(spark, "stale-tiles"), Layers.read(spark, data_dir)
    )
    job.start(read_feed(spark, data_dir, "feature_edits")).awaitTermination()
    return job.read()

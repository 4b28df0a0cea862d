"""Jobs for the analysis areas requested by planners. An area selects whole features by their bounding box."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, struct, to_json, xxhash64

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.grid import bbox_join
from roadzones.operators.proximity import distance_join
from roadzones.operators.selection import deduplicate_features
from roadzones.operators.shapes import as_shapes, with_bbox
from roadzones.plans.analysis import Analysis, is_relevant_feature
from roadzones.plans.eligibility import assign_result_ids
from roadzones.plans.inputs import read_features, read_relevant_roads, trigger_shapes
from roadzones.rules import DEFAULT_RULES, Rules
from roadzones.runtime import concurrently, materialize, materialize_all, new_folder
from roadzones.sources.layers import ensure_bbox, mercator_box, write_layer
from roadzones.sources.quarantine import filter_valid_rows, quarantine
from roadzones.sources.tables import Layers, read_table
from roadzones.sources.upserts import UpsertTable

AREAS_PER_WAVE = 100_000

_CELL_SIZE = 2048.0
_BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")
_RESULT_SCHEMA = (
    "area_id bigint, fid bigint, id bigint, osm_id bigint, name string, highway string, justification string, "
    f"length_m double, geom {g.RINGS_TYPE}"
)


def validate_areas(areas: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each area's validation error, or NULL if it is valid."""
    reason = """CASE
        WHEN min_lon + min_lat + max_lon + max_lat IS NULL THEN 'a corner is missing'
        WHEN greatest(abs(min_lon), abs(max_lon)) > 180 OR greatest(abs(min_lat), abs(max_lat)) > 85
            THEN 'a corner is out of range'
        WHEN min_lon > max_lon OR min_lat > max_lat THEN 'a minimum is above its maximum' END"""
    return areas.withColumn("reason", expr(reason))


def _area_boxes(areas: DataFrame) -> DataFrame:
    return areas.selectExpr("area_id", f"{mercator_box(*_BOUNDS_COLUMNS)} AS bbox")


def select_by_areas(features: DataFrame, areas: DataFrame) -> DataFrame:
    """Join features to valid areas by bounding box, returning one row per match with ``area_id`` and ``area_box``."""
    return bbox_join(
        ensure_bbox(features), _area_boxes(areas), _CELL_SIZE
    ).withColumnRenamed("other_bbox", "area_box")


class AreaResults:
    """Per-area analysis results, stored in ``folder`` and sorted by area.

    Areas are analysed in batches (waves). Each batch is a single run over all its areas, and is recorded
    in ``finished`` only after its rows are committed. That table holds each area's bounding box and the
    ``basis`` of its result, a digest of the rules and the relevant input features.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.folder, self.rules = folder, rules
        self.roads = UpsertTable(spark, f"{folder}/roads", _RESULT_SCHEMA, ["area_id"])
        bounds_schema = ", ".join(f"{column} double" for column in _BOUNDS_COLUMNS)
        finished_schema = f"area_id bigint, {bounds_schema}, basis string"
        self.finished = UpsertTable(
            spark, f"{folder}/finished", finished_schema, ["area_id"]
        )

    def _basis(self, layers: Layers) -> str:
        row_hash = xxhash64(
            "fid", "osm_id", to_json(struct(*tags.TAG_COLUMNS, "tags")), "geom"
        )
        checksum = (
            layers.features()
            .filter(is_relevant_feature(self.rules))
            .agg(F.sum(row_hash.cast("decimal(20)")))
            .first()[0]
        )
        return f"{self.rules.digest}/{checksum}"

    def _analyse(self, layers: Layers, areas: DataFrame) -> None:
        batch_id = self.finished.last_batch() + 1
        features = select_by_areas(
            layers.features().filter(is_relevant_feature(self.rules)), areas
        )
        area_layers = Layers.split(materialize(features.drop("bbox", "area_box")))
        result = assign_result_ids(
            Analysis(area_layers, self.rules, by=["area_id"]).result(),
            within=["area_id"],
        )
        self.roads.commit(batch_id, result, removed=areas)
        self.finished.commit(batch_id, areas)

    def rerun(self, layers: Layers, areas: DataFrame) -> None:
        """Analyse the given valid areas, overwriting only their rows."""
        self._analyse(layers, areas.withColumn("basis", lit(self._basis(layers))))

    def resume(
        self, layers: Layers, areas: DataFrame, areas_per_wave: int = AREAS_PER_WAVE
    ) -> None:
        """Sync the stored results with ``areas``, skipping those already finished with the same bounds and basis.

        Invalid areas are quarantined. Results for invalid areas and areas that are no longer listed are deleted.
        """
        valid_areas = quarantine(validate_areas(areas), self.folder).withColumn(
            "basis", lit(self._basis(layers))
        )
        finished = self.finished.read()
        obsolete, pending = materialize_all(
            finished.join(valid_areas, "area_id", "left_anti"),
            valid_areas.join(finished, finished.columns, "left_anti"),
        )
        if not obsolete.isEmpty():
            batch = self.finished.last_batch() + 1
            self.roads.remove(batch, obsolete)
            self.finished.remove(batch, obsolete)
        num_batches = math.ceil(pending.count() / areas_per_wave)
        for batch in range(num_batches):
            self._analyse(
                layers,
                pending.filter(pmod(xxhash64("area_id"), lit(num_batches)) == batch),
            )

    def read(self) -> DataFrame:
        return self.roads.read(before=self.finished.last_batch() + 1)


def eligible_segments_per_area(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the eligible roads for each requested area, analysed using only that area's features."""
    results = AreaResults(spark, folder or new_folder(spark, "eligible-by-area"))
    results.resume(
        Layers.read(spark, data_dir), read_table(spark, data_dir, "analysis_areas")
    )
    return results.read()


def read_layer_by_areas(layer: DataFrame, areas: DataFrame) -> DataFrame:
    """Apply ``select_by_areas`` to a stored layer, pruning the scan to the combined bounding box of the areas."""
    bounds = (
        expr(f"coalesce({bound[1:]}(bbox.{bound}), 0D)")
        for bound in ("xmin", "ymin", "xmax", "ymax")
    )
    envelope = g.box(*map(g.double, _area_boxes(areas).agg(*bounds).first()))
    return select_by_areas(layer.filter(g.boxes_intersect("bbox", envelope)), areas)


def clustered_layer_area_reads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the layers clustered by location, then read back the features of each requested area."""
    folder = folder or new_folder(spark, "clustered")
    stored_layers, areas = concurrently(
        spark,
        lambda: write_layer(
            read_features(spark, data_dir), f"{folder}/layers", partition_by=("layer",)
        ),
        lambda: quarantine(
            validate_areas(read_table(spark, data_dir, "analysis_areas")), folder
        ),
    )
    return read_layer_by_areas(stored_layers, areas).selectExpr(
        "area_id", "fid", "layer", "osm_id", "size(flatten(geom.rings)) AS n_vertices"
    )


def triggers_missed_at_area_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triggers that lie outside an area but are within range of one of its roads."""
    areas = filter_valid_rows(
        validate_areas(read_table(spark, data_dir, "analysis_areas"))
    )
    roads = deduplicate_features(
        read_relevant_roads(spark, data_dir).selectExpr("fid AS road_fid", "geom"),
        "road_fid",
    )
    triggers = with_bbox(read_features(spark, data_dir).filter(tags.is_trigger()))
    roads, triggers = materialize_all(
        as_shapes(with_bbox(roads)), trigger_shapes(triggers, "bbox")
    )
    area_roads = materialize(
        select_by_areas(roads.select("road_fid", "copies", "bbox"), areas).drop("bbox")
    )
    road_shapes = materialize(
        roads.select("road_fid", "rings").join(area_roads, "road_fid", "left_semi")
    )
    return (
        distance_join(road_shapes, triggers.drop("bbox"))
        .join(
            triggers.select("trigger_fid", "trigger_type", "bbox"),
            ["trigger_fid", "trigger_type"],
        )
        .join(area_roads, "road_fid")
        .filter(f"NOT {g.boxes_intersect('bbox', 'area_box')}")
        .groupBy("area_id", "trigger_fid", "trigger_type")
        .agg(F.sum("copies").alias("n_roads"), F.min("distance_m").alias("distance_m"))
    )

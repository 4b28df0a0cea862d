"""Alerts for edits that place a school, crossing or home within its trigger radius of a road without a 30 km/h limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadzones.functions import geometry as g
from roadzones.functions import tags
from roadzones.operators.grid import explode_bbox_cells, explode_edge_cell_keys
from roadzones.operators.proximity import distance_join
from roadzones.operators.selection import select_relevant_roads
from roadzones.operators.shapes import shape_edges, with_bbox
from roadzones.plans.inputs import road_shapes, trigger_shapes
from roadzones.runtime import materialize, new_folder
from roadzones.sources.edits import validate_edits
from roadzones.sources.quarantine import filter_valid_rows
from roadzones.sources.tables import read_table
from roadzones.sources.upserts import AppendTable, UpsertTable
from roadzones.streaming.feeds import read_feed, start_job

_CELL_M = 1024.0
_ALERT_SCHEMA = (
    "edit_id bigint, trigger_type string, road_fid bigint, trigger_fid bigint, edited_at timestamp, "
    "road_name string, distance_m double"
)


class TriggerAlerts:
    """Appends an alert to ``folder`` per edit and relevant road within its radius. Edits to roads are not applied.

    The first run stores the roads by ID, along with a grid index of the cells that each road intersects.
    Each batch looks up only the cells around its edits.
    """

    def __init__(self, spark: SparkSession, folder: str, lines: DataFrame) -> None:
        self.folder = folder
        self.alerts = AppendTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        roads = road_shapes(select_relevant_roads(lines), "name AS road_name")
        self.roads = UpsertTable(spark, f"{folder}/roads", roads.schema, ["road_fid"])
        self.cells = UpsertTable(
            spark, f"{folder}/cells", "cell bigint, road_fid bigint", ["cell"]
        )
        self.roads.load(roads)
        self.cells.load(
            explode_edge_cell_keys(shape_edges(self.roads.read()), _CELL_M)
            .select("cell", "road_fid")
            .distinct()
        )

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        triggers = filter_valid_rows(validate_edits(edits)).filter(
            (col("op") == "upsert") & tags.is_trigger()
        )
        return start_job(
            triggers.dropDuplicates(["edit_id"]),
            self.folder,
            self.handle,
            trigger_interval,
        )

    def handle(self, batch_id: int, edits: DataFrame) -> None:
        triggers = materialize(trigger_shapes(edits, "edit_id", "edited_at"))
        search_boxes = with_bbox(triggers, "rings").selectExpr(
            f"{g.pad_box('bbox', 'radius')} AS bbox"
        )
        candidate_roads = materialize(
            self.cells.matching(
                None, explode_bbox_cells(search_boxes, g.double(_CELL_M))
            )
        )
        self.alerts.append(
            batch_id,
            distance_join(
                materialize(self.roads.matching(None, candidate_roads)), triggers
            ),
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def stream_trigger_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return one alert per edit, trigger type and relevant road within that type's radius."""
    job = TriggerAlerts(
        spark,
        folder or new_folder(spark, "alerts"),
        read_table(spark, data_dir, "map_lines"),
    )
    job.start(read_feed(spark, data_dir, "feature_edits")).awaitTermination()
    return job.read()

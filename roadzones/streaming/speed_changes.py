"""Track speed limit changes and reverts per road."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from roadzones.operators.ordering import sort_into_slices, with_adjacent_value
from roadzones.operators.selection import select_roads
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources.edits import validate_edits, describes_road
from roadzones.sources.quarantine import filter_valid_rows
from roadzones.sources.tables import read_table
from roadzones.sources.upserts import UpsertTable
from roadzones.streaming.feeds import read_feed, start_job

_ENTRY_SCHEMA = "fid bigint, edited_at timestamp, edit_id bigint, maxspeed string"
_COUNT_SCHEMA = (
    "fid bigint, n_changes bigint, n_reverts bigint, first_maxspeed string, last_maxspeed string, "
    "last_changed_at timestamp"
)


def count_changes(history_df: DataFrame) -> DataFrame:
    """Count ``maxspeed`` changes and immediate reverts per ``fid``, in edit order."""
    sorted_df = sort_into_slices(history_df, ["fid"], ["edited_at", "edit_id"])
    lagged_df = with_adjacent_value(sorted_df, ["fid"], struct("maxspeed"), "before")
    changes = materialize(lagged_df.filter("before != struct(maxspeed)"))
    return (
        with_adjacent_value(changes, ["fid"], col("before"), "before_last_change")
        .groupBy("fid")
        .agg(
            count("*").alias("n_changes"),
            expr("count_if(before_last_change = struct(maxspeed)) AS n_reverts"),
            min_by("before.maxspeed", "slot").alias("first_maxspeed"),
            max_by("maxspeed", "slot").alias("last_maxspeed"),
            F.max("edited_at").alias("last_changed_at"),
        )
    )


class SpeedLimitChanges:
    """Maintains the speed limit change counts in ``folder``.

    A late-arriving edit can fall anywhere in a road's history, so each batch recomputes the affected roads from
    their stored ``histories``, which are seeded with the speed limits in ``lines`` on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str, lines: DataFrame) -> None:
        self.spark, self.folder = spark, folder
        self.counts = UpsertTable(spark, f"{folder}/counts", _COUNT_SCHEMA, ["fid"])
        self.histories = UpsertTable(
            spark, f"{folder}/histories", _ENTRY_SCHEMA, ["fid"]
        )
        null_edit_cols = "timestamp(NULL) AS edited_at", "bigint(NULL) AS edit_id"
        self.histories.load(
            select_roads(lines).selectExpr(
                "fid", *null_edit_cols, "tags['maxspeed'] AS maxspeed"
            )
        )

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        road_edits = filter_valid_rows(validate_edits(edits)).filter(describes_road())
        entries = road_edits.selectExpr(
            "fid", "edited_at", "edit_id", "tags['maxspeed'] AS maxspeed"
        )
        return start_job(entries, self.folder, self.handle, trigger_interval)

    def handle(self, batch_id: int, entries: DataFrame) -> None:
        history_df = materialize(
            self.histories.matching(batch_id, entries).unionByName(entries).distinct()
        )
        concurrently(
            self.spark,
            lambda: self.histories.commit(batch_id, history_df),
            lambda: self.counts.commit(batch_id, count_changes(history_df)),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_speed_limit_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each road whose speed limit changed, with its change and revert counts."""
    job = SpeedLimitChanges(
        spark,
        folder or new_folder(spark, "speed-changes"),
        read_table(spark, data_dir, "map_lines"),
    )
    job.start(read_feed(spark, data_dir, "feature_edits")).awaitTermination()
    return job.read()

"""Sessionize incoming changes by user to help detect bulk edits and mass deletions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, session_window, window
from pyspark.sql.streaming import StreamingQuery

from roadzones.runtime import new_folder
from roadzones.sources.upserts import UpsertTable
from roadzones.streaming.feeds import read_feed, start_job

SESSION_GAP_MINUTES = 30

_COUNTS = ("n_changes", "n_deletes", "n_speed_tags")
_SESSION_SCHEMA = f"user_id bigint, started_at timestamp, ended_at timestamp, {' bigint, '.join(_COUNTS)} bigint"


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that are at most ``SESSION_GAP_MINUTES`` apart."""
    agg_exprs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in _COUNTS),
    )
    # Sessions starting in the same 30-minute window always merge. Pre-aggregate so even bulk accounts sort few rows.
    preaggregated_df = (
        sessions.groupBy(
            "user_id", window("started_at", f"{SESSION_GAP_MINUTES} minutes")
        )
        .agg(*agg_exprs)
        .drop("window")
    )
    duration_seconds = "(unix_micros(ended_at) - unix_micros(started_at)) * 0.000001"
    gap_duration = expr(
        f"make_interval(0, 0, 0, 0, 0, {SESSION_GAP_MINUTES}, {duration_seconds})"
    )
    return (
        preaggregated_df.groupBy("user_id", session_window("started_at", gap_duration))
        .agg(*agg_exprs)
        .drop("session_window")
    )


class EditSessions:
    """Maintains the edit sessions in ``folder``. A late-arriving change may merge two existing sessions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, ["user_id"]
        )

    def start(
        self, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        per_change_sessions = changes.filter("user_id IS NOT NULL").selectExpr(
            "change_id",
            "user_id",
            "changed_at AS started_at",
            "changed_at AS ended_at",
            "1L AS n_changes",
            "IF(op = 'delete', 1L, 0L) AS n_deletes",
            "IF(map_contains_key(tags, 'maxspeed'), 1L, 0L) AS n_speed_tags",
        )
        return start_job(
            per_change_sessions.dropDuplicates(["change_id"]).drop("change_id"),
            self.folder,
            self.handle,
            trigger_interval,
        )

    def handle(self, batch_id: int, new_sessions: DataFrame) -> None:
        self.sessions.commit(
            batch_id,
            merge_sessions(
                self.sessions.matching(batch_id, new_sessions).unionByName(new_sessions)
            ),
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each user's edit sessions, split on inactivity gaps of more than 30 minutes."""
    job = EditSessions(spark, folder or new_folder(spark, "sessions"))
    job.start(read_feed(spark, data_dir, "osm_changes")).awaitTermination()
    return job.read()

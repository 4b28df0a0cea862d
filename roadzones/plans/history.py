"""Speed limit history for each road (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from roadzones.functions import tags
from roadzones.operators.ordering import (
    sort_into_slices,
    get_latest_records,
    with_adjacent_value,
    with_row_number,
)
from roadzones.operators.selection import select_roads
from roadzones.runtime import materialize, new_folder, store
from roadzones.sources.edits import validate_edits, describes_road
from roadzones.sources.quarantine import filter_valid_rows
from roadzones.sources.tables import read_table


def speed_limit_periods(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a ``fid`` was a road with the same maxspeed, given valid edits.

    Edit counts per road are unbounded, so a heavily edited road's history is never sorted in a single task.
    """
    state = struct(
        describes_road().alias("live"),
        when(describes_road(), tags.tag("maxspeed")).alias("maxspeed"),
    )
    updates = get_latest_records(
        edits.select("fid", "edited_at", "edit_id", state.alias("state")),
        ["fid", "edited_at"],
        "edit_id",
    )
    snapshot = select_roads(lines).selectExpr(
        "fid",
        "NULL AS edited_at",
        "struct(true AS live, tags['maxspeed'] AS maxspeed) AS state",
    )
    states = sort_into_slices(
        updates.drop("edit_id").unionByName(snapshot), ["fid"], ["edited_at"]
    )
    changes = materialize(
        with_adjacent_value(states, ["fid"], col("state"), "before").filter(
            "state IS DISTINCT FROM before"
        )
    )
    periods = with_adjacent_value(
        changes, ["fid"], struct("edited_at"), "next", ahead=True
    ).filter("state.live")
    return with_row_number(materialize(periods), ["fid"], "period_no").selectExpr(
        "fid",
        "int(period_no) AS period_no",
        "state.maxspeed",
        "edited_at AS valid_from",
        "next.edited_at AS valid_to",
    )


def speed_limit_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each road's speed limits with their validity periods.

    ``valid_from`` is null for the initial snapshot, and ``valid_to`` is null for the current period.
    """
    edits = filter_valid_rows(
        validate_edits(read_table(spark, data_dir, "feature_edits"))
    )
    periods = speed_limit_periods(read_table(spark, data_dir, "map_lines"), edits)
    return store(periods, folder or new_folder(spark, "speed-history"))

"""Incrementally update the stored eligibility result from map edits.

An edit can only change the roads within ``Rules.influence_m`` of it, and those depend only on the
features within that distance of them. Each batch recomputes only that part of the map.
"""

from pyspark.sql import DataFrame, SparkSession

from roadzones.functions import geometry as g
from roadzones.operators.grid import filter_nearby_rows
from roadzones.operators.selection import select_relevant_roads
from roadzones.plans.analysis import Analysis, is_relevant_feature
from roadzones.rules import DEFAULT_RULES, Rules
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources.edits import EditedLayers, validate_edits
from roadzones.sources.quarantine import filter_valid_rows, rejected
from roadzones.sources.tables import SCHEMAS, Layers, read_table
from roadzones.sources.upserts import AppendTable, IncrementalFeedReader, UpsertTable

EDIT_BATCHES = 2

_CELL_M = 512.0
_RESULT_SCHEMA = (
    "fid bigint, osm_id bigint, name string, highway string, justification string, "
    f"length_m double, geom {g.RINGS_TYPE}"
)


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.selectExpr("fid", "struct(*) AS old").join(
        new_df.selectExpr("fid", "struct(*) AS new"), "fid", "full"
    )


class IncrementalResultStore:
    """Stores the layers, eligibility result, ingested edits and quarantined edits under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark, self.rules = spark, rules
        self.layers = EditedLayers(spark, f"{folder}/layers", rules.metric_srid)
        self.result = UpsertTable(spark, f"{folder}/result", _RESULT_SCHEMA, ["fid"])
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['feature_edits']}, reason string"
        )
        self.intake = IncrementalFeedReader(
            spark, f"{folder}/edits", SCHEMAS["feature_edits"], "edit_id"
        )

    def load(self, layers: Layers) -> None:
        """Write the layers and their initial result, unless a previous run already did."""

        def load_initial_result() -> None:
            if not self.result.is_loaded():
                self.result.load(Analysis(layers, self.rules).result())

        concurrently(self.spark, lambda: self.layers.load(layers), load_initial_result)

    def apply(self, feed: DataFrame, num_batches: int = EDIT_BATCHES) -> None:
        """Resume any incomplete batch, then apply the feed's new edits in ``num_batches`` batches by arrival order."""
        for batch_id, edits in self.intake.batches(
            feed, self.result.last_batch(), num_batches
        ):
            self._apply(batch_id, validate_edits(edits))

    def _apply(self, batch_id: int, edits: DataFrame) -> None:
        concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_id, rejected(edits)),
            lambda: self.layers.apply(batch_id, filter_valid_rows(edits)),
        )
        edited_fids = filter_valid_rows(edits).select("fid").distinct()
        old_features, new_features = (
            self.layers.features(n).filter(is_relevant_feature(self.rules))
            for n in (batch_id, batch_id + 1)
        )
        changed_bboxes = materialize(
            old_features.union(new_features)
            .join(edited_fids, "fid", "left_semi")
            .select("bbox")
        )
        radius_m = self.rules.influence_m + self.rules.contact_m
        roads = select_relevant_roads(
            Layers.split(new_features).lines, self.rules
        ).select("fid", "bbox")
        affected_roads = materialize(
            filter_nearby_rows(
                materialize(roads), "fid", changed_bboxes, radius_m, _CELL_M
            )
        )
        nearby_features = materialize(
            filter_nearby_rows(new_features, "fid", affected_roads, radius_m, _CELL_M)
        )

        new_result = (
            Analysis(Layers.split(nearby_features), self.rules)
            .result()
            .join(affected_roads, "fid", "left_semi")
        )
        old_result = self.result.matching(
            batch_id, affected_roads.select("fid").union(edited_fids)
        )
        diff_df = materialize(
            _join_old_and_new(old_result, new_result).filter("old IS DISTINCT FROM new")
        )
        self.result.commit(
            batch_id,
            diff_df.filter("new IS NOT NULL").select("new.*"),
            diff_df.filter("new IS NULL"),
        )

    def changes(self) -> DataFrame:
        """Compare the initial and current results, labelling each road 'added', 'removed' or 'stays'."""
        return _join_old_and_new(
            self.result.read(before=1), self.result.read()
        ).selectExpr(
            "fid",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'stays' END AS change",
            *(
                f"coalesce(new, old).{column} AS {column}"
                for column in ("name", "highway", "justification")
            ),
            "old.length_m AS old_length_m",
            "new.length_m AS new_length_m",
        )


def refresh_eligible_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply batches of edits to a stored result in arrival order, and return each road's change status."""
    result_store = IncrementalResultStore(
        spark, folder or new_folder(spark, "refreshed")
    )
    result_store.load(Layers.read(spark, data_dir))
    result_store.apply(read_table(spark, data_dir, "feature_edits"))
    return result_store.changes()

"""Merge the change feed into stored nodes and ways, and incrementally update the lines built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
)

from roadzones.functions import tags
from roadzones.operators import assembly
from roadzones.operators.shapes import metric_length, stacked
from roadzones.runtime import concurrently, materialize, new_folder
from roadzones.sources.quarantine import filter_valid_rows
from roadzones.sources.tables import SCHEMAS, TAGS, Elements, read_table
from roadzones.sources.upserts import IncrementalFeedReader, UpsertTable

CHANGE_BATCHES = 2

_ELEMENT_SCHEMA = (
    f"element_type string, id bigint, version int, lon double, lat double, refs array<bigint>, {TAGS}, "
    "change_id bigint, deleted boolean"
)


class VersionedElementTable:
    """A table of nodes and ways, partitioned by element type, with idempotent, order-independent merges.

    Deleted elements are kept as versioned tombstones, so a stale change in a later batch cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark,
            path,
            _ELEMENT_SCHEMA,
            ["id", "element_type"],
            partition_by=("element_type",),
        )
        self.intake = IncrementalFeedReader(
            spark, f"{path}/changes", SCHEMAS["osm_changes"], "change_id"
        )

    def load(self, nodes: DataFrame, ways: DataFrame) -> None:
        nodes = assembly.current(nodes).withColumn("element_type", lit("node"))
        ways = assembly.current(ways).withColumn("element_type", lit("way"))
        self.table.load(
            stacked(nodes, ways).selectExpr(
                "*", "bigint(NULL) AS change_id", "false AS deleted"
            )
        )

    def apply(self, feed: DataFrame, num_batches: int = CHANGE_BATCHES) -> None:
        """Resume any incomplete batch, then merge all new changes in ``num_batches`` batches, in arrival order.

        The highest version takes precedence. Ties go to the initially loaded row, then the lowest ``change_id``.
        """
        precedence = expr("struct(version, change_id IS NULL, ~change_id)")
        for batch_id, changes in self.intake.batches(
            feed, self.table.last_batch(), num_batches
        ):
            valid_changes = changes.filter(
                "element_type IN ('node', 'way') AND op IN ('create', 'modify', 'delete')"
            )
            updates = valid_changes.selectExpr(
                "* EXCEPT (lon, lat, refs)",
                "IF(element_type = 'node', lon, NULL) AS lon",
                "IF(element_type = 'node', lat, NULL) AS lat",
                "IF(element_type = 'way', refs, NULL) AS refs",
                "op = 'delete' AS deleted",
            )
            self.table.merge(batch_id, updates, precedence)

    def read(self, before: int | None = None) -> DataFrame:
        return (
            self.table.read(before)
            .filter("NOT deleted")
            .drop("deleted")
            .withColumn("tags", tags.tags_or_empty())
        )


def _apply_change_batches(
    spark: SparkSession, data_dir: str, num_batches: int, path: str
) -> VersionedElementTable:
    elements = VersionedElementTable(spark, path)
    elements.load(
        read_table(spark, data_dir, "osm_nodes"),
        read_table(spark, data_dir, "osm_ways"),
    )
    elements.apply(read_table(spark, data_dir, "osm_changes"), num_batches)
    return elements


def apply_element_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the change feed in batches and return the resulting nodes and ways, excluding deleted ones."""
    return _apply_change_batches(
        spark, data_dir, CHANGE_BATCHES, folder or new_folder(spark, "elements")
    ).read()


def _lines(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    resolved_ways = assembly.with_nodes(
        ways.filter(assembly.is_line_way()), assembly.checkpoint_node_positions(nodes)
    )
    return filter_valid_rows(assembly.build_lines(resolved_ways))


def get_or_create_line_table(
    nodes: DataFrame, ways: DataFrame, path: str
) -> UpsertTable:
    """Return the line table at ``path``, building it from the raw elements if it is not loaded yet."""
    lines = _lines(assembly.current(nodes), assembly.current(ways))
    table = UpsertTable(nodes.sparkSession, path, lines.schema, ["osm_id"])
    if not table.is_loaded():
        table.load(materialize(lines))
    return table


def _diff_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``osm_id, old, new`` for changed lines. ``old`` is NULL for added lines, ``new`` for removed ones."""

    def to_row_struct(lines: DataFrame, alias: str) -> DataFrame:
        comparable = lines.withColumn("tags", sort_array(map_entries("tags")))
        return comparable.select("osm_id", struct("*").alias(alias))

    return (
        to_row_struct(old, "old")
        .join(to_row_struct(new, "new"), "osm_id", "full")
        .filter("old IS DISTINCT FROM new")
    )


def update_lines(
    table: UpsertTable, batch_id: int, elements: DataFrame, changes: DataFrame
) -> None:
    """Rebuild only the ways affected by ``changes`` from the updated ``elements``, and merge the differences."""
    nodes, ways, _ = Elements.split(elements)
    changed_nodes, changed_ways, _ = Elements.split(
        changes.select("element_type", "id").distinct()
    )
    affected_refs = ways.selectExpr("id", "explode(refs) AS ref").join(
        changed_nodes.toDF("ref"), "ref", "left_semi"
    )
    affected_way_ids = materialize(
        affected_refs.select("id").union(changed_ways).distinct()
    )
    ways = materialize(ways.join(affected_way_ids, "id", "left_semi"))
    way_nodes = nodes.join(
        ways.selectExpr("explode(refs) AS id").distinct(), "id", "left_semi"
    )
    diff = materialize(
        _diff_lines(
            table.matching(batch_id, affected_way_ids.toDF("osm_id")),
            _lines(way_nodes, ways),
        )
    )
    upserts = (
        diff.filter("new IS NOT NULL")
        .select("new.*")
        .withColumn("tags", map_from_entries("tags"))
    )
    table.commit(batch_id, upserts, removed=diff.filter("new IS NULL"))


def rebuild_changed_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update a stored line layer from the change feed, and return the 'added', 'removed' and 'modified' lines."""
    nodes, ways = (
        read_table(spark, data_dir, name) for name in ("osm_nodes", "osm_ways")
    )
    folder = folder or new_folder(spark, "changed-lines")
    lines, elements = concurrently(
        spark,
        lambda: get_or_create_line_table(nodes, ways, f"{folder}/lines"),
        lambda: _apply_change_batches(spark, data_dir, 1, f"{folder}/elements"),
    )
    for batch_id in range(lines.last_batch() + 1, elements.table.last_batch() + 1):
        update_lines(
            lines,
            batch_id,
            elements.read(before=batch_id + 1),
            elements.intake.taken.read_batch(batch_id),
        )
    diff = _diff_lines(
        *(lines.matching(batch_id, lines.changed_keys()) for batch_id in (1, None))
    )
    lengths = {
        f"{side}_length_m": metric_length(f"{side}.vertices") for side in ("old", "new")
    }
    tags_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}"
        for name in (*tags.TAG_COLUMNS, "tags")
    )
    return (
        diff.withColumns(lengths)
        .selectExpr(
            "osm_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'modified' END AS change",
            "old.vertices != new.vertices AS shape_changed",
            f"IF(change = 'modified', {tags_changed}, NULL) AS tags_changed",
            "old_length_m",
            "new_length_m",
        )
        .filter("change != 'modified' OR shape_changed OR tags_changed")
    )

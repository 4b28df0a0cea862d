"""Connected components by iterative graph contraction.

Each task contracts its local components to their lowest ids. Only ids shared between tasks produce
links for the next level, which is far smaller (based on Lulli et al., "Fast connected components
computation in large graphs by vertex pruning", 2017). No task needs to hold a whole component. The
final level is small enough to run in a single task.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, sort_array

from roadzones.functions import batches
from roadzones.runtime import materialize, materialize_step, stage

LINKS_PER_CHUNK = 2_000_000

_LAST_LEVEL_SHARE = 0.05


def _contract_links(
    rows: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for table in batches.rechunk_batches(rows, chunk_size):
        node, root = batches.find_component_roots(
            batches.column(table, "a"), batches.column(table, "b")
        )
        yield pa.record_batch({"node": node, "root": root})


def _relabel(labels: DataFrame, parent_labels: DataFrame) -> DataFrame:
    mapping = parent_labels.toDF("component", "final")
    return labels.join(mapping, "component", "left").selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def connected_components(
    links: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each linked ``node`` with the lowest id in its ``component``. ``links`` has two bigint columns."""
    links = materialize(links.toDF("a", "b").filter("a != b"))
    levels = []
    contract = partial(_contract_links, chunk_size=chunk_size)
    while links.count() > chunk_size * _LAST_LEVEL_SHARE:
        # Range partitioning co-locates a node's links but can still split those of a high-degree node.
        symmetric_links = links.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        partitioned = symmetric_links.repartitionByRange("a", "b").sortWithinPartitions(
            "a"
        )
        roots = partitioned.mapInArrow(contract, "node bigint, root bigint")
        # A node has at most one root per chunk.
        level = materialize(
            roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots"))
        )
        levels.append(level.selectExpr("node", "roots[0] AS component"))
        links = level.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        ).distinct()
        links = materialize(links)

    labels = stage(
        links.coalesce(1)
        .mapInArrow(contract, "node bigint, root bigint")
        .toDF("node", "component")
    )
    for step, level_labels in enumerate(reversed(levels)):
        labels = materialize_step(_relabel(level_labels, labels), step)
    return labels


def with_component(df: DataFrame, key: str, links: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the lowest ``key`` in each row's connected component."""
    labels = connected_components(links).toDF(key, name)
    return df.join(labels, key, "left").withColumn(name, coalesce(name, key))


def link_by_shared_columns(
    members: DataFrame, key: str, *shared_cols: str
) -> DataFrame:
    """Link rows with equal ``shared_cols``, using one star graph per group rather than all pairs."""
    key_ranges = members.groupBy(*shared_cols).agg(
        F.min(key).alias("_hub"), F.max(key).alias("_last")
    )
    hubs = materialize(key_ranges.filter("_hub != _last").drop("_last"))
    return members.join(hubs, list(shared_cols)).select(key, "_hub")

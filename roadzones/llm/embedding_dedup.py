"""Near-duplicate detection for embeddings using a random projection forest.

Identical vectors are deduplicated first. Each distinct vector is assigned to its leaves, vectors in a leaf are
compared by exact cosine similarity, and the links are merged into connected components. An oversized leaf is split
into parts, and each pair of parts is a separate unit of work, so nothing is capped. Pairs are never materialised as
rows: for each vector, a leaf emits a link count and one edge that keeps its component connected. A pair that shares
several leaves is counted only in the first.

Near duplicates may make up a large fraction of the rows. Vectors so close that every pair must link form a dense
cluster (the ``crowd`` column; see ``vector_crowds``). Their links are counted by aggregation, and leaves compare
them only with vectors outside the cluster.

Leaves are searched in multiple passes. Each pass shuffles about two replicas of the vectors, materialises its
results and releases its shuffle files, so more or deeper trees need no extra disk, and losing an executor costs
at most one pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    explode_outer,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from roadzones.functions.batches import (
    column,
    repeat_indices,
    label_components,
    to_list_array,
)
from roadzones.llm.jobs import materialise_step, use_small_batches
from roadzones.llm.projection_forest import LEAF_SIZE, Forest
from roadzones.llm.vector_crowds import NO_CLUSTER, Crowds
from roadzones.operators.components import connected_components
from roadzones.operators.skew import (
    find_hot_keys,
    salted_join,
    sampled,
    repartition_fixed,
)

COSINE_THRESHOLD = 0.95
SAMPLE_SIZE = 10_000
REPLICAS_PER_PASS = 2.0

_LEAVES_PER_PART = 2
_LINK_COLUMNS = ["node", "fingerprint", "n_links", "root"]


def _normalise_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return zero-padded, L2-normalised vectors in double precision. Scaling by the largest magnitude first avoids overflow."""
    vectors = np.zeros((len(embeddings), dimensions))
    vectors[repeat_indices(pc.list_value_length(embeddings).to_numpy())] = (
        pc.list_flatten(embeddings).to_numpy()
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _shares_earlier_leaf(forest: Forest, vectors: np.ndarray, leaf: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of vectors that share a leaf earlier than ``leaf``."""
    row_indices, leaves = forest.leaves(vectors, range(forest.all_leaves.start, leaf))
    unique_leaves, leaf_indices = np.unique(leaves, return_inverse=True)
    membership = np.zeros((len(vectors), len(unique_leaves)), np.float32)
    membership[row_indices, leaf_indices] = 1
    return membership @ membership.T > 0


def _compare_leaf_vectors(
    table: pa.Table, forest: Forest, min_cosine: float
) -> pa.Table:
    """Compare vectors pairwise, either within one part of a leaf or across two parts."""
    vectors = _normalise_vectors(table["vector"], len(forest.planes))
    dimensions = pc.list_value_length(table["vector"]).to_numpy()
    parts = column(table, "part")
    cluster_ids = column(table, "crowd")
    is_candidate = (cluster_ids[:, None] != cluster_ids) | (cluster_ids == NO_CLUSTER)
    left, right = np.nonzero(
        np.triu(is_candidate & (vectors @ vectors.T >= min_cosine), 1)
    )
    is_valid_pair = (dimensions[left] == dimensions[right]) & (
        (parts[left] != parts[right]) | (table["low"][0] == table["high"][0])
    )
    linked_rows, edges = np.unique(
        np.stack([left[is_valid_pair], right[is_valid_pair]]), return_inverse=True
    )
    if len(linked_rows):
        edges = edges[
            :,
            ~_shares_earlier_leaf(
                forest, vectors[linked_rows], table["leaf"][0].as_py()
            )[edges[0], edges[1]],
        ]

    table = table.select(["node", "fingerprint", "copies"]).take(linked_rows)
    n_links = np.bincount(
        edges.ravel(), column(table, "copies")[edges[::-1].ravel()], len(linked_rows)
    ).astype(np.int64)
    roots = table["node"].take(label_components(len(linked_rows), *edges))
    return pa.table(
        [table["node"], table["fingerprint"], n_links, roots], _LINK_COLUMNS
    ).filter(n_links > 0)


def _sample_vectors(distinct_df: DataFrame, sample_size: int) -> tuple[np.ndarray, int]:
    """Return a sample of unit vectors in pseudorandom order, and the total vector count (at least 1)."""
    count, dimensions = (
        n or 1 for n in distinct_df.agg(F.count("*"), F.max(size("vector"))).first()
    )
    sample_df = distinct_df.filter(
        pmod("fingerprint", lit(1 << 40)) < sample_size / count * (1 << 40)
    )
    sample = (
        sample_df.orderBy("fingerprint")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    return _normalise_vectors(sample, dimensions), count


def _assign_dense_clusters(distinct_df: DataFrame, clusters: Crowds) -> DataFrame:
    def get_cluster_ids(embeddings: pa.Array) -> pa.Array:
        vectors = _normalise_vectors(embeddings, clusters.centres.shape[1])
        return pa.array(
            clusters.of(vectors, pc.list_value_length(embeddings).to_numpy())
        )

    return distinct_df.withColumn(
        "crowd", arrow_udf(get_cluster_ids, "bigint")("vector")
    )


def _link_within_dense_clusters(distinct_df: DataFrame) -> DataFrame:
    members_df = materialise_step(distinct_df.drop("vector")).filter(
        col("crowd") != NO_CLUSTER
    )
    # Small enough to broadcast: at most one row per cluster centre and vector length.
    totals_df = broadcast(
        members_df.groupBy("crowd").agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
    )
    return (
        members_df.join(totals_df, "crowd")
        .withColumn("n_links", col("total") - col("copies"))
        .select(*_LINK_COLUMNS)
    )


def _assign_leaves(
    distinct_df: DataFrame, forest: Forest, leaf_range: range
) -> DataFrame:
    """Return one row per vector and assigned ``leaf`` within ``leaf_range``."""

    def get_leaf_ids(embeddings: pa.Array) -> pa.Array:
        row_indices, leaves = forest.leaves(
            _normalise_vectors(embeddings, len(forest.planes)), leaf_range
        )
        return to_list_array(
            pa.array(leaves), np.bincount(row_indices, minlength=len(embeddings))
        )

    # Use explode_outer: with plain explode, Spark adds a filter on the array size and evaluates the UDF twice.
    assigned_df = distinct_df.withColumn(
        "leaves", arrow_udf(get_leaf_ids, "array<bigint>")("vector")
    )
    return assigned_df.select(
        *distinct_df.columns, explode_outer("leaves").alias("leaf")
    ).filter("leaf IS NOT NULL")


def _plan_leaf_splits(assigned_df: DataFrame, part_size: int) -> DataFrame:
    """Count the ``parts`` for each oversized ``leaf``: ``loose`` parts for rows outside its largest cluster, then the cluster's."""
    sizes_df = assigned_df.groupBy("leaf", "crowd").count()
    largest_cluster = F.max(
        when(col("crowd") != NO_CLUSTER, struct("count", "crowd"))
    ).alias("largest")
    oversized_df = (
        sizes_df.groupBy("leaf")
        .agg(F.sum("count").alias("size"), largest_cluster)
        .filter(col("size") > part_size)
    )
    return oversized_df.selectExpr(
        "leaf",
        "largest.crowd AS main_crowd",
        f"ceil((size - coalesce(largest.count, 0)) / {part_size}) AS loose",
        f"loose + ceil(coalesce(largest.count, 0) / {part_size}) AS parts",
    )


def _search(
    assigned_df: DataFrame, leaf_splits_df: DataFrame, forest: Forest, min_cosine: float
) -> DataFrame:
    """Compare every pair of parts in each leaf, unless both belong to its largest dense cluster."""
    assigned_df = assigned_df.join(leaf_splits_df, "leaf", "left").fillna(
        {"parts": 1, "loose": 1}
    )
    candidates_df = assigned_df.withColumn(
        "partners", expr("IF(crowd = main_crowd, loose, parts)")
    ).filter("partners > 0")
    part_expr = "IF(crowd = main_crowd, loose + pmod(fingerprint, parts - loose), pmod(fingerprint, loose)) AS part"
    columns = ["node", "fingerprint", "copies", "vector", "crowd", "leaf"]
    paired_df = candidates_df.selectExpr(
        *columns, part_expr, "explode(sequence(0, partners - 1)) AS other"
    )
    paired_df = paired_df.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    groups = repartition_fixed(paired_df.drop("other"), "leaf", "low", "high").groupBy(
        "leaf", "low", "high"
    )
    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
    return materialise_step(
        groups.applyInArrow(
            lambda table: _compare_leaf_vectors(table, forest, min_cosine), schema
        )
    )


def _find_similarity_links(
    distinct_df: DataFrame,
    min_cosine: float,
    leaf_size: int,
    sample_size: int,
    copies_per_wave: float,
) -> DataFrame:
    """Return partial ``n_links`` counts per vector, each with a ``root`` node that the vector is connected to."""
    (sample, count), part_size = (
        _sample_vectors(distinct_df, sample_size),
        _LEAVES_PER_PART * leaf_size,
    )
    forest = Forest.fit(sample, count, min_cosine, leaf_size)
    distinct_df = _assign_dense_clusters(
        distinct_df, Crowds.fit(sample, min_cosine, part_size / count)
    )
    leaf_splits_df = materialise_step(
        _plan_leaf_splits(
            _assign_leaves(distinct_df, forest, forest.all_leaves), part_size
        )
    )
    pass_dfs = (
        _assign_leaves(distinct_df, forest, leaf_range)
        for leaf_range in forest.waves(sample, copies_per_wave)
    )
    link_dfs = (
        _search(assigned_df, leaf_splits_df, forest, min_cosine)
        for assigned_df in pass_dfs
    )
    return reduce(DataFrame.union, link_dfs, _link_within_dense_clusters(distinct_df))


def _salted_join_duplicates(
    duplicates_df: DataFrame, distinct_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join rows to their distinct vector. The join is salted because one vector may account for a large share of rows."""
    return salted_join(
        duplicates_df,
        distinct_df,
        keys,
        find_hot_keys(keys, sampled(duplicates_df), distinct_df.limit(0)),
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = COSINE_THRESHOLD,
    leaf_size: int = LEAF_SIZE,
    sample_size: int = SAMPLE_SIZE,
    copies_per_wave: float = REPLICAS_PER_PASS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id, embedding``.

    Two rows are linked if they share a leaf or dense cluster and their cosine similarity, in double precision, is at
    least ``min_cosine``. The forest is sized for 99% recall at the threshold, and higher for closer pairs. Its
    hyperplanes are fitted on at most ``sample_size`` vectors, but all vectors are indexed. The smallest id in each
    component is kept. ``copies_per_wave`` trades disk usage against the number of jobs and never affects the result.

    Vectors that are NULL, empty or all zero, or contain a NULL or non-finite value, are never linked, nor are pairs
    with different dimensions. A row with a NULL id is kept, with no links and a NULL component. Duplicate rows are
    linked like any other identical vectors. Other columns are ignored, and empty input yields empty output.
    """
    use_small_batches(embeddings_df.sparkSession)
    vectors_df = embeddings_df.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = coalesce(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0),
        lit(False),
    )

    distinct_df = (
        vectors_df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    distinct_df = materialise_step(
        distinct_df.withColumn("fingerprint", xxhash64("vector"))
    )
    join_keys = ["node", "fingerprint"]
    members_df = materialise_step(
        _salted_join_duplicates(
            vectors_df.filter(is_valid), distinct_df, ["vector"]
        ).select("vec_id", *join_keys)
    )

    links_df = _find_similarity_links(
        distinct_df, min_cosine, leaf_size, sample_size, copies_per_wave
    )
    link_counts_df = links_df.groupBy(*join_keys).agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(links_df.select("node", "root").distinct())

    node_results_df = (
        distinct_df.drop("vector")
        .join(link_counts_df, join_keys, "left")
        .join(components_df, "node", "left")
    )
    linked_df = _salted_join_duplicates(members_df, node_results_df, join_keys)
    linked_df = linked_df.selectExpr(
        "vec_id", "copies - 1 + coalesce(n_links, 0)", "coalesce(component, node)"
    )
    result_df = linked_df.union(
        vectors_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    )
    return result_df.toDF("vec_id", "n_links", "component_id").selectExpr(
        "*", "vec_id <=> component_id AS kept"
    )

from itertools import chain

import numpy as np
import pytest

from roadzones.llm.embedding_dedup import find_near_duplicate_vectors
from roadzones.llm.projection_forest import Forest
from roadzones.llm.vector_crowds import NO_CLUSTER, Crowds
from tests.llm.corpora import sort_rows, collect_sorted_tuples, with_conflicting_columns
from tests.support.plane import components

NAN, INF = float("nan"), float("inf")


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, centres, cosine):
    orthogonal = rng.normal(size=centres.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(axis=1), components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(2000, 64)) + 0.3)
    vectors = np.vstack(
        [
            centres,
            sample_vectors_at_cosine(rng, centres[:1000], 0.9501),
            sample_vectors_at_cosine(rng, centres[1000:], 0.9499),
        ]
    )
    expected_degrees, _ = brute_force_clusters(vectors)
    actual = find_near_duplicate_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), leaf_size=64
    )
    actual = np.array([row.n_links for row in actual.orderBy("vec_id").collect()])
    assert (
        actual <= expected_degrees
    ).all() and actual.sum() >= 0.98 * expected_degrees.sum()


def test_counts_each_pair_in_large_cluster_exactly_once(spark):
    rng = np.random.default_rng(1)
    cluster = sample_vectors_at_cosine(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 32))), 300, axis=0), 0.995
    )
    vectors = rng.permutation(
        np.vstack(
            [rng.normal(size=(800, 32)), cluster, cluster[:50] * 3, cluster[[0] * 50]]
        )
    )
    degrees, component_ids = brute_force_clusters(vectors)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))), leaf_size=40
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (n, int(degrees[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    )


def generate_clustered_vectors(rng, n_vectors, min_cosine):
    centres = np.repeat(l2_normalize(rng.normal(size=(1, 32))), n_vectors, axis=0)
    return sample_vectors_at_cosine(
        rng, centres, rng.uniform(min_cosine, 1, (n_vectors, 1))
    )


def test_dense_clusters_group_only_similar_vectors_of_same_dimension():
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            generate_clustered_vectors(rng, 500, 0.99),
            generate_clustered_vectors(rng, 1000, 0.9),
            l2_normalize(rng.normal(size=(500, 32))),
        ]
    )
    clusters = Crowds.fit(rng.permutation(vectors), 0.95, 0.02)
    cluster_ids = clusters.of(vectors, np.full(len(vectors), 32))
    assert (
        set(cluster_ids[:500]) == {cluster_ids[0]} != {NO_CLUSTER}
        and set(cluster_ids[1500:]) == {NO_CLUSTER}
        and len(set(cluster_ids)) > 2
    )
    assert (vectors @ vectors.T)[
        (cluster_ids[:, None] == cluster_ids) & (cluster_ids != NO_CLUSTER)
    ].min() >= 0.95
    assert len(set(clusters.of(vectors[[0, 0]], np.array([31, 32])))) == 2


def test_dense_cluster_with_border_points_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.permutation(
        np.vstack(
            [generate_clustered_vectors(rng, 600, 0.95), rng.normal(size=(600, 32))]
        )
    )
    expected_degrees, expected_components = brute_force_clusters(vectors)
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        leaf_size=40,
        copies_per_wave=8,
    )
    _, degrees, component_ids, _ = map(
        np.array, zip(*result_df.orderBy("vec_id").collect())
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.999 * expected_degrees.sum()
    assert dict(enumerate(component_ids)) == expected_components


@pytest.mark.parametrize("n_vectors", [10**4, 10**10])
def test_forest_maintains_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(1000, 64)))
    forest = Forest.fit(centres, n_vectors, 0.95)
    paired_vectors = centres, sample_vectors_at_cosine(rng, centres, 0.95)
    leaf_assignments = [
        set(zip(*forest.leaves(vectors, forest.all_leaves)))
        for vectors in paired_vectors
    ]
    assert len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]}) >= 975


@pytest.mark.parametrize("n_vectors", [1, 10**4, 10**10])
def test_batches_are_bounded_and_cover_each_leaf_assignment_once(n_vectors):
    sample = l2_normalize(np.random.default_rng(3).normal(size=(500, 64)))
    forest = Forest.fit(sample, n_vectors, 0.95)
    batches = [
        list(zip(*forest.leaves(sample, batch))) for batch in forest.waves(sample, 2)
    ]
    assert sorted(chain(*batches)) == sorted(
        zip(*forest.leaves(sample, forest.all_leaves))
    )
    assert max(map(len, batches)) <= 2.5 * len(sample)


def test_heavily_duplicated_vector_with_salting(spark):
    embeddings_df = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(IF(id = 0, -1D, 1D), IF(id = 1, 0.1D, 0D)) embedding"
    )
    counts_df = (
        find_near_duplicate_vectors(embeddings_df)
        .groupBy("n_links", "component_id", "kept")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == sort_rows(
        [(0, 0, True, 1), (29_998, 1, True, 1), (29_998, 1, False, 29_998)]
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e290]),
        (3, [1e-300, -0.0]),
        (3, [1e-300, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0]), (None, [1.0, 0.0])]
    expected_duplicates = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (3, 3, 1, False),
    ]
    expected = expected_duplicates + [
        (n, 0, n, True) for n in (4, 5, None, *range(100, 114))
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows))
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()

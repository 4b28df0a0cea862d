import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadzones.llm.arrays import counts_to_offsets
from roadzones.llm.divide_skip import InvertedIndex, merge_skip
from roadzones.llm.jaccard import find_similar_pairs, cluster_similar_documents
from roadzones.llm.shingles import shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.plane import components

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=20
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        pair
        for pair in overlaps
        if pair[2] and pair[2] >= Fraction(str(threshold)) * pair[3]
    ]


@pytest.fixture(scope="module")
def families():
    """Build a corpus of tight and loose near-duplicate clusters, cumulative edits, shared passages and edge cases."""
    rng = random.Random(0)
    revisions = [generate_text(3, 120)]
    for step in range(40):
        revisions.append(apply_random_edits(revisions[-1], step, 2))
    texts = [
        *revisions,
        *EDGE_CASE_TEXTS * 2,
        "X",
        "Two words",
        "two  WORDS",
        "É",
        "é",
        generate_text(9, 30_000),
        generate_text(9, 29_000),
    ]
    texts += [
        apply_random_edits(generate_text(1, 200), n, n % 3) for n in range(90)
    ] + [apply_random_edits(generate_text(2, 90), n, n % 5) for n in range(90)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(n % 25, rng.randrange(14))}"
        for n in range(70)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aAbé \t\n\x00", max_size=30) | st.just("long" * 9) | st.none(),
        max_size=6,
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None, max_examples=300)
@given(SETS_STRATEGY, st.integers(1, 12), st.randoms())
def test_merge_skip_matches_brute_force_counts(sets, threshold, rng):
    weights = [rng.randint(1, 3) for _ in sets]
    candidate_mask = bytearray(rng.random() < 0.7 for _ in range(15))
    totals = [
        (
            member,
            sum(
                weight for postings, weight in zip(sets, weights) if member in postings
            ),
        )
        for member in range(15)
    ]
    actual = merge_skip(
        [sorted(postings) for postings in sets], weights, threshold, candidate_mask
    )
    assert list(actual) == [
        (member, total)
        for member, total in totals
        if total >= threshold and candidate_mask[member]
    ]


@settings(deadline=None, max_examples=300)
@given(SETS_STRATEGY, st.sets(st.integers(0, 17), min_size=1), st.randoms())
def test_index_search_matches_set_intersection(sets, query, rng):
    min_overlaps = np.array([rng.randint(1, 6) for _ in sets])
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        counts_to_offsets([len(s) for s in sets]),
    )
    actual = index.search(
        np.array(sorted(query)), min_overlaps, bytearray([1] * len(sets))
    )
    assert list(actual) == [
        (n, len(tokens & query))
        for n, tokens in enumerate(sets)
        if len(tokens & query) >= min_overlaps[n]
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "page_postings"),
    [(4, 0.85, 200_000), (4, 0.85, 3000), (5, 0.8, 8000)],
)
def test_clusters_match_brute_force(spark, families, width, threshold, page_postings):
    sets = {doc_id: shingles(text, width) for doc_id, text in families}
    component_ids = components(
        sets, [pair[:2] for pair in brute_force_similar_pairs(sets, threshold)]
    )
    clusters_df = cluster_similar_documents(
        documents(spark, families), width, threshold, page_postings
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in sets.items()
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, families):
    sets = {doc_id: shingles(text, 5) for doc_id, text in families}
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
        if shingle_set
    }
    members_df, pairs_df = find_similar_pairs(
        documents(spark, families), page_postings=8000
    )
    assert collect_sorted_tuples(members_df) == sort_rows(
        (doc_id, len(shingle_set), canonical_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    )
    assert collect_sorted_tuples(pairs_df) == sort_rows(
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 0.8
        )
    )


def test_inclusive_threshold_with_null_and_duplicate_ids(spark):
    words = [f"w{n}" for n in range(23)]
    full_text = " ".join(words)
    threshold_text = " ".join(words[:20])
    unrelated_text = generate_text(1, 30)
    rows = [
        (1, full_text),
        (2, threshold_text),
        (3, " ".join(words[4:])),
        (None, full_text),
    ]
    rows += [
        (7, unrelated_text),
        (7, unrelated_text),
        (8, unrelated_text),
        (8, full_text),
    ]
    assert collect_sorted_tuples(
        cluster_similar_documents(documents(spark, rows), 4, 0.85)
    ) == sort_rows(
        [
            (1, 20, 1),
            (2, 17, 1),
            (3, 16, 3),
            (None, 20, None),
            (7, 27, 7),
            (7, 27, 7),
            (8, 27, 7),
            (8, 20, 1),
        ]
    )


def test_handles_empty_input(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()

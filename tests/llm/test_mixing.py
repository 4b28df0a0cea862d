import random
from collections import Counter

import pytest

from roadzones.llm.mixing import MixPlan, assign_cyclic_weights, word_count
from tests.llm.corpora import documents, collect_sorted_tuples, with_conflicting_columns


def create_sized_df(spark, rows):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, n bigint")
    )
    return df.drop("size").withColumnRenamed("n", "size")


def create_weights_df(spark, **weights_by_source):
    rows = [
        (None if source == "null" else source, weight)
        for source, weight in weights_by_source.items()
    ]
    return spark.createDataFrame(rows, "source string, weight int")


def test_samples_meet_budgets_and_are_nested(spark):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 else rng.choice(["a", "b", None]), rng.randrange(50))
        for n in range(30_000)
    ]
    docs_df = create_sized_df(spark, rows)
    fractions = [0.1, 0.11, 1.5]
    mix = MixPlan(
        docs_df,
        create_weights_df(spark, hot=1, a=3, b=1, null=2),
        fractions,
        max_repeats=2,
    )
    previous_copies = Counter()
    for fraction in fractions:
        result_rows = mix.with_copies(docs_df, fraction).collect()
        targets, sampled_sizes = {
            row.source: row.target for row in result_rows
        }, Counter()
        for row in result_rows:
            sampled_sizes[row.source] += row.size * row.copies
            assert previous_copies[row.doc_id] <= row.copies <= 2
        assert sum(targets.values()) == pytest.approx(
            fraction * sum(row[2] for row in rows)
        )
        assert all(
            abs(sampled_sizes[source] - target) <= 25
            for source, target in targets.items()
        )
        previous_copies = {row.doc_id: row.copies for row in result_rows}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    docs_df = create_sized_df(
        spark,
        [
            (1, "a", 10),
            (2, "b", 200),
            (3, "c", 790),
            (4, "empty", None),
            (5, "unweighted", 0),
        ],
    )
    mix = MixPlan(
        docs_df,
        create_weights_df(spark, a=3, b=1, c=2, empty=5),
        [1.5, 9],
        max_repeats=2,
    )
    targets = {(row.share, row.source): row.target for row in mix.plan.collect()}
    assert [
        targets[1.5, source] for source in ("a", "b", "c", "empty", "unweighted")
    ] == [20, 400, 1080, 0, 0]
    assert [targets[9, source] for source in "abc"] == [20, 400, 1580]


def test_take_upsamples_rows_and_preserves_columns(spark):
    docs_df = create_sized_df(
        spark, [(1, "a", 5), (1, "a", 5), (None, None, 10), (3, "left out", 20)]
    )
    sampled_df = MixPlan(
        docs_df, create_weights_df(spark, a=1, null=1), max_repeats=2
    ).take(docs_df, 1)
    assert sampled_df.columns == docs_df.columns
    assert (
        collect_sorted_tuples(sampled_df.select("doc_id", "copies"))
        == [(1, "clash")] * 4 + [(None, "clash")] * 2
    )


def test_weights_follow_code_point_order_and_word_count_splits_on_ascii_whitespace(
    spark,
):
    texts = [None, "", " a\tb\x0bc ", "a b", "w " * 500_000]
    docs_df = documents(
        spark,
        [
            (n, text, None, source)
            for n, (text, source) in enumerate(zip(texts, ["￿", None, "a", "🙂", "B"]))
        ],
    )
    assert dict(collect_sorted_tuples(assign_cyclic_weights(docs_df, [3, 1, 2]))) == {
        "B": 3,
        "a": 1,
        "￿": 2,
        "🙂": 3,
        None: 1,
    }
    assert [
        size
        for _, size in collect_sorted_tuples(
            docs_df.select("doc_id", word_count("text"))
        )
    ] == [0, 0, 3, 1, 500_000]


def test_handles_empty_input(spark):
    docs_df = create_sized_df(spark, [])
    assert (
        MixPlan(docs_df, assign_cyclic_weights(docs_df, [1])).take(docs_df, 1).isEmpty()
    )

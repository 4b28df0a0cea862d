import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadzones.llm import substring_dedup
from roadzones.llm.queries import repeated_passages
from roadzones.llm.substring_dedup import remove_duplicate_substrings
from roadzones.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_sample_rows,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"b", b"\xff", b"ab" * 40, b"\0" * 70, b"a" * 95]


def brute_force_duplicates(rows, window):
    def get_sort_key(row):
        return float("inf") if row[0] is None else row[0]

    seen, results = set(), []
    for _, group in groupby(sorted(rows, key=get_sort_key), get_sort_key):
        texts = [(doc_id, (text or "").encode()) for doc_id, text in group]
        for doc_id, data in texts:
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window + 1):
                if data[start : start + window] in seen:
                    duplicate_mask[start : start + window] = b"\1" * window
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            results.append(
                (
                    doc_id,
                    len(data),
                    spans,
                    bytes(
                        byte
                        for byte, is_duplicate in zip(data, duplicate_mask)
                        if not is_duplicate
                    ),
                )
            )
        seen.update(
            data[start : start + window]
            for _, data in texts
            for start in range(len(data) - window + 1)
        )
    return sort_rows(results)


def removed(docs_df, *args, **options):
    rows = remove_duplicate_substrings(docs_df, *args, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12), st.integers(1, 200))
def test_concatenated_buckets_equal_suffix_array(fragments, bucket_size):
    text = b"".join(fragments)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    ("window", "hot_documents"), [(50, 2000), (50, 3), (8, 5), (33, 2000)]
)
def test_edge_case_rows_and_shared_passages_match_brute_force(
    spark, window, hot_documents, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_FRAGMENTS_PER_FOLD", 500)
    passage = generate_text(1, 60)
    long_text = generate_text(2, 20_000)
    texts = [*EDGE_CASE_TEXTS * 2, long_text, apply_random_edits(long_text, 0, 300)]
    texts += [
        f"{generate_text(n, n % 9)} {apply_random_edits(passage, n, n % 3)} {generate_text(-n, 12)}"
        for n in range(100, 160)
    ]
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
    ]
    rows += [
        (500, generate_text(4, 30)),
        (500, generate_text(4, 30)),
        (500, passage),
        (501, generate_text(4, 30)),
    ]
    actual = removed(documents(spark, rows), window, hot_documents, block_bytes=40_000)
    assert actual == brute_force_duplicates(rows, window)


def test_window_length_boundary_cases(spark):
    passage = "".join(map(chr, range(60, 110)))
    rows = [
        (1, passage),
        (2, f"{passage[1:]}?"),
        (3, f"!{passage}{passage}!"),
        (4, "1" * 25),
        (5, "1" * 25),
        (6, "1" * 120),
    ]
    assert [row[2] for row in removed(documents(spark, rows))] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
    ]


def test_handles_empty_input_and_rejects_short_window(spark):
    assert removed(documents(spark, [])) == []
    with pytest.raises(ValueError, match="8 bytes"):
        remove_duplicate_substrings(documents(spark, []), 7)


def test_repeated_passages_query_matches_brute_force_on_sample_data(run, sample_dir):
    expected = brute_force_duplicates(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 50
    )
    actual = sort_rows(
        tuple(row.values())[:4] for row in run(repeated_passages, sample_dir)
    )
    assert actual == sort_rows(
        (doc_id, size, size - len(deduped), len(spans))
        for doc_id, size, spans, deduped in expected
    )


def test_bucketed_join_avoids_shuffling_texts(spark, capsys):
    result_df = remove_duplicate_substrings(
        documents(spark, [(n, generate_text(n % 3, 40)) for n in range(6)])
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert result_df.filter("length(kept) = 0").count() == 3

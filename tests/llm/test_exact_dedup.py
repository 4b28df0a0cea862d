import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from roadzones.llm import exact_dedup
from roadzones.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpora import (
    to_documents_table,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a source file, runs the stream over all available input and returns the job."""
    source_dir = tmp_path / "in box"
    source_dir.mkdir()

    def ingest_batch(rows, **options):
        if rows is not None:
            pq.write_table(
                to_documents_table(rows),
                source_dir / f"part {len(list(source_dir.iterdir()))}%.parquet",
            )
        job = ExactDeduplicator(spark, str(source_dir), f"{tmp_path}/job", **options)
        job.start().awaitTermination()
        return job

    return ingest_batch


def verdicts(job, *extra_columns):
    return collect_sorted_tuples(
        job.decisions().select(
            "doc_id", "keep_id", "group_size", "kept", *extra_columns
        )
    )


def test_deduplicates_edge_case_rows(deliver):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n"),
        (5, "a  b"),
        (6, "a\x0b\x0cb"),
        (7, "a b"),
        (8, "A b"),
    ]
    rows += [
        (None, "a b"),
        (9, "twice"),
        (9, "twice"),
        (10, long_text),
        (11, long_text + "."),
        (12, long_text),
    ]
    assert verdicts(deliver(rows)) == sort_rows(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 2, True),
            (4, 3, 2, False),
            (5, 5, 3, True),
            (6, 5, 3, False),
            (7, 7, 1, True),
            (8, 8, 1, True),
            (None, 5, 3, False),
            (9, 9, 2, True),
            (9, 9, 2, False),
            (10, 10, 2, True),
            (11, 11, 1, True),
            (12, 10, 2, False),
        ]
    )


def test_state_survives_restart_and_stores_no_text(
    spark, deliver, tmp_path, monkeypatch
):
    assert verdicts(deliver([(5, "old"), (6, "other")])) == [
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]
    original_record = ExactDeduplicator._record
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(
            ExactDeduplicator, "_record", lambda *args: original_record(*args) or 1 / 0
        )
        deliver([(2, "old"), (9, "old")])
    expected = [
        (2, 2, 3, True, 5),
        (5, 2, 3, False, 5),
        (6, 6, 1, True, 6),
        (9, 2, 3, False, 5),
    ]
    assert verdicts(deliver(None), "first_id") == expected

    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    state_schemas = b"".join(
        file.read_bytes()
        for file in (tmp_path / "job/checkpoint/state").rglob("schema")
    )
    assert b"locator" in state_schemas and b"text" not in state_schemas


def test_hash_collisions_do_not_merge_distinct_texts(deliver, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOCATORS_PER_WAVE", 25)

    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    deliver([(n, "aa" if n % 3 else "bb") for n in range(1, 61)], digest=hash_by_length)
    job = deliver(
        [(0, "cc"), (70, "bb"), (71, "aa"), (72, "cc")], digest=hash_by_length
    )
    assert {row[1:3] for row in verdicts(job)} == {(1, 41), (3, 21), (0, 2)}


def test_drop_exact_duplicates_preserves_columns_and_handles_empty_input(spark):
    docs_df = documents(
        spark, [(2, "a b"), (1, "a\nb"), (3, "c"), (3, "c"), (None, None)]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "a\nb", "clash"), (3, "c", "clash"), (None, None, "clash")]
    assert (
        collect_sorted_tuples(deduped_df.select("doc_id", "text", "locator"))
        == expected
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()

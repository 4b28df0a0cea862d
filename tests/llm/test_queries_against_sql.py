"""Check each corpus query that has a reference SQL file against the result of running that SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadzones.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_rows, write_corpus
from tests.support.compare import assert_rows_equal

SQL_FILES = {
    file.stem: file for file in sorted(Path(queries.__file__).parent.glob("*.sql"))
}


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write a copy of the sample tables extended with edge-case texts, sources and vectors."""
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_sample_rows(sample_dir)
    ]
    rows += [
        (-n - 1, text, None, [None, "", "Z", "é"][n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows)

    vectors = [row["embedding"] for row in read_sample_rows(sample_dir, "embeddings")]
    noise = np.random.default_rng(0).normal(0, 0.01, (60, 64))
    vectors += [
        *(np.array(vectors[:20] * 3) + noise).tolist(),
        vectors[0],
        None,
        [0.0] * 64,
        [float("nan")] * 64,
    ]
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, f"{data_dir}/embeddings.parquet")
    return data_dir


@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(name, run, corpus_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = (
            conn.sql(SQL_FILES[name].read_text(encoding="utf-8"))
            .to_arrow_table()
            .to_pylist()
        )
    actual = run(getattr(queries, name), corpus_dir)
    assert list(actual[0]) == list(expected[0])
    assert_rows_equal(actual, expected, tolerance=1e-6)

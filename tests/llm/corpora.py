"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket cell copies count digest draw first ids key label locator page part passes rank row score share "
    "size start target threshold vector weight _metadata"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00\x00 nul \x00",
    "Ünïcödé ΑΒΓ 漢字 🙂🙂 é  no-break em\u0085next",
    "it's we'll 'd'' I'M 'tis 12'345 a  b \n\n c\n\nd \x1c\x1f",
    "<|endoftext|> </s> [INST]",
    "a" * 3000,
    "ab " * 2000,
]


def generate_text(seed, n_words, syllables="ka lo mi ne ru ta shi vo den bar"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def to_documents_table(rows):
    """Build an Arrow table from tuples of ``doc_id, text`` and optionally ``lang, source``."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(to_documents_table(rows))
    ).repartition(3)


def write_corpus(folder, rows, labels=()):
    pq.write_table(to_documents_table(rows), f"{folder}/documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, f"{folder}/labels.parquet")
    return str(folder)


def read_sample_rows(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df):
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)

"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)``. All but the last return rows of ``docs`` with every input
column preserved, and empty input produces empty output. Each result is materialised as Parquet in the
shared directory, so losing an executor never forces an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from roadzones.llm import bpe, queries
from roadzones.llm.corpus import read_corpus
from roadzones.llm.exact_dedup import drop_exact_duplicates
from roadzones.llm.jaccard import cluster_similar_documents
from roadzones.llm.jobs import materialise_step
from roadzones.llm.pretokens import tokenizer_path
from roadzones.llm.toxicity import REJECT_THRESHOLD


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity model trained on the labels in ``data_dir``.

    NULL text is scored as empty. Rows are scored independently, so duplicate rows and NULL ids get no
    special handling. If there are no labels, all rows are kept.
    """
    return docs.filter(
        queries.fit_toxicity(spark, data_dir).score("text") < REJECT_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id (NULLs last).

    NULL and empty texts compare equal, and identical rows count as duplicates.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a NULL id never match and are kept. Rows sharing an id are kept or dropped together.
    """
    duplicate_ids = materialise_step(
        cluster_similar_documents(docs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each row zero, one or two times.

    NULL is treated as its own source, and NULL text has size 0. Rows sharing an id and source are sampled together.
    """
    _, mix = queries.plan_mix(docs)
    return mix.take(docs, queries.MIX_SHARE)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, into ``doc_id, ids, n_tokens``. NULL or empty text has no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary.read(tokenizer_path(queries.RANKS_FILE)))
    return encoded.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_step(stage(spark, docs, sf_dir))
    return docs

"""Queries that apply each operator to a full table in a data directory and report one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from roadzones.llm import bpe
from roadzones.llm.chat import PART_BYTES, ChatTemplate, format_chats
from roadzones.llm.chat_audit import audit_chats
from roadzones.llm.corpus import read_corpus
from roadzones.llm.embedding_dedup import find_near_duplicate_vectors
from roadzones.llm.exact_dedup import ExactDeduplicator
from roadzones.llm.jaccard import cluster_similar_documents
from roadzones.llm.language import LanguageModel
from roadzones.llm.mixing import MixPlan, assign_cyclic_weights, word_count
from roadzones.llm.pretokens import tokenizer_path
from roadzones.llm.substring_dedup import remove_duplicate_substrings
from roadzones.llm.token_records import TokenRecords
from roadzones.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from roadzones.runtime import new_folder, stage
from roadzones.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(_fold_id(5) != 0),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether its label was held out of training."""
    score = fit_toxicity(spark, data_dir).score("text")
    scored = read_corpus(spark, data_dir).select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= REJECT_THRESHOLD).cast("int")
    )


def plan_mix(docs: DataFrame) -> tuple[DataFrame, MixPlan]:
    """Return per-document word counts and the default mix plan built from them."""
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    return doc_sizes, MixPlan(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        [MIX_SHARE],
        MAX_REPEATS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the default mix, with its source's size and target."""
    doc_sizes, mix = plan_mix(read_corpus(spark, data_dir))
    planned = mix.with_copies(doc_sizes, MIX_SHARE)
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def chat_digests(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format conversations and return digests of the turns and masked text parsed back from the output."""
    return audit_chats(format_chats(turns, template, part_bytes), template)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.decode(
        bpe.encode(read_corpus(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents, reporting removal counts and a digest of the rest."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication in ``folder`` and report which copy of each document is retained."""
    job = ExactDeduplicator(
        spark,
        table_path(spark, data_dir, "documents"),
        folder or new_folder(spark, "exact-dedup"),
    )
    job.start().awaitTermination()
    return job.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def token_record_checksums(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to record files in ``folder``, then read them back to report offsets, counts and checksums."""
    records = TokenRecords(spark, folder or new_folder(spark, "token-records"))
    records.write(
        read_corpus(spark, data_dir),
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    columns = [
        "doc_id",
        "start",
        "length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    ]
    return records.read(packed=True).selectExpr(*columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their four-word shingle sets, with a threshold of 0.85."""
    return cluster_similar_documents(
        read_corpus(spark, data_dir), width=4, threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training."""
    docs = read_corpus(spark, data_dir)
    held_out = _fold_id(4) == 2
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )

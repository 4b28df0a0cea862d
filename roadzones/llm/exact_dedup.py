"""Exact deduplication of a document stream.

The state is keyed by the digest of the normalised text, is stored on disk in RocksDB and never expires.
It holds no text: only the id under which a digest was first seen, and a *locator*, the file path and row
index of that document. When a digest repeats, both texts are fetched by their locators and compared byte
for byte, so a hash collision never merges different documents.

The state belongs to a streaming aggregation, so duplicates are partially aggregated before the shuffle.
"""

import re
from collections.abc import Callable
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    current_timestamp,
    desc,
    expr,
    first,
    floor,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    sqrt,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from roadzones.llm.jobs import materialise_step, session_settings
from roadzones.operators.skew import with_group_totals
from roadzones.runtime import scratch_folder, store
from roadzones.sources import folders
from roadzones.sources.upserts import AppendTable

MAX_FILES_PER_BATCH = 10_000
LOCATORS_PER_WAVE = 1_000_000

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_FIELD = "locator struct<file:string,row:bigint>"
_LEDGER_SCHEMA = (
    f"doc_id bigint, {_LOCATOR_FIELD}, digest binary, first_id bigint, variant string"
)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern does not match single spaces."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class ExactDeduplicator:
    """Deduplicates the documents (``doc_id``, ``text``) in the Parquet file or folder ``source``.

    Files may be added to a source folder at any time, but must not change afterwards, since locators
    point into them. State is stored in ``folder``, and a restart on the same folder resumes from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.digest = digest
        self._updates = AppendTable(spark, f"{folder}/updates", self._stream(1).schema)
        self._ledger = AppendTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def _stream(self, max_files: int) -> DataFrame:
        """Union the incoming rows with the state entries they update. Only state entries have ``first`` set."""
        source = folders.as_stream_source(self.spark, self.source)
        docs = (
            self.spark.readStream.schema(_DOCUMENT_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .parquet(source)
        )
        incoming = docs.select(
            "doc_id",
            _row_locator().alias("locator"),
            self.digest(normalise_whitespace("text")).alias("digest"),
        )
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        arrival_order = struct(
            current_timestamp().alias("at"),
            isnull("doc_id").alias("no_id"),
            "doc_id",
            "locator",
        )
        by_digest = incoming.withColumn("arrival", arrival_order).groupBy("digest")
        state = by_digest.agg(
            F.min("arrival").alias("first"), F.count("*").alias("n_seen")
        )
        return incoming.unionByName(state, allowMissingColumns=True)

    def _texts_at(self, locators: DataFrame, folder: str) -> DataFrame:
        """Fetch ``locator, text`` for at least the given locators into ``folder``. No other text is shuffled.

        The files are read in batches (waves). Each wave filters its scan with a broadcast semi join on
        fewer than ``2 * LOCATORS_PER_WAVE`` locator hashes.
        """
        range_keys = ["file", "stretch"]
        hashed_locators = locators.distinct().selectExpr(
            "locator.file",
            f"locator.row DIV {LOCATORS_PER_WAVE} AS stretch",
            "xxhash64(locator) AS hash",
        )
        # This unpartitioned window only processes about one row per file.
        preceding_count = F.sum("count").over(Window.orderBy(*range_keys)) - col(
            "count"
        )
        waves = materialise_step(
            hashed_locators.groupBy(*range_keys)
            .count()
            .withColumn("wave", floor(preceding_count / LOCATORS_PER_WAVE))
        )
        fetched = AppendTable(self.spark, folder, f"{_LOCATOR_FIELD}, text string")
        for wave_id in count():
            wave_ranges = waves.filter(col("wave") == wave_id)
            if not (
                files := {
                    _escape_glob(unquote(row.file)) for row in wave_ranges.collect()
                }
            ):
                return fetched.read()
            source_texts = (
                self.spark.read.schema(_DOCUMENT_SCHEMA)
                .parquet(*files)
                .select(_row_locator().alias("locator"), "text")
            )
            hashes = broadcast(
                hashed_locators.join(broadcast(wave_ranges), range_keys).select("hash")
            )
            fetched.append(
                wave_id,
                source_texts.withColumn("hash", xxhash64("locator")).join(
                    hashes, "hash", "left_semi"
                ),
            )

    def _collisions(self, rows: DataFrame, folder: str) -> DataFrame:
        """Return ``locator, variant`` for each row whose text differs from the first text seen with its digest."""
        salt = pmod(xxhash64("locator"), floor(sqrt(col("n_seen") / 4)) + 1).alias(
            "salt"
        )
        candidates = rows.filter("locator != first.locator")
        first_seen = candidates.select(
            "digest", salt, "first.locator", lit(True).alias("is_first")
        ).distinct()
        lookups = materialise_step(
            candidates.select(
                "digest", salt, "locator", lit(False).alias("is_first")
            ).union(first_seen)
        )
        texts = lookups.join(self._texts_at(lookups, folder), "locator").withColumn(
            "text", normalise_whitespace("text")
        )
        original = first("text").over(
            Window.partitionBy("digest", "salt").orderBy(desc("is_first"))
        )
        collisions = texts.withColumn("original", original).filter("text != original")
        return collisions.select("locator", concat(lit("="), "text").alias("variant"))

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        updates = self._updates.append(batch_id + 1, updates).withColumnsRenamed(
            {"first": "entry", "n_seen": "count"}
        )
        rows = with_group_totals(
            updates,
            ["digest"],
            "locator",
            first=(F.max, "entry"),
            n_seen=(F.max, "count"),
        )
        rows = materialise_step(rows.filter("entry IS NULL").drop("entry", "count"))
        with scratch_folder(self.spark, "fetched-texts") as folder:
            verified = rows.join(
                self._collisions(rows, folder), "locator", "left"
            ).fillna({"variant": ""})
            self._ledger.append(
                batch_id + 1, verified.withColumn("first_id", col("first.doc_id"))
            )

    def start(
        self, interval: str | None = None, max_files: int = MAX_FILES_PER_BATCH
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running if given a trigger ``interval`` such as '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._stream(max_files)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(**trigger)
        )
        with session_settings(self.spark, _ROCKSDB_STATE_CONF):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def decisions(self) -> DataFrame:
        """Return one row per processed document. Among duplicates the smallest id is kept, regardless of arrival order.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``digest`` in hex, the ``locator``,
        and ``first_id``, the id under which the digest was first seen, which later batches never change.

        A NULL text equals an empty one, and texts are compared in full at any length. Duplicate rows all count,
        and exactly one of the rows with the same id and text is kept. NULL ids rank last. Other columns are
        not read, and empty input gives an empty result.
        """
        rank = struct(isnull("doc_id").alias("no_id"), "doc_id", "locator")
        aggregates = {"best": (F.min, rank), "group_size": (F.sum, lit(1))}
        return with_group_totals(
            self._ledger.read(), ["digest", "variant"], "locator", **aggregates
        ).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            expr("locator = best.locator").alias("kept"),
            lower(F.hex("digest")).alias("digest"),
            "locator",
            "first_id",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame with ``ExactDeduplicator``, preserving all columns regardless of their names."""
    spark = docs.sparkSession
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    safe_names = {name: f"column_{index}" for index, name in enumerate(extra_columns)}
    with scratch_folder(spark, "exact-dedup") as folder:
        renamed_docs = docs.toDF(*(safe_names.get(name, name) for name in docs.columns))
        staged_docs = store(
            renamed_docs.withColumn("doc_id", col("doc_id").cast("bigint")),
            f"{folder}/inbox",
        )
        job = ExactDeduplicator(spark, f"{folder}/inbox", f"{folder}/state")
        job.start().awaitTermination()
        duplicates = materialise_step(
            job.decisions().filter("NOT kept").select("locator")
        )
        deduplicated = (
            staged_docs.withColumn("locator", _row_locator())
            .join(duplicates, "locator", "left_anti")
            .drop("locator")
        )
        return materialise_step(deduplicated).toDF(*docs.columns)

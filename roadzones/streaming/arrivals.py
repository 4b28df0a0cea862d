"""Ingest extracts as they arrive in the download folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from roadzones.functions import tags
from roadzones.runtime import materialize, new_folder
from roadzones.sources.extracts import (
    ELEMENT_SCHEMA,
    EXTRACT_SUFFIX,
    FILE_SCHEMA,
    decode_extracts,
    list_files,
    save_files,
)
from roadzones.sources.tables import read_table
from roadzones.sources.upserts import AppendTable, UpsertTable
from roadzones.streaming.feeds import MAX_FILES_PER_BATCH, start_job

_KEY = ["id", "element_type"]
_STREAM_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ExtractArrivals:
    """Maintains the latest version of every element in ``folder``, partitioned by element type.

    A batch is complete once its files are recorded in ``files``. An ingested file is never read again,
    so it cannot be counted twice. A corrupt file, such as a partial download, stays in ``quarantine``
    until its size or modification time changes, and is then retried.
    """

    def __init__(self, spark: SparkSession, folder: str, source_dir: str) -> None:
        self.spark = spark
        self.folder = folder
        self.watched = source_dir
        schema = f"{ELEMENT_SCHEMA}, n_files bigint"
        self.elements = UpsertTable(
            spark, f"{folder}/elements", schema, _KEY, partition_by=("element_type",)
        )
        self.files = AppendTable(
            spark, f"{folder}/files", f"{FILE_SCHEMA}, reason string"
        )
        quarantine_schema = "file_name string, reason string"
        name_hash_expr = "xxhash64(file_name)"
        self.quarantine = UpsertTable(
            spark,
            f"{folder}/quarantine",
            quarantine_schema,
            ["file_name"],
            position=name_hash_expr,
        )

    def start(
        self, trigger_interval: str | None = None, max_files: int = MAX_FILES_PER_BATCH
    ) -> StreamingQuery:
        """Watch the source folder. The stream carries only file names; the files are decoded block by block.

        Quarantined files are rechecked on startup and whenever another file arrives.
        """
        self.handle(0, self.files.read().limit(0))
        reader = self.spark.readStream.format("binaryFile").schema(_STREAM_SCHEMA)
        file_stream = reader.load(
            self.watched,
            pathGlobFilter=f"*{EXTRACT_SUFFIX}",
            maxFilesPerTrigger=max_files,
        )
        file_names = file_stream.selectExpr(
            "substring_index(path, '/', -1) AS file_name"
        )
        return start_job(file_names, self.folder, self.handle, trigger_interval)

    def handle(self, batch_id: int, new_files: DataFrame) -> None:
        # Spark's file source reports each file name only once, and skips empty and hidden files.
        candidate_names = new_files.select("file_name").union(
            self.files.read().filter("reason IS NOT NULL").select("file_name")
        )
        files = self._outstanding().join(
            candidate_names.distinct().withColumn("named", lit(True)),
            "file_name",
            "left",
        )
        self._import(
            files.filter(
                "named OR n_bytes = 0 OR left(file_name, 1) IN ('.', '_')"
            ).drop("named")
        )

    def sweep(self) -> None:
        """Ingest all pending files, whether or not the stream has reported them. The stream must not be running."""
        self._import(self._outstanding())

    def _outstanding(self) -> DataFrame:
        """Return extracts that were neither ingested nor attempted at their current size and modification time."""
        files = list_files(self.spark, self.watched)
        attempted = self.files.read()
        new_or_modified = files.filter(col("file_name").endswith(EXTRACT_SUFFIX)).join(
            attempted, files.columns, "left_anti"
        )
        return new_or_modified.join(
            attempted.filter("reason IS NULL"), "file_name", "left_anti"
        )

    def _import(self, files: DataFrame) -> None:
        files = materialize(files)
        if files.isEmpty():
            return
        batch_id = self.files.next_batch()
        extracts = decode_extracts(files, self.watched)
        existing_df = self.elements.matching(batch_id, extracts.elements)
        versions = existing_df.unionByName(
            extracts.elements.withColumn("n_files", lit(1))
        )
        latest_first = expr("struct(~version, file_name)")
        latest_cols = (
            min_by(name, latest_first).alias(name)
            for name in versions.drop(*_KEY, "n_files").columns
        )
        self.elements.commit(
            batch_id,
            versions.groupBy(*_KEY).agg(
                *latest_cols, F.sum("n_files").alias("n_files")
            ),
        )
        self.quarantine.commit(batch_id, extracts.damaged(), removed=files)
        self.files.append(batch_id, files.join(extracts.damaged(), "file_name", "left"))

    def read(self) -> DataFrame:
        return self.elements.read().select(
            "element_type",
            "id",
            "version",
            "file_name",
            "changed_at",
            tags.tag_count().alias("n_tags"),
            "lon",
            "lat",
            "n_files",
        )


def stream_extract_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each element's latest version, the first file containing that version, and its total file count."""
    folder = folder or new_folder(spark, "arrivals")
    save_files(read_table(spark, data_dir, "extract_files"), f"{folder}/downloads")
    job = ExtractArrivals(spark, folder, f"{folder}/downloads")
    job.start().awaitTermination()
    job.sweep()
    return job.read()

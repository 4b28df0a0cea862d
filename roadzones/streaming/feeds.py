"""Read a feed as a stream and process its micro-batches with exactly-once semantics.

Rows may arrive days late and must still be processed, so no job sets a watermark. Job state
is persisted in tables with idempotent batch writes (see ``sources.upserts``).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadzones.runtime import shared_folder
from roadzones.sources import folders
from roadzones.sources.tables import SCHEMAS, table_path
from roadzones.sources.upserts import AppendTable

MAX_FILES_PER_BATCH = 10_000


def read_feed(
    spark: SparkSession, data_dir: str, table: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream. If the table is a folder, files added to it later are picked up."""
    source = folders.as_stream_source(spark, table_path(spark, data_dir, table))
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def start_job(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[int, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch to ``folder/journal`` and call ``batch_handler(batch_id, df)``, with IDs starting at 1.

    The query processes all available data and stops, or keeps running if ``trigger_interval`` is set, e.g. '1 minute'.
    Restarting on the same folder replays an incomplete batch with the same ID.
    """
    spark = stream.sparkSession
    shared_folder(spark)
    journal = AppendTable(spark, f"{folder}/journal", stream.schema)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_handler(epoch_id + 1, journal.append(epoch_id + 1, batch_df))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{folder}/checkpoint")
    )

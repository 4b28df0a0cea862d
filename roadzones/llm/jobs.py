"""Helpers that limit the disk and memory usage of jobs that process full texts."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadzones import runtime
from roadzones.llm.arrays import CHUNK_BYTES

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialise_step(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder, and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return runtime.stage(df)


def materialise_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Shuffle ``df`` once into a bucketed table in the shared folder, so grouping or joining on ``key`` needs no shuffle.

    Spark only writes bucketed tables through its catalog. The returned DataFrame retains the bucketing metadata,
    so the catalog entry is dropped immediately, which leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"roadzones_{uuid.uuid4().hex}"
    n_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=runtime.new_folder(spark, "buckets"),
            compression="zstd",
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(CHUNK_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

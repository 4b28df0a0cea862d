"""Helpers for materializing intermediate results that survive executor loss, and for running jobs concurrently."""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roadzones.sources import folders


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then uses the folder that the variable
    ROADZONES_SCRATCH names, or else its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = (
            os.environ.get("ROADZONES_SCRATCH")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/roadzones/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create a shared temporary directory for a ``with`` block. It is deleted on exit, so no later job may read it."""
    return folders.temporary(spark, f"{shared_folder(spark)}/roadzones/{prefix}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_folder(spark)
    return concurrently(spark, *(partial(materialize, df) for df in dfs))


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    folders.require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet staging table, so reads benefit from predicate pushdown and column pruning."""
    return store(df, new_folder(df.sparkSession, "stage"))


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    shared_folder(spark)
    return concurrently(spark, *(partial(stage, df) for df in dfs))


def materialize_step(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage after one iteration of a loop.

    A checkpoint inherits its plan's size estimate, and every join multiplies the estimates until
    query planning alone takes minutes. Periodically writing a table resets the estimate to the actual size.
    """
    return stage(df) if iteration % 4 == 3 else materialize(df)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

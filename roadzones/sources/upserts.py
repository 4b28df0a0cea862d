"""Parquet tables with incremental appends and upserts.

Batch n writes only to its own folder and reads only the output of earlier batches. Replaying a
batch after an interruption is therefore idempotent, and a partially written folder is never read.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    format_string,
    get,
    lit,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from roadzones.operators.ordering import get_latest_records
from roadzones.operators.skew import hashable_columns
from roadzones.runtime import stage, store
from roadzones.sources import folders

BATCHES_PER_SNAPSHOT = 16


def _list_completed_batches(
    spark: SparkSession, folder: str, kind: str, before: int | None = None
) -> list[int]:
    split_names = (name.partition("-") for name in folders.list_folder(spark, folder))
    batch_ids = sorted(
        int(suffix) for prefix, _, suffix in split_names if prefix == kind
    )
    batch_ids = [
        batch_id for batch_id in batch_ids if before is None or batch_id < before
    ]
    # Folders are written in order, so only the trailing ones can be incomplete.
    while batch_ids and not folders.is_complete(
        spark, f"{folder}/{kind}-{batch_ids[-1]}"
    ):
        batch_ids.pop()
    return batch_ids


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


class AppendTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _to_nullable_schema(schema)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        store(df.select(*self.schema.names), f"{self.path}/batch-{batch_id}")
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch-{batch_id}"
        )

    def read(self, before: int | None = None) -> DataFrame:
        paths = [
            f"{self.path}/batch-{batch_id}"
            for batch_id in _list_completed_batches(
                self.spark, self.path, "batch", before
            )
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else _create_empty_df(self.spark, self.schema)
        )

    def next_batch(self) -> int:
        return (
            max(_list_completed_batches(self.spark, self.path, "batch"), default=0) + 1
        )


def split_by_arrival_time(feed: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split a feed into at most ``max_batches`` batches that each cover an equal interval of ``received_at``."""
    arrival_micros = coalesce(unix_micros("received_at"), lit(0))
    min_micros, max_micros = feed.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    boundaries = [
        *range(
            min_micros, max_micros + 1, (max_micros - min_micros) // max_batches + 1
        ),
        max_micros + 1,
    ]
    return [
        feed.filter((arrival_micros >= start) & (arrival_micros < end))
        for start, end in pairwise(boundaries)
    ]


class IncrementalFeedReader:
    """Delivers each row of a growing feed once by recording the rows that each batch consumed.

    Rows with the same ``key`` must be exact duplicates. Any row that has not been recorded yet is
    treated as new, regardless of its arrival time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ) -> None:
        self.taken = AppendTable(spark, path, schema)
        self.key = key

    def batches(
        self, feed: DataFrame, last_completed_id: int, max_batches: int
    ) -> Iterator[tuple[int, DataFrame]]:
        """Replay recorded batches after ``last_completed_id``, then yield new rows in up to ``max_batches`` batches."""
        next_batch_id = self.taken.next_batch()
        for batch_id in range(last_completed_id + 1, next_batch_id):
            yield batch_id, self.taken.read_batch(batch_id)
        new_df = (
            stage(feed.join(self.taken.read().select(self.key), self.key, "left_anti"))
            if next_batch_id > 1
            else feed
        )
        for batch_id, batch_df in enumerate(
            split_by_arrival_time(new_df, max_batches), next_batch_id
        ):
            yield batch_id, self.taken.append(batch_id, batch_df)


class SnapshotPartition(NamedTuple):
    """A range partition of a snapshot, holding rows with positions from ``low`` to ``high`` inclusive."""

    low: int
    high: int
    folder: str


def _find_partition_index(
    parts: Sequence[SnapshotPartition], position: Column
) -> Column:
    """Binary search the sorted ``parts`` for the last index with ``low <= position``, defaulting to 0."""
    lower_bounds = lit(np.array([part.low for part in parts] or [0], np.int64))
    steps = lit([1 << bit for bit in range(len(parts).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step) <= position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


class UpsertTable:
    """A merge-on-read table made of a snapshot and later batches. A batch replaces all rows for its keys.

    Batch IDs start at 1, and each batch writes only its changes. A snapshot is range-partitioned into folders
    by ``position``, an integer expression derived from the keys that defaults to the first key.
    Key lookups read only the matching partitions. Batches are periodically compacted into a new
    snapshot, which rewrites only the affected partitions. The table's owner is responsible for expiring old folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: tuple[str, ...] = (),
        position: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _to_nullable_schema(schema)
        self.keys = list(keys)
        self.partition_by = partition_by
        self._position = expr(f"coalesce(bigint({position or keys[0]}), 0L)")

    def is_loaded(self) -> bool:
        return bool(_list_completed_batches(self.spark, self.path, "snapshot"))

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot unless one already exists. ``df`` is read twice."""
        if not self.is_loaded():
            self._write_snapshot(0, df.select(*self.schema.names), [], [])

    def last_batch(self) -> int:
        """Return the ID of the last completed batch, or 0 if there is none."""
        return max(
            (
                n
                for kind in ("snapshot", "batch")
                for n in _list_completed_batches(self.spark, self.path, kind)
            ),
            default=0,
        )

    def _write_snapshot(
        self,
        number: int,
        df: DataFrame,
        before: list[SnapshotPartition],
        kept: list[SnapshotPartition],
    ) -> None:
        """Write each task's range as a snapshot partition, split at the lower bounds of ``before`` to avoid overlap."""
        # The hash lets a heavily skewed position span several partitions.
        folder = f"snapshot={number}"
        repartitioned_df = df.repartitionByRange(
            self._position, xxhash64(*hashable_columns(df))
        )
        part_name = format_string(
            "p%d_%d",
            _find_partition_index(before, self._position),
            spark_partition_id(),
        )
        partition_cols = ("_part", *self.partition_by)
        sorted_df = repartitioned_df.withColumn(
            "_part", part_name
        ).sortWithinPartitions(*partition_cols, self._position)
        rows_by_part = store(
            sorted_df, f"{self.path}/parts/{folder}", partition_cols
        ).groupBy("_part")
        ranges = rows_by_part.agg(
            F.min(self._position), F.max(self._position)
        ).collect()
        parts = sorted(
            [
                *kept,
                *(
                    SnapshotPartition(low, high, f"{folder}/_part={part}")
                    for part, low, high in ranges
                ),
            ]
        )
        folders.write_text(
            self.spark, f"{self.path}/snapshot-{number}/parts.json", json.dumps(parts)
        )
        folders.write_text(self.spark, f"{self.path}/snapshot-{number}/_SUCCESS")

    def _state(self, before: int | None) -> tuple[list[SnapshotPartition], list[int]]:
        """Return the partitions of the latest snapshot preceding batch ``before``, and the batch IDs in between."""
        snapshot_id = max(
            _list_completed_batches(self.spark, self.path, "snapshot", before),
            default=-1,
        )
        manifest_json = (
            folders.read_text(
                self.spark, f"{self.path}/snapshot-{snapshot_id}/parts.json"
            )
            or "[]"
        )
        batch_ids = [
            n
            for n in _list_completed_batches(self.spark, self.path, "batch", before)
            if n > snapshot_id
        ]
        return [
            SnapshotPartition(*part) for part in json.loads(manifest_json)
        ], batch_ids

    def _touched(
        self, parts: list[SnapshotPartition], keys: DataFrame
    ) -> list[SnapshotPartition]:
        """Prune ``parts`` to the partitions that contain any of ``keys`` or would receive them on insert."""
        if len(parts) < 2:
            return parts
        indices = {
            index
            for (index,) in keys.select(_find_partition_index(parts, self._position))
            .distinct()
            .collect()
        }
        for index in range(len(parts) - 1, 0, -1):
            if index in indices and parts[index - 1].high == parts[index].low:
                indices.add(index - 1)
        return [parts[index] for index in sorted(indices)]

    def _changes(self, batch_ids: list[int]) -> DataFrame:
        change_schema = StructType(
            [*self.schema, StructField("_removed", BooleanType())]
        )
        batch_dfs = (
            self.spark.read.schema(change_schema).parquet(f"{self.path}/batch-{n}")
            for n in batch_ids
        )
        return reduce(
            DataFrame.unionByName,
            (df.withColumn("_batch", lit(n)) for n, df in zip(batch_ids, batch_dfs)),
        )

    def _rows(self, parts: list[SnapshotPartition], batch_ids: list[int]) -> DataFrame:
        df = _create_empty_df(self.spark, self.schema)
        if parts:
            reader = self.spark.read.schema(self.schema).option(
                "basePath", f"{self.path}/parts"
            )
            df = reader.parquet(
                *(f"{self.path}/parts/{part.folder}" for part in parts)
            ).select(*self.schema.names)
        if batch_ids:
            changes = self._changes(batch_ids)
            latest_batch_per_key = changes.groupBy(*self.keys).agg(
                F.max("_batch").alias("_batch")
            )
            if len(batch_ids) > 1:
                changes = changes.join(
                    latest_batch_per_key, [*self.keys, "_batch"], "left_semi"
                )
            upserts = changes.filter("NOT _removed").select(*self.schema.names)
            df = df.join(latest_batch_per_key, self.keys, "left_anti").unionByName(
                upserts
            )
        return df.select(*self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        return self._rows(*self._state(before))

    def matching(self, batch_id: int | None, incoming_df: DataFrame) -> DataFrame:
        """Look up the keys of ``incoming_df`` as of the start of ``batch_id``. ``incoming_df`` is read twice."""
        (parts, batch_ids), keys = self._state(batch_id), incoming_df.select(*self.keys)
        return self._rows(self._touched(parts, keys), batch_ids).join(
            keys.distinct(), self.keys, "left_semi"
        )

    def changed_keys(self) -> DataFrame:
        """Return the keys upserted or deleted by any batch."""
        batch_ids = _list_completed_batches(self.spark, self.path, "batch")
        return (
            self._changes(batch_ids)
            if batch_ids
            else _create_empty_df(self.spark, self.schema)
        ).select(*self.keys)

    def commit(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. The upsert takes precedence for keys in both."""
        changes = df.select(*self.schema.names, lit(False).alias("_removed"))
        if removed is not None:
            deletes = removed.select(*self.keys, lit(True).alias("_removed"))
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        store(changes, f"{self.path}/batch-{batch_id}", self.partition_by)
        if len(self._state(None)[1]) > BATCHES_PER_SNAPSHOT:
            # Exclude the latest batch, because it is replayed if the caller is interrupted before finishing.
            self.compact(through=batch_id - 1)

    def remove(self, batch_id: int, keys: DataFrame) -> None:
        self.commit(batch_id, _create_empty_df(self.spark, self.schema), keys)

    def merge(self, batch_id: int, incoming_df: DataFrame, rank: Column) -> None:
        """For each key in ``incoming_df``, keep the existing or incoming row with the highest ``rank``."""
        incoming_df = incoming_df.select(*self.schema.names)
        self.commit(
            batch_id,
            get_latest_records(
                self.matching(batch_id, incoming_df).unionByName(incoming_df),
                self.keys,
                rank,
            ),
        )

    def compact(self, through: int | None = None) -> None:
        """Compact completed batches into a new snapshot."""
        through = self.last_batch() if through is None else through
        parts, batch_ids = self._state(through + 1)
        if batch_ids:
            affected_parts = self._touched(parts, self._changes(batch_ids))
            self._write_snapshot(
                through,
                self._rows(affected_parts, batch_ids),
                parts,
                list(set(parts) - set(affected_parts)),
            )

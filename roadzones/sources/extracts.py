"""Distributed reader for a directory of OSM PBF extracts.

A first pass finds the block offsets in each file. The blocks are then shuffled, so a file of
any size is decoded in parallel by many tasks. Tasks open the files through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadzones.runtime import materialize, new_folder, stage
from roadzones.sources import folders
from roadzones.sources.pbf import BlockReader, DamagedExtract
from roadzones.sources.tables import MEMBERS, TAGS, read_table

EXTRACT_SUFFIX = ".osm.pbf"

FILE_SCHEMA = "file_name string, n_bytes bigint, modified_at timestamp"
ELEMENT_SCHEMA = (
    "file_name string, element_type string, id bigint, version int, changed_at timestamp, user_id bigint, "
    f"lon double, lat double, refs array<bigint>, {MEMBERS}, {TAGS}"
)
_DECODED_SCHEMA = f"{ELEMENT_SCHEMA}, reason string"
_BLOCK_SCHEMA = (
    "file_name string, block_type string, start bigint, size bigint, reason string"
)

# Blocks decompress to many times their size, so keep the input per decoding task small.
_BYTES_PER_TASK = 64 * 1024 * 1024
_MAX_TASKS = 200_000
_NAMES_PER_BATCH = 10_000


class Extracts(NamedTuple):
    """The ``elements`` of all valid extracts, and the status of all ``files``: ``n_blocks`` and any error ``reason``."""

    elements: DataFrame
    files: DataFrame

    def damaged(self) -> DataFrame:
        return self.files.where("reason IS NOT NULL").select("file_name", "reason")


def _list_file_batches(
    tasks: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, path = folders.resolve_arrow_path(folder)
    for _ in tasks:
        files = [
            info
            for info in file_system.get_file_info(fs.FileSelector(path))
            if info.is_file
        ]
        columns = [
            [getattr(info, name) for info in files]
            for name in ("base_name", "size", "mtime")
        ]
        yield from pa.table(columns, schema=schema).to_batches(_NAMES_PER_BATCH)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name, n_bytes, modified_at`` for every file in a directory, including empty and hidden files.

    The listing is non-recursive and runs once, in a single task.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    return materialize(
        _map_files(
            spark.range(1, numPartitions=1), _list_file_batches, folder, FILE_SCHEMA
        )
    )


def _locate_blocks(
    files: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reader = BlockReader()
    file_system, path = folders.resolve_arrow_path(folder)
    for batch in files:
        for name in batch.column("file_name").to_pylist():
            with file_system.open_input_file(f"{path}/{name}") as file:
                try:
                    rows = [
                        dict(zip(schema.names, (name, *block)))
                        for block in reader.locate(file)
                    ]
                except DamagedExtract as error:
                    rows = [{"file_name": name, "reason": str(error)}]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _decode_blocks(
    blocks: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the decoded elements, plus one status row per block with NULL element columns and any error ``reason``."""
    reader = BlockReader()
    file_system, path = folders.resolve_arrow_path(folder)
    for batch in blocks:
        block_statuses = batch.to_pylist()
        for block in (block for block in block_statuses if block["reason"] is None):
            with file_system.open_input_file(f"{path}/{block['file_name']}") as file:
                data = file.read_at(block["size"], block["start"])
            try:
                decoded = reader.decode(block["block_type"], data)
            except DamagedExtract as error:
                decoded, block["reason"] = [], str(error)
            for elements in decoded:
                columns = dict(
                    zip(elements.schema.names, elements.columns),
                    file_name=pa.repeat(block["file_name"], len(elements)),
                )
                yield pa.record_batch(
                    [
                        columns.get(f.name, pa.nulls(len(elements), f.type))
                        for f in schema
                    ],
                    schema,
                )
        yield pa.RecordBatch.from_pylist(block_statuses, schema)


def _map_files(df: DataFrame, function, folder: str, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    folder = folders.qualify_path(df.sparkSession, folder)
    return df.mapInArrow(
        partial(function, folder=folder, schema=to_arrow_schema(schema)), schema
    )


def decode_extracts(files: DataFrame, folder: str) -> Extracts:
    """Decode the extracts in a ``file_name, n_bytes`` listing, dropping all elements of any corrupt file."""
    files = files.where(col("file_name").endswith(EXTRACT_SUFFIX))
    total_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    num_partitions = min(
        max(
            files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        ),
        _MAX_TASKS,
    )

    blocks = _map_files(
        files.repartition(num_partitions, "file_name"),
        _locate_blocks,
        folder,
        _BLOCK_SCHEMA,
    )
    blocks = blocks.repartition(num_partitions, "file_name", "start")
    decoded = stage(_map_files(blocks, _decode_blocks, folder, _DECODED_SCHEMA))
    blocks_by_file = decoded.where("element_type IS NULL").groupBy("file_name")
    file_statuses = materialize(
        blocks_by_file.agg(
            count("*").alias("n_blocks"), F.min("reason").alias("reason")
        )
    )
    elements = decoded.where("element_type IS NOT NULL").drop("reason")
    return Extracts(
        elements.join(
            file_statuses.where("reason IS NOT NULL"), "file_name", "left_anti"
        ),
        file_statuses,
    )


def list_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``list_files``, but only for ``*.osm.pbf`` files. Raise ``FileNotFoundError`` if there are none."""
    files = list_files(spark, folder).where(col("file_name").endswith(EXTRACT_SUFFIX))
    if files.isEmpty():
        raise FileNotFoundError(
            f"The folder {folder} holds no extract (*{EXTRACT_SUFFIX})"
        )
    return files


def read_osm_pbf(spark: SparkSession, folder: str) -> Extracts:
    """Decode all extracts in a directory. Use ``Elements.split`` to split the result into three tables."""
    return decode_extracts(list_extracts(spark, folder), folder)


def _save_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, path = folders.resolve_arrow_path(folder)
    for batch in batches:
        for name, content in zip(
            batch.column("file_name").to_pylist(), batch.column("file_bytes")
        ):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not the name of a file")
            # Write to a temporary path and rename, so a failed or duplicate task never exposes a partial file.
            temp_path = f"{path}/_partial/{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as out:
                out.write(content.as_buffer())
            file_system.move(temp_path, f"{path}/{name}")
        yield batch.select(schema.names)


def save_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``file_bytes`` to its ``file_name`` from the executors, and return the file count."""
    folders.make_folder(files.sparkSession, f"{folder}/_partial")
    return _map_files(
        files.select("file_name", "file_bytes"), _save_files, folder, "file_name string"
    ).count()


def download_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the files in the ``extract_files`` table to a new directory and return its path."""
    folder = new_folder(spark, "downloads")
    save_files(read_table(spark, data_dir, "extract_files"), folder)
    return folder

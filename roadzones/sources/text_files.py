"""Write one text file per key in a Hive-style partition layout, scaling to millions of keys.

Spark's writer is designed for a few large files. On a mounted file system without Hadoop's native library it spawns
a process to set the permissions of every folder, file and checksum, and the driver then commits the folders
sequentially. To avoid that overhead, tasks write the files directly on mounted file systems.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadzones.sources import folders

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",
    "partitionOverwriteMode": "static",
    # Move files to their final location on task commit rather than on job commit.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def _partition_folder_name(key: str, value: str) -> str:
    """Build a partition folder name using Spark's escaping, so the value round-trips on read."""
    escaped = _RESERVED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{key}={escaped or _HIVE_DEFAULT_PARTITION}"


def _concat_lines_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple[str, ...], pa.StringScalar]]:
    """Return the key values and concatenated lines for each run of consecutive rows with equal ``keys``."""
    run_ends = np.unique(
        np.concatenate([pc.run_end_encode(batch[key]).run_ends for key in keys])
    )
    grouped_lines = pa.LargeListArray.from_arrays(np.append(0, run_ends), batch["line"])
    key_values = zip(*(batch[key].take(run_ends - 1).to_pylist() for key in keys))
    return zip(
        key_values, pc.binary_join(grouped_lines, pa.scalar("\n", batch["line"].type))
    )


def _write_files(
    rows: Iterator[pa.RecordBatch], root: str, keys: Sequence[str], name: str
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically under a fixed ``name``, so failed or duplicate task attempts are safe."""
    temp_dir = os.path.join(root, "_temporary")
    os.makedirs(temp_dir, exist_ok=True)
    temp_path = os.path.join(temp_dir, uuid.uuid4().hex)
    for key_values, chunks in groupby(
        (run for batch in rows for run in _concat_lines_by_key(batch, keys)),
        itemgetter(0),
    ):
        with open(temp_path, "wb") as file:
            for _, text in chunks:
                file.writelines((text.as_buffer(), b"\n"))
        partition_dir = os.path.join(
            root, *map(_partition_folder_name, keys, key_values)
        )
        os.makedirs(partition_dir, exist_ok=True)
        os.replace(temp_path, os.path.join(partition_dir, name))
    yield from ()


def write_text_files(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Overwrite ``path`` with one partition per value of ``keys``, each holding a single file of ``line`` values.

    ``lines`` must be partitioned and sorted by ``keys``. The ``_SUCCESS`` marker is created once all files are written.
    """
    folders.require_replaceable(lines.sparkSession, path)
    qualified_path = folders.qualify_path(lines.sparkSession, path)
    output_df = lines.select(*keys, "line")
    if qualified_path.startswith("file:"):
        string_df = output_df.select(
            *(col(key).cast("string") for key in keys), "line"
        ).fillna("")
        _, root = folders.resolve_arrow_path(qualified_path)
        write_partition = partial(
            _write_files, root=root, keys=list(keys), name=f"part-{uuid.uuid4()}.txt"
        )
        # Spark's writer receives no rows, but still clears the output before the tasks run and commits the job.
        output_df = string_df.mapInArrow(write_partition, string_df.schema)
    output_df.write.mode("overwrite").partitionBy(*keys).options(**_WRITE_OPTIONS).text(
        path
    )

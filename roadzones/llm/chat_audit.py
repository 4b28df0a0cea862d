"""Parse formatted chats and summarise each conversation with counts and digests.

A SHA-256 digest cannot be derived from per-part digests, so the parts of a long conversation are parsed
in parallel and then streamed in order through an incremental hash.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from roadzones.llm.chat import ChatTemplate
from roadzones.llm.jobs import use_small_batches
from roadzones.operators.skew import repartition_fixed

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")
_REPORT_COLUMNS = [
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
]


def _parse_formatted_chats(chats_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Extract the turn text, loss text and counts for each part."""
    parts_df = chats_df.select(
        "conv_id",
        "part",
        template.read_turns(col("formatted")).alias("said"),
        array_join(
            template.read_loss_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "said", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parts_df.withColumns(
        {
            "turns": array_join(lines, ""),
            "n_turns": size("said").cast("bigint"),
            "loss_chars": length("loss").cast("bigint"),
        }
    ).drop("said")


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate parts into one row per conversation. Input must be sorted by ``conv_id`` and ``part``."""
    parts = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
    for _, conv_parts in groupby(parts, lambda part: part["conv_id"][0].as_py()):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _TEXT_COLUMNS
        }
        for part in conv_parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name][0].as_py()
            for name in _TEXT_COLUMNS:
                digests[name].update(part[name][0].as_buffer())
        summary = counts | {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.record_batch(
            [part["conv_id"], *([summary[name]] for name in _REPORT_COLUMNS[1:])],
            _REPORT_COLUMNS,
        )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and digests for each conversation in the output of ``format_chats``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each role and text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the loss spans, concatenated without a
    separator. ``formatted_chars`` is summed over all parts. Empty input yields empty output.
    """
    digests = {f"{name}_sha256": sha2(name, 256) for name in _TEXT_COLUMNS}
    report_df = (
        _parse_formatted_chats(chats_df.filter("whole"), template)
        .withColumns(digests)
        .select(*_REPORT_COLUMNS)
    )
    if (split_df := chats_df.filter("NOT whole")).isEmpty():
        return report_df
    use_small_batches(chats_df.sparkSession)
    sorted_df = repartition_fixed(
        _parse_formatted_chats(split_df, template), "conv_id"
    ).sortWithinPartitions("conv_id", "part")
    return report_df.union(
        sorted_df.mapInArrow(_merge_parts, report_df.schema.toNullable())
    )

"""Approximate document frequencies for billions of hashed keys.

Documents are hash-partitioned into *blocks* of a few megabytes, and keys into *buckets*. Each block
emits one row per bucket with its keys pre-aggregated and truncated to four bytes, and receives the
totals of those that occur in more than one document. This shuffles about five bytes per key instead
of a full row, and a hot key that is in every document reaches its bucket only once per block.

About one key in 4,000 collides with another on both bucket and truncated value, and their counts are
merged. Frequencies can therefore be overestimated but never underestimated, and are consistent across blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from roadzones.llm import arrays
from roadzones.llm.jobs import (
    materialise_bucketed,
    materialise_step,
    get_shuffle_partitions,
    use_small_batches,
)
from roadzones.operators.skew import repartition_fixed

BLOCK_BYTES = 3 << 20
KEYS_PER_BUCKET = 1 << 20
_ROW_BYTES = 64


def _encode_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id, keeping the lower 32 bits."""
    return ((keys >> 32) * n_buckets >> 32 << 32) | (keys & 0xFFFFFFFF)


def _aggregate_bucket(sent: pa.Table) -> pa.Table:
    truncated_keys, offsets = arrays.unpack_binary(sent["tails"], np.uint32)
    _, inverse = np.unique(truncated_keys, return_inverse=True)
    totals = np.bincount(
        inverse, arrays.unpack_binary(sent["counts"], np.uint16)[0]
    ).astype(np.float32)[inverse]
    is_shared = totals > 1
    shared_offsets = arrays.counts_to_offsets(arrays.row_sums(is_shared, offsets))
    columns = {
        "tails": arrays.pack_binary(truncated_keys[is_shared], shared_offsets),
        "counts": arrays.pack_binary(totals[is_shared], shared_offsets),
    }
    return pa.table(
        {"block": sent["block"], "bucket": sent["bucket"], **columns}
    ).filter(np.diff(shared_offsets) > 0)


def lookup_document_frequencies(frequencies: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the document frequency of each key in a block, given that block's rows from ``Blocks.shared_keys``."""
    if not frequencies.num_rows:
        return np.ones(len(keys), np.int64)
    frequencies = frequencies.sort_by("bucket")
    truncated_keys, offsets = arrays.unpack_binary(frequencies["tails"], np.uint32)
    shared_keys = (
        frequencies["bucket"]
        .to_numpy()
        .astype(np.uint64)[arrays.offsets_to_row_indices(offsets)]
        << 32
        | truncated_keys
    )
    lookup_keys = _encode_keys(keys, frequencies["buckets"][0].as_py())
    index = np.searchsorted(shared_keys, lookup_keys).clip(max=len(shared_keys) - 1)
    return np.where(
        shared_keys[index] == lookup_keys,
        arrays.unpack_binary(frequencies["counts"], np.float32)[0][index],
        1,
    ).astype(np.int64)


def _block_id(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_blocks)).alias("block")


@dataclass(frozen=True)
class Blocks:
    """Documents (``block``, ``doc_id``, ``text``) hash-partitioned by id into ``count`` blocks."""

    docs: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def deal(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, keep: bool = False
    ) -> "Blocks":
        """Hash-partition documents into blocks.

        Every pass reshuffles the texts unless ``keep`` materialises them bucketed by block, which is
        worthwhile for three or more passes.
        """
        use_small_batches(docs.sparkSession)
        docs = docs.select(
            col("doc_id").cast("bigint"),
            coalesce("text", lit("")).cast("binary").alias("text"),
        )
        n_bytes = docs.agg(F.sum(length("text") + _ROW_BYTES)).first()[0] or 0
        n_blocks = max(
            get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / block_bytes)
        )
        block_docs = docs.select(_block_id("doc_id", n_blocks), "*")
        return cls(
            (
                materialise_bucketed(block_docs, "block")
                if keep
                else repartition_fixed(block_docs, "block")
            ),
            n_blocks,
            n_bytes,
        )

    def block_of(self, id_col: str) -> Column:
        return _block_id(id_col, self.count)

    def shared_keys(
        self, extract_keys: Callable[[pa.Array], np.ndarray], keys_per_byte: float
    ) -> DataFrame:
        """Return each block's keys that occur in multiple documents, packed for ``lookup_document_frequencies``.

        ``extract_keys`` must return uniformly distributed 64-bit keys for a batch of texts, deduplicated per text.
        """
        n_buckets = max(
            get_shuffle_partitions(self.docs.sparkSession),
            round(self.n_bytes * keys_per_byte / KEYS_PER_BUCKET),
        )

        def count_block_keys(docs: pa.Table) -> pa.Table:
            encoded_keys, counts = np.unique(
                _encode_keys(extract_keys(docs["text"]), n_buckets), return_counts=True
            )
            starts = np.flatnonzero(arrays.run_start_mask(encoded_keys >> 32))
            offsets = np.append(starts, len(encoded_keys))
            return pa.table(
                {
                    "block": pa.repeat(docs["block"][0], len(starts)),
                    "bucket": (encoded_keys[starts] >> 32).astype(np.int64),
                    "tails": arrays.pack_binary(
                        encoded_keys.astype(np.uint32), offsets
                    ),
                    "counts": arrays.pack_binary(
                        counts.clip(max=0xFFFF).astype(np.uint16), offsets
                    ),
                }
            )

        schema = "block bigint, bucket bigint, tails binary, counts binary"
        partial_counts = self.docs.groupBy("block").applyInArrow(
            count_block_keys, schema
        )
        frequencies = partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_bucket, schema
        )
        return materialise_step(frequencies.withColumn("buckets", lit(n_buckets)))

    def apply(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``side_input`` by ``block`` and apply ``func`` to each pair of groups."""
        cogrouped = self.docs.groupBy("block").cogroup(
            repartition_fixed(side_input, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda docs, side_rows: func(docs, side_rows), schema
        )

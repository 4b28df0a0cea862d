"""Byte-level BPE encoding and decoding using a token rank file.

Pre-tokenised pieces are encoded in two tiers. A minimal perfect hash resolves pieces that are already
a single token. The rest are merged pairwise, lowest rank first, using a heap over a linked list of
their bytes, so a piece of n bytes takes O(n log n) steps.
"""

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from roadzones.llm import arrays
from roadzones.llm.jobs import use_small_batches
from roadzones.llm.perfect_hash import PerfectHash
from roadzones.llm.pretokens import PieceCache, PreTokenizer

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """Tokens and their ranks. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._packed_ids = arrays.pack_binary(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [
                tokens_by_id.get(rank, _REPLACEMENT_BYTES)
                for rank in range(max(tokens_by_id) + 2)
            ],
            pa.binary(),
        )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def merge(self, piece: bytes) -> array:
        """Merge a piece into token ids. Segments are indexed by start offset; on rank ties the leftmost pair merges first."""
        get_rank, size = self._ranks.get, len(piece)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = next_pos[start]
            if next_pos[right_start] != end:
                continue
            next_pos[start], next_pos[right_start], prev_pos[end] = end, size, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))

        ids, start = array("i"), 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids

    def encode_pieces(self, pieces: pa.Array, cache: PieceCache) -> pa.Array:
        indices = self._whole.find(pieces)
        misses = np.flatnonzero(indices < 0)
        merged = cache.encode(
            pieces.take(misses),
            lambda uncached: [self.merge(piece).tobytes() for piece in uncached],
        )
        indices[misses] = len(self._packed_ids) + np.arange(len(misses))
        return pa.concat_arrays([self._packed_ids, merged]).take(indices)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, offsets = arrays.to_byte_buffers(
            self._tokens.take(np.minimum(ids.astype(np.uint32), unknown_id))
        )
        return arrays.pack_binary(
            data,
            offsets[
                arrays.counts_to_offsets(
                    pc.list_value_length(sequences).fill_null(0).to_numpy()
                )
            ],
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``, with no special tokens and no shuffle.

    NULL or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, so
    NULL ids and duplicate rows pass through. Other columns are ignored, and empty input yields empty output.
    """
    use_small_batches(docs_df.sparkSession)
    pre_tokenizer = PreTokenizer()
    cache = PieceCache(docs_df.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.slice_by_text_bytes(batch["text"])
        ):
            ids = pre_tokenizer.encode(
                chunk["text"], lambda pieces: vocabulary.encode_pieces(pieces, cache)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(encode_batches, "doc_id bigint, ids array<int>")


def decode(sequences_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids`` along with their ``decoded`` bytes.

    A NULL array decodes to empty bytes, and a NULL or unknown id to U+FFFD. Other cases are handled as in ``encode``.
    """
    use_small_batches(sequences_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("decoded", vocabulary.decode(batch["ids"]))
            for batch in batches
        )

    ids_df = sequences_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, decoded binary"
    )

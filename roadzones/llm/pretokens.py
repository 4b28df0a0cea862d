"""Pre-tokenization for byte-level tokenizers, with deduplication and caching so each piece is encoded once."""

import os
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession

from roadzones.functions.batches import repeat_indices, to_list_array
from roadzones.llm import arrays

# The split pattern used by common byte-level vocabularies, which ``PreTokenizer`` implements.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

REMEMBERED_PIECES = 1 << 20

# A cache entry takes 64 bytes: up to 23 for the piece, one for its length, and up to ten int32 token ids.
_KEY_WORD_OFFSETS = np.array([0, 8, 16])
_MAX_CACHED_PIECE_BYTES = 23
_MAX_CACHED_IDS = 10
_MISS_BATCH_SIZE = 4096
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PreTokenizer:
    """Vectorised implementation of ``PATTERN`` that splits texts by comparing adjacent character classes."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_BLANK, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data.tobytes().translate(self._kinds[:256].tobytes())), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts, returning a flat array of pieces and each text's offset into it."""
        data, offsets = arrays.to_byte_buffers(texts)
        classes = self._byte_kinds(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_split = is_text_boundary | np.append(arrays.run_start_mask(classes), True)

        # Split off the last whitespace character before non-whitespace. A space is prefixed to the next piece;
        # any other whitespace character becomes its own piece.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_boundary[1:-1]
        )
        is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] >> 6 == 2).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        remaining_bytes = (
            offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
        )
        lookahead = arrays.sliding_uint64(data)[apostrophes + 1]
        for suffix in CONTRACTIONS:
            matches = lookahead & arrays.LOW_BYTE_MASKS[len(suffix)] == int.from_bytes(
                suffix, "little"
            )
            match_starts = apostrophes[matches & (remaining_bytes >= len(suffix))]
            is_split[match_starts + 1], is_split[match_starts + 1 + len(suffix)] = (
                False,
                True,
            )

        boundaries = np.flatnonzero(is_split)
        return arrays.pack_binary(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode(
        self, texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return each text's token ids. ``encode_pieces`` maps the distinct pieces to their ids, packed as int32."""
        pieces, piece_offsets = self.split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = arrays.unpack_binary(
            encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices), np.int32
        )
        return to_list_array(pa.array(ids), np.diff(offsets[piece_offsets]))


class PieceCache:
    """Fixed-size hash table that caches the token ids of recently encoded pieces on each Python worker.

    Each piece has two candidate slots, and a new entry evicts an old one if both are occupied. The table is
    stored in an initially empty broadcast list so that a worker can reuse it across tasks. Losing the cache
    only affects performance.
    """

    def __init__(self, spark: SparkSession):
        self._kept = spark.sparkContext.broadcast([])

    def _table(self) -> list[np.ndarray]:
        """Return the lazily allocated key and id arrays. Ids are stored as id + 1 so that 0 means empty."""
        if not (table := self._kept.value):
            table.append(
                np.zeros((REMEMBERED_PIECES, len(_KEY_WORD_OFFSETS)), np.uint64)
            )
            table.append(np.zeros((REMEMBERED_PIECES, _MAX_CACHED_IDS), np.int32))
        return table

    def encode(
        self, pieces: pa.Array, encode_misses: Callable[[list[bytes]], list[bytes]]
    ) -> pa.Array:
        """Return each piece's token ids packed as int32, calling ``encode_misses`` only for uncached pieces."""
        cached_keys, cached_ids = self._table()
        data, offsets = arrays.to_byte_buffers(pieces)
        lengths = np.diff(offsets)
        keys = arrays.sliding_uint64(data, spare=_KEY_WORD_OFFSETS[-1])[
            offsets[:-1, None] + _KEY_WORD_OFFSETS
        ]
        keys &= arrays.LOW_BYTE_MASKS[(lengths[:, None] - _KEY_WORD_OFFSETS).clip(0, 8)]
        keys[:, -1] |= lengths.astype(np.uint64) << 56
        fits_in_key = lengths <= _MAX_CACHED_PIECE_BYTES

        slots = (
            arrays.hash_spans(data, offsets[:-1], lengths) % len(cached_keys)
        ).astype(np.int64)
        alternate_keys = cached_keys[slots ^ 1]
        in_primary = (cached_keys[slots] == keys).all(axis=1)
        in_alternate = (alternate_keys == keys).all(axis=1)
        slots ^= in_alternate | (~in_primary & (alternate_keys[:, -1] == 0))
        is_hit = (in_primary | in_alternate) & fits_in_key
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        rows = cached_ids[slots[hits]]
        encoded_hits = arrays.pack_binary(
            rows[rows > 0] - 1, arrays.counts_to_offsets(np.count_nonzero(rows, axis=1))
        )

        batches = (
            pieces.take(misses[i : i + _MISS_BATCH_SIZE])
            for i in range(0, len(misses), _MISS_BATCH_SIZE)
        )
        encoded_misses = [
            pa.array(
                encode_misses(batch.to_numpy(zero_copy_only=False).tolist()),
                pa.binary(),
            )
            for batch in batches
        ]
        ids, id_offsets = arrays.unpack_binary(
            pa.chunked_array(encoded_misses, pa.binary()), np.int32
        )
        cacheable = np.flatnonzero(
            fits_in_key[misses] & (np.diff(id_offsets) <= _MAX_CACHED_IDS)
        )
        target_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        entry_idx, token_idx = repeat_indices(np.diff(id_offsets)[cacheable[first_idx]])
        cached_keys[target_slots], cached_ids[target_slots] = (
            keys[misses[cacheable[first_idx]]],
            0,
        )
        cached_ids[target_slots[entry_idx], token_idx] = (
            ids[id_offsets[cacheable[first_idx]][entry_idx] + token_idx] + 1
        )
        return pa.concat_arrays([encoded_hits, *encoded_misses]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

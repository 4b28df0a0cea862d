"""Helpers for processing Arrow batches of text as flat NumPy arrays inside a task.

A batch of texts or lists is stored as a ragged array of ``values`` and ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadzones.functions.batches import repeat_indices

CHUNK_BYTES = 2 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], counts_to_offsets(row_sums(is_first, offsets))


def to_byte_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. NULL is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of ``values`` into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    binaries: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(binaries)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64(data: np.ndarray, spare: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``spare`` zero-padded offsets past the end."""
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    words = sliding_uint64(data)

    def hash_words(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (words[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + (remaining + seed).astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_spans] - 1) // 8
    index, word_index = repeat_indices(n_extra_words)
    span = long_spans[index]
    offset = 8 * (word_index + 1)
    hashes[long_spans] += row_sums(
        hash_words(starts[span] + offset, lengths[span] - offset),
        counts_to_offsets(n_extra_words),
        np.uint64,
    )
    return hashes


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices whose sizes sum to about ``target_size``. Oversized rows are not split."""
    offsets = counts_to_offsets(sizes)
    chunk_size = offsets[-1] // max(1, round(offsets[-1] / target_size)) + 1
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group batches by an integer ``key`` column, one iterator per group. Input must be sorted by ``key``."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            values = batch.column(key).to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(values)), len(values)]
            ):
                yield values[start], batch[start:end]

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_key_slices(), itemgetter(0))
    )

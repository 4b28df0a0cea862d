"""Word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from roadzones.llm import arrays


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, splitting on ASCII whitespace and lowercasing A-Z."""
    data, offsets = arrays.to_byte_buffers(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_boundary = np.append(arrays.run_start_mask(in_word), True)
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(in_word & is_boundary[1:])
    return arrays.hash_spans(
        lowercased, starts, inclusive_ends + 1 - starts
    ), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], counts) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for step in range(width):
        shingles *= arrays.GOLDEN_GAMMA
        shingles += padded[step : step + len(words)] * (remaining_words > step)
    is_valid = remaining_words >= np.repeat(np.minimum(counts, width), counts)
    return arrays.distinct_per_row(
        arrays.mix64(shingles[is_valid]),
        arrays.counts_to_offsets(arrays.row_sums(is_valid, offsets)),
    )

"""Substring deduplication that uses suffix arrays to remove passages already present in an earlier document.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the
smallest hash among its shorter substrings (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004), so equal windows have equal anchors. Consecutive windows with the same
anchor form a *fragment*.

1. Count the documents per anchor. A fragment whose anchor occurs in only one document cannot be a
   duplicate and is not shuffled.
2. Shard the remaining fragments by anchor. To avoid skew, windows with a hot anchor are sharded
   individually instead. Identical fragments are deduplicated before and after the shuffle.
3. Build each shard's suffix array bucket by bucket (``suffix_sort``). Equal windows are adjacent
   in it, and all but those of the earliest document are marked for removal.
4. Join the marked spans back to their documents and remove them.

The texts are shuffled once, into a bucketed table that steps 1, 2 and 4 read without reshuffling.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadzones.functions.batches import column, repeat_indices, to_list_array
from roadzones.llm import arrays
from roadzones.llm.blocks import BLOCK_BYTES, Blocks, lookup_document_frequencies
from roadzones.llm.jobs import materialise_step
from roadzones.llm.suffix_sort import SuffixSorter
from roadzones.operators.skew import repartition_fixed

MIN_BYTES = 50
HOT_KEY_DOCUMENTS = 2000

_WINDOWS_PER_FRAGMENT = 64
_FRAGMENTS_PER_FOLD = 1 << 17
_CACHE_CHUNK_BYTES = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max

# ``start`` is a byte offset into a block's concatenated texts. A row with a ``length`` instead of a ``fragment``
# is a confirmed duplicate.
_MARK_COLUMNS = ["doc_id", "start", "length"]
_MARK_SCHEMA = "doc_id bigint, start bigint, length bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


def _anchor_bytes(window: int) -> int:
    return max(8, window // 16 * 8)


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at each position, in chunks that fit in the CPU cache."""
    words = arrays.sliding_uint64(data, spare=window)
    anchors = np.empty(len(data), np.uint64)
    anchor_size = _anchor_bytes(window)
    n_candidates = window - anchor_size + 1
    for start in range(0, len(data), _CACHE_CHUNK_BYTES):
        count = min(_CACHE_CHUNK_BYTES, len(data) - start) + n_candidates - 1
        hashes = np.zeros(count, np.uint64)
        for offset in range(start, start + anchor_size, 8):
            hashes ^= hashes >> 29
            hashes += words[offset : offset + count]
            hashes *= arrays.GOLDEN_GAMMA
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        anchors[start : start + len(hashes)] = hashes
    return anchors


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor of each fragment. Windows never cross text boundaries."""
    anchors = _window_anchors(data, window)
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.append(arrays.run_start_mask(anchors), True)
    is_boundary[offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = boundaries[:-1] < np.repeat(
        limits, np.diff(np.searchsorted(boundaries, offsets))
    )
    starts = boundaries[:-1][in_bounds]
    return starts, np.diff(boundaries)[in_bounds], arrays.mix64(anchors[starts])


def _anchor_sets(texts: pa.Array, window: int) -> np.ndarray:
    data, offsets = arrays.to_byte_buffers(texts)
    starts, _, anchors = _extract_fragments(data, offsets, window)
    return arrays.distinct_per_row(anchors, np.searchsorted(starts, offsets))[0]


def _sort_documents(docs: pa.Table) -> pa.Table:
    """Sort a block's documents deterministically so that byte offsets are consistent across tasks."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _doc_order_keys(rows: pa.Table) -> np.ndarray:
    return rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _has_earlier_duplicate(rows: pa.Table) -> np.ndarray:
    """Return a mask of the fragments that also appear in ``rows`` with a smaller ``doc_id``."""
    group_ids = rows["fragment"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_ids = _doc_order_keys(rows)
    min_doc_ids = np.full(rows.num_rows, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text, returning their starts, ends and text indices."""
    starts, ends = np.sort(starts), np.sort(ends)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_new_range = arrays.run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
    return starts[is_new_range], ends[np.roll(is_new_range, -1)], doc_idx[is_new_range]


def _fragment_lengths(rows: pa.Table) -> np.ndarray:
    return pc.binary_length(rows["fragment"]).to_numpy().astype(np.int64)


def _find_candidate_fragments(
    docs: pa.Table, answers: pa.Table, window: int, shards: int, hot_documents: int
) -> pa.Table:
    """Return one block's candidate duplicate fragments, each assigned to a ``shard``."""
    docs = _sort_documents(docs)
    data, offsets = arrays.to_byte_buffers(docs["text"])

    def build_rows(
        starts: np.ndarray, window_counts: np.ndarray, shard_keys: np.ndarray
    ) -> pa.Table:
        lengths = window_counts + window - 1
        chunks = arrays.slice_by_size(lengths, _CACHE_CHUNK_BYTES)
        fragment_data = np.concatenate(
            [
                data[:0],
                *(
                    data[arrays.concat_ranges(starts[chunk], lengths[chunk])]
                    for chunk in chunks
                ),
            ]
        )
        return pa.table(
            {
                "shard": (shard_keys % shards).astype(np.int64),
                "doc_id": docs["doc_id"].take(
                    np.searchsorted(offsets, starts, "right") - 1
                ),
                "start": starts,
                "length": pa.nulls(len(starts), pa.int64()),
                "fragment": arrays.pack_binary(
                    fragment_data, arrays.counts_to_offsets(lengths)
                ),
            }
        )

    starts, window_counts, anchors = _extract_fragments(data, offsets, window)
    doc_freqs = lookup_document_frequencies(answers, anchors)
    fragment_idx, split_idx = repeat_indices(
        -(-window_counts // _WINDOWS_PER_FRAGMENT) * (doc_freqs > 1)
    )
    starts = starts[fragment_idx] + split_idx * _WINDOWS_PER_FRAGMENT
    window_counts = np.minimum(
        window_counts[fragment_idx] - split_idx * _WINDOWS_PER_FRAGMENT,
        _WINDOWS_PER_FRAGMENT,
    )
    fragments = build_rows(starts, window_counts, anchors[fragment_idx])
    is_duplicate = _has_earlier_duplicate(fragments)

    is_hot = (doc_freqs[fragment_idx] > hot_documents) & ~is_duplicate
    hot_starts = arrays.concat_ranges(starts[is_hot], window_counts[is_hot])
    hot_windows = build_rows(
        hot_starts,
        np.ones_like(hot_starts),
        arrays.hash_spans(data, hot_starts, np.full_like(hot_starts, window)),
    )
    is_duplicate_window = _has_earlier_duplicate(hot_windows)

    # Duplicates within the block are already confirmed, so they need no payload and can go to any shard.
    duplicates = pa.concat_tables(
        [fragments.filter(is_duplicate), hot_windows.filter(is_duplicate_window)]
    )
    starts, ends, doc_idx = _merge_ranges(
        column(duplicates, "start"),
        column(duplicates, "start") + _fragment_lengths(duplicates),
        offsets,
    )
    marks = [
        starts % shards,
        docs["doc_id"].take(doc_idx),
        starts,
        ends - starts,
        pa.nulls(len(starts), pa.binary()),
    ]
    candidates = [
        fragments.filter(~is_hot & ~is_duplicate),
        hot_windows.filter(~is_duplicate_window),
    ]
    return pa.concat_tables([*candidates, pa.table(marks, hot_windows.schema.names)])


def _mark_duplicate_windows(fragments: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by a shard's windows that also occur in an earlier document."""
    data, offsets = arrays.to_byte_buffers(fragments["fragment"])
    fragment_idx = np.repeat(
        np.arange(fragments.num_rows, dtype=np.int32), np.diff(offsets)
    )
    doc_ids = _doc_order_keys(fragments)
    is_duplicate = np.zeros(len(data) + 1, bool)
    sorter = SuffixSorter(data)
    for suffixes in sorter.buckets(
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    ):
        group_starts = np.flatnonzero(~sorter.share_prefix(suffixes, window))
        suffix_doc_ids = doc_ids[fragment_idx[suffixes]]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, group_starts),
            np.diff(group_starts, append=len(suffixes)),
        )
        is_duplicate[suffixes[suffix_doc_ids > min_doc_ids]] = True

    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    shift = (column(fragments, "start") - offsets[:-1])[fragment_idx[starts]]
    return pa.table(
        [
            fragments["doc_id"].take(fragment_idx[starts]),
            starts + shift,
            ends - starts + window - 1,
        ],
        _MARK_COLUMNS,
    )


def _mark_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def deduplicate(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        is_duplicate = _has_earlier_duplicate(table)
        buffer[:] = table.filter(~is_duplicate).to_batches()
        yield from pa.table(
            [table["doc_id"], table["start"], _fragment_lengths(table)], _MARK_COLUMNS
        ).filter(is_duplicate).to_batches()

    for shard in arrays.group_sorted_batches(batches, "shard"):
        buffer, limit = [], _FRAGMENTS_PER_FOLD
        for batch in shard:
            yield batch.filter(batch["fragment"].is_null()).select(_MARK_COLUMNS)
            buffer.append(batch.filter(batch["fragment"].is_valid()))
            if sum(map(len, buffer)) > limit:
                yield from deduplicate(buffer)
                limit = sum(map(len, buffer)) + _FRAGMENTS_PER_FOLD
        yield from deduplicate(buffer)
        if buffer:
            yield from _mark_duplicate_windows(
                pa.Table.from_batches(buffer), window
            ).to_batches()


def _remove_marked_spans(docs: pa.Table, marks: pa.Table) -> pa.Table:
    docs = _sort_documents(docs)
    data, offsets = arrays.to_byte_buffers(docs["text"])
    starts, ends, doc_idx = _merge_ranges(
        column(marks, "start"),
        column(marks, "start") + column(marks, "length"),
        offsets,
    )

    run_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(spans, np.diff(span_offsets)),
            "kept": arrays.pack_binary(
                data[keep_mask],
                offsets - arrays.counts_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_documents: int = HOT_KEY_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of its UTF-8 text, the merged byte
    ranges ``removed`` (``end`` is exclusive), and the ``kept`` bytes, which may be invalid UTF-8 if a
    range splits a character. Substrings are matched against the original input and never span documents.
    ``hot_documents`` and ``block_bytes`` only affect partitioning, not the result.

    A NULL text is treated as empty. Each text is processed by a single task, regardless of length. Rows
    with the same id, identical or not, are never deduplicated against each other, and NULL ids sort last.
    Other columns are not read, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError(f"A repeat must have 8 bytes at least, not {min_bytes}")
    blocks = Blocks.deal(docs, block_bytes, keep=True)
    anchors_per_byte = 2 / (min_bytes - _anchor_bytes(min_bytes) + 2)
    shared_anchors = blocks.shared_keys(
        partial(_anchor_sets, window=min_bytes), anchors_per_byte
    )

    find_candidates = partial(
        _find_candidate_fragments,
        window=min_bytes,
        shards=blocks.count,
        hot_documents=hot_documents,
    )
    fragments = blocks.apply(
        shared_anchors,
        find_candidates,
        f"shard bigint, {_MARK_SCHEMA}, fragment binary",
    )
    shards = repartition_fixed(fragments, "shard").sortWithinPartitions("shard")
    marks = shards.mapInArrow(partial(_mark_shards, window=min_bytes), _MARK_SCHEMA)
    return blocks.apply(
        materialise_step(marks.select(blocks.block_of("doc_id"), "start", "length")),
        _remove_marked_spans,
        _RESULT_SCHEMA,
    )

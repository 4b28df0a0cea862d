"""Blockwise suffix sorting of a byte string, one bucket at a time.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. The suffixes that
start on a difference cover are ranked first. For any two positions, some common shift of less than one
period puts both on the cover, so suffixes that tie for a full period can be ordered by comparing two
ranks, however long their common prefix is. Only the text, the ranks and one bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from roadzones.llm import arrays

# A perfect difference set: every remainder modulo PERIOD is the difference of two of its members.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

SUFFIXES_PER_BUCKET = 1 << 16

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_STEPS_TO_COVER = np.array(
    [
        [
            next(
                s
                for s in range(PERIOD)
                if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)


class _MultiKeySorter:
    """Sorts items by successive keys. ``tied`` holds the unresolved indices, and ``head`` each tie group's start."""

    def __init__(self, items: np.ndarray):
        self.items = items
        self.head = np.zeros(len(items), np.int64)
        self.tied = np.arange(len(items))

    def unsettled(self) -> np.ndarray:
        return self.items[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which must be aligned with ``unsettled()``."""
        head = self.head[self.tied]
        by_key = np.argsort(keys)
        order = by_key[np.sort(head[by_key] << 32 | np.arange(len(keys))) & 0xFFFFFFFF]
        self.items[self.tied] = self.unsettled()[order]
        is_group_start = arrays.run_start_mask(keys[order]) | arrays.run_start_mask(
            head
        )
        self.head[self.tied] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    """Sorts a text's suffixes using precomputed ranks of its difference cover sample."""

    def __init__(self, data: np.ndarray):
        self._words = arrays.sliding_uint64(data, spare=PERIOD)
        sample = (np.arange(0, len(data), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample = sample[sample < len(data)]
        sorter = _MultiKeySorter(np.arange(len(sample)))
        for offset in range(0, PERIOD, 8):
            sorter.refine(self._eight_bytes(sample[sorter.unsettled()] + offset))

        # Prefix doubling: a sample position shifted by a multiple of the period is also a sample position.
        self._ranks = np.empty(len(sample), np.int32)
        changed = np.arange(len(sample))
        stride = len(DIFFERENCE_COVER)
        while len(changed):
            self._ranks[sorter.items[changed]] = sorter.head[changed]
            changed = sorter.tied
            sorter.refine(self._rank_of_sample(sorter.unsettled() + stride))
            stride *= 2

    def _eight_bytes(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap()

    def _rank_of_sample(self, index: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Indices past the end get decreasing negative ranks, so ties sort shortest first."""
        last = len(self._ranks) - 1
        return np.where(
            index <= last, self._ranks[np.minimum(index, last)], last - index
        )

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._rank_of_sample(
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[remainders]
        )

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Return ``positions``, which must be distinct, in the lexicographic order of their suffixes."""
        sorter = _MultiKeySorter(positions.copy())
        for offset in range(0, PERIOD, 8):
            sorter.refine(self._eight_bytes(sorter.unsettled() + offset))

        # Quicksort all remaining tie groups at once, comparing only sample ranks.
        while len(sorter.tied):
            suffixes = sorter.unsettled()
            group_starts = np.flatnonzero(
                arrays.run_start_mask(sorter.head[sorter.tied])
            )
            group_sizes = np.diff(group_starts, append=len(suffixes))
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            steps = _STEPS_TO_COVER[suffixes % PERIOD, pivots % PERIOD]
            sorter.refine(
                np.sign(self._rank_at(suffixes + steps) - self._rank_at(pivots + steps))
            )
        return sorter.items

    def buckets(
        self, positions: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets. Equal 8-byte prefixes share a bucket."""
        if not len(positions):
            return
        prefixes = self._eight_bytes(positions)
        stride = max(1, bucket_size // 64)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])[1:]
        for bucket_idx in range(len(splitters) + 1):
            in_bucket = prefixes >= (splitters[bucket_idx - 1] if bucket_idx else 0)
            if bucket_idx < len(splitters):
                in_bucket &= prefixes < splitters[bucket_idx]
            yield self.sort(positions[in_bucket])

    def share_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffixes whose first ``length`` bytes (at least 8) match the previous suffix."""
        candidates = np.arange(1, len(suffixes))
        for offset in (length - 8, *range(0, length - 8, 8)):
            candidates = candidates[
                self._words[suffixes[candidates] + offset]
                == self._words[suffixes[candidates - 1] + offset]
            ]
        matches_previous = np.zeros(len(suffixes), bool)
        matches_previous[candidates] = True
        return matches_previous

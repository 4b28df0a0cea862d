"""A minimal perfect hash of byte strings: n keys map one-to-one to the slots 0 to n - 1.

Keys are hashed into small buckets, and each bucket gets the first *pilot* that maps all its keys to free
slots (Pibiri and Trani, "PTHash: Revisiting FCH minimal perfect hashing", 2021).
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadzones.llm import arrays

_PILOTS_PER_ATTEMPT = 32


class PerfectHash:
    def __init__(self, keys: pa.Array):
        if not len(keys) or len(keys.unique()) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        self._size = len(keys)
        self._seed = next(
            seed
            for seed in count()
            if len(np.unique(self._hashes(keys, seed))) == len(keys)
        )
        hashes = self._hashes(keys, self._seed)
        self._pilots = self._find_pilots(hashes)
        self._key_numbers = np.argsort(self._slots(hashes))
        self._keys = keys.take(self._key_numbers)

    @staticmethod
    def _hashes(keys: pa.Array, seed: int) -> np.ndarray:
        data, offsets = arrays.to_byte_buffers(keys)
        return arrays.hash_spans(data, offsets[:-1], np.diff(offsets), seed)

    def _scatter(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return (
            arrays.mix64(hashes + pilots.astype(np.uint64) * arrays.GOLDEN_GAMMA)
            % self._size
        ).astype(np.int64)

    def _find_pilots(self, hashes: np.ndarray) -> np.ndarray:
        """Find a pilot for each bucket, largest first. A single-key bucket encodes its slot as a negative pilot."""
        buckets = (hashes % self._size).astype(np.int64)
        sizes = np.bincount(buckets, minlength=self._size)
        grouped = hashes[np.argsort(buckets)]
        offsets = arrays.counts_to_offsets(sizes)
        pilots = np.zeros(self._size, np.int32)
        occupied = np.zeros(self._size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            for first_pilot in count(0, _PILOTS_PER_ATTEMPT):
                candidates = np.arange(first_pilot, first_pilot + _PILOTS_PER_ATTEMPT)[
                    :, None
                ]
                slots = np.sort(
                    self._scatter(
                        grouped[offsets[bucket] : offsets[bucket + 1]], candidates
                    )
                )
                is_valid = ~occupied[slots].any(axis=1) & (
                    slots[:, 1:] != slots[:, :-1]
                ).all(axis=1)
                if is_valid.any():
                    pilots[bucket], occupied[slots[is_valid.argmax()]] = (
                        first_pilot + is_valid.argmax(),
                        True,
                    )
                    break
        pilots[sizes == 1] = ~np.flatnonzero(~occupied)
        return pilots

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        pilots = self._pilots[hashes % self._size]
        return np.where(pilots < 0, ~pilots, self._scatter(hashes, pilots))

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string. A string that is not a key maps to an arbitrary key's slot."""
        return self._slots(self._hashes(strings, self._seed))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or -1 if absent. Bytes are compared, so there are no false positives."""
        slots = self.slots(strings)
        is_key = pc.equal(self._keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._key_numbers[slots], -1)

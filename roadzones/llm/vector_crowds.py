"""Find large clusters of unit vectors in which every pair is a near-duplicate.

Angular distance obeys the triangle inequality, so all vectors within half the threshold angle of a centre
match each other, and their matches can be counted without pairwise comparison. The sample is only used to
propose centres: a missed cluster takes longer to process, but no matches are lost.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CLUSTER = -1

# Number of sample vectors tried as cluster seeds, which also bounds the number of clusters.
_NUM_SEEDS = 1024
_MIN_SAMPLE_COUNT = 8

# Well above the rounding error of a cosine, so that no pair in a cluster falls below the similarity threshold.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Clusters of vectors whose cosine similarity to one of the ``centres`` is at least ``closeness``."""

    centres: np.ndarray
    closeness: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, min_cosine: float, min_fraction: float
    ) -> "Crowds":
        """Find clusters with at least ``min_fraction`` of a shuffled sample whose pairs all match at ``min_cosine``."""
        centre_threshold = math.sqrt((1 + min_cosine) / 2) + _MARGIN
        min_count = max(_MIN_SAMPLE_COUNT, min_fraction * len(sample))
        centres = []
        unassigned = np.ones(len(sample), bool)
        for seed in range(min(_NUM_SEEDS, len(sample))):
            if (
                not unassigned[seed]
                or (
                    neighbours := unassigned
                    & (sample @ sample[seed] >= max(min_cosine, 0))
                ).sum()
                < min_count
            ):
                continue
            centre = sample[neighbours].sum(axis=0)
            centre /= np.linalg.norm(centre)
            if (
                in_cluster := unassigned & (sample @ centre >= centre_threshold)
            ).sum() >= min_count:
                centres.append(centre)
                unassigned &= ~in_cluster
        return cls(np.reshape(centres, (-1, sample.shape[1])), centre_threshold)

    def of(self, vectors: np.ndarray, dims: np.ndarray) -> np.ndarray:
        """Return each vector's cluster id, or ``NO_CLUSTER``. Vectors padded from different ``dims`` never share a cluster."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLUSTER)
        in_cluster = vectors @ self.centres.T >= self.closeness
        return np.where(
            in_cluster.any(axis=1),
            in_cluster.argmax(axis=1) * (vectors.shape[1] + 1) + dims,
            NO_CLUSTER,
        )

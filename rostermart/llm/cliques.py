"""Find dense clusters of unit vectors whose matches follow from the triangle inequality on angles.

Vectors within half the threshold angle of a centre all match each other, so they form a clique.
Centres are more than twice the threshold angle apart, so members of different cliques never match.
This avoids all pairwise comparisons between clique members, which would be quadratic in cluster size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Only the largest clusters become cliques. The rest are compared as usual, so this limit doesn't affect matches.
MAX_CLIQUES = 128

_EPSILON = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique `centres`, one unit vector per row, for a cosine similarity `threshold`."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def among(cls, unit_vectors: np.ndarray, threshold: float) -> "Cliques":
        """Build cliques from distinct vectors, centred on the mean of each near-duplicate cluster, largest first."""
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        cluster_sizes = adjacency.sum(axis=1)
        double_angle_cosine = 2 * threshold**2 - 1 - _EPSILON
        centres = unit_vectors[:0]
        for row in np.argsort(-cluster_sizes, kind="stable"):
            if cluster_sizes[row] < 2 or len(centres) == MAX_CLIQUES:
                break
            mean = unit_vectors[adjacency[row]].mean(axis=0)
            centre = mean / np.linalg.norm(mean)
            if (centres @ centre < double_angle_cosine).all():
                centres = np.vstack([centres, centre])
        return cls(centres, threshold)

    def numbers_of(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return each vector's clique index, or null if it belongs to no clique."""
        if not len(self.centres) or self.centres.shape[1] != unit_vectors.shape[1]:
            return pa.nulls(len(unit_vectors), pa.int64())
        is_member = (
            unit_vectors @ self.centres.T
            >= math.sqrt((1 + self.threshold) / 2) + _EPSILON
        )
        return pa.array(
            is_member.argmax(axis=1), pa.int64(), mask=~is_member.any(axis=1)
        )

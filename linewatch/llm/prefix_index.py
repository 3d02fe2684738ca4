"""Inner-product threshold joins, based on Anastasiu and Karypis, "L2AP: Fast Cosine Similarity Search", 2014."""

import numpy as np

DIMENSIONS_PER_LIST = 32
VALUES_PER_STEP = 1 << 21
# Margin for floating-point error in the bounds, as a fraction of a pair's maximum possible score.
FLOAT_TOLERANCE = 1e-9
MAX_SCORE = 2**62


class PrefixIndex:
    """An inverted index of integer vectors, for probes whose threshold is at least `min_norm` times their L2 norm.

    The longest suffix of each vector with a norm below `min_norm` is not indexed: by the Cauchy-Schwarz inequality,
    it cannot reach the threshold on its own. Each posting list covers a block of adjacent dimensions, so that its
    scores can be accumulated with a matrix product.
    """

    def __init__(self, vectors: np.ndarray, min_norm: float):
        self.vectors = vectors
        norms = suffix_norms(vectors)
        self.lengths = norms[:, 0]
        self.cuts = (norms[:, :-1] >= min_norm * (1 - FLOAT_TOLERANCE)).sum(axis=1)
        self.left_out = norms[np.arange(len(vectors)), self.cuts]
        prefixes = np.where(
            np.arange(vectors.shape[1]) < self.cuts[:, None], vectors, 0.0
        )
        self.lists = []
        for start in range(0, vectors.shape[1], DIMENSIONS_PER_LIST):
            dimensions = slice(start, start + DIMENSIONS_PER_LIST)
            rows = np.flatnonzero(prefixes[:, dimensions].any(axis=1))
            self.lists.append((dimensions, rows, prefixes[rows, dimensions]))

    def candidates(self, probes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the (vector, probe) pairs whose prefix score plus suffix bound reaches the threshold."""
        probe_norms = suffix_norms(probes).T
        upper_bounds = self.left_out[:, None] * probe_norms[self.cuts]
        for dimensions, rows, values in self.lists:
            upper_bounds[rows] += values @ probes[:, dimensions].T.astype(float)
        return (
            upper_bounds
            >= thresholds - FLOAT_TOLERANCE * probe_norms[0] * self.lengths.max()
        )

    def join(
        self, probes: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (rows, probe indices, exact scores) for `allowed` pairs scoring from the threshold to `MAX_SCORE`."""
        rows, probe_indices = np.nonzero(self.candidates(probes, thresholds) & allowed)
        scores = np.zeros(len(rows), np.int64)
        in_range = np.zeros(len(rows), bool)
        batch_size = max(1, VALUES_PER_STEP // probes.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = self.vectors[rows[batch]]
            right = probes[probe_indices[batch]]
            scores[batch] = np.einsum("ij,ij->i", left, right)
            in_range[batch] = (
                np.abs(np.einsum("ij,ij->i", left, right, dtype=float)) <= MAX_SCORE
            )
        is_match = in_range & (scores >= thresholds[probe_indices])
        return rows[is_match], probe_indices[is_match], scores[is_match]


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return a matrix whose column d holds the L2 norms of `vectors[:, d:]`, with a final column of zeros."""
    squares = np.pad(vectors.astype(float) ** 2, ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])

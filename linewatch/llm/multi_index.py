"""Inverted multi-index (Babenko and Lempitsky, 2012) for finding unit vectors above a cosine similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

KMEANS_PASSES = 10
CALIBRATION_PAIRS = 20_000
ROWS_PER_STEP = 2_048


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. A cell is a pair of codewords; vectors belong to their nearest cell.

    A search probes every cell whose squared distance exceeds that of the nearest cell by at most `slack`.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) for every cell to probe, ordered by row and then by ascending distance."""
        n_codewords, probes = len(self.codebooks[1]), []
        for rows in _iter_chunks(np.arange(len(vectors))):
            distances = np.stack(self.distances(vectors[rows]))
            sort_indices = distances.argsort(axis=2, kind="stable")
            row, i, j = multi_sequence(
                *np.take_along_axis(distances, sort_indices, axis=2), self.slack
            )
            probes.append(
                [
                    rows[row],
                    sort_indices[0, row, i] * n_codewords + sort_indices[1, row, j],
                ]
            )
        return tuple(np.concatenate(probes, axis=1))

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(_split_halves(vectors), self.codebooks)
        ]


def fit_multi_index(
    sample: np.ndarray,
    centres: np.ndarray,
    n_codewords: int,
    min_cosine: float,
    recall: float,
) -> MultiIndex:
    """Train the codebooks with k-means and calibrate the smallest slack that achieves `recall` at exactly `min_cosine`.

    Calibration pairs are synthesized by rotating sampled vectors towards a random mix of data and noise, so the sample
    need not contain duplicates. Closer pairs have higher recall. The index is built on residuals (vectors minus their
    `centres`), which preserves distances between vectors with the same centre.
    """
    index = MultiIndex(
        tuple(_kmeans(half, n_codewords) for half in _split_halves(sample - centres))
    )
    rng = np.random.default_rng(0)
    required_slacks = []
    for rows in _iter_chunks(rng.integers(len(sample), size=(CALIBRATION_PAIRS, 2))):
        vectors, centre, directions = (
            sample[rows[:, 0]],
            centres[rows[:, 0]],
            sample[rows[:, 1]] - centres[rows[:, 1]],
        )
        directions = l2_normalize(directions) + 0.1 * l2_normalize(
            rng.normal(size=directions.shape)
        )
        directions = l2_normalize(
            directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
        excess_distances = [
            query_dists[np.arange(len(query_dists)), neighbour_dists.argmin(axis=1)]
            - query_dists.min(axis=1)
            for query_dists, neighbour_dists in zip(
                index.distances(vectors - centre), index.distances(neighbours - centre)
            )
        ]
        required_slacks.append(sum(excess_distances))
    return replace(
        index, slack=float(np.quantile(np.concatenate(required_slacks), recall))
    )


def multi_sequence(first: np.ndarray, second: np.ndarray, slack: float) -> np.ndarray:
    """Return (row, i, j) in ascending order of `first[row, i] + second[row, j]`, up to `slack` above the row's minimum.

    Each row of both matrices must be sorted ascending, and results are grouped by row. All rows advance in lockstep:
    each tracks the next j for every i and takes the smallest sum on that frontier.
    """
    first = first - first[:, :1]
    second = np.pad(second - second[:, :1], ((0, 0), (0, 1)), constant_values=np.inf)
    frontier = np.zeros(first.shape, np.int64)
    rows = np.arange(len(first))
    results = []
    while len(rows):
        frontier_width = len(results) + 1
        sums = (
            first[rows, :frontier_width]
            + second[rows[:, None], frontier[rows, :frontier_width]]
        )
        is_within_slack = sums.min(axis=1) <= slack
        rows = rows[is_within_slack]
        i = sums.argmin(axis=1)[is_within_slack]
        results.append([rows, i, frontier[rows, i]])
        frontier[rows, i] += 1
    results = np.concatenate(results, axis=1)
    return results[:, np.argsort(results[0], kind="stable")]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without overflow or underflow. Zero vectors are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _iter_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + ROWS_PER_STEP]
        for start in range(0, len(rows), ROWS_PER_STEP)
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return k-means centroids. They are initialized from the first points, so the input must be shuffled."""
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_PASSES):
        labels = np.concatenate(
            [
                _relative_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in _iter_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids

"""Compute pairwise set overlaps for one bounded tile within a task, using matrix multiplication."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors need only numpy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES_PER_PRODUCT = 2_048


def tile_contacts(tile: pd.DataFrame, least_shared: int) -> pd.DataFrame:
    """Return each matched set with the total `weight` of its matches and its component's representative, `partner`.

    Probe rows are compared with the tile's other rows and match if they share at least `least_shared` elements. Each
    pair is counted in one direction only. Pairs whose `earlier_venues` overlap are skipped, because they were already
    counted in the tiles of the shared value.
    """
    probes = tile[tile.is_probe]
    candidates = tile[~tile.is_probe]
    probe_ids = probes.set_id.to_numpy()
    candidate_ids = candidates.set_id.to_numpy()
    edges = (
        (_intersection_counts(probes.elements, candidates.elements) >= least_shared)
        & (_intersection_counts(probes.earlier_venues, candidates.earlier_venues) == 0)
        & (candidates.is_small.to_numpy() | (candidate_ids > probe_ids[:, None]))
    )
    ids = np.concatenate([probe_ids, candidate_ids])
    weights = np.concatenate(
        [
            edges @ candidates.weight.to_numpy(),
            np.einsum("i,ij", probes.weight.to_numpy(), edges),
        ]
    )
    return pd.DataFrame(
        {"set_id": ids, "partner": ids[_connected_components(edges)], "weight": weights}
    )[weights > 0]


def _intersection_counts(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Return the intersection size of each array in `left` with each array in `right`.

    Values are processed in fixed-size blocks, so matrix sizes don't grow with the length of the arrays.
    """
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    if left.empty or right.empty:
        return counts
    sides = [
        (np.repeat(np.arange(len(side)), side.map(len)), np.concatenate(side.to_list()))
        for side in (left, right)
    ]
    common_values = np.intersect1d(*(values for _, values in sides))
    for start in range(0, len(common_values), VALUES_PER_PRODUCT):
        block = common_values[start : start + VALUES_PER_PRODUCT]
        indicators = [
            np.zeros((num_rows, len(block)), dtype=np.float32)
            for num_rows in counts.shape
        ]
        for matrix, (rows, values) in zip(indicators, sides):
            in_block = np.isin(values, block)
            matrix[rows[in_block], np.searchsorted(block, values[in_block])] = 1
        counts += indicators[0] @ indicators[1].T
    return counts


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite adjacency matrix with the lowest index in their component."""
    row_count = len(adjacency)
    labels = np.arange(sum(adjacency.shape))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        should_merge = np.zeros(len(labels), dtype=bool)
        should_merge[labels[row]] = should_merge[labels[row_count:][adjacency[row]]] = (
            True
        )
        labels[should_merge[labels]] = should_merge.argmax()
    return labels

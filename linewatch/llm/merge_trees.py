"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each leaf stores `rank << 32 | position` for the pair of active tokens starting at that position, and each internal
node stores the minimum of its subtree, so the root identifies the leftmost lowest-rank pair. A merge updates three
leaves (the pair's two tokens and its left neighbour), each with one pass up to the root. A piece of n bytes takes
O(n log n) time.

A merged token's id is the pair's rank. It is stored at its first byte's position; the rest become `EMPTY_SLOT`.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

EMPTY_SLOT = -1
NO_RANK = 2**31 - 1
POSITION_MASK = 2**32 - 1


def merge_piece(ids: list[int], pair_ranks: dict[tuple[int, int], int]) -> list[int]:
    """Apply BPE merges to the byte ids of a single piece of any length."""
    width = 1 << len(ids).bit_length()
    tokens = ids + [EMPTY_SLOT] * (width - len(ids))
    prev_pos = [width - 1, *range(width - 1)]
    next_pos = [*range(1, width), 0]

    def compute_leaf(position: int) -> int:
        return (
            pair_ranks.get((tokens[position], tokens[next_pos[position]]), NO_RANK)
            << 32
            | position
        )

    tree = [0] * width + [compute_leaf(position) for position in range(width)]
    for node in reversed(range(1, width)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while (rank := tree[1] >> 32) != NO_RANK:
        left = tree[1] & POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = rank, EMPTY_SLOT
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (prev_pos[left], left, right):
            node = width + position
            min_value = compute_leaf(position)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return tokens[: len(ids)]


def merge_pieces_vectorized(
    ids: np.ndarray, pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Vectorized `merge_piece` for many short pieces, with one tree per row and one merge per row in each iteration.

    The row width must be a power of two, and every row must end with at least one `EMPTY_SLOT`.
    """
    tokens = ids.flatten()
    positions = np.arange(ids.size)
    prev_pos = np.roll(positions, 1)
    next_pos = np.roll(positions, -1)

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        return (
            pair_ranks(tokens[positions], tokens[next_pos[positions]]) << 32 | positions
        )

    levels = [compute_leaves(positions)]
    while len(levels[-1]) > len(ids):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    roots = levels[-1]
    while len(best_pairs := roots[roots >> 32 != NO_RANK]):
        left = best_pairs & POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = best_pairs >> 32, EMPTY_SLOT
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        nodes = np.column_stack([prev_pos[left], left, right]).ravel()
        levels[0][nodes] = compute_leaves(nodes)
        for children, parents in pairwise(levels):
            parents[nodes >> 1] = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
    return tokens.reshape(ids.shape)

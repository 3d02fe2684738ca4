"""Build word shingle sets for a batch of texts.

ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than the shingle width
produces a single shingle of all its words, and a text without words produces none.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linewatch.llm.batches import hash_words, mix64, lengths_to_offsets, split_words


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes, which are stable across batches."""
    words, word_indices, offsets = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        hash_words(words)[word_indices],
        offsets,
        width,
        lambda acc, word: mix64(acc) + word,
    )


def dictionary_encoded_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as small integer codes, which are collision-free but only valid in this batch."""
    _, word_indices, offsets = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        word_indices.astype(np.int64) + 1,
        offsets,
        width,
        lambda acc, word: pd.factorize(acc << 32 | word)[0],
    )


def _build_shingle_sets(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    shingles = words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    for shift in range(1, width):
        shingles = combine(shingles[:-1], words[shift:])
    text_bounds = pairwise(lengths_to_offsets(word_counts + padding).tolist())
    return [
        np.sort(pd.unique(shingles[start : max(start, end - width + 1)]))
        for start, end in text_bounds
    ]

"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Each word has a fixed, sparse, random index vector, and its context vector is the sum of its neighbours' index
vectors. Words are hashed into a fixed number of slots, so the table size is independent of the corpus. Each word
also has a shape vector, learned the same way, which stays informative for words too rare to dominate their slot.
"""

import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linewatch.llm.batches import (
    to_flat_buffers,
    hash_words,
    map_batches,
    mix64,
    slice_batches,
    split_words,
)
from linewatch.llm.expressions import sanitized_text

WORD_SLOTS = 1 << 14
SHAPE_SLOTS = 1 << 12
TOTAL_SLOTS = WORD_SLOTS + SHAPE_SLOTS
DIMENSIONS = 48
INDEX_SIGNS = (1, 1, -1, -1)
POOLED_FEATURES = 2 * (DIMENSIONS + 2)
WORDS_PER_STEP = 1 << 14

# One bit per byte class: non-ASCII, lowercase, uppercase, digit, and each punctuation mark.
_CLASS_BITS = np.ones(256, np.uint64)
for _bit, _members in enumerate(
    [string.ascii_lowercase, string.ascii_uppercase, string.digits, *string.punctuation]
):
    _CLASS_BITS[list(_members.encode())] = 2 << _bit


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn one unit vector per slot from all words in `text`. Integer sums make the result order-independent."""

    def accumulate_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros((TOTAL_SLOTS, DIMENSIONS), np.int64)
        for batch in slice_batches(batches):
            slot_arrays, offsets = _hash_to_slots(batch["text"])
            is_text_start = np.zeros(offsets[-1] + 1, bool)
            is_text_start[offsets] = True
            right_positions = np.flatnonzero(~is_text_start)
            for slots in slot_arrays:
                left = slots[right_positions - 1]
                right = slots[right_positions]
                for row_offsets, neighbours in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    for dims, sign in zip(_index_vector_dimensions(), INDEX_SIGNS):
                        np.add.at(
                            sums.reshape(-1), row_offsets + dims[neighbours], sign
                        )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield [nonzero_slots, *sums[nonzero_slots].T]

    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]
    partial_sums = map_batches(
        docs.select(sanitized_text()),
        accumulate_contexts,
        ", ".join(f"{name} long" for name in ["slot", *dim_cols]),
    )
    totals = partial_sums.groupBy("slot").sum(*dim_cols).toArrow()
    context_vectors, index_vectors = np.zeros((2, TOTAL_SLOTS, DIMENSIONS))
    context_vectors[totals["slot"].to_numpy()] = np.column_stack(totals.columns[1:])
    for dims, sign in zip(_index_vector_dimensions(), INDEX_SIGNS):
        index_vectors[np.arange(TOTAL_SLOTS), dims] = sign
    # Adding a word's own index vector distinguishes it from words with similar contexts.
    return _l2_normalize(
        _l2_normalize(context_vectors) + _l2_normalize(index_vectors)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors and shape vectors of each text into one feature row.

    For each vector type, the features are the mean vector, its L2 norm, and the mean cosine similarity of
    adjacent words. A text without words yields zeros.
    """
    slot_arrays, offsets = _hash_to_slots(texts)
    pooled = np.zeros((len(texts), len(slot_arrays), DIMENSIONS + 2))
    for text_features, (text_start, text_end) in zip(
        pooled, pairwise(offsets.tolist())
    ):
        for chunk_start in range(text_start, text_end, WORDS_PER_STEP):
            for features, slots in zip(text_features, slot_arrays):
                chunk = vectors.take(
                    slots[
                        chunk_start : min(text_end, chunk_start + WORDS_PER_STEP + 1)
                    ],
                    axis=0,
                )
                features[:DIMENSIONS] += np.einsum("ij->j", chunk[:WORDS_PER_STEP])
                features[-1] += np.einsum("ij,ij->", chunk[:-1], chunk[1:])
    pooled /= np.maximum(np.diff(offsets), 1)[:, None, None]
    pooled[:, :, -2] = np.linalg.norm(pooled[:, :, :DIMENSIONS], axis=2)
    return pooled.reshape(len(texts), POOLED_FEATURES)


def _hash_to_slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return ([word slots, shape slots], word offset of each text).

    A word's shape is its set of byte classes and its log2 length bucket.
    """
    words, word_indices, offsets = split_words(texts)
    byte_offsets, data = to_flat_buffers(words)
    class_masks = np.bitwise_or.reduceat(_CLASS_BITS[data], byte_offsets[:-1])
    shape_hashes = mix64(
        class_masks << 8 | np.log2(np.diff(byte_offsets)).astype(np.uint64)
    )
    slot_arrays = (
        hash_words(words) % WORD_SLOTS,
        WORD_SLOTS + shape_hashes % SHAPE_SLOTS,
    )
    return [slots.astype(np.int64)[word_indices] for slots in slot_arrays], offsets


@cache
def _index_vector_dimensions() -> np.ndarray:
    """Return the non-zero dimensions of each slot's index vector, with one row per entry of `INDEX_SIGNS`."""
    hashes = mix64(np.arange(1, TOTAL_SLOTS * DIMENSIONS + 1, dtype=np.uint64)).reshape(
        TOTAL_SLOTS, DIMENSIONS
    )
    return np.argsort(hashes, axis=1)[:, : len(INDEX_SIGNS)].T.copy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

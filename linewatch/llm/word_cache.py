"""Per-word tokenization cache for tokenizers that never look across the space before a word."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linewatch.llm.batches import to_flat_buffers, from_flat_buffers, mix64

# Capacity per Python worker, enough for about a million words.
CACHE_BYTES = 48 << 20
SLOT_BITS = 22
# Frequent words appear early, so a full cache doesn't evict entries. To adapt to a changing corpus, it is reset once
# the missed bytes exceed this multiple of its capacity.
MISSES_BEFORE_RESTART = 20
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")

# True for bytes that can't be the first byte of a UTF-8 whitespace or control character.
_IS_WORD_START = np.ones(256, bool)
_IS_WORD_START[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class WordCache:
    """Splits texts before each space that precedes a word, and caches the output of `encode_words` for each word.

    `encode_words` returns each word's tokens as bytes, which are concatenated to form a text's tokens. A worker
    reuses its cache across tasks; results never depend on the cache contents.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes] | pa.Array],
        capacity: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._start_over()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the tokens of each text."""
        _, tokens, word_offsets = self.encode_by_word(texts)
        offsets, data = to_flat_buffers(tokens)
        return from_flat_buffers(offsets[word_offsets], data)

    def encode_by_word(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return (the words of all texts, the tokens of each word, each text's offset into the words)."""
        offsets, data = to_flat_buffers(texts)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = _IS_WORD_START[data[space_positions + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_flat_buffers(boundaries, data).view(pa.large_string())
        return (
            words,
            self._look_up(words, _hash_to_slots(boundaries, data)),
            np.searchsorted(boundaries, offsets),
        )

    def _look_up(self, words: pa.Array, slots: np.ndarray) -> pa.Array:
        """Return the tokens of each word, encoding any cache misses.

        Each slot points to the first cached word that hashed to it, so a colliding word is always a miss.
        """
        entries = self._entries[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        if not len(misses):
            return self._tokens.take(entries)
        new_words = words.take(misses).dictionary_encode()
        new_tokens = pa.array(
            self._encode_words(new_words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        entries[misses] = len(self._words) + new_words.indices.to_numpy()
        tokens = pa.concat_arrays([self._tokens, new_tokens])
        self._missed_bytes += new_words.dictionary.nbytes + new_tokens.nbytes
        if self._missed_bytes <= self._capacity:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, new_words.dictionary]),
                tokens,
            )
            empty_slot_misses = misses[self._entries[slots[misses]] == 0]
            self._entries[slots[empty_slot_misses]] = entries[empty_slot_misses]
        elif self._missed_bytes > MISSES_BEFORE_RESTART * self._capacity:
            self._start_over()
        return tokens.take(entries)

    def _start_over(self) -> None:
        self._entries, self._missed_bytes = np.zeros(1 << SLOT_BITS, np.int32), 0
        self._words, self._tokens = pa.array([""], pa.large_string()), pa.array(
            [b""], pa.large_binary()
        )


def _hash_to_slots(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Map each word to a cache slot by hashing its first and last eight bytes."""
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    starts, ends = offsets[:-1], offsets[1:]
    excess_bits = (8 * np.maximum(starts + 8 - ends, 0)).astype(np.uint64)
    head, tail = (
        uint64_windows[positions] << excess_bits
        for positions in (starts, np.maximum(starts, ends - 8))
    )
    return (mix64(mix64(head) + tail) >> 64 - SLOT_BITS).astype(np.int64)

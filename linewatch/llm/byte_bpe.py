"""Byte-level BPE tokenizer backed by a rank table. Token ids are serialized as little-endian uint32 values."""

import base64
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from linewatch.llm.batches import (
    to_flat_buffers,
    from_flat_buffers,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.merge_trees import (
    EMPTY_SLOT,
    NO_RANK,
    merge_pieces_vectorized,
    merge_piece,
)
from linewatch.llm.word_cache import ID_DTYPE, WordCache

# Pre-tokenization pattern of the public byte-level vocabularies. Each piece is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
VECTORIZED_WIDTHS = (4, 8, 16, 32, 64)
# Small enough for the merge trees of one vectorized batch to fit in the CPU cache.
VECTORIZED_LEAVES = 1 << 16


def encode_texts(docs: DataFrame, ranks: str, decode: bool = False) -> DataFrame:
    """Encode each full `text` and return (doc_id, n_tokens, ids), plus a `decoded` column if `decode` is set.

    `ranks` is the content of a rank file, with a base64 token and its rank on each line. There are no special
    tokens. If several pairs tie for the lowest rank, the leftmost is merged first. Letters and numbers follow
    the Unicode version supported by `tiktoken`, so that both pre-tokenize any text identically.

    A null or empty text yields no ids, and merging a piece of n bytes is O(n log n) at any length. Each input row
    produces one output row, including duplicates and rows with a null id; empty input gives an empty result. Other
    columns are ignored. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        vocabulary = load_ranks(ranks)
        for batch in slice_batches(batches):
            ids = vocabulary.words.encode(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(to_flat_buffers(ids)[0]) // ID_DTYPE.itemsize,
                ids,
            ]
            yield [*columns, vocabulary.decode(ids)] if decode else columns

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode else ""
    )
    return map_batches(docs.select("doc_id", sanitized_text()), encode_batches, schema)


def decode_ids(encoded_df: DataFrame, ranks: str) -> DataFrame:
    """Decode each row's `ids` and return (doc_id, decoded). Null decodes to empty bytes; an unknown id raises."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            yield [batch["doc_id"], load_ranks(ranks).decode(batch["ids"])]

    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, decoded binary")


class RankedVocabulary:
    """Encoding and decoding lookup tables built from a rank file."""

    def __init__(self, ranks: str):
        token_to_id = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.strip().splitlines())
        }
        id_to_token = {rank: token for token, rank in token_to_id.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._pairs = {
            (token_to_id[token[:split_at]], token_to_id[token[split_at:]]): rank
            for token, rank in token_to_id.items()
            for split_at in range(1, len(token))
            if token[:split_at] in token_to_id and token[split_at:] in token_to_id
        }
        self._pair_index = pd.Index(
            [left << 32 | right for left, right in self._pairs], dtype=np.int64
        )
        self._pair_ranks = np.array([*self._pairs.values(), NO_RANK])
        self.words = WordCache(self._encode_words)

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets, data = to_flat_buffers(ids)
        tokens = self._tokens.take(np.frombuffer(data, ID_DTYPE))
        if tokens.null_count or (offsets % ID_DTYPE.itemsize).any():
            raise ValueError("These are not ids of this vocabulary.")
        token_offsets, decoded = to_flat_buffers(tokens)
        return from_flat_buffers(token_offsets[offsets // ID_DTYPE.itemsize], decoded)

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces = pa.array(_pretokenize(words), pa.list_(pa.large_binary()))
        offsets, data = to_flat_buffers(pieces.values)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Pieces that are already in the vocabulary need no merging.
        piece_ids = (
            pc.index_in(pieces.values, self._tokens).fill_null(EMPTY_SLOT).to_numpy()
        )
        tokens = np.where(
            np.repeat(piece_ids == EMPTY_SLOT, lengths),
            self._byte_ids[data],
            EMPTY_SLOT,
        )
        tokens[starts[piece_ids != EMPTY_SLOT]] = piece_ids[piece_ids != EMPTY_SLOT]
        self._merge(
            tokens, starts[piece_ids == EMPTY_SLOT], lengths[piece_ids == EMPTY_SLOT]
        )
        is_occupied = tokens != EMPTY_SLOT
        word_offsets = lengths_to_offsets(is_occupied)[
            offsets[pieces.offsets.to_numpy()]
        ]
        return from_flat_buffers(word_offsets, tokens[is_occupied].astype(ID_DTYPE))

    def _merge(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the given spans of `tokens`."""
        for width in VECTORIZED_WIDTHS:
            pieces = np.flatnonzero((width // 2 <= lengths) & (lengths < width))
            batch_size = VECTORIZED_LEAVES // width
            for batch_start in range(0, len(pieces), batch_size):
                batch = pieces[batch_start : batch_start + batch_size, None]
                in_piece = np.arange(width) < lengths[batch]
                positions = (starts[batch] + np.arange(width))[in_piece]
                padded = np.full(in_piece.shape, EMPTY_SLOT)
                padded[in_piece] = tokens[positions]
                tokens[positions] = merge_pieces_vectorized(padded, self._ranks_of)[
                    in_piece
                ]
        for piece in np.flatnonzero(lengths >= VECTORIZED_WIDTHS[-1]):
            positions = slice(starts[piece], starts[piece] + lengths[piece])
            tokens[positions] = merge_piece(tokens[positions].tolist(), self._pairs)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_index.get_indexer(left << 32 | right)]


@lru_cache(maxsize=1)
def load_ranks(ranks: str) -> RankedVocabulary:
    return RankedVocabulary(ranks)


def _pretokenize(words: list[str]) -> list[list[str]]:
    """Split each word into pieces. Characters newer than `tiktoken`'s Unicode version are treated as punctuation."""
    pattern = regex.compile(SPLIT_PATTERN)
    replacements = {
        ord(character): "!"
        for character in set("".join(words))
        if _is_unknown_to_tiktoken(character)
    }
    if not replacements:
        return list(map(pattern.findall, words))
    return [
        [
            word[slice(*match.span())]
            for match in pattern.finditer(word.translate(replacements))
        ]
        for word in words
    ]


@cache
def _is_unknown_to_tiktoken(character: str) -> bool:
    return bool(
        regex.match(LETTER_OR_NUMBER, character)
    ) and not _letter_probe_encoding().encode_ordinary(character)


@cache
def _letter_probe_encoding() -> tiktoken.Encoding:
    """Build an encoding with no merges that skips everything except the letters and numbers known to `tiktoken`."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        "letters",
        pat_str=LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )

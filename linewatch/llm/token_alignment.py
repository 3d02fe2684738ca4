"""Align the tokens that two tokenizers produce for the same text, for cross-vocabulary distillation."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, is_valid_utf8, lit, when
from sentencepiece import SentencePieceProcessor

from linewatch.llm.batches import (
    to_flat_buffers,
    from_flat_buffers,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.packing import load_byte_level
from linewatch.llm.word_cache import ID_DTYPE, WordCache

SPACE_MARK = "▁"
# The pandas DataFrames built for a slice use about 80 times its size in memory.
BYTES_PER_SLICE = 1 << 18
# Separator after an id in `groups`: within a side, between the sides, after a group, and after a text's last group.
SEPARATORS = (",", "|", ";", "")
ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a_ids array<int>, b_ids array<int>, times array<int>"
)


class TokenizerAdapter:
    """Wraps a tokenizer's encode function for space-prefixed texts, along with the bytes of each token id."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], token_bytes: list[bytes]
    ):
        self.encode, self.size = encode, len(token_bytes)
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array([len(token) for token in token_bytes])

    def decode(self, encoded: pa.Array) -> pa.Array:
        offsets, data = to_flat_buffers(encoded)
        byte_offsets, decoded_bytes = to_flat_buffers(
            self._spellings.take(data.view(ID_DTYPE))
        )
        return from_flat_buffers(
            byte_offsets[offsets // ID_DTYPE.itemsize], decoded_bytes
        )

    def tokens(self, encoded: pa.Array) -> pd.DataFrame:
        """Return (doc, id, start, end) per token. Byte offsets are cumulative across texts, so they are sorted."""
        offsets, data = to_flat_buffers(encoded)
        bounds = lengths_to_offsets(self._lengths[data.view(ID_DTYPE)])
        doc_indices = np.repeat(
            np.arange(len(encoded)), np.diff(offsets) // ID_DTYPE.itemsize
        )
        return pd.DataFrame(
            {
                "doc": doc_indices,
                "id": data.view(ID_DTYPE),
                "start": bounds[:-1],
                "end": bounds[1:],
            },
            copy=False,
        )


def read_sentencepiece_model(name: str, directory: str | None = None) -> bytes:
    """Read a SentencePiece model from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def align_tokens(
    docs_df: DataFrame, bpe_json: str, sentencepiece_model: bytes
) -> DataFrame:
    """Encode each `text` with both tokenizers and return the token alignment as `ALIGNMENT_SCHEMA` rows.

    Side A is a byte-level BPE tokenizer, passed as the contents of its JSON file, and side B is a SentencePiece model.
    Each text is prefixed with a space and encoded in full. No special tokens are added, and special token strings
    are treated as plain text. Two tokens are linked if their byte ranges overlap. `a_ids`, `b_ids` and `times` list
    the distinct pairs of linked ids in sorted order, with their counts. A group ends wherever both sides have a token
    boundary; `groups` serializes all groups, as in `a1,a2|b1;a3|b2,b3`.

    A text that is null or empty, or that doesn't round-trip byte for byte through both tokenizers, has no tokens: its
    counts are 0 and its lists and `groups` are empty. Time and memory are linear in the text length. Rows are aligned
    independently without a shuffle, so duplicate rows and null ids are preserved, and empty input returns no rows.
    Other columns are ignored.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, size=BYTES_PER_SLICE):
            yield [
                batch["doc_id"],
                *_align_batch(
                    batch["text"],
                    _load_byte_level_side(bpe_json),
                    _load_sentencepiece_side(sentencepiece_model),
                ),
            ]
        # The worker is reused for other steps, whose NumPy arrays can't use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    is_valid_text = (col("text") != "") & is_valid_utf8(col("text").cast("string"))
    prefixed_text = when(is_valid_text, concat(lit(" "), sanitized_text())).otherwise(
        ""
    )
    return map_batches(
        docs_df.select("doc_id", prefixed_text.alias("text")),
        align_batches,
        ALIGNMENT_SCHEMA,
    )


def overlapping_tokens(
    a: pd.DataFrame, b: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all overlapping token pairs. In each pair, one token covers the start of the other."""
    b_for_a = _find_covering_tokens(a, b)
    a_for_b = _find_covering_tokens(b, a)
    unaligned_b = np.flatnonzero(
        a["start"].to_numpy()[a_for_b] != b["start"].to_numpy()
    )
    return np.concatenate([np.arange(len(a)), a_for_b[unaligned_b]]), np.concatenate(
        [b_for_a, unaligned_b]
    )


def _find_covering_tokens(
    tokens: pd.DataFrame, other_tokens: pd.DataFrame
) -> np.ndarray:
    indexed_tokens = other_tokens[["doc", "start"]].reset_index(names="other")
    return pd.merge_asof(
        tokens[["doc", "start"]], indexed_tokens, on="start", by="doc"
    )["other"].to_numpy()


def _align_batch(
    texts: pa.Array, side_a: TokenizerAdapter, side_b: TokenizerAdapter
) -> list:
    encoded_a = side_a.encode(texts)
    encoded_b = side_b.encode(texts)
    text_bytes = texts.cast(pa.large_binary())
    is_lossless = pc.and_(
        pc.equal(side_a.decode(encoded_a), text_bytes),
        pc.equal(side_b.decode(encoded_b), text_bytes),
    )
    a, b = (
        side.tokens(pc.if_else(is_lossless, ids, b""))
        for side, ids in ((side_a, encoded_a), (side_b, encoded_b))
    )
    linked_a, linked_b = overlapping_tokens(a, b)
    ends_group = a["end"].to_numpy()[linked_a] == b["end"].to_numpy()[linked_b]
    a["ends_group"] = np.bincount(linked_a[ends_group], minlength=len(a)) > 0
    b["ends_group"] = np.bincount(linked_b[ends_group], minlength=len(b)) > 0

    link_docs = a["doc"].to_numpy()[linked_a]
    shape = (len(texts), side_a.size, side_b.size)
    link_keys = np.ravel_multi_index(
        (link_docs, a["id"].to_numpy()[linked_a], b["id"].to_numpy()[linked_b]), shape
    )
    pair_keys, counts = np.unique(link_keys, return_counts=True)
    pair_docs, a_ids, b_ids = np.unravel_index(pair_keys, shape)
    n_a, n_b, n_groups, n_links, n_pairs = (
        np.bincount(docs, minlength=len(texts))
        for docs in (a["doc"], b["doc"], link_docs[ends_group], link_docs, pair_docs)
    )
    groups = _format_token_groups(a, b, lengths_to_offsets(n_a + n_b), max(shape[1:]))
    pairs = (
        pa.LargeListArray.from_arrays(lengths_to_offsets(n_pairs), values)
        for values in (a_ids, b_ids, counts)
    )
    return [n_a, n_b, n_groups, n_links, groups, *pairs]


def _format_token_groups(
    a: pd.DataFrame, b: pd.DataFrame, text_offsets: np.ndarray, n_ids: int
) -> pa.Array:
    """Interleave both sides' ids group by group, and format them using a lookup table of id-plus-separator strings."""
    group_sizes = np.column_stack(
        [np.diff(np.flatnonzero(side["ends_group"]), prepend=-1) for side in (a, b)]
    )
    is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
    codes = np.empty(len(is_a), np.int64)
    for side, mask, terminator in ((a, is_a, "|"), (b, ~is_a, ";")):
        codes[mask] = side["id"] * len(SEPARATORS) + side[
            "ends_group"
        ] * SEPARATORS.index(terminator)
    codes[np.unique(text_offsets)[1:] - 1] += SEPARATORS.index("") - SEPARATORS.index(
        ";"
    )
    offsets, data = to_flat_buffers(_build_id_strings(n_ids).take(codes))
    return from_flat_buffers(offsets[text_offsets], data).view(pa.large_string())


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in SEPARATORS],
        pa.large_string(),
    )


@lru_cache(maxsize=1)
def _load_byte_level_side(tokenizer: str) -> TokenizerAdapter:
    config = json.loads(tokenizer) | {"added_tokens": []}
    # Byte-level vocabularies store visible bytes as themselves and map the rest to code points starting at U+0100.
    unicode_to_byte = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == 0x20 or not chr(byte).isprintable()
            ),
            0x100,
        )
    )
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    token_bytes = [
        id_to_token.get(i, "").translate(unicode_to_byte).encode("latin-1")
        for i in range(max(id_to_token) + 1)
    ]
    return TokenizerAdapter(load_byte_level(json.dumps(config)).encode, token_bytes)


@lru_cache(maxsize=1)
def _load_sentencepiece_side(content: bytes) -> TokenizerAdapter:
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    preserves_spaces = model.normalize("a  b") == " a  b".replace(" ", SPACE_MARK)
    if not preserves_spaces or any(
        re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces
    ):
        raise ValueError(
            "Alignment needs a SentencePiece model that keeps all spaces, and no piece across words."
        )
    # Strip the leading space, since the model adds it back as its dummy prefix.
    cache = WordCache(
        lambda words: [array("I", model.encode(word[1:])).tobytes() for word in words]
    )

    def encode(texts: pa.Array) -> pa.Array:
        # A piece may contain several spaces. Replace consecutive spaces with SPACE_MARK so the cache won't split them.
        for pattern in ("  ", f"{SPACE_MARK} "):
            texts = pc.replace_substring(texts, pattern, 2 * SPACE_MARK)
        return cache.encode(texts)

    def piece_to_bytes(token_id: int, piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    return TokenizerAdapter(
        encode, [piece_to_bytes(*entry) for entry in enumerate(pieces)]
    )

"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing."""

import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from linewatch.llm.batches import (
    to_flat_buffers,
    from_flat_buffers,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from linewatch.llm.byte_bpe import SPLIT_PATTERN
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.word_cache import ID_DTYPE, WordCache

SEQUENCE_LENGTH = 2_048
MAX_OPEN_BINS = 4_096
WAVES_PER_STREAM = 4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenise each `text` in full, append `eos_id`, and return (doc_id, piece, start, length, ids) rows.

    `tokenizer` is a byte-level BPE serialised as JSON by the `tokenizers` library. Only documents longer than
    `capacity` tokens are split, and only their first piece may be shorter than `capacity`. `start` is the piece's
    token offset within the document. `ids` are little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing only `eos_id`. Every input row is tokenised, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            offsets, data = to_flat_buffers(
                load_byte_level(tokenizer).encode(batch["text"])
            )
            ids = np.insert(
                np.frombuffer(data, ID_DTYPE), offsets[1:] // ID_DTYPE.itemsize, eos_id
            )
            doc_lengths = np.diff(offsets) // ID_DTYPE.itemsize + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(end, capacity)
            yield [
                batch["doc_id"].take(doc_index),
                piece_index,
                end - length,
                length,
                from_flat_buffers(lengths_to_offsets(length), ids),
            ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select("doc_id", sanitized_text()), tokenize_batches, schema
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece, filling every sequence contiguously from offset 0.

    Pieces are hash-partitioned on (doc_id, piece, length) into independent streams, which avoids skew from a single
    source or long document. The number of streams scales with `n_documents`, so stream size is independent of corpus
    size. Each stream is processed in groups (waves) of about `open_bins` documents, sorted by descending length so
    that short pieces fill the bins left open by long ones. Ties are broken by id, piece and content hash, so the
    result is deterministic regardless of input partitioning or task retries.

    Every row is packed, including duplicates and rows with a null id. Empty input returns an empty DataFrame. A length
    outside 1 to `capacity` raises an error. Existing output columns are overwritten; all others are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_streams = max(1, math.ceil(n_documents / (open_bins * WAVES_PER_STREAM)))
    n_waves = max(1, math.ceil(n_documents / (open_bins * n_streams)))
    input_row = col("given")
    piece_hash = xxhash64(input_row["doc_id"], input_row["piece"], input_row["length"])
    wave = pmod(xxhash64(piece_hash), lit(n_waves))
    content_hash = xxhash64(
        *(input_row[name] for name, dtype in pieces.dtypes if "map<" not in dtype)
    )
    sorted_pieces = (
        pieces.select(struct("*").alias("given"))
        .withColumn("stream", pmod(piece_hash, lit(n_streams)).cast("int"))
        .repartitionById(n_streams, "stream")
        .sortWithinPartitions(
            wave,
            input_row["length"].desc(),
            input_row["doc_id"],
            input_row["piece"],
            content_hash,
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bins = BestFitBins(capacity, open_bins)
        for batch in batches:
            bin_ids, offsets = np.array(
                [
                    bins.place(length)
                    for length in batch["given"].field("length").to_pylist()
                ]
            ).T
            yield [
                batch["given"],
                batch["stream"].to_numpy().astype(np.int64) << 32 | bin_ids,
                offsets,
            ]

    schema = (
        StructType([sorted_pieces.schema["given"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_batches(sorted_pieces, pack_partition, schema).select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into (sequence_id, n_tokens, doc_ids, offsets, ids) rows.

    Group size is bounded by the sequence length.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


class BestFitBins:
    """Best-fit bin packer that keeps at most `open_bins` bins open.

    Bit f of `_free_bits` is set when an open bin has exactly f free slots.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._unopened = open_bins
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._free_bits = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, or a new bin if none fits, and return (bin id, offset)."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {self._capacity}."
            )
        if self._free_bits >> length:
            bin_id, free_slots = self._take_tightest(length)
        else:
            bin_id, free_slots = self._started, self._capacity
            self._started += 1
        if remaining := free_slots - length:
            if not self._unopened:
                self._take_tightest(0)
            self._by_free[remaining].append(bin_id)
            self._free_bits |= 1 << remaining
            self._unopened -= 1
        return bin_id, self._capacity - free_slots

    def _take_tightest(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest open bin with at least `min_free` free slots and return (bin id, free slots)."""
        candidate_bits = self._free_bits >> min_free
        free_slots = min_free + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self._unopened += 1
        return bin_id, free_slots


@lru_cache(maxsize=1)
def load_byte_level(tokenizer: str) -> WordCache:
    """Build a cached encoder that produces the same ids as the `tokenizers` library, several times faster.

    When token ids follow merge order, they can serve as `tiktoken` ranks and yield the same merges. Words fall back
    to `tokenizers` if they contain an added token or use a script where the libraries' Unicode tables may differ.
    """
    config = json.loads(tokenizer)
    vocabulary = config["model"]["vocab"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        vocabulary["".join(pair).replace(" ", "")]
        for pair in config["model"].get("merges", [])
    ]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not required_settings.items() <= pre_tokenizer.items()
        or merge_ids != sorted(merge_ids)
    ):
        raise ValueError(
            "Packing needs a plain byte-level BPE whose ids follow the order of its merges."
        )

    # Byte-level vocabularies map printable bytes to themselves, and space and the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added_tokens
    }
    fast_encoder = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    needs_fallback = re.compile(
        "|".join([r"[^\x00-\u04FF]", *map(re.escape, added_tokens)])
    ).search

    @cache
    def load_fallback() -> Tokenizer:
        return Tokenizer.from_str(
            json.dumps(json.loads(tokenizer) | {"padding": None, "truncation": None})
        )

    def encode(word: str) -> bytes:
        ids = (
            load_fallback().encode(word, add_special_tokens=False).ids
            if needs_fallback(word)
            else fast_encoder.encode_ordinary(word)
        )
        return array("I", ids).tobytes()

    return WordCache(lambda words: list(map(encode, words)))

"""Exact token counting that splits long documents into chunks, so no task has to encode a huge document at once."""

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    when,
)
from tokenizers import Tokenizer

from linewatch.llm.batches import (
    to_flat_buffers,
    from_flat_buffers,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.word_cache import ID_DTYPE, WordCache
from linewatch.operators.keyed import repartition_by_keys, union_all
from linewatch.scratch import written

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
OVERLAP_GROWTH_FACTOR = 8
WORDS_PER_CALL = 512
# A chunk's two split points, and the length of the overlap starting at each. The overlap is 0 at the ends of a text.
CHUNK_BOUNDARY_COLUMNS = ("start", "next_start", "head_chars", "tail_chars")

# `start` is the token's character offset within its word if it begins a pre-tokenizer piece, and -1 otherwise.
TOKEN_DTYPE = np.dtype([("id", ID_DTYPE), ("start", "<i4")])
# Split pattern of the public word-end vocabulary. Like the byte-level pattern, it has no lookbehind and reads at most
# `LOOKAHEAD` characters past a match.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOOKAHEAD = 3


def count_tokens(
    docs_df: DataFrame,
    tokenizer: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, n_chunks) per `text`, with the same token count as encoding it unchunked.

    `tokenizer` is the contents of a `tokenizers` JSON file. No special tokens are added, and each special token
    string in a text counts as one token.

    Texts are encoded with offsets in overlapping chunks, and a long text's chunks are distributed across tasks.
    Adjacent chunks are merged at a pre-tokenizer piece that has the same ids in both and lies a safe margin from
    both ends of the overlap. That boundary is stable: the pre-tokenizer is a stateless forward scan and merges never
    cross pieces, so from there on the later chunk matches the unchunked encoding. Tokenizers without this guarantee
    are rejected. If a split point has no such boundary, only its two chunks are retried, with a larger overlap. Once
    the overlap would exceed the chunk size or reach the end of the text, the two chunks are combined into one.

    A null or empty text has no tokens. The output has one row per input row, including duplicate rows and null ids,
    so empty input returns no rows. Other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    _require_stable_boundaries(tokenizer)
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitized_text())
    is_long = F.length("text") > chunk_chars + overlap_chars
    doc_cols = ("doc_id", octet_length("text").cast("long").alias("n_bytes"))

    zero_bounds = (f"0L as {name}" for name in CHUNK_BOUNDARY_COLUMNS)
    single_chunk_df = _encoded(
        texts_df.where(~is_long).selectExpr("doc_id as key", *zero_bounds, "text"),
        tokenizer,
    )
    count_dfs = [
        single_chunk_df.selectExpr(
            "key as doc_id", "n_bytes", "n_tokens", "1L as n_chunks"
        )
    ]
    long_df = written(
        texts_df.where(is_long).select(
            *doc_cols, "text", monotonically_increasing_id().alias("key")
        )
    )
    pending_df = long_df.withColumns(
        dict.fromkeys(["failed", "failures"], array().cast("array<long>"))
    )
    reusable_dfs = []
    while True:
        chunks = repartition_by_keys(
            _split_into_chunks(pending_df, chunk_chars, overlap_chars), "key", "start"
        )
        encoded_df = written(union_all(_encoded(chunks, tokenizer), *reusable_dfs))
        totals_df = written(_merge_chunk_counts(encoded_df))
        count_dfs.append(
            long_df.join(totals_df.where("size(failed) = 0"), "key").select(
                *count_dfs[0].columns
            )
        )
        unaligned_df = totals_df.where("size(failed) > 0").select("key", "failed")
        if unaligned_df.isEmpty():
            return union_all(*count_dfs)
        pending_df = pending_df.drop("failed").join(unaligned_df, "key")
        pending_df = written(
            pending_df.withColumn("failures", concat("failures", "failed"))
        )
        reusable_dfs = [_filter_reusable_chunks(encoded_df, unaligned_df)]


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into overlapping chunks. On a retry, return only the chunks adjacent to a failed split point.

    `failed` lists the split points that failed in the last attempt, and `failures` lists those of all attempts.
    Splitting is done in Python, where taking a slice doesn't require scanning all the preceding text.
    """

    def split_text(
        key: int, text: str, failed: list[int], failures: list[int]
    ) -> Iterator[tuple]:
        failure_counts = Counter(failures)
        failed = set(failed)
        overlaps = (
            (pos, overlap_chars * OVERLAP_GROWTH_FACTOR ** failure_counts[pos])
            for pos in range(0, len(text), chunk_chars)[1:]
        )
        splits = [
            (pos, overlap)
            for pos, overlap in overlaps
            if overlap <= chunk_chars and pos + overlap < len(text)
        ]
        for (start, head_chars), (next_start, tail_chars) in pairwise(
            [(0, 0), *splits, (len(text), 0)]
        ):
            if not failed or not failed.isdisjoint(
                range(start, next_start + 1, chunk_chars)
            ):
                yield key, start, next_start, head_chars, tail_chars, text[
                    start : next_start + tail_chars
                ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield list(
                zip(
                    *(chunk for row in batch.to_pylist() for chunk in split_text(**row))
                )
            )

    schema = f"key long, {', '.join(f'{name} long' for name in CHUNK_BOUNDARY_COLUMNS)}, text string"
    return map_batches(
        texts_df.select("key", "text", "failed", "failures"), split_batches, schema
    )


def _encoded(chunks: DataFrame, tokenizer: str) -> DataFrame:
    """Count each chunk's tokens, and map each boundary in its overlaps to the token count dropped by merging there."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = load_encoder(tokenizer)
        for batch in slice_batches(batches):
            words, tokens, word_offsets = encoder.words.encode_by_word(batch["text"])
            n_tokens = (
                np.diff(to_flat_buffers(tokens)[0][word_offsets])
                // TOKEN_DTYPE.itemsize
            )
            starts, next_starts, head_chars, tail_chars = (
                batch[name].to_numpy() for name in CHUNK_BOUNDARY_COLUMNS
            )
            heads = [None] * len(batch)
            tails = [None] * len(batch)
            for row in np.flatnonzero(head_chars + tail_chars):
                word_slice = slice(word_offsets[row], word_offsets[row + 1])
                pieces = _locate_pieces(
                    words[word_slice], tokens[word_slice], starts[row]
                )
                if head_chars[row]:
                    heads[row] = encoder.boundaries(
                        *pieces, starts[row], head_chars[row]
                    )
                if tail_chars[row]:
                    tail_boundaries = encoder.boundaries(
                        *pieces, next_starts[row], tail_chars[row]
                    )
                    tails[row] = {
                        piece: n_tokens[row] - n_before
                        for piece, n_before in tail_boundaries.items()
                    }
            yield [
                batch["key"],
                starts,
                next_starts,
                pc.binary_length(batch["text"]),
                n_tokens,
                heads,
                tails,
            ]

    schema = """key long, start long, next_start long, n_bytes long, n_tokens long,
        head map<string, long>, tail map<string, long>"""
    return map_batches(chunks, encode_batches, schema)


def _filter_reusable_chunks(
    encoded_df: DataFrame, unaligned_df: DataFrame
) -> DataFrame:
    """Return the encoded chunks of unaligned texts that don't touch a failed split point and so can be reused."""
    chunks = encoded_df.join(unaligned_df, "key", "left_semi")
    for column in ("start", "next_start"):
        chunks = chunks.join(
            unaligned_df.select("key", explode("failed").alias(column)),
            ["key", column],
            "left_anti",
        )
    return chunks


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Match the two sides of each split point, and sum each text's token counts minus the double-counted tokens.

    `failed` lists the split points without a common boundary, with at most one entry per chunk of the text.
    """
    sides_df = encoded_df.selectExpr(
        "key",
        """stack(2, start, n_tokens, head, null, if(tail is null, start, next_start), 0L, null, tail)
            as (seam, n_tokens, head, tail)""",
    )
    splits_df = sides_df.groupBy("key", "seam").agg(
        F.sum("n_tokens").alias("n_tokens"),
        *(first(side, ignorenulls=True).alias(side) for side in ("head", "tail")),
    )
    common_piece = get(array_intersect(map_keys("tail"), map_keys("head")), 0)
    double_counted = when(col("seam") == 0, 0).otherwise(
        col("head")[common_piece] + col("tail")[common_piece]
    )
    return splits_df.groupBy("key").agg(
        F.sum(col("n_tokens") - double_counted).alias("n_tokens"),
        count("*").alias("n_chunks"),
        collect_list(when(double_counted.isNull(), col("seam"))).alias("failed"),
    )


def _locate_pieces(
    words: pa.Array, tokens: pa.Array, start: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's (token ids, index of each piece's first token, offset of each piece in the full text)."""
    offsets, data = to_flat_buffers(tokens)
    records = np.frombuffer(data, TOKEN_DTYPE)
    first_indices = np.flatnonzero(records["start"] >= 0)
    word_starts = start + lengths_to_offsets(pc.utf8_length(words).to_numpy())[:-1]
    positions = (
        np.repeat(word_starts, np.diff(offsets) // TOKEN_DTYPE.itemsize)
        + records["start"]
    )
    return records["id"], first_indices, positions[first_indices]


class OffsetEncoder:
    """Wraps a tokenizer to record the start offset of each pre-tokenizer piece alongside the token ids."""

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # A split can fall inside a special token string, which also changes the pieces that look ahead to it.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self.words = WordCache(self._encode_words)

    def boundaries(
        self,
        ids: np.ndarray,
        first_indices: np.ndarray,
        positions: np.ndarray,
        start: int,
        length: int,
    ) -> dict:
        """Map each piece safely inside an overlap, keyed by span and id checksum, to the number of preceding tokens."""
        is_inside = (start + self._margin <= positions[:-1]) & (
            positions[1:] <= start + length - self._margin
        )
        return {
            f"{positions[i]}-{positions[i + 1]}:{zlib.crc32(ids[first_indices[i] : first_indices[i + 1]].tobytes())}": first_indices[
                i
            ]
            for i in np.flatnonzero(
                is_inside & (positions[:-1] < positions[1:])
            ).tolist()
        }

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            tokens
            for group in batched(words, WORDS_PER_CALL)
            for tokens in self._encode_group(group)
        ]

    def _encode_group(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode all space-prefixed words in one call. The remaining words start a text, so each is encoded alone."""
        is_prefixed = {
            word: word[0] == " " and bool(word[1:2].strip()) for word in words
        }
        runs = [
            [word for word in words if is_prefixed[word]],
            *([word] for word in words if not is_prefixed[word]),
        ]
        tokens_by_word = {
            word: encoded
            for run in runs
            for word, encoded in zip(run, self._encode_run(run))
        }
        return [tokens_by_word[word] for word in words]

    def _encode_run(self, words: list[str]) -> np.ndarray:
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        positions = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        is_piece_start = np.diff(encoding.word_ids, prepend=-1) != 0
        word_starts = lengths_to_offsets([len(word) for word in words])
        word_indices = np.searchsorted(word_starts, positions, "right") - 1
        records = np.empty(len(positions), TOKEN_DTYPE)
        records["id"], records["start"] = encoding.ids, np.where(
            is_piece_start, positions - word_starts[word_indices], -1
        )
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return from_flat_buffers(offsets, records.view(np.int64)).to_numpy(
            zero_copy_only=False
        )


@lru_cache(maxsize=1)
def load_encoder(tokenizer: str) -> OffsetEncoder:
    return OffsetEncoder(tokenizer)


def _require_stable_boundaries(tokenizer: str) -> None:
    """Raise ValueError unless every step of the tokenizer is known to process a text's pieces independently."""
    config = json.loads(tokenizer)
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    safe_steps = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {
            "type": "Split",
            "pattern": {"Regex": WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False},
        {"single_word": False, "lstrip": False, "rstrip": False, "normalized": False},
    ]
    steps = [
        *normalizer.get("normalizers", [normalizer]),
        *pre_tokenizers,
        *config["added_tokens"],
    ]
    for step in steps:
        if " " in step.get("content", "").strip() or not any(
            safe.items() <= step.items() for safe in safe_steps
        ):
            raise ValueError(
                f"Chunks can't be spliced safely with this step of the tokenizer: {step}"
            )
    if not any(
        step["type"] == "Split" or step.get("use_regex", True)
        for step in pre_tokenizers
    ):
        raise ValueError(
            "Chunks can't be spliced safely with a tokenizer that doesn't split texts into pieces."
        )

"""Corpus-wide counts of alignment links between two tokenizers' ids, and per-document statistics based on them."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from linewatch.llm.batches import map_batches, lengths_to_offsets
from linewatch.llm.steps import staged
from linewatch.operators.keyed import join_lookup, repartition_by_keys

PAIR_LIST_COLUMNS = ("a_ids", "b_ids", "times")
# A block holds at most 2**BLOCK_BITS pairs, unless it consists of a single document.
BLOCK_BITS = 21
# Size classes, as log2 upper bounds on a document's pair count. Only documents in the same class share a block.
SIZE_BITS = (10, 13, 16, BLOCK_BITS)


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate `align_tokens` output into a vocabulary mapping: (a_id, b_id, n_documents, is_best).

    `n_documents` counts the rows in which the pair is linked, including duplicate rows. `is_best` marks the pairs
    with the highest count for their `a_id`, including ties. Empty input returns no rows.
    """
    return _aggregate_counts(
        _counts_by_block(aligned.select(*PAIR_LIST_COLUMNS, _block()))
    )


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace the pair lists with `n_best` (links whose pair is best) and `count_sum` (sum of all links' pair counts).

    The `count_links` table grows with the corpus, so it is not broadcast. Instead, each block's distinct pairs are
    joined to it once and cogrouped with the block's documents. A frequent pair has one row per block, not per link.

    Rows without links get zeros. Duplicate rows and null ids are preserved, and empty input returns an empty result.
    Existing columns with an output column's name are overwritten, and all others are preserved.
    """
    passthrough = struct(
        *(
            f"`{name}`"
            for name in aligned.drop(*PAIR_LIST_COLUMNS, "n_best", "count_sum").columns
        )
    )
    docs = staged(
        aligned.select(passthrough.alias("given"), *PAIR_LIST_COLUMNS, _block()),
        dictionaries=True,
    )
    block_counts = staged(_counts_by_block(docs), dictionaries=True)
    corpus_counts = join_lookup(
        block_counts.drop("n_documents"),
        _aggregate_counts(block_counts),
        ["a_id", "b_id"],
    )

    def sum_link_counts(block_docs: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup = lookup.sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        indices = np.searchsorted(
            _pack_pair_keys(lookup["a_id"], lookup["b_id"]),
            _flatten_pair_keys(block_docs),
        )
        frequencies = pc.list_flatten(block_docs["times"]).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(block_docs["times"]))
        n_best, count_sum = (
            np.diff(
                lengths_to_offsets(lookup[name].to_numpy()[indices] * frequencies)[
                    offsets
                ]
            )
            for name in ("is_best", "n_documents")
        )
        return pa.table(
            {"given": block_docs["given"], "n_best": n_best, "count_sum": count_sum}
        )

    schema = (
        StructType([docs.schema["given"]])
        .add("n_best", "long")
        .add("count_sum", "long")
    )
    cogrouped = (
        repartition_by_keys(docs, "block")
        .groupBy("block")
        .cogroup(repartition_by_keys(corpus_counts, "block").groupBy("block"))
    )
    return cogrouped.applyInArrow(sum_link_counts, schema).select(
        "given.*", "n_best", "count_sum"
    )


def _block() -> Column:
    """Return a block id that groups nearby rows of the same size class. Larger classes get fewer rows per block."""
    size_cases = (when(size("times") <= 1 << bits, bits) for bits in SIZE_BITS)
    bits = coalesce(*size_cases, lit(BLOCK_BITS))
    row_range = call_function(
        "shiftright", monotonically_increasing_id(), BLOCK_BITS - bits
    )
    return xxhash64(bits, row_range).alias("block")


def _counts_by_block(docs: DataFrame) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            order = np.argsort(batch["block"].to_numpy(), kind="stable")
            blocks, starts = np.unique(
                batch["block"].to_numpy()[order], return_index=True
            )
            for block, (start, end) in zip(blocks, pairwise([*starts, len(batch)])):
                keys, counts = np.unique(
                    _flatten_pair_keys(batch.take(order[start:end])), return_counts=True
                )
                yield [np.full(len(keys), block), keys >> 32, keys & 0xFFFFFFFF, counts]

    schema = "block long, a_id int, b_id int, n_documents long"
    return map_batches(docs.select("block", "a_ids", "b_ids"), count_pairs, schema)


def _aggregate_counts(block_counts: DataFrame) -> DataFrame:
    """Sum the per-block counts and add `is_best`. Each `a_id` window is bounded by the second vocabulary's size."""
    totals = block_counts.groupBy("a_id", "b_id").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return totals.withColumn(
        "is_best",
        col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def _flatten_pair_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _pack_pair_keys(
        pc.list_flatten(rows["a_ids"]), pc.list_flatten(rows["b_ids"])
    )


def _pack_pair_keys(a_ids: pa.Array, b_ids: pa.Array) -> np.ndarray:
    return a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()

"""Near-duplicate document detection: LSH on SetSketch registers, a likelihood filter, then exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from linewatch.llm.batches import (
    to_flat_buffers,
    map_batches,
    mix64,
    lengths_to_offsets,
    slice_batches,
)
from linewatch.llm.expressions import unique_column_name, sanitized_text
from linewatch.llm.loners import find_isolated_sets
from linewatch.llm.set_sketch import (
    REGISTER_DTYPE,
    NUM_REGISTERS,
    estimate_jaccard,
    sketch,
)
from linewatch.llm.shingles import hashed_shingles, dictionary_encoded_shingles
from linewatch.llm.steps import staged
from linewatch.llm.union_find import union_find, with_roots
from linewatch.operators.keyed import (
    join_lookup,
    repartition_by_keys,
    with_group_aggregates,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# At a similarity of 0.8, banding misses three pairs per million, and the likelihood filter fewer than one per million.
ROWS_PER_BAND = 5
BANDS = NUM_REGISTERS // ROWS_PER_BAND
MAX_LOG_LIKELIHOOD_GAP = 14
# Block size includes a fixed overhead per document on top of its text, which also bounds the rows per block.
BLOCK_BYTES = 8 << 20
BYTES_PER_ROW = 8_192
ROWS_PER_SMALL_BLOCK = 64
BRANCHING_FACTOR = 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least `min_percent`; the bands are
    tuned for 80. `component_id` is the lowest id in the connected component, and that document is marked `kept`.

    Identical sets are deduplicated first. Documents connected by shared bands form a cluster, whose texts are compared
    in tiles of one or two blocks. Each tile emits component merges rather than pairs. A large cluster is first
    compared along a tree of small blocks, which connects most of it, and then wherever a bucket still contains two
    components that are not both isolated. Bucket sizes are thus not capped, and no task loads an entire large cluster.

    Texts are never truncated. Null texts and texts with no words have no shingles and no links. Rows with the same id
    are treated as one document, linked through any of its texts. A row with a null id is never linked, has a null
    component and is kept. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    sketches = staged(_compute_sketches(texts, shingle_words))
    eligible = sketches.where("n_shingles > 0 and doc_id is not null")
    exact_groups = with_group_aggregates(
        eligible, ["fingerprint"], F.min("doc_id").alias("original")
    )
    exact_groups = staged(
        exact_groups.select("doc_id", "original", "fingerprint", "weight", "registers")
    )
    representatives = exact_groups.where("doc_id = original").drop("original")

    def find_edges(block_members: DataFrame) -> DataFrame:
        return _find_tile_edges(
            block_members.join(texts, "doc_id"), shingle_words, min_percent
        )

    members = staged(
        _assign_blocks(
            representatives.join(_find_candidate_clusters(representatives), "doc_id"),
            block_bytes,
        )
    )
    child_blocks = f"filter(sequence({BRANCHING_FACTOR} * block + 1, {BRANCHING_FACTOR} * (block + 1)), child -> child < blocks)"
    partner_blocks = expr(
        f"array_union(array(block, (block - 1) div {BRANCHING_FACTOR}), {child_blocks})"
    )
    tree_edges = find_edges(
        members.withColumns({"component": col("doc_id"), "partners": partner_blocks})
    )
    forest = union_find(tree_edges.union(exact_groups.select("doc_id", "original")))
    large_clusters = members.where("blocks > 2").drop("block", "blocks")
    if not large_clusters.isEmpty():
        large_clusters = with_roots(large_clusters, "doc_id", forest, "component")
        reblocked = _reblock_mixed_clusters(
            large_clusters.withColumn("party", col("component")), block_bytes
        )
        if not reblocked.where("block > 0").isEmpty():
            shingles = _explode_shingles(
                texts.join(reblocked, "doc_id", "left_semi"), shingle_words
            )
            isolated = staged(find_isolated_sets(shingles, min_percent)).withColumn(
                "is_loner", lit(True)
            )
            group_id = when(isnull("is_loner"), col("component"))
            reblocked = _reblock_mixed_clusters(
                large_clusters.join(isolated, "fingerprint", "left").withColumn(
                    "party", group_id
                ),
                block_bytes,
            )
        if not reblocked.isEmpty():
            forest = union_find(
                forest.union(find_edges(_find_unresolved_members(reblocked)))
            )

    labeled = with_roots(
        sketches.select("doc_id", "n_shingles"), "doc_id", forest, "component_id"
    )
    return labeled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, with all their columns."""
    key_column = unique_column_name(docs)
    duplicates = near_duplicate_groups(docs, shingle_words, min_percent).where(
        "not kept"
    )
    return docs.join(
        duplicates.select(col("doc_id").alias(key_column)),
        col("doc_id") == col(key_column),
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            shingle_sets = hashed_shingles(batch["text"], shingle_words)
            yield [
                batch["doc_id"],
                pc.binary_length(batch["text"]).to_numpy() + np.int64(BYTES_PER_ROW),
                [len(shingles) for shingles in shingle_sets],
                _fingerprint_sets(shingle_sets),
                [sketch(shingles).tobytes() for shingles in shingle_sets],
            ]

    schema = "doc_id long, weight long, n_shingles long, fingerprint binary, registers binary"
    return map_batches(texts, sketch_batches, schema)


def _fingerprint_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            shingle_sets = hashed_shingles(batch["text"], shingle_words)
            yield [
                _fingerprint_sets(shingle_sets),
                [len(hashes) for hashes in shingle_sets],
                [hashes.view(np.int64) for hashes in shingle_sets],
            ]

    shingled = map_batches(
        texts,
        shingle_batches,
        "fingerprint binary, n_shingles long, shingles array<long>",
    )
    return shingled.select("fingerprint", "n_shingles", explode("shingles"))


def _explode_lsh_buckets() -> Column:
    band_bytes = ROWS_PER_BAND * REGISTER_DTYPE.itemsize
    buckets = ", ".join(
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(BANDS)
    )
    return expr(f"explode(array({buckets})) as bucket")


def _find_candidate_clusters(representatives: DataFrame) -> DataFrame:
    """Return (doc_id, cluster) for documents that share a bucket, linking each only to its bucket's lowest id."""
    banded = representatives.select("doc_id", _explode_lsh_buckets())
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("least"), count("*").alias("size"))
        .where("size > 1")
    )
    forest = union_find(
        join_lookup(banded, shared_buckets, ["bucket"])
        .select("doc_id", "least")
        .distinct()
    )
    return forest.selectExpr(
        "explode(array(node, root)) as doc_id", "root as cluster"
    ).distinct()


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add the number of small `blocks` that each cluster needs, and each member's hash-assigned `block`."""
    required_blocks = greatest(
        F.sum("weight") / block_bytes, count("*") / ROWS_PER_SMALL_BLOCK
    )
    with_block_counts = with_group_aggregates(
        members, ["cluster"], ceil(required_blocks).alias("blocks")
    )
    return with_block_counts.withColumn("block", pmod(xxhash64("doc_id"), "blocks"))


def _reblock_mixed_clusters(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the members of clusters that span multiple `party` groups, assigned to new blocks.

    Members of the same group need no comparison. A cluster's largest group gets its own blocks, with negative ids.
    All other members are replicated to each of those blocks, so the fewer there are, the smaller the blocks can be.
    """
    group_stats = members.groupBy("cluster", "party").agg(
        count("*").alias("size"), F.sum("weight").alias("weight")
    )
    cluster_stats = group_stats.groupBy("cluster").agg(
        F.max(struct("size", "weight", "party")).alias("main"),
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
    )
    rows_per_main_block = f"greatest(size - main.size, {ROWS_PER_SMALL_BLOCK})"
    block_counts = cluster_stats.where("size > main.size").selectExpr(
        "cluster",
        "main.party as main",
        f"ceil(greatest(main.weight / {block_bytes}, main.size / {rows_per_main_block})) as main_blocks",
        f"ceil((weight - main.weight) / {block_bytes}) as other_blocks",
    )
    block_expr = "if(party <=> main, ~pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), other_blocks)) as block"
    mixed_members = join_lookup(members, block_counts, ["cluster"])
    return staged(
        mixed_members.selectExpr(
            "doc_id", "cluster", "component", block_expr, "registers"
        )
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members that share a bucket with another component, with the blocks to compare against as `partners`."""
    banded = members.select("*", _explode_lsh_buckets())
    buckets = banded.groupBy("bucket").agg(
        expr("collect_set(block) filter (where block < 0) as main_blocks"),
        expr("collect_set(block) filter (where block >= 0) as other_blocks"),
        expr("min(component) < max(component) as is_mixed"),
    )
    partner_blocks = expr(
        "if(block < 0, other_blocks, concat(main_blocks, other_blocks))"
    )
    mixed_rows = join_lookup(banded, buckets.where("is_mixed"), ["bucket"])
    return mixed_rows.groupBy(*members.columns).agg(
        array_distinct(flatten(collect_list(partner_blocks))).alias("partners")
    )


def _find_tile_edges(
    members: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Replicate each member to one tile per (block, partner) pair and return the component merges found in each tile."""

    def merge_components(key: tuple, tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _union_tile_components(
            tile, key[1] == key[2], shingle_words, min_percent
        )
        return pa.table(
            {
                "component": old_labels[old_labels != new_labels],
                "root": new_labels[old_labels != new_labels],
            }
        )

    key_columns = ("cluster", "low", "high")
    tiles = members.withColumn("partner", explode("partners")).selectExpr(
        *(
            "cluster",
            "least(block, partner) as low",
            "greatest(block, partner) as high",
        ),
        *("block", "component", "registers", "text"),
    )
    return (
        repartition_by_keys(tiles, *key_columns)
        .groupBy(*key_columns)
        .applyInArrow(merge_components, "component long, root long")
    )


def _union_tile_components(
    tile: pa.Table, is_single_block: bool, shingle_words: int, min_percent: int
) -> np.ndarray:
    """Return each row's component after merging all matching rows in the tile.

    Candidates are verified in descending order of estimated similarity, skipping rows already in the same component.
    Only shingles that occur in multiple rows are compared, and their count alone prunes most pairs of templated text.
    """
    components = tile["component"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    registers = np.frombuffer(
        to_flat_buffers(tile["registers"].combine_chunks())[1], REGISTER_DTYPE
    ).reshape(-1, NUM_REGISTERS)
    band_hashes = np.zeros((len(registers), BANDS), np.uint64)
    for row in range(ROWS_PER_BAND):
        band_hashes = mix64(band_hashes + registers[:, row::ROWS_PER_BAND])
    shingle_sets = dictionary_encoded_shingles(
        tile["text"].combine_chunks(), shingle_words
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_frequencies = np.bincount(np.concatenate(shingle_sets))
    shared_shingles = [
        shingles[doc_frequencies[shingles] > 1] for shingles in shingle_sets
    ]
    n_shared = np.array([len(shingles) for shingles in shared_shingles])
    in_current_row = np.zeros(len(doc_frequencies), bool)

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray | slice
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)

    for row in np.flatnonzero(n_shared):
        is_unresolved = (components[:row] != components[row]) & (
            is_single_block | (blocks[:row] != blocks[row])
        )
        candidates = np.flatnonzero(
            is_unresolved
            & meets_threshold(
                np.minimum(n_shared[:row], n_shared[row]), row, slice(row)
            )
        )
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[row]).any(axis=1)
        ]
        if not len(candidates):
            continue
        estimates, log_likelihood_gaps = estimate_jaccard(
            registers[row],
            sizes[row],
            registers[candidates],
            sizes[candidates],
            min_percent / 100,
        )
        order = np.argsort(-estimates)
        candidates, batch_size = (
            candidates[order[log_likelihood_gaps[order] <= MAX_LOG_LIKELIHOOD_GAP]],
            1,
        )
        in_current_row[shared_shingles[row]] = True
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                8 * batch_size,
            )
            cumulative_hits = lengths_to_offsets(
                in_current_row[
                    np.concatenate([shared_shingles[candidate] for candidate in batch])
                ]
            )
            matches = batch[
                meets_threshold(
                    np.diff(cumulative_hits[lengths_to_offsets(n_shared[batch])]),
                    row,
                    batch,
                )
            ]
            if len(matches):
                merged_components = components[[row, *matches]]
                components[np.isin(components, merged_components)] = (
                    merged_components.min()
                )
                candidates = candidates[
                    components[candidates] != merged_components.min()
                ]
        in_current_row[shared_shingles[row]] = False
    return components

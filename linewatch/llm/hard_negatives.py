"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linewatch.functions.columns import optimizer_barrier
from linewatch.llm.batches import distribute_library
from linewatch.llm.prefix_index import MAX_SCORE, PrefixIndex
from linewatch.llm.steps import staged
from linewatch.operators.keyed import repartition_by_keys, top_n_per_key

SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 5
MIN_PERCENT = 80
MAX_PERCENT = 100
# Below this bound, floating point is precise enough to detect overflow in a 64-bit inner product.
MAX_COMPONENT = 2**50
# Number of vector components per tile, for each of the candidate and anchor sides.
VALUES_PER_BLOCK = 1 << 21
MIN_ROWS_PER_BLOCK = 2_048
SCORES_PER_STEP = 1 << 21
PILOT_SAMPLE_STRIDE = 16
HITS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "window": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


class BlockGrid(NamedTuple):
    """The number of candidate blocks, the number of anchor blocks, and the maximum vector dimension."""

    row_blocks: int
    anchor_blocks: int
    dimensions: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    min_percent: int = MIN_PERCENT,
    max_percent: int = MAX_PERCENT,
    scale: int = SCALE,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

    Each component x is quantized to floor(`scale` * x), and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top `num_positives` other rows
    with the same label. Each positive gets the top `num_negatives` rows with a different label whose score lies in its
    window, from `min_percent` to `max_percent` of its own score. A positive that scores below zero therefore gets none.

    Both searches are exact threshold joins between a block of anchors and a block of candidates. Each tile emits only
    the top rows per window. Among identical candidates, only those with an id small enough to win a tie are indexed.

    Rows are dropped if the id, label or vector is null, or if a component is null, non-finite or exceeds 50 bits after
    scaling. Pairs whose score needs more than 62 bits are excluded. Shorter vectors, including empty ones, are
    zero-padded. Rows with the same id are treated as separate rows, but are never each other's positives. Empty input
    returns no rows, and extra columns are ignored.
    """
    points = staged(_quantize_embeddings(embeddings, is_anchor, scale))
    grid = _plan_block_grid(points, values_per_block)
    candidates = top_n_per_key(
        points,
        ["label", "vector"],
        ["vec_id"],
        max(num_positives, num_negatives) + _max_rows_per_id(points),
    )
    candidates = staged(candidates.select("vec_id", "label", "vector"))
    anchors = points.where("anchor is not null")

    unbounded_window = {"lows": array(lit(-MAX_SCORE)), "highs": array(lit(MAX_SCORE))}
    positives = _top_k_candidates(
        candidates,
        anchors.withColumns(unbounded_window),
        grid,
        num_positives,
        same_label=True,
    )
    sorted_positives = sort_array(
        collect_list(struct("place", "vec_id", "score"))
    ).alias("positives")
    matched_anchors = staged(
        anchors.join(positives.groupBy("anchor").agg(sorted_positives), "anchor")
    )

    score_windows = {
        "lows": _positive_score_bounds(min_percent, "ceil"),
        "highs": _positive_score_bounds(max_percent, "floor"),
    }
    negatives = _top_k_candidates(
        candidates,
        matched_anchors.withColumns(score_windows),
        grid,
        num_negatives,
        same_label=False,
    )
    positive_pairs = matched_anchors.selectExpr(
        "anchor", "vec_id as anchor_id", "posexplode(positives) as (window, positive)"
    )
    return positive_pairs.join(negatives, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive.vec_id as positive_id",
        "place as rank",
        "vec_id as negative_id",
        "positive.score as positive_score",
        "score as negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return valid rows as quantized (vec_id, label, vector, anchor). `anchor` is a surrogate key, null for non-anchors."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < MAX_COMPONENT, floor(scaled))

    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        is_anchor.alias("is_anchor"),
        optimizer_barrier(transform("embedding", quantize)).alias("vector"),
    )
    valid_rows = rows.dropna(subset=["vec_id", "label"]).where(
        forall("vector", isnotnull)
    )
    anchor_key = when(col("is_anchor"), monotonically_increasing_id())
    return valid_rows.select("vec_id", "label", "vector", anchor_key.alias("anchor"))


def _plan_block_grid(points: DataFrame, values_per_block: int) -> BlockGrid:
    n_rows, n_anchors, dimensions = points.agg(
        count("*"), count("anchor"), F.max(size("vector"))
    ).first()
    rows_per_block = max(1, values_per_block // (dimensions or 1))
    target_parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism,
        n_rows // MIN_ROWS_PER_BLOCK,
    )
    row_blocks = max(1, math.ceil(n_rows / rows_per_block), target_parallelism)
    return BlockGrid(
        row_blocks, max(1, math.ceil(n_anchors / rows_per_block)), dimensions or 1
    )


def _max_rows_per_id(points: DataFrame) -> int:
    """Return the maximum number of rows per id, which bounds how many candidates an anchor skips as self-matches."""
    return points.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 1


def _positive_score_bounds(percent: int, rounding: str) -> Column:
    bound_sql = f"{rounding}(cast(score as decimal(19, 0)) * {percent} / 100)"
    return expr(
        f"transform(positives.score, score -> bigint(least(greatest({bound_sql}, -{MAX_SCORE}), {MAX_SCORE})))"
    )


def _top_k_candidates(
    candidates: DataFrame, anchors: DataFrame, grid: BlockGrid, k: int, same_label: bool
) -> DataFrame:
    """Return (anchor, window, vec_id, score, place) for the top `k` rows in each anchor's `lows` to `highs` windows."""
    distribute_library(candidates.sparkSession)

    def replicate_to_tiles(
        df: DataFrame, key: str, n_blocks: int, n_replicas: int, tile_sql: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"pmod(xxhash64({key}), {n_blocks}) as block",
            f"explode(sequence(0, {n_replicas - 1})) as partner",
        )
        return repartition_by_keys(
            replicated.selectExpr(*df.columns, f"bigint({tile_sql}) as tile"), "tile"
        )

    def search(tile_candidates: pa.Table, tile_anchors: pa.Table) -> pa.Table:
        batches = (
            _search_tile(tile_candidates, tile_anchors, grid.dimensions, k, same_label)
            if tile_candidates.num_rows
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(list(batch), schema=HITS_SCHEMA) for batch in batches],
            HITS_SCHEMA,
        )

    grid_width = f"{grid.anchor_blocks}L"
    anchors = anchors.select("anchor", "vec_id", "label", "vector", "lows", "highs")
    left = replicate_to_tiles(
        candidates,
        "vec_id",
        grid.row_blocks,
        grid.anchor_blocks,
        f"block * {grid_width} + partner",
    )
    right = replicate_to_tiles(
        anchors,
        "anchor",
        grid.anchor_blocks,
        grid.row_blocks,
        f"partner * {grid_width} + block",
    )
    tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
    hits = tiles.applyInArrow(
        search, "anchor long, window long, vec_id long, score long"
    )
    return top_n_per_key(hits, ["anchor", "window"], [desc("score"), "vec_id"], k)


def _search_tile(
    candidates: pa.Table, anchors: pa.Table, dimensions: int, k: int, same_label: bool
) -> Iterator[tuple]:
    """Join at decreasing thresholds until each anchor's windows have `k` hits or are searched to their lower bounds.

    The thresholds are estimated from the best and the `k`-th best score in a pilot sample of the candidates. They
    affect only performance, not the result.
    """
    vectors = _to_padded_matrix(candidates["vector"], dimensions, 0)
    probes = _to_padded_matrix(anchors["vector"], dimensions, 0)
    n_windows = pc.max(pc.list_value_length(anchors["lows"])).as_py() or 1
    lows = _to_padded_matrix(anchors["lows"], n_windows, MAX_SCORE)
    highs = _to_padded_matrix(anchors["highs"], n_windows, -MAX_SCORE)
    lows[lows > highs] = MAX_SCORE
    ids = candidates["vec_id"].to_numpy()
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_keys = anchors["anchor"].to_numpy()
    unique_labels = pc.unique(candidates["label"])
    labels, anchor_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (candidates, anchors)
    )

    def eligible_mask(batch: np.ndarray, stride: int = 1) -> np.ndarray:
        labels_match = labels[::stride, None] == anchor_labels[batch]
        return (
            labels_match & (ids[::stride, None] != anchor_ids[batch])
            if same_label
            else ~labels_match
        )

    def split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            indices,
            min(len(indices), math.ceil(len(indices) * len(ids) / SCORES_PER_STEP)),
        )

    pending = np.arange(len(probes))
    thresholds = lows.min(axis=1)
    pilot_sample = vectors[::PILOT_SAMPLE_STRIDE].astype(float)
    for depth in (1, k, len(pilot_sample) + 1):
        if not len(pending):
            break
        for batch in split_into_batches(pending):
            pilot_scores = np.where(
                eligible_mask(batch, PILOT_SAMPLE_STRIDE),
                pilot_sample @ probes[batch].T,
                -np.inf,
            )
            thresholds[batch] = _estimate_thresholds(
                pilot_scores, lows[batch], highs[batch], depth
            )
        norms = np.maximum(np.linalg.norm(probes[pending], axis=1), 1)
        index = PrefixIndex(vectors, (thresholds[pending] / norms).min())
        still_pending = []
        for batch in split_into_batches(pending):
            row_idx, probe_idx, scores = index.join(
                probes[batch], thresholds[batch], eligible_mask(batch)
            )
            order = np.lexsort((ids[row_idx], -scores, probe_idx))
            row_idx = row_idx[order]
            probe_idx = probe_idx[order]
            scores = scores[order]
            is_top_k, hit_counts = _top_k_in_windows(
                probe_idx, scores, lows[batch], highs[batch], k
            )
            is_done = (
                (hit_counts >= k) | (thresholds[batch, None] <= lows[batch])
            ).all(axis=1)
            hit_idx, window_idx = np.nonzero(is_top_k & is_done[probe_idx, None])
            yield anchor_keys[batch[probe_idx[hit_idx]]], window_idx, ids[
                row_idx[hit_idx]
            ], scores[hit_idx]
            still_pending.append(batch[~is_done])
        pending = np.concatenate(still_pending)


def _estimate_thresholds(
    pilot_scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
) -> np.ndarray:
    """Return each anchor's highest threshold at which every window has `depth` pilot rows or reaches its lower bound."""
    if depth > len(pilot_scores):
        return lows.min(axis=1)
    masked_scores = np.where(
        pilot_scores[:, :, None] <= highs, pilot_scores[:, :, None], -np.inf
    )
    cutoffs = (
        np.partition(masked_scores, -depth, axis=0)[-depth]
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )
    return np.maximum(cutoffs, lows).min(axis=1)


def _top_k_in_windows(
    probe_idx: np.ndarray,
    scores: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the first `k` hits in each window and the hit count per window. Hits must be sorted by probe."""
    in_window = (lows[probe_idx] <= scores[:, None]) & (
        scores[:, None] <= highs[probe_idx]
    )
    prefix_counts = np.pad(np.cumsum(in_window, axis=0), ((1, 0), (0, 0)))
    probe_offsets = prefix_counts[np.searchsorted(probe_idx, np.arange(len(lows) + 1))]
    return in_window & (prefix_counts[:-1] - probe_offsets[probe_idx] < k), np.diff(
        probe_offsets, axis=0
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix

"""Find near-duplicate embeddings: generate candidates with an inverted multi-index and verify by exact cosine."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    exists,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from linewatch.llm.batches import map_batches, lengths_to_offsets
from linewatch.llm.multi_index import MultiIndex, fit_multi_index, l2_normalize
from linewatch.llm.steps import staged
from linewatch.llm.union_find import union_find, with_roots
from linewatch.operators.keyed import join_lookup, repartition_by_keys

MIN_COSINE = 0.93
TARGET_RECALL = 0.99
SAMPLE_ROWS = 32_768
# Shuffling a vector to one more cell costs about as much as this many vector comparisons.
ROWS_PER_CELL = 512
MIN_CODEWORDS = 4
SAMPLE_ROWS_PER_CODEWORD = 16
ROWS_PER_BLOCK = 1_024


class CentredIndex(NamedTuple):
    """An index of vectors centred on their label's mean, so that a tightly clustered label still spreads across cells.

    `labels` holds the hashes of labels that are frequent enough in the sample. All others use the last row of `means`.
    """

    labels: pa.Array
    means: np.ndarray
    index: MultiIndex | None = None

    def centres(self, label_hashes: np.ndarray) -> np.ndarray:
        return self.means[
            pc.index_in(label_hashes, self.labels).fill_null(-1).to_numpy()
        ]


def group_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two vectors with the same label and dimension are linked if the index returns them as candidates and their
    double-precision cosine similarity is at least `min_cosine`. `component_id` is the minimum id in the connected
    component, and the vector with that id is `kept`.

    The index is fitted on a hash-based sample of at most `sample_rows` distinct vectors and then applied to all
    vectors. The number of cells scales with the largest label. Each vector probes enough of its nearest cells to reach
    `target_recall` for pairs exactly at the threshold. Exact duplicates are collapsed first. The vectors indexed in a
    cell are compared with those probing it in tiles of about `rows_per_block` rows per side, and each tile emits link
    counts and components rather than pairs.

    A vector that is null, empty or zero, contains a null or non-finite element, or has a null label or id, gets no
    links and is kept; a null id gets a null component. Duplicate rows count as links like any other exact copies, and
    valid rows with the same id belong to the same component. Empty input returns no rows, and extra columns are ignored.
    """
    fingerprint = struct(
        *(xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    )
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    rows = rows.withColumn("fingerprint", when(_is_valid_embedding(), fingerprint))
    by_fingerprint = rows.dropna(subset="fingerprint").groupBy(
        "fingerprint", "label", "embedding"
    )
    points = by_fingerprint.agg(
        F.min("vec_id").alias("original"), count("*").alias("copies")
    )
    points = staged(points.withColumn("point", monotonically_increasing_id()))

    probe_cells = staged(
        _assign_probe_cells(
            points, _fit_indexes(points, min_cosine, target_recall, sample_rows)
        )
    )
    edges = staged(
        _find_tile_edges(
            _replicate_to_tiles(points, probe_cells, rows_per_block), min_cosine
        )
    )
    link_counts = points.join(
        edges.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    link_counts = link_counts.selectExpr(
        "fingerprint", "original", "copies - 1 + coalesce(links, 0) as n_links"
    )
    rows_with_counts = staged(
        join_lookup(
            rows.select("vec_id", "fingerprint"), link_counts, ["fingerprint"], "left"
        )
    )

    forest = union_find(
        edges.select("original", "root")
        .union(rows_with_counts.select("vec_id", "original"))
        .distinct()
    )
    components = with_roots(rows_with_counts, "vec_id", forest, "component_id")
    return components.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) as n_links",
        "component_id",
        "vec_id <=> component_id as kept",
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, L2-normalized vectors) for each distinct embedding dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, l2_normalize(
            pc.list_flatten(embeddings.take(row_indices))
            .to_numpy()
            .astype(float)
            .reshape(-1, length)
        )


def _fit_indexes(
    points: DataFrame, min_cosine: float, recall: float, sample_rows: int
) -> dict[int, CentredIndex]:
    """Fit one index per embedding dimension in the sample. A hash filter draws the sample without a shuffle."""
    max_label_count, n_points = (
        points.groupBy("label")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(1)
        .first()
    )
    n_codewords = min(
        math.ceil(math.sqrt(max_label_count / ROWS_PER_CELL)),
        sample_rows // SAMPLE_ROWS_PER_CODEWORD,
    )
    sampled_points = points.where(
        pmod(xxhash64("fingerprint"), lit(n_points)) < sample_rows
    )
    sample = (
        sampled_points.orderBy("fingerprint")
        .limit(sample_rows)
        .select(_label_hash(), "embedding")
        .toArrow()
    )
    indexes = {}
    for row_indices, vectors in _group_by_dimension(sample["embedding"]):
        labels = sample["label_hash"].to_numpy()[row_indices]
        unique_labels, counts = np.unique(labels, return_counts=True)
        frequent_labels = unique_labels[counts >= SAMPLE_ROWS_PER_CODEWORD]
        means = [
            *(vectors[labels == label].mean(axis=0) for label in frequent_labels),
            vectors.mean(axis=0),
        ]
        centred_index = CentredIndex(pa.array(frequent_labels), np.array(means))
        index = fit_multi_index(
            vectors,
            centred_index.centres(labels),
            max(n_codewords, MIN_CODEWORDS),
            min_cosine,
            recall,
        )
        indexes[vectors.shape[1]] = centred_index._replace(index=index)
    return indexes


def _label_hash() -> Column:
    return xxhash64("label").alias("label_hash")


def _assign_probe_cells(
    points: DataFrame, indexes: dict[int, CentredIndex]
) -> DataFrame:
    """Assign each point the `cells` to probe, starting with its primary cell (the one it is indexed in).

    A point skips cells numbered below its primary cell, so no pair is compared twice. Vectors whose dimension is too
    rare to appear in the sample share a single cell and are compared exhaustively.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_indices, vectors in _group_by_dimension(batch["embedding"]):
                vector_indices = np.arange(len(row_indices))
                cells = np.zeros(len(row_indices), np.int64)
                if centred_index := indexes.get(vectors.shape[1]):
                    centres = centred_index.centres(
                        batch["label_hash"].to_numpy()[row_indices]
                    )
                    vector_indices, cells = centred_index.index.visits(
                        vectors - centres
                    )
                should_probe = (
                    cells >= cells[np.searchsorted(vector_indices, vector_indices)]
                )
                probe_cells = pa.LargeListArray.from_arrays(
                    lengths_to_offsets(np.bincount(vector_indices[should_probe])),
                    cells[should_probe],
                )
                yield [
                    *batch.drop_columns(input_cols).take(row_indices).columns,
                    probe_cells,
                ]

    input_cols = ["label_hash", "embedding"]
    input_df = points.select(
        "point", "label", size("embedding").alias("length"), _label_hash(), "embedding"
    )
    schema = (
        input_df.drop(*input_cols)
        .withColumn("cells", lit(None).cast("array<long>"))
        .schema
    )
    return map_batches(input_df, assign_cells, schema)


def _replicate_to_tiles(
    points: DataFrame, probe_cells: DataFrame, rows_per_block: int
) -> DataFrame:
    """Replicate each point across a tile row of its primary cell (indexed side) and a tile column of each probed cell."""
    cell_keys = ["label", "length", "cell"]
    probes = probe_cells.select("*", posexplode("cells").alias("step", "cell")).drop(
        "cells"
    )
    grid_sizes = probes.groupBy(*cell_keys).agg(
        ceil(count_if(col("step") == 0) / rows_per_block).alias("rows"),
        ceil(count("*") / rows_per_block).alias("columns"),
    )
    tile_assignments = expr(
        """concat(
            transform(sequence(0, rows - 1),
                row -> named_struct('row', row, 'column', pmod(xxhash64(point), columns), 'is_resident', false)),
            transform(if(step = 0, sequence(0, columns - 1), array()),
                column -> named_struct('row', pmod(xxhash64(point), rows), 'column', column, 'is_resident', true)))"""
    )
    probe_vectors = probes.join(
        points.select("point", "original", "copies", "embedding"), "point"
    )
    replicated = probe_vectors.join(
        staged(grid_sizes.where("rows > 0")), cell_keys
    ).select("*", inline(tile_assignments))
    return replicated.drop("rows", "columns")


def _find_tile_edges(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """For each linked point in a tile, return its number of linked rows and the minimum id of its tile-local component."""

    def find_edges(tile: pa.Table) -> pa.Table:
        ((_, vectors),) = _group_by_dimension(tile["embedding"])
        points, ids, copies, probe_ranks, is_indexed = (
            tile[name].to_numpy()
            for name in ("point", "original", "copies", "step", "is_resident")
        )
        probe_rows = np.flatnonzero(~is_indexed)
        indexed_rows = np.flatnonzero(is_indexed)
        left, right = np.nonzero(
            vectors[probe_rows] @ vectors[indexed_rows].T >= min_cosine
        )
        left = probe_rows[left]
        right = indexed_rows[right]
        is_unique_pair = (probe_ranks[left] > 0) | (points[left] < points[right])
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        link_counts = np.zeros_like(copies)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        columns = {
            "point": points,
            "links": link_counts,
            "original": ids,
            "root": _min_component_ids(ids, left, right),
        }
        return pa.table(columns).filter(link_counts > 0)

    tile_keys = ("label", "length", "cell", "row", "column")
    return (
        repartition_by_keys(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_edges, "point long, links long, original long, root long")
    )


def _min_component_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each row's connected component, given edges as pairs of row indices."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = nodes[left]
    right = nodes[right]
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return unique_ids[roots[nodes]]

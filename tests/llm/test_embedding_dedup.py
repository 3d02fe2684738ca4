import math
from itertools import product

import numpy as np

from linewatch.llm import embedding_dedup, jobs
from linewatch.llm.embedding_dedup import group_duplicate_embeddings
from linewatch.llm.multi_index import fit_multi_index, multi_sequence, l2_normalize
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    vectors, orthogonal = (
        l2_normalize(noise)
        for noise in np.random.default_rng(1).normal(size=(2, count, 64))
    )
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_multi_sequence_probes_cells_in_distance_order_within_slack():
    row_distances, column_distances = np.sort(
        np.random.default_rng(0).random((2, 12))
    ).tolist()
    cells = sorted(
        product(range(12), repeat=2),
        key=lambda cell: row_distances[cell[0]] + column_distances[cell[1]],
    )
    expected = [
        (i, j)
        for i, j in cells
        if row_distances[i] + column_distances[j]
        <= row_distances[0] + column_distances[0] + 0.7
    ]
    _, rows, columns = multi_sequence(
        np.array([row_distances]), np.array([column_distances]), 0.7
    )
    assert list(zip(rows, columns)) == expected != cells


def test_index_reaches_target_recall_at_threshold_probing_few_cells():
    vectors, neighbours = make_pairs_with_cosine(0.93, 3_000)
    sample = l2_normalize(np.random.default_rng(2).normal(size=(4_000, 64)))
    index = fit_multi_index(sample, 0 * sample, 32, 0.93, recall=0.95)
    probes, (rows, cells) = set(zip(*index.visits(vectors))), index.visits(neighbours)
    assigned_cells = cells[np.searchsorted(rows, range(3_000))]
    assert (
        np.mean([assignment in probes for assignment in enumerate(assigned_cells)])
        >= 0.93
    )
    assert len(probes) / 3_000 < 0.05 * 32**2


def test_job_finds_duplicates_when_labels_form_separate_clusters(spark, tmp_path):
    rng = np.random.default_rng(4)
    labels = np.tile(np.arange(1_500) % 5, 2)
    originals = l2_normalize(
        rng.normal(size=(5, 64))[labels[:1_500]] + 0.7 * rng.normal(size=(1_500, 64))
    )
    vectors = np.concatenate(
        [originals, l2_normalize(originals + 0.045 * rng.normal(size=originals.shape))]
    )
    df = spark.createDataFrame(
        list(zip(range(3_000), vectors.tolist(), labels.tolist())), EMBEDDING_SCHEMA
    )
    df.coalesce(2).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = ((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1

    n_links = np.array(
        collect_sorted_rows(
            jobs.embedding_duplicates(spark, str(tmp_path)), "vec_id", "n_links"
        )
    )[:, 1]

    assert (
        n_links <= expected
    ).all() and n_links.sum() >= 0.97 * expected.sum() > 1_500


def test_recall_against_brute_force_with_dense_cluster_spanning_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_CELL", 8)
    dense_cluster = l2_normalize(
        1 + 0.3 * np.random.default_rng(0).normal(size=(200, 64))
    )
    vectors = np.concatenate(
        [*make_pairs_with_cosine(0.9301, 200), dense_cluster, dense_cluster[:10]]
    )
    is_linked = (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], EMBEDDING_SCHEMA
    ).coalesce(2)

    _, n_links, roots, _ = np.array(
        collect_sorted_rows(
            group_duplicate_embeddings(df, sample_rows=300, rows_per_block=32)
        )
    ).T

    assert (n_links <= is_linked.sum(axis=1)).all()
    assert n_links.sum() >= 0.97 * is_linked.sum() and n_links[:400].sum() >= 0.97 * 400
    expected_roots = np.array(
        list(
            brute_force_components(
                {n: n for n in range(len(vectors))}, lambda a, b: is_linked[a, b]
            ).values()
        )
    )
    assert (expected_roots[roots] == expected_roots).all() and (
        roots == expected_roots
    ).mean() >= 0.97


def test_handles_edge_case_rows_and_cosines_near_threshold(spark):
    def make_unit_vector(cosine: float, sign: int = 1) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        (None, [1.0, 0.0], 0, 0, None),
        (1, [1e200, 0.0], 0, 3, 1),
        (2, [1e-200, 0.0], 0, 3, 1),
        (2, [1e-200, 0.0], 0, 3, 1),
        (3, make_unit_vector(0.930001), 0, 4, 1),
        (4, make_unit_vector(0.929999, -1), 0, 0, 4),
        (5, make_unit_vector(0.8), 0, 1, 1),
        (6, [1.0, 0.0], 1, 0, 6),
        (7, [1.0, 0.0], None, 0, 7),
        (8, [1.0, 0.0], None, 0, 8),
        (9, [1.0], 0, 0, 9),
        *((n, vector, 0, 0, n) for n, vector in enumerate(invalid_vectors, 10)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], EMBEDDING_SCHEMA),
        "kept",
        "cell",
    ).coalesce(2)
    expected = sort_rows(
        (vec_id, n_links, component, vec_id == component)
        for vec_id, _, _, n_links, component in cases
    )
    assert (
        collect_sorted_rows(group_duplicate_embeddings(df, target_recall=1)) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_duplicate_embeddings(
            spark.createDataFrame([], EMBEDDING_SCHEMA).coalesce(1)
        ).collect()
        == []
    )

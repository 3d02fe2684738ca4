import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from linewatch.llm import jobs
from linewatch.llm.hard_negatives import mine_hard_negatives
from linewatch.llm.prefix_index import PrefixIndex
from linewatch.llm.statements import HARD_NEGATIVES_SQL
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(rows: list[tuple], every: int) -> list[tuple]:
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        point for point in points if point[0] % every == 0
    ):
        scored = sorted(
            (-sum(x * y for x, y in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in points
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in scored if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            in_window = [
                (vec_id, score)
                for vec_id, score in negatives
                if 80 * positive_score <= 100 * score <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(in_window[:5], 1)
            ]
    return sorted(triplets)


def make_synthetic_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(600, 40)) / 6
    if kind == "sparse, of any length":
        return dense * (rng.random(dense.shape) < 0.15) * rng.lognormal(size=(600, 1))
    if kind == "a third are copies":
        dense[rng.random(600) < 1 / 3] = dense[0]
    return rng.integers(-1, 2, (600, 3)) / 256 if kind == "many ties" else dense


@pytest.mark.parametrize(
    "kind", ["dense", "sparse, of any length", "a third are copies", "many ties"]
)
def test_tiled_mining_matches_brute_force(spark, kind):
    vectors = make_synthetic_vectors(kind)
    # Label 9 is so rare that its top positives can have any score, even a negative one.
    rows = [
        (n, vector.tolist(), 9 if n % 150 == 0 else n % 7 % 3)
        for n, vector in enumerate(vectors)
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 2 == 0, values_per_block=200 * vectors.shape[1]
    )
    assert collect_sorted_rows(triplets_df) == brute_force_triplets(rows, 2) != []


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, [1 / 256], 0),
        *((n, [score / 256], int(n > 1)) for n, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), col("vec_id") == 0
    )
    assert collect_sorted_rows(triplets_df) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]


def test_handles_edge_cases_and_skips_invalid_rows(spark):
    large = 2.0**22
    valid_rows = [
        (0, [large, 1.0], 0),
        (0, [large, 1.0], 0),
        (1, [large], 0),
        (2, [large, -1 / 256, 5.0], 1),
    ]
    valid_rows += [
        (2, [large, -1 / 256, 5.0], 1),
        (3, [large, 1 / 256], 1),
        (10, [], 0),
        (11, [0.0, 0.0], 1),
    ]
    invalid_rows = [
        (None, [1.0], 0),
        (20, None, 0),
        (30, [1.0], None),
        (40, [1.0, None], 1),
        (50, [math.nan], 1),
    ]
    valid_rows += [(12, [large, -1.0, 1e11], 1), (13, [2.0**26 + large], 1)]
    invalid_rows += [(60, [math.inf], 0), (70, [1e300], 1)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, EMBEDDING_SCHEMA),
        "anchor",
        "vector",
        "place",
        "rank",
    )
    assert (
        collect_sorted_rows(mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0))
        == brute_force_triplets(valid_rows, 10)
        != []
    )


def test_empty_input_or_no_anchors_returns_no_triplets(spark):
    for rows in ([], [(1, [1.0], 0), (2, [1.0], 0), (3, [1.0], 1)]):
        assert (
            mine_hard_negatives(
                spark.createDataFrame(rows, EMBEDDING_SCHEMA), col("vec_id") == 0
            ).collect()
            == []
        )


def test_prefix_index_prunes_dimensions_and_candidates_without_false_negatives():
    vectors = np.random.default_rng(0).integers(-50, 50, (2_000, 64))
    probes = vectors[:50]
    scores = vectors @ vectors[:50].T
    thresholds = np.sort(scores, axis=0)[-5]
    index = PrefixIndex(vectors, (thresholds / np.linalg.norm(probes, axis=1)).min())
    assert index.cuts.mean() < 60 and index.candidates(probes, thresholds).mean() < 0.1
    row_indices, probe_indices, match_scores = index.join(
        probes, thresholds, np.ones(scores.shape, bool)
    )
    assert (
        np.array_equal([row_indices, probe_indices], np.nonzero(scores >= thresholds))
        and (match_scores == scores[row_indices, probe_indices]).all()
    )


def test_job_matches_reference_sql(spark, sample_source):
    assert (
        assert_matches_sql(
            jobs.hard_negatives(spark, sample_source), HARD_NEGATIVES_SQL, sample_source
        )
        > 100
    )

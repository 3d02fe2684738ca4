import numpy as np
import pytest

from linewatch.llm import jobs
from linewatch.llm.loners import find_isolated_sets
from linewatch.llm.near_dedup import (
    MAX_LOG_LIKELIHOOD_GAP,
    drop_near_duplicates,
    near_duplicate_groups,
)
from linewatch.llm.set_sketch import estimate_jaccard, merge, sketch
from linewatch.llm.statements import NEAR_DUPLICATES_SQL
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    family,
    is_similar,
    make_templated_texts,
    with_conflicting_columns,
    words,
)


def elements(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    union = elements(0, 3_000)
    assert np.array_equal(
        merge(sketch(union[:2_000]), sketch(union[1_500:])), sketch(union)
    )


@pytest.mark.parametrize("common", [300, 800])
def test_jaccard_estimate_is_unbiased_and_rejects_only_dissimilar_sets(common):
    estimates = []
    for seed in range(200):
        union = elements(seed, 1_000)
        left, right = union[: common + 50], union[50:]
        estimates.append(
            estimate_jaccard(
                sketch(left),
                len(left),
                sketch(right)[None],
                np.array([len(right)]),
                0.8,
            )
        )
    similarities, log_likelihood_gaps = np.array(estimates)[:, :, 0].T
    assert similarities.mean() == pytest.approx(common / 1_000, abs=0.01)
    assert set(log_likelihood_gaps > MAX_LOG_LIKELIHOOD_GAP) == {common < 800}


def test_job_matches_reference_sql(spark, sample_source):
    assert (
        assert_matches_sql(
            jobs.near_duplicates(spark, sample_source),
            NEAR_DUPLICATES_SQL,
            sample_source,
        )
        > 0
    )


def test_cluster_spanning_many_blocks_matches_brute_force_components(table):
    texts = dict(enumerate(reversed(family(0, 100, 200) + family(1, 200, 15) * 2)))
    component_ids = brute_force_components(
        {n: set(zip(*(t.split()[k:] for k in range(5)))) for n, t in texts.items()},
        is_similar,
    )
    groups_df = near_duplicate_groups(
        table(DOCUMENT_SCHEMA, texts.items()).coalesce(2), block_bytes=60_000
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(
        component_ids.items()
    )
    assert 20 < len(set(component_ids.values())) < 150


def test_templated_texts_with_four_word_shingles_match_brute_force_components(table):
    texts = dict(enumerate(make_templated_texts(0, 100, 200)))
    component_ids = brute_force_components(
        {n: set(zip(*(t.split()[k:] for k in range(4)))) for n, t in texts.items()},
        is_similar,
    )
    groups_df = near_duplicate_groups(
        table(DOCUMENT_SCHEMA, texts.items()).coalesce(2), 4, block_bytes=200_000
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(
        component_ids.items()
    )
    assert len(set(component_ids.values())) == 200


def test_sets_at_similarity_threshold_are_not_isolated(table):
    unique_counts = {1: 10, 2: 10, 3: 11}
    rows = [
        (n, 80 + unique_counts[n], shingle)
        for n in unique_counts
        for shingle in [*range(80), *range(100 * n, 100 * n + unique_counts[n])]
    ]
    assert collect_sorted_rows(
        find_isolated_sets(table("id int, size int, shingle int", rows), 80)
    ) == [(3,)]


def test_handles_edge_cases_and_similarity_threshold_boundary(table):
    first_words = words(0, 104)
    second_words = words(1, 104)
    long_doc_words = words(2, 50_000)
    cases = [
        (None, "a b", 1, None),
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "A\tb", 1, 3),
        (4, "a b ", 1, 3),
        (4, "a b ", 1, 3),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, " ".join(first_words), 100, 7),
        (8, " ".join(first_words[:84]), 80, 7),
        (9, " ".join(second_words), 100, 9),
        (10, " ".join(second_words[:83]), 79, 10),
        (11, " ".join(long_doc_words), 49_996, 11),
        (12, " ".join(long_doc_words[5_000:]), 44_996, 11),
        (12, "another text under the same id", 2, 11),
    ]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [case[:2] for case in cases]),
        "kept",
        "block",
        "registers",
    ).coalesce(2)
    expected = sort_rows(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in cases
    )
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == expected


def test_empty_input_returns_no_rows(table):
    assert drop_near_duplicates(table(DOCUMENT_SCHEMA, [])).collect() == []

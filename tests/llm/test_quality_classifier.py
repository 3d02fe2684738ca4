import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from linewatch.llm import jobs, word_vectors
from linewatch.llm.network import fit_temperature, fit_calibrated
from linewatch.llm.quality_classifier import fit_quality_model, score_quality
from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, random_prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_document_text(doc_id: int) -> str:
    """Return clean text for odd IDs and deliberately corrupted text for even IDs."""
    return (
        random_prose(doc_id, 80)
        if doc_id % 2
        else random_prose(doc_id, 80).upper().replace(" ", "?? ")
    )


def test_held_out_documents_are_classified_accurately(spark, sample_source):
    scores = {
        row.doc_id: row for row in jobs.quality_scores(spark, sample_source).collect()
    }
    assert len(scores) == jobs.read_table(spark, sample_source, "documents").count()
    for doc_id, row in scores.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    held_out_labels = [
        row
        for row in jobs.read_table(spark, sample_source, "labels").collect()
        if scores[row.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scores[row.doc_id].predicted == quality
                    for row in held_out_labels
                    if row.quality == quality
                ]
            )
            >= 0.95
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, table, source):
    docs_df = table(DOCUMENT_SCHEMA, [(n, make_document_text(n)) for n in range(40)])
    models = []
    for flip in (0, 1):
        labels = [
            (n, n % 2 ^ (flip and zlib.crc32(str(n).encode()) % 4 == 2))
            for n in range(40)
        ]
        table(LABEL_SCHEMA, labels).write.parquet(f"{source}/{flip}/labels.parquet")
        models.append(
            jobs.train_quality_model(
                spark, docs_df.repartition(1 + flip), f"{source}/{flip}"
            )
        )
    assert np.array_equal(models[0].network.hidden, models[1].network.hidden)


def test_handles_edge_case_documents_and_labels(table):
    edge_cases = [
        (None, random_prose(0, 80)),
        (100, None),
        (101, ""),
        (102, random_prose(1, 50_000)),
        (1, make_document_text(1)),
        (200, make_document_text(200)),
    ]
    docs_df = with_conflicting_columns(
        table(
            DOCUMENT_SCHEMA,
            [*((n, make_document_text(n)) for n in range(60)), *edge_cases],
        ),
        "score",
        "quality",
    ).coalesce(2)
    labels_df = table(
        LABEL_SCHEMA,
        [
            *((n, n % 2) for n in range(60)),
            (None, 1),
            (2, 1),
            (3, None),
            (5, 7),
            (404, 0),
        ],
    )
    scored_rows = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, max_examples=40)
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 66 and {row.quality for row in scored_rows} == {"own"}
    assert 0 <= scores[100] == scores[101] <= 1
    assert min(scores[None], scores[102], scores[1]) > 0.7 > scores[200]


@pytest.mark.parametrize(
    ("rows", "labels", "scores"),
    [([], [], []), (["a"], [], [1.0]), (["a", ""], [0], [0.0] * 2)],
)
def test_score_is_constant_with_fewer_than_two_classes(table, rows, labels, scores):
    docs_df = table(DOCUMENT_SCHEMA, enumerate(rows))
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(LABEL_SCHEMA, enumerate(labels)))
    )
    assert [score for (score,) in collect_sorted_rows(scored_df, "score")] == scores


def test_word_vectors_and_pooling_match_per_word_reference(table):
    def normalise(vector: np.ndarray) -> np.ndarray:
        return vector / (np.linalg.norm(vector) or 1)

    texts = [
        make_document_text(1),
        make_document_text(2),
        "lone",
        f"{make_document_text(1)} 42",
    ]
    slots = [
        np.array(
            [word_vectors._hash_to_slots(pa.array([word]))[0] for word in text.split()]
        )[:, :, 0].T
        for text in texts
    ]
    index_vectors, context_vectors = np.zeros(
        (2, word_vectors.TOTAL_SLOTS, word_vectors.DIMENSIONS)
    )
    for index_vector, dimensions in zip(
        index_vectors, word_vectors._index_vector_dimensions().T
    ):
        index_vector[dimensions] = word_vectors.INDEX_SIGNS
    for left_slot, right_slot in (
        pair
        for doc_slots in slots
        for slot_ids in doc_slots
        for pair in pairwise(slot_ids)
    ):
        context_vectors[left_slot] += index_vectors[right_slot]
        context_vectors[right_slot] += index_vectors[left_slot]
    vectors = np.array(
        [
            normalise(normalise(context_vector) + normalise(index_vector))
            for context_vector, index_vector in zip(context_vectors, index_vectors)
        ]
    )
    assert np.allclose(
        word_vectors.learn_word_vectors(table(DOCUMENT_SCHEMA, enumerate(texts))),
        vectors,
        atol=1e-6,
    )

    def pool_slots(slot_ids: np.ndarray) -> list[float]:
        mean = vectors[slot_ids].mean(axis=0)
        return [
            *mean,
            np.linalg.norm(mean),
            sum(vectors[a] @ vectors[b] for a, b in pairwise(slot_ids)) / len(slot_ids),
        ]

    expected = [
        pool_slots(word_slots) + pool_slots(shape_slots)
        for word_slots, shape_slots in slots
    ]
    assert np.allclose(
        word_vectors.pool_word_vectors(pa.array(texts), vectors), expected
    )


def test_batched_pooling_matches_unbatched_pooling(monkeypatch):
    vectors = np.random.default_rng(0).normal(
        size=(word_vectors.TOTAL_SLOTS, word_vectors.DIMENSIONS)
    )
    texts = pa.array([random_prose(0, 100), " ", random_prose(1, 7)])
    unbatched = word_vectors.pool_word_vectors(texts, vectors)
    monkeypatch.setattr(word_vectors, "WORDS_PER_STEP", 7)
    assert np.allclose(word_vectors.pool_word_vectors(texts, vectors), unbatched)
    assert not word_vectors.pool_word_vectors(texts[1:2], vectors).any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_calibrated_probabilities_on_xor_data():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (4_000, 2))
    true_probabilities = np.where(features.prod(axis=1) > 0, 0.9, 0.2)
    network = fit_calibrated(
        features, (rng.random(4_000) < true_probabilities).astype(int)
    )
    assert network.probabilities(features) == pytest.approx(
        true_probabilities, abs=0.04
    )

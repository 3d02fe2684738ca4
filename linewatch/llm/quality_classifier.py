"""A text quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from linewatch.llm.batches import map_batches, distribute_library, slice_batches
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.network import Network, fit_calibrated
from linewatch.llm.word_vectors import (
    POOLED_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)

MAX_EXAMPLES = 20_000
# Floating-point error in matrix products varies between batches, but stays far below this precision.
SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityModel:
    """A trained model, about 4 MB regardless of corpus size. If `network` is None, every text scores `constant`."""

    vectors: np.ndarray
    network: Network | None
    constant: float = 1.0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Learn word vectors from all (doc_id, text) rows, and train the network on (doc_id, quality) labels.

    Training uses only the text of at most `max_examples` labelled documents, sampled by a hash of their ids. Labels
    are ignored if they are not 0 or 1, have a null id or match no document. A document with several labels takes the
    lowest, and duplicate rows count once. If all labels are equal, every text gets that score; with no labels (such
    as for empty input), every text scores 1. Other columns are ignored.
    """
    vectors = learn_word_vectors(docs)
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sampled_labels = broadcast(matched_labels.orderBy(*sort_keys).limit(max_examples))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield [
                batch["doc_id"],
                batch["quality"],
                list(pool_word_vectors(batch["text"], vectors)),
            ]

    labelled_docs = docs.select("doc_id", sanitized_text()).join(
        sampled_labels, "doc_id"
    )
    features_df = map_batches(
        labelled_docs,
        extract_features,
        "doc_id long, quality long, features array<float>",
    )
    examples = (
        features_df.distinct()
        .orderBy(*sort_keys, "features")
        .limit(max_examples)
        .toArrow()
    )
    targets = examples["quality"].to_numpy()
    if len(set(targets)) < 2:
        return QualityModel(vectors, None, float(targets.min(initial=1)))
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_FEATURES)
    )
    return QualityModel(vectors, fit_calibrated(features.astype(float), targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is of good quality. Requires no shuffle.

    A null text is scored as an empty one, whose pooled vector is zero. Long texts are pooled in bounded-size chunks.
    Rows are scored independently, so duplicates and null ids are preserved. Empty input returns an empty DataFrame.
    An existing `score` column is overwritten; all others are preserved.
    """
    if model.network is None:
        return docs.withColumn("score", lit(model.constant))
    distribute_library(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [
            pool_word_vectors(batch["text"], model.vectors)
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(
            model.network.probabilities(np.concatenate(features)).round(SCORE_DIGITS)
        )

    return docs.withColumn("score", score(sanitized_text()))

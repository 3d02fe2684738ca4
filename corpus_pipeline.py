"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the `documents` and `labels` tables. All
but the last preserve their input columns, including any whose names collide with an operator's output columns. Every
stage processes full texts of any length and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from linewatch.llm import jobs
from linewatch.llm.expressions import WORD, apply_preserving_columns
from linewatch.llm.line_dedup import dedup_lines
from linewatch.llm.near_dedup import drop_near_duplicates
from linewatch.llm.packing import tokenize_into_pieces, pack_pieces
from linewatch.llm.pii import pseudonymise
from linewatch.llm.quality_classifier import score_quality
from linewatch.llm.word_cache import read_vocabulary
from linewatch.scratch import written

# A document that loses this percentage of its characters to line dedup is a near-duplicate; only fragments remain.
MAX_DROPPED_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects or whose text is null or has no words.

    The score threshold is inclusive. Duplicate rows and rows with a null id are scored independently.
    """
    model = jobs.train_quality_model(spark, docs, sf_dir)
    passes_quality = col("text").rlike(WORD) & (col("score") >= jobs.QUALITY_THRESHOLD)
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).where(passes_quality)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose at least `MAX_DROPPED_PERCENT` of their characters.

    Ties go to the first line of the document with the lowest id, with null ids last. Null and empty texts are
    unchanged, and duplicate rows all get the result that a single copy would.
    """

    def dedup_and_filter(df: DataFrame) -> DataFrame:
        deduped_df = dedup_lines(
            df.withColumn("chars_before", length("text").cast("long"))
        )
        within_limit = f"100 * (chars_before - length(text)) < {MAX_DROPPED_PERCENT} * chars_before"
        return deduped_df.where(
            f"n_lines_removed = 0 or (n_lines_removed < n_lines and {within_limit})"
        )

    return apply_preserving_columns(docs, dedup_and_filter)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents (80% overlap in five-word shingles), keeping the lowest id in each cluster.

    Rows with the same id and text are deduplicated. Null or empty texts and rows with a null id are never clustered.
    """
    return drop_near_duplicates(docs).dropDuplicates(["doc_id", "text"])


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    return apply_preserving_columns(
        docs, lambda df: pseudonymise(df, jobs.get_pseudonym_secret())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its position in a training sequence.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    Pieces of equal length are packed in id order.
    """
    pieces_df = tokenize_into_pieces(docs, read_vocabulary(jobs.PACKING_TOKENIZER))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")), docs.count())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared scratch directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

"""Jobs that apply each operator to a full table in a source directory, using production settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, when

from linewatch.llm.abuse_lexicon import learn_lexicon
from linewatch.llm.byte_bpe import encode_texts
from linewatch.llm.chat import render_perspectives
from linewatch.llm.embedding_dedup import group_duplicate_embeddings
from linewatch.llm.hard_negatives import mine_hard_negatives
from linewatch.llm.line_dedup import dedup_lines
from linewatch.llm.link_counts import with_link_counts
from linewatch.llm.near_dedup import near_duplicate_groups
from linewatch.llm.packing import SEQUENCE_LENGTH, tokenize_into_pieces, pack_pieces
from linewatch.llm.pii import pseudonymise
from linewatch.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from linewatch.llm.quality_rules import apply_rules
from linewatch.llm.token_alignment import align_tokens, read_sentencepiece_model
from linewatch.llm.token_counts import count_tokens
from linewatch.llm.toxicity import score_toxicity
from linewatch.llm.word_cache import read_vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
ANCHOR_EVERY = 100
# The fold of documents held out from each model's training, as (number of folds, fold index).
QUALITY_HOLDOUT_FOLD = (4, 2)
TOXICITY_HOLDOUT_FOLD = (5, 0)
SECRET_ENV_VAR = "LINEWATCH_PSEUDONYM_SECRET"
DEV_SECRET = "for trial runs only"

log = logging.getLogger(__name__)


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss spans for training."""
    return render_perspectives(read_table(spark, source, "conversations"))


def fuzzy_line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(_read_texts(spark, source))


def pii_pseudonyms(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(_read_texts(spark, source), get_pseudonym_secret())


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word, symbol and line counts, and the results of the quality threshold rules."""
    rule_results = apply_rules(_read_texts(spark, source))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the one to keep in each group."""
    return near_duplicate_groups(_read_texts(spark, source), shingle_words=4)


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    encoded = encode_texts(
        _read_texts(spark, source),
        read_vocabulary(RANKS_FILE, tokenizer_dir),
        decode=True,
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a trained quality model. Labels of `held_out` documents are excluded from training."""
    docs = _read_texts(spark, source)
    scored = score_quality(docs, train_quality_model(spark, docs, source))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(*QUALITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = _read_texts(spark, source)
    pieces = tokenize_into_pieces(
        docs, read_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return group_duplicate_embeddings(read_table(spark, source, "embeddings"))


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        _read_texts(spark, source), read_vocabulary(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = col("n_tokens") > SEQUENCE_LENGTH
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def hard_negatives(
    spark: SparkSession, source: str, anchor_every: int = ANCHOR_EVERY
) -> DataFrame:
    """Mine training triplets from all vectors, using those whose id is divisible by `anchor_every` as anchors."""
    return mine_hard_negatives(
        read_table(spark, source, "embeddings"), col("vec_id") % anchor_every == 0
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and evidence. Labels of `held_out` documents are excluded from training."""
    docs = _read_texts(spark, source)
    is_held_out = _is_in_fold(*TOXICITY_HOLDOUT_FOLD)
    scored = score_toxicity(
        docs,
        learn_lexicon(docs, read_table(spark, source, "labels").where(~is_held_out)),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    evidence_cols = ("n_clauses", "n_insults", "n_threats", "worst_clause")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *evidence_cols
    )


def tokenizer_alignment(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its alignment links are."""
    tokenizers = read_vocabulary(
        PACKING_TOKENIZER, tokenizer_dir
    ), read_sentencepiece_model(PIECE_MODEL, tokenizer_dir)
    aligned = align_tokens(_read_texts(spark, source), *tokenizers)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    link_stats = with_link_counts(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return link_stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> QualityModel:
    """Fit a quality model on `docs` using three quarters of the source's labels, holding out the rest for evaluation."""
    return fit_quality_model(
        docs,
        read_table(spark, source, "labels").where(~_is_in_fold(*QUALITY_HOLDOUT_FOLD)),
    )


def get_pseudonym_secret() -> str:
    """Return the secret from the environment, falling back to a public default that is only safe for development."""
    if secret := os.environ.get(SECRET_ENV_VAR):
        return secret
    log.warning(
        "%s is not set, so anyone can reverse the pseudonyms of this run.",
        SECRET_ENV_VAR,
    )
    return DEV_SECRET


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_in_fold(n_folds: int, fold_index: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold_index

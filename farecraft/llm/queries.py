"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.llm.decontamination import find_contamination
from farecraft.llm.exact_dedup import find_exact_duplicates
from farecraft.llm.html_extraction import extract_main_text
from farecraft.llm.jaccard_join import jaccard_classes
from farecraft.llm.language import identify_language, learn_profiles
from farecraft.llm.piece_model import read_piece_model
from farecraft.llm.pieces import encode_pieces
from farecraft.llm.quality import fit_quality_model, score_quality
from farecraft.llm.secret_scan import PATTERN_KINDS, scan_secrets
from farecraft.llm.texts import get_tokenizer_path
from farecraft.llm.token_counts import count_tokens
from farecraft.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, 4)


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out 25% for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels_df)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts_df = count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being well-formed prose, using weak supervision."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_quality(docs, fit_quality_model(docs))
    return scored_df.select("doc_id", "score", predicted, "weak_label")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents when learning profiles."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    predictions_df = identify_language(docs, learn_profiles(docs.filter(~is_holdout)))
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a digest of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates and count each document's links (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_classes(read_table(spark, data_dir, "documents")).drop("text_sha256")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched words, matched items and span count."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def sentencepiece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and check whether they decode back to the original text."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded_df.select("doc_id", "piece_ids", "n_pieces", "round_trip")

"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. All but the last
filter rows and leave columns unchanged. Null text is treated as empty: it is not toxic or
contaminated, one such row survives deduplication, and it encodes to no tokens.
"""

from pyspark.sql import DataFrame, SparkSession

from farecraft.llm.decontamination import drop_contaminated
from farecraft.llm.exact_dedup import drop_exact_duplicates
from farecraft.llm.jaccard_join import drop_near_duplicates
from farecraft.llm.piece_model import read_piece_model
from farecraft.llm.pieces import encode_pieces
from farecraft.llm.queries import PIECE_MODEL, read_table
from farecraft.llm.texts import get_tokenizer_path
from farecraft.llm.toxicity import drop_toxic, fit_toxicity_model
from farecraft.runtime import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``, with no holdout."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(corpus, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether decoding restores the text)."""
    return encode_pieces(docs, read_piece_model(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

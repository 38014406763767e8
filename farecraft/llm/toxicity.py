"""Score toxicity using gradient-boosted trees on dense features, with isotonic calibration.

The lexicon is learned from the labels, so it adapts to the language of the corpus. Training rows
are split into folds. Each row is featurized with an out-of-fold lexicon, and calibration uses
out-of-fold predictions, so the inputs seen in training resemble those of unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecraft.llm.arrays import to_list_array
from farecraft.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from farecraft.llm.tables import broadcast_if_small
from farecraft.llm.texts import with_kernel_columns, sanitize_text
from farecraft.llm.toxicity_features import (
    FEATURES,
    MILD,
    STRONG,
    Lexicon,
    dense_features,
    term_counts,
)
from farecraft.runtime import stored

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 20_000
FOLDS = 5
# Cap each term's frequency per text to limit the influence of repetition.
_MAX_USES = 3
# Use smaller slices because word and stem lists are several times larger than the source text.
_TERM_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """A single-variant lexicon, one tree ensemble per fold, and a probability calibrator."""

    lexicon: Lexicon
    forests: Sequence[BoostedTrees]
    calibration: Calibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        features = dense_features(self.lexicon, texts, np.zeros(len(texts), np.int64))
        return self.calibration(
            np.mean([trees.margins(features) for trees in self.forests], axis=0)
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the ``max_rows`` lowest-hash labelled IDs, deduplicate by text and assign folds."""
    sampled_labels_df = stored(
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return stored(
        docs.join(broadcast_if_small(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
        .withColumn("fold", F.pmod("draw", F.lit(FOLDS)))
    )


def _term_tier(holdout_fold: int, base_rate: float) -> Column:
    """Compute a term's tier from its lift over the base toxic rate, excluding ``holdout_fold``."""
    toxic_count, text_count, toxic_term_freq = (
        F.expr(
            " + ".join(
                f"{name}_{fold}" for fold in range(FOLDS) if fold != holdout_fold
            )
        )
        for name in ("toxic", "texts", "uses")
    )
    lift = F.try_divide(
        F.try_divide(toxic_count, text_count) - base_rate, F.lit(1 - base_rate)
    )
    is_strong = (toxic_count >= 2) & (toxic_term_freq >= 5) & (lift >= 0.85)
    is_mild = (toxic_term_freq >= 3) & (lift >= 0.5)
    return F.when(is_strong, STRONG).when(is_mild, MILD).otherwise(0).cast("byte")


def _learn_lexicon(
    sample_df: DataFrame, known_terms: Sequence[str], max_terms: int
) -> Lexicon:
    """Learn a lexicon with one variant per held-out fold and a final variant using all folds."""
    base_rate = sample_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    output_ddl = "terms array<struct<term: string, uses: long>>"
    terms_df = with_kernel_columns(
        sample_df, [F.col("text")], output_ddl, lambda: term_counts, _TERM_SLICE_BYTES
    )
    toxic_term_freq = f"IF(toxic, LEAST(uses, {_MAX_USES}), 0)"
    count_exprs = {"texts": "1", "toxic": "INT(toxic)", "uses": toxic_term_freq}
    fold_sums = [
        F.expr(f"SUM(IF(fold = {fold}, {expr}, 0)) AS {name}_{fold}")
        for name, expr in count_exprs.items()
        for fold in range(FOLDS)
    ]
    learned_terms = (
        terms_df.select("toxic", "fold", F.inline("terms"))
        .groupBy("term")
        .agg(F.count_if("toxic").alias("support"), *fold_sums)
        .withColumn(
            "tiers",
            F.array(*(_term_tier(variant, base_rate) for variant in range(FOLDS + 1))),
        )
        .filter(F.array_max("tiers") > 0)
        .orderBy(F.desc("support"), "term")
        .limit(max_terms)
        .select("term", "tiers")
        .collect()
    )
    tiers = dict(learned_terms) | {
        term.lower(): [STRONG] * (FOLDS + 1) for term in known_terms
    }
    tier_matrix = np.array(list(tiers.values()), np.int8).reshape(-1, FOLDS + 1)
    return Lexicon(pa.array(list(tiers), pa.string()), tier_matrix)


def _build_training_arrays(
    sample_df: DataFrame, lexicon: Lexicon, max_rows: int
) -> tuple[np.ndarray, ...]:
    """Collect the sample's feature matrix, labels and fold assignments as NumPy arrays."""

    def featurize(texts: pa.Array, folds: pa.Array) -> list[pa.Array]:
        features = dense_features(lexicon, texts, folds.to_numpy())
        return [to_list_array(np.full(len(features), len(FEATURES)), features.ravel())]

    inputs = [F.col("text"), F.col("fold")]
    table = (
        with_kernel_columns(
            sample_df, inputs, "features array<double>", lambda: featurize
        )
        .drop("text")
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    return features, table["toxic"].to_numpy().astype(float), table["fold"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    known_terms: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_training_rows`` labelled documents, sampled by hash.

    Null labels and labels without a matching document are ignored. An ID or text with conflicting
    labels is treated as toxic, and texts are deduplicated. ``known_terms`` are added to the
    lexicon on top of up to ``max_terms`` learned terms. If the labels contain only one class,
    every score equals that class. With no labels, every score is 0.
    """
    document_id = F.col(id_column).alias("doc_id")
    sample_df = _sample_training_texts(
        docs.select(document_id, sanitize_text(text_column).alias("text")),
        labels.select(document_id, F.col(label_column).cast("boolean").alias("toxic")),
        max_training_rows,
    )
    lexicon = _learn_lexicon(sample_df, known_terms, max_terms)
    features, targets, folds = _build_training_arrays(
        sample_df, lexicon, max_training_rows
    )
    forests = []
    out_of_fold_margins = np.zeros(len(features))
    for fold in range(FOLDS):
        is_holdout = folds == fold
        forests.append(fit_trees(features[~is_holdout], targets[~is_holdout]))
        out_of_fold_margins[is_holdout] = forests[-1].margins(features[is_holdout])
    final_lexicon = Lexicon(lexicon.terms, lexicon.tiers[:, FOLDS:])
    return ToxicityModel(
        final_lexicon, forests, fit_isotonic(out_of_fold_margins, targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1]. Null and empty texts score as having no lexicon hits."""

    def score(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(texts)]

    return with_kernel_columns(
        docs, [sanitize_text(text_column)], "score double", lambda: score
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"))
    scored_df = score_toxicity(nested_df, model, f"row.{text_column}")
    return scored_df.filter(F.col("score") < threshold).select("row.*")

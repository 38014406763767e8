"""Score text quality without manual labels, using weak supervision (Ratner et al., 2016).

1. Overlapping heuristic labelling functions vote on every text, and Spark counts the vote patterns.
2. Expectation-maximization on those counts estimates each labeller's accuracy.
3. The posterior labels train a logistic regression on hashed features, which also scores the
   texts that the labellers disagree on. Shards are fitted in parallel and their weights averaged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.llm.arrays import to_list_array, lengths_to_run_ids, sigmoid
from farecraft.llm.label_model import LabelModel, fit_label_model
from farecraft.llm.quality_signals import (
    LABELLERS,
    Labeller,
    hashed_features,
    compute_text_stats,
    token_shapes,
)
from farecraft.llm.texts import with_kernel_columns, sanitize_text
from farecraft.llm.words import TokenizedTexts, split_on_whitespace

TRAINING_ROWS = 20_000
BUCKETS = 1 << 16
# Limits the vote patterns collected to the driver to 2 ** 16.
MAX_LABELLERS = 16

_SHARD_ROWS = 500
_GRADIENT_STEPS = 150
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The labellers, fitted label model and classifier weights. The last weight is the bias."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy on the texts where it fires."""
        names = (labeller.name for labeller in self.labellers)
        return dict(zip(names, self.label_model.accuracies().tolist(), strict=True))


def _apply_labellers(
    labellers: Sequence[Labeller], tokens: TokenizedTexts, shapes: np.ndarray
) -> np.ndarray:
    stats = compute_text_stats(tokens, shapes)
    return np.column_stack([labeller.fires(stats) for labeller in labellers])


def _count_vote_patterns(
    texts_df: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, ...]:
    """Return the distinct vote patterns in the corpus and the number of texts with each."""
    bit_masks = 1 << np.arange(len(labellers))

    def encode_votes(batch: pa.Array) -> list[np.ndarray]:
        tokens = split_on_whitespace(batch)
        return [_apply_labellers(labellers, tokens, token_shapes(tokens)) @ bit_masks]

    votes_df = with_kernel_columns(
        texts_df, [F.col("text")], "pattern long", lambda: encode_votes
    )
    pattern_counts = sorted(votes_df.groupBy("pattern").count().collect())
    patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    return patterns[:, None] & bit_masks > 0, counts


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit L2-regularized logistic regression on soft labels with Nesterov accelerated gradient."""
    shard = shard.sort_by("draw")
    targets = shard["target"].to_numpy()
    text_indices = lengths_to_run_ids(pc.list_value_length(shard["buckets"]).to_numpy())
    buckets, columns = np.unique(
        pc.list_flatten(shard["buckets"]).to_numpy(), return_inverse=True
    )
    values = pc.list_flatten(shard["values"]).to_numpy().astype(np.float64)
    learning_rate = 1 / (values @ values / len(targets) / 4 + _L2_PENALTY)
    weights = lookahead = np.zeros(len(buckets))
    for step in range(_GRADIENT_STEPS):
        errors = (
            sigmoid(np.bincount(text_indices, lookahead[columns] * values)) - targets
        )
        gradient = (
            np.bincount(columns, errors[text_indices] * values) / len(targets)
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - learning_rate * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return pa.table({"bucket": buckets, "weight": weights})


def _build_training_rows(
    sample_df: DataFrame,
    labellers: Sequence[Labeller],
    label_model: LabelModel,
    n_buckets: int,
) -> DataFrame:
    """Compute each distinct text's posterior label and features, plus a constant bias feature."""

    def featurize(batch: pa.Array) -> tuple:
        tokens = split_on_whitespace(batch)
        shapes = token_shapes(tokens)
        text_indices, columns, values = hashed_features(tokens, shapes, n_buckets)
        feature_counts = np.bincount(text_indices, minlength=len(batch))
        target = label_model.posterior(_apply_labellers(labellers, tokens, shapes))
        return (
            target,
            to_list_array(feature_counts, columns),
            to_list_array(feature_counts, values),
        )

    output_schema = "target double, buckets array<int>, values array<float>"
    features_df = with_kernel_columns(
        sample_df, [F.col("text")], output_schema, lambda: featurize
    )
    return features_df.select(
        "draw",
        "target",
        F.array_append("buckets", n_buckets).alias("buckets"),
        F.array_append("values", F.lit(1).cast("float")).alias("values"),
    )


def fit_quality_model(
    docs: DataFrame,
    text_column: str = "text",
    labellers: Sequence[Labeller] = LABELLERS,
    training_rows: int = TRAINING_ROWS,
    n_buckets: int = BUCKETS,
) -> QualityModel:
    """Fit a quality classifier on unlabelled texts.

    Labeller accuracies are estimated from all rows. The classifier is fitted on up to roughly
    ``training_rows`` distinct texts, sampled by text hash. Empty input yields all-zero weights.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")
    texts_df = docs.select(sanitize_text(text_column).alias("text"))
    vote_patterns, counts = _count_vote_patterns(texts_df, labellers)
    label_model = fit_label_model(
        np.array([labeller.label for labeller in labellers]), vote_patterns, counts
    )

    n_rows = max(int(counts.sum()), 1)
    sample_df = (
        texts_df.withColumn("draw", F.xxhash64("text"))
        .filter(F.pmod("draw", F.lit(n_rows)) < training_rows)
        .dropDuplicates(["draw"])
    )
    n_shards = math.ceil(min(n_rows, training_rows) / _SHARD_ROWS)
    weight_sums = (
        _build_training_rows(sample_df, labellers, label_model, n_buckets)
        .groupBy(F.pmod(F.xxhash64("draw"), F.lit(n_shards)))
        .applyInArrow(_fit_shard, "bucket int, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("shards"))
        .toArrow()
    )
    weights = np.zeros(n_buckets + 1)
    n_fitted_shards = weight_sums["shards"].to_numpy().max(initial=1)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_fitted_shards
    )
    return QualityModel(labellers, label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add the classifier's ``score`` and the label model's posterior ``weak_label`` to ``docs``.

    Both are the probability that a text is good quality. They are 0 for null, empty or blank text.
    """

    def score_batch(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = split_on_whitespace(batch)
        shapes = token_shapes(tokens)
        text_indices, columns, values = hashed_features(
            tokens, shapes, len(model.weights) - 1
        )
        margins = np.bincount(text_indices, model.weights[columns] * values, len(batch))
        weak_label = model.label_model.posterior(
            _apply_labellers(model.labellers, tokens, shapes)
        )
        has_tokens = tokens.counts > 0
        return (
            sigmoid(margins + model.weights[-1]) * has_tokens,
            weak_label * has_tokens,
        )

    return with_kernel_columns(
        docs,
        [sanitize_text(text_column)],
        "score double, weak_label double",
        lambda: score_batch,
    )

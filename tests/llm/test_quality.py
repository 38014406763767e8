"""The label model recovers known labeller accuracies, and the scorer classifies unseen texts."""

import numpy as np
import pytest

from farecraft.llm.label_model import LabelModel, fit_label_model
from farecraft.llm.quality import fit_quality_model, score_quality
from farecraft.llm.quality_signals import LABELLERS, POOR, Labeller
from tests.llm.made_up import documents, collect_sorted, prose

# Transformations that turn synthetic prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!!! "),
    lambda text: text.replace(" ", " > "),
    lambda text: text.replace(" ", "~^~ "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(30)),
]


def make_corpus(seeds):
    return [
        TEXT_CORRUPTIONS[n // 5 % 4](prose(n)) if n % 5 == 0 else prose(n, 60 + n % 97)
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    uninformative_labeller = Labeller(
        "coin", POOR, lambda metrics: metrics.tokens % 3 == 0
    )
    docs = documents(spark, make_corpus(range(1500)))
    return fit_quality_model(
        docs, labellers=[*LABELLERS, uninformative_labeller], training_rows=800
    )


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(8)
    vote_rates = np.array([[0.8, 0.5, 0.3, 0.1, 0.4], [0.05, 0.1, 0.3, 0.7, 0.9]])
    true_model = LabelModel(np.array([0, 0, 0, 1, 1]), 0.7, vote_rates)
    true_labels = (rng.random(200_000) < true_model.share).astype(int)
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels]
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    fitted_model = fit_label_model(true_model.classes, vote_patterns, counts)
    assert fitted_model.converged and fitted_model.share == pytest.approx(0.7, abs=0.01)
    assert fitted_model.accuracies() == pytest.approx(true_model.accuracies(), abs=0.01)


def test_uninformative_labeller_has_low_estimated_accuracy(model):
    accuracies = model.accuracies()
    assert accuracies["coin"] < 0.5 < 0.95 < accuracies["shouting"]


def test_classifies_unseen_texts(spark, model):
    seeds = range(5000, 5200)
    scores = collect_sorted(
        score_quality(documents(spark, make_corpus(seeds)), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [seed % 5 != 0 for seed in seeds]


def test_blank_texts_score_zero(spark, model):
    assert (
        collect_sorted(
            score_quality(documents(spark, [None, "", " \n"]), model), "score"
        )
        == [0] * 3
    )


def test_clean_corpus_is_not_forced_into_two_classes(spark):
    docs = documents(spark, [prose(n, 10 + n) for n in range(300)])
    assert (
        min(collect_sorted(score_quality(docs, fit_quality_model(docs)), "score")) > 0.5
    )


def test_model_is_independent_of_partitioning(spark):
    docs = documents(spark, make_corpus(range(700)))
    coalesced_model = fit_quality_model(docs.coalesce(1))
    repartitioned_model = fit_quality_model(docs.repartition(5))
    assert coalesced_model.weights == pytest.approx(repartitioned_model.weights)
